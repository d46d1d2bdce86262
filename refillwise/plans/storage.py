"""Jobs that load, store and refresh tables in a :class:`TableStore`.

- ingest: read the three source CSV files with declared schemas and replace
  the stored tables;
- build the patient matrix (profile, four behaviour scores, adherence) and
  replace it, reporting per-column non-null counts;
- append an activity batch exactly once, or upsert it by event id;
- refresh the matrix after new activity by adding the batch to stored summaries
  per patient;
- describe the stored tables and run ad-hoc SQL over them.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillwise.config import BEHAVIOUR_SCORES, DEFAULT_AS_OF
from refillwise.functions import as_of_literal
from refillwise.operators.features import activity_summary, merged_summaries
from refillwise.operators.reports import column_completeness
from refillwise.operators.scores import matrix_from_scores, patient_matrix, scores_from_summary
from refillwise.session import work_folder
from refillwise.sources import csv as csv_io
from refillwise.sources import tables as tb
from refillwise.sources.store import TableStore, latest_per_key

log = logging.getLogger(__name__)

AsOf = _dt.datetime | str

PATIENTS = "patient_dtl"
ACTIVITY = "activity_log"
INCOME = "income_range_grade"
MATRIX = "patient_matrix"

SUMMARIES = "activity_summaries"

# Fixed, since stored tables depend on it.
MATRIX_BUCKETS = 128

STORED_TABLES = (PATIENTS, ACTIVITY, INCOME, MATRIX)


# ------------------------------------------------------------------ ingest


def ingest_patient_csv(spark: SparkSession, csv_path: str, store: TableStore) -> DataFrame:
    """Read the patient file with its declared schema and replace the patient table."""
    return store.replace(csv_io.read_patient_csv(spark, csv_path), PATIENTS)


def ingest_activity_csv(spark: SparkSession, csv_path: str, store: TableStore) -> DataFrame:
    """Read the activity file with its declared schema and replace the activity table."""
    return store.replace(csv_io.read_activity_csv(spark, csv_path), ACTIVITY)


def ingest_income_csv(spark: SparkSession, csv_path: str, store: TableStore) -> DataFrame:
    """Read the income band file and replace the income band table."""
    return store.replace(csv_io.read_income_csv(spark, csv_path), INCOME)


def ingest_all_tables(
    spark: SparkSession, patient_csv: str, activity_csv: str, income_csv: str, store: TableStore
) -> DataFrame:
    """One-time load of all three files; returns rows written per table.

    Each table is replaced whole, so a rerun after a stop redoes every table
    and gives the same tables.
    """
    written = [
        (PATIENTS, ingest_patient_csv(spark, patient_csv, store).count()),
        (ACTIVITY, ingest_activity_csv(spark, activity_csv, store).count()),
        (INCOME, ingest_income_csv(spark, income_csv, store).count()),
    ]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


# ------------------------------------------------------------------ patient matrix


def build_matrix_into(
    store: TableStore,
    patients: DataFrame,
    activity: DataFrame,
    as_of: AsOf = DEFAULT_AS_OF,
    batch_id: str | None = None,
) -> DataFrame:
    """Score every patient row and replace the stored patient matrix.

    Logs the non-null count of every column of the written table.
    """
    stored = store.replace(patient_matrix(patients, activity, as_of), MATRIX, batch_id)
    counts = {r["column_name"]: r["non_null_count"] for r in column_completeness(stored).collect()}
    log.info("patient_matrix non-null counts: %s", counts)
    return stored


def build_patient_matrix(
    spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Score the tables under ``root`` and store the patient matrix.

    The matrix goes to the store at ``store_root`` (by default a new folder
    under the session's checkpoint folder). The income band table changes
    no value of the current score model, so it is not read.
    """
    store = TableStore(spark, store_root or work_folder(spark, "store"))
    return build_matrix_into(store, tb.patients(spark, root), tb.activity(spark, root), as_of)


def matrix_bucket(patient_id: str) -> Column:
    """The bucket of a patient in the stored summaries and the matrix kept beside them."""
    return F.pmod(F.xxhash64(F.col(patient_id)), F.lit(MATRIX_BUCKETS)).cast("int")


def build_refreshable_matrix(
    store: TableStore, patients: DataFrame, activity: DataFrame, as_of: AsOf = DEFAULT_AS_OF, batch_id: str | None = None
) -> DataFrame:
    """Store the patient matrix together with the activity summaries it follows from, both in buckets by patient."""
    summaries = activity_summary(activity, as_of).withColumn("as_of", as_of_literal(as_of))
    summaries = store.write_buckets(summaries, SUMMARIES, matrix_bucket("patient_id"), batch_id)
    matrix = matrix_from_scores(patients, scores_from_summary(summaries))
    return store.write_buckets(matrix, MATRIX, matrix_bucket("id"), batch_id)


def refresh_patient_matrix(store: TableStore, batch: DataFrame, batch_id: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Append an activity batch and refresh the matrix of :func:`build_refreshable_matrix` for the patients it touches.

    The batch is summarised alone and added to the stored summaries, so no earlier
    activity is read. Only buckets with a patient of the batch are written anew;
    the other files stay. The result equals a full rebuild. Event ages in the
    summaries hold for one ``as_of``; another one needs a rebuild and raises
    ``ValueError``. Every step records ``batch_id``, so after a stop at any step a
    restart neither adds the batch twice nor changes the result.
    """
    stored_as_of = store.read(SUMMARIES).select("as_of", (F.col("as_of") == as_of_literal(as_of)).alias("same")).first()
    if stored_as_of and not stored_as_of["same"]:
        raise ValueError(f"the stored summaries hold for {stored_as_of['as_of']}; build the matrix anew for another time")
    store.append(batch, ACTIVITY, batch_id)
    changes = activity_summary(batch, as_of)
    touched = [r[0] for r in changes.select(matrix_bucket("patient_id")).distinct().collect()]
    if not store.applied(SUMMARIES, batch_id):
        parts = store.read_buckets(SUMMARIES, touched).drop("as_of").unionByName(changes)
        merged = merged_summaries(parts).withColumn("as_of", as_of_literal(as_of))
        store.write_buckets(merged, SUMMARIES, matrix_bucket("patient_id"), batch_id)
    profiles = store.read_buckets(MATRIX, touched).drop(*BEHAVIOUR_SCORES, "adherence_score")
    rescored = matrix_from_scores(profiles, scores_from_summary(store.read_buckets(SUMMARIES, touched)))
    return store.write_buckets(rescored, MATRIX, matrix_bucket("id"), batch_id)


# ------------------------------------------------------------------ activity batches


def append_activity_batch(store: TableStore, batch: DataFrame, batch_id: str) -> DataFrame:
    """Append a batch to the activity table once; existing rows are not rewritten."""
    return store.append(batch, ACTIVITY, batch_id)


def upsert_activity_by_id(store: TableStore, batch: DataFrame, order_by: str | Sequence[str], batch_id: str) -> DataFrame:
    """Merge a batch into the activity table keyed on event id; the latest delivery wins.

    ``order_by`` names the columns that give the delivery order within the
    batch (see :func:`in_delivery_order`); rows already stored
    count as delivered before the batch.
    """
    return store.merge_latest(batch, ACTIVITY, ["id"], order_by, batch_id)


def in_delivery_order(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table with its delivery order: file name, then row position.

    Uses the Parquet row index of each file, so the order does not depend on
    how the scan is split into tasks.
    """
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )


def latest_deliveries(spark: SparkSession, root: str, columns: Sequence[str] = tb.ACTIVITY_SCHEMA.names) -> DataFrame:
    """The activity log with each event id once, as last delivered: its id and these columns.

    Name the columns that are needed: the choice of the last delivery hides from Spark
    which ones are not, and would shuffle them all.
    """
    delivered = in_delivery_order(spark, tb.table_path(root, ACTIVITY))
    order = ["_file", "_row_index"]
    typed = [F.col(f.name).cast(f.dataType) for f in tb.ACTIVITY_SCHEMA.fields if f.name in ("id", *columns)]
    return latest_per_key(delivered.select(*typed, *order), ["id"], order)


# ------------------------------------------------------------------ write modes, catalog, SQL


def table_write_modes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the patient table in each write mode: fail (new), replace, append.

    Returns the table after the append, which holds the rows twice.
    """
    store = TableStore(spark, store_root or work_folder(spark, "store"))
    patients = tb.patients(spark, root)
    store.write(patients, PATIENTS, "fail")
    store.write(patients, PATIENTS, "replace")
    return store.write(patients, PATIENTS, "append", batch_id="second-copy")


def stored_views(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four stored tables by name (the matrix as its lazy plan)."""
    patients = tb.patients(spark, root)
    activity = tb.activity(spark, root)
    return {
        PATIENTS: patients,
        ACTIVITY: activity,
        INCOME: tb.income_bands(spark, root),
        MATRIX: patient_matrix(patients, activity, as_of),
    }


def describe(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, column, 1-based position, Spark type name."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of the stored tables, for people or tools writing SQL."""
    return describe(stored_views(spark, root))


def sample_rows(tables: dict[str, DataFrame], rows: int = 3) -> DataFrame:
    """A few whole rows of each table as text, in column order, to read beside :func:`describe`.

    Scores print in shortest form with at least one decimal; null stays null.
    """
    parts = [
        df.limit(rows).select(F.lit(name).alias("table_name"), F.array(*[F.col(c).cast("string") for c in df.columns]).alias("row_values"))
        for name, df in tables.items()
    ]
    number = F.row_number().over(Window.partitionBy("table_name").orderBy("row_values"))
    return reduce(DataFrame.unionByName, parts).select("table_name", number.alias("sample_no"), "row_values")


def table_samples(spark: SparkSession, root: str) -> DataFrame:
    """Three sample rows of each stored table."""
    return sample_rows(stored_views(spark, root))


DEFAULT_SQL = """
SELECT patient_condition, count(*) AS patients, count(adherence_score) AS scored,
       avg(adherence_score) AS avg_adherence
FROM patient_matrix
GROUP BY patient_condition
"""


def register_views(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> list[str]:
    """Register the stored tables as temporary views under their names."""
    views = stored_views(spark, root, as_of)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_query(spark: SparkSession, root: str, statement: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Run an ad-hoc Spark SQL statement over the stored tables (named parameters allowed)."""
    register_views(spark, root)
    return spark.sql(statement, args) if args else spark.sql(statement)
