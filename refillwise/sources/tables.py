"""Declared schemas of the stored tables and loaders that apply them.

Tables are Parquet, one folder or file per table under a root path. Loaders
select the declared columns with their declared types, so column pruning and
filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATIENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address_line1", T.StringType()),
        T.StructField("address_line2", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("maritial_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("annual_income_grade", T.StringType()),
        T.StructField("patient_condition", T.StringType()),
        T.StructField("no_of_dependant", T.IntegerType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("supply_days", T.IntegerType()),
        T.StructField("prescribed_medication_days", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("event_outcome", T.StringType()),
        T.StructField("refill_reminder_response", T.BooleanType()),
        T.StructField("session_duration", T.IntegerType()),
        T.StructField("attempt_count", T.IntegerType()),
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("grade", T.IntegerType()),
        T.StructField("income_range_low", T.IntegerType()),
        T.StructField("income_range_high", T.IntegerType()),
    ]
)

# Patients to score who have no history: the patient columns without county.
PATIENT_REQUEST_SCHEMA = T.StructType([f for f in PATIENT_SCHEMA.fields if f.name != "county"])

EXPLAIN_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.IntegerType()),
        T.StructField("income_grade", T.IntegerType()),
        T.StructField("condition", T.StringType()),
        T.StructField("no_of_dependents", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("marital_status", T.StringType()),
    ]
)

SCHEMAS = {
    "patient_dtl": PATIENT_SCHEMA,
    "activity_log": ACTIVITY_SCHEMA,
    "income_range_grade": INCOME_SCHEMA,
    "patient_requests": PATIENT_REQUEST_SCHEMA,
    "explain_requests": EXPLAIN_REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of a table under a root: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    file_form = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(file_form):
        return file_form
    return f"{root.rstrip('/')}/{name}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one of the known tables from a root folder with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def patients(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "patient_dtl")


def activity(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "activity_log")


def income_bands(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "income_range_grade")


def patient_requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "patient_requests")


def explain_requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "explain_requests")


def _record_text(value) -> str | None:
    """A record value as text; whole floats (a pandas column with gaps) lose the ``.0``."""
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        if value.is_integer():
            return str(int(value))
    return str(value)


def records_frame(spark: SparkSession, records, schema: T.StructType = PATIENT_REQUEST_SCHEMA) -> DataFrame:
    """Ad-hoc records (one dict or pandas Series, a list of dicts, or a pandas frame) as a typed DataFrame.

    Columns of ``schema`` that the records lack are null (so a prediction
    request may leave out, say, ``county``); columns outside the schema are
    dropped. Anything else
    raises ``TypeError``. Meant for small request batches; large inputs
    should be read as a table.
    """
    try:
        import pandas as pd
    except ImportError:
        pd = None
    if pd is not None and isinstance(records, pd.Series):
        records = records.to_frame().T
    if isinstance(records, dict):
        rows = [records]
    elif pd is not None and isinstance(records, pd.DataFrame):
        rows = records.astype(object).where(records.notna(), None).to_dict("records")
    elif isinstance(records, (list, tuple)) and all(isinstance(r, dict) for r in records):
        rows = list(records)
    else:
        raise TypeError("records must be a dict, a list of dicts, or a pandas Series or DataFrame")
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    text_rows = [tuple(_record_text(r.get(f.name)) for f in schema.fields) for r in rows]
    df = spark.createDataFrame(text_rows, as_text)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
