"""Category levels the score models may use.

Near-unique features (city, zip code) would give trees thousands of levels;
MLlib trees also reject more levels than ``maxBins``. So each categorical
feature keeps its K most frequent values (ties by value in code-point order),
and every other value, null included, maps to one unknown level.

The level table is computed with one aggregation per feature over the stacked
(feature, value) pairs and a per-feature top-K window filter, which Spark runs
as a partial group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Categorical features of the score models, in feature order.
CATEGORICAL_FEATURES = (
    "county",
    "city",
    "zip_code",
    "state",
    "gender",
    "maritial_status",
    "occupation",
    "patient_condition",
    "annual_income_grade",
    "no_of_dependant",
)

UNKNOWN_LEVEL = "__unknown__"


def as_level_text(c: Column | str) -> Column:
    """A feature value as level text: exactly as stored, integers as decimal digits."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def stacked_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, level) pairs for every row and feature present; null levels dropped."""
    present = [f for f in features if f in df.columns]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), as_level_text(f).alias("level")) for f in present])
    )
    return df.select(pairs.alias("p")).select("p.feature", "p.level").where(F.col("level").isNotNull())


def category_levels(patients: DataFrame, k: int = 100, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature, its ``k`` most frequent levels with counts and rank (1 = most frequent)."""
    counts = stacked_levels(patients, features).groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("level_count")
    )
    w = Window.partitionBy("feature").orderBy(F.desc("level_count"), F.asc("level"))
    return (
        counts.withColumn("level_rank", F.row_number().over(w))
        .where(F.col("level_rank") <= k)
        .select("feature", "level", "level_count", F.col("level_rank").cast("int").alias("level_rank"))
    )


def unseen_levels(requests: DataFrame, levels: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature: request rows, rows with a non-null value outside the kept levels, null rows.

    A feature absent from the requests counts every row as missing (its value
    is taken as null, which is what prediction does with it).
    """

    def level(f: str) -> Column:
        return as_level_text(f) if f in requests.columns else F.lit(None).cast("string")

    pairs = requests.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), level(f).alias("level")) for f in features])).alias("p")
    ).select("p.feature", "p.level")
    per_value = pairs.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"))
    kept = levels.select("feature", "level", F.lit(True).alias("_kept"))
    joined = per_value.join(kept, ["feature", "level"], "left")
    return joined.groupBy("feature").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("level").isNotNull() & F.col("_kept").isNull(), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("unseen"),
        F.sum(F.when(F.col("level").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("missing"),
    )
