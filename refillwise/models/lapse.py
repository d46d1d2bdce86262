"""Forecast which patients now on medication will run out within the month.

A patient is at risk on a month's first date if refills dated before it cover
that date. All months' risks and outcomes come from one aggregate over the
refills. The features are small whole numbers, so the model is fitted on the
number of patients per combination of them: a table that stays small however
many patients there are, and that gives the same model in any order of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("left", "cover_tenth", "recent_refills", "age_tenth")


def _days(start: Column, end: Column) -> Column:
    """Dates from start up to but without end; 0 if end is not later."""
    return F.greatest(F.date_diff(end, start), F.lit(0))


def patients_at_risk(patients: DataFrame, spans: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Per month (all of ``months`` but the last) and patient covered on its first date: days_left, features and lapsed.

    ``spans`` are those of :func:`refillwise.operators.features.spans_of_refills`. days_left counts the
    dates that refills from before the month still cover; lapsed tells whether any date of the month
    stayed without medication, its own refills counted too. Features use only what was known before the month.
    """
    measures = []
    for start, end in zip(months, months[1:]):
        low, high = F.lit(start), F.lit(end)
        known = F.col("day") < low
        measures.append(F.struct(
            low.alias("month"),
            F.lit((end - start).days).alias("month_days"),
            F.date_diff(F.max(F.when(known, F.date_add("day", F.col("supply")))), low).cast("bigint").alias("days_left"),
            F.sum(_days(F.greatest("from", low), F.least("stop", high))).alias("covered"),
            F.sum(F.when(known, _days(F.col("from"), F.least("stop", low)))).alias("covered_before"),
            F.date_diff(low, F.min("day")).alias("days_before"),
            F.sum(F.when(known & (F.col("day") >= F.date_sub(low, 60)), F.col("n")).otherwise(0)).alias("refills"),
        ))
    risks = spans.groupBy("patient_id").agg(F.array(*measures).alias("months"))
    risks = risks.select("patient_id", F.explode("months").alias("m")).select("patient_id", "m.*").where("days_left > 0")
    ages = patients.groupBy(F.col("id").alias("patient_id")).agg(F.max("age").alias("age"))
    return risks.join(ages, "patient_id").select(
        "month", "month_days", "patient_id", "days_left", (F.col("covered") < F.col("month_days")).alias("lapsed"),
        F.least("days_left", "month_days").cast("int").alias("left"),
        F.floor(10 * F.col("covered_before") / F.col("days_before")).cast("int").alias("cover_tenth"),
        F.least("refills", F.lit(6)).cast("int").alias("recent_refills"),
        F.expr("cast(least(greatest(coalesce(age, 50), 0), 99) div 10 as int)").alias("age_tenth"),
    )


def fit_lapse_model(risks: DataFrame) -> PipelineModel:
    """Fit the chance of a lapse to patients at risk whose supply ends within the month.

    One made-up patient of each outcome, average in all features, keeps the model defined where few or
    none were seen.
    """
    cells = risks.where("left < month_days").groupBy(*FEATURES, F.col("lapsed").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    average = [(15, 5, 2, 5, label, 1.0) for label in (0.0, 1.0)]
    cells = cells.unionByName(risks.sparkSession.createDataFrame(average, cells.schema))
    ordered = cells.coalesce(1).sortWithinPartitions(*cells.columns)
    regression = LogisticRegression(weightCol="weight", regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(ordered)


def lapse_probability(model: PipelineModel, risks: DataFrame) -> DataFrame:
    """The patients at risk with their lapse_probability; it is 0 where the supply lasts through the month."""
    chance = vector_to_array("probability")[1]
    scored = model.transform(risks).withColumn("lapse_probability", F.when(F.col("left") < F.col("month_days"), chance).otherwise(0.0))
    return scored.select("patient_id", "days_left", "lapsed", "lapse_probability")
