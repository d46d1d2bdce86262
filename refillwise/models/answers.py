"""Answers to score requests: five predicted scores and their explanation, for a table, a stream or one record."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.models.explain import explanation
from refillwise.models.predict import adherence_from, predict_scores
from refillwise.sources.tables import EXPLAIN_REQUEST_SCHEMA, records_frame


def as_patients(requests: DataFrame) -> DataFrame:
    """Explanation requests renamed to the patient column names (zip code as text)."""
    return requests.select(
        "request_id",
        "age",
        "gender",
        "state",
        "city",
        F.col("zip_code").cast("string").alias("zip_code"),
        F.col("income_grade").cast("string").alias("annual_income_grade"),
        F.col("condition").alias("patient_condition"),
        F.col("no_of_dependents").alias("no_of_dependant"),
        "occupation",
        F.col("marital_status").alias("maritial_status"),
    )


def answer_requests(requests: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """One answer per request row; every step works on single rows, so a stream can be passed too."""
    scored = predict_scores(as_patients(requests), models)
    scored = scored.withColumn(
        "adherence_score",
        adherence_from("price_sensitivity_score", "awareness_score", "coverage_confusion_score", "refill_reminder_score"),
    )
    return scored.select(
        "request_id",
        "adherence_score",
        "refill_reminder_score",
        "price_sensitivity_score",
        "awareness_score",
        "coverage_confusion_score",
        explanation().alias("explanation"),
    )


def answer_records(spark: SparkSession, records, models: dict[str, PipelineModel]) -> DataFrame:
    """The answers for a labelled record (a dict or pandas Series) or a few of them, as their table rows would get."""
    return answer_requests(records_frame(spark, records, EXPLAIN_REQUEST_SCHEMA), models)
