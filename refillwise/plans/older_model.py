"""Older score model jobs over a table root."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from refillwise.config import DEFAULT_AS_OF
from refillwise.operators import scores_v1 as v1
from refillwise.sources import tables as tb

AsOf = _dt.datetime | str


def v1_income_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each patient row's income band by grade and the income score."""
    out = v1.income_lookup(tb.patients(spark, root), tb.income_bands(spark, root))
    return out.select("id", "annual_income_grade", "grade", "income_range_low", "income_range_high", "income_score")


def v1_activity_rollup(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One summary row per patient id of the log, on raw unfilled values."""
    return v1.activity_rollup(tb.activity(spark, root), as_of)


def v1_components(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per patient row: the older model's component scores."""
    return v1.components(tb.patients(spark, root), tb.activity(spark, root), tb.income_bands(spark, root), as_of)


def v1_scores(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per patient row: the four unrounded older-model scores."""
    return v1.v1_scores(tb.patients(spark, root), tb.activity(spark, root), tb.income_bands(spark, root), as_of)


def v1_vs_current_scores(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Current and older scores side by side per patient row."""
    return v1.v1_vs_current(tb.patients(spark, root), tb.activity(spark, root), tb.income_bands(spark, root), as_of)


def v1_patient_matrix(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The older model in full: profile, income band, activity summary, components and scores."""
    return v1.v1_patient_matrix(tb.patients(spark, root), tb.activity(spark, root), tb.income_bands(spark, root), as_of)
