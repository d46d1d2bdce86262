"""Older score model ("v1"), kept as a second, comparable scoring model.

It differs from the current model: it aggregates raw (unfilled) events,
attaches income bands by grade, scores occupation, condition, age, digital
access, channel spread and reminder responses, and does not round. Patients
without activity still get all four scores.

Quirks kept on purpose: ``part-time`` matches only exactly (so "Part-Time
Worker" does not), and the short-refill rate divides short supplies on any
event by refill events only, so it can exceed 1.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.config import DEFAULT_AS_OF, V1_OTHER_OCCUPATION_RISK, V1_RISKY_OCCUPATIONS
from refillwise.functions import as_of_literal, parse_event_time, scaled, scaled_or_zero, whole_days_between
from refillwise.operators.scores import grade_value

# Largest income band table broadcast to every task (one row per grade).
BAND_BROADCAST_LIMIT = 10_000

V1_SCORE_COLUMNS = (
    "score_price_sensitivity",
    "score_awareness_gap",
    "score_coverage_confusion",
    "score_notification_response",
)


def _bands(income: DataFrame) -> DataFrame:
    bands = income.select("grade", "income_range_low", "income_range_high")
    return F.broadcast(bands) if bands.count() <= BAND_BROADCAST_LIMIT else bands


def income_lookup(patients: DataFrame, income: DataFrame) -> DataFrame:
    """Each patient row with its income band (by grade only) and the income score.

    income_score = Z(1,000,000 - income_range_low, 0, 1,000,000); an
    unmatched grade (missing, unreadable, 0, 5) scores 0.
    """
    bands = _bands(income)
    rows = patients.withColumn("_grade", grade_value())
    joined = rows.join(bands, rows["_grade"] == bands["grade"].cast("double"), "left").drop("_grade")
    return joined.withColumn(
        "income_score", scaled_or_zero(F.lit(1_000_000) - F.col("income_range_low"), 0, 1_000_000)
    )


def activity_rollup(activity: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per non-null patient id of the log (orphans too), on raw values."""
    supply = F.col("supply_days")
    prescribed = F.col("prescribed_medication_days")
    event_time = parse_event_time("time_stamp")
    rows = activity.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        "supply_days",
        "channel",
        "refill_reminder_response",
        F.when(supply.isNotNull() & (supply <= 15), F.lit(1)).otherwise(F.lit(0)).alias("supply_short"),
        F.coalesce(F.lower("event_type").contains("refill"), F.lit(False)).alias("is_refill"),
        F.when(supply.isNotNull() & prescribed.isNotNull() & (prescribed > 0), supply / prescribed).alias("ratio"),
        event_time.alias("event_time"),
    )
    # Two partially aggregated levels, (patient, channel) then patient, give
    # the distinct channel count as a plain count of the channel rows; a
    # distinct count next to the other measures would make Spark copy every
    # event once per aggregate group before aggregating.
    per_channel = rows.groupBy("patient_id", "channel").agg(
        F.sum("supply_short").alias("_short"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_refill").alias("_refills"),
        F.sum("ratio").alias("_ratio_sum"),
        F.count("ratio").alias("_ratio_n"),
        F.sum("supply_days").alias("_supply_sum"),
        F.count("supply_days").alias("_supply_n"),
        F.count("event_time").alias("_timed"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count_if("refill_reminder_response").alias("_responses"),
    )
    agg = per_channel.groupBy("patient_id").agg(
        F.sum("_short").cast("bigint").alias("num_short_refills"),
        F.sum("_refills").cast("bigint").alias("num_refill_events"),
        F.try_divide(F.sum("_short").cast("double"), F.sum("_rows").cast("double")).alias("short_supply_rate"),
        F.try_divide(F.sum("_ratio_sum"), F.sum("_ratio_n").cast("double")).alias("mean_adherence_ratio"),
        F.try_divide(F.sum("_supply_sum").cast("double"), F.sum("_supply_n").cast("double")).alias(
            "avg_supply_days"
        ),
        F.sum("_timed").cast("bigint").alias("event_count"),
        F.min("_first").alias("first_activity"),
        F.max("_last").alias("last_activity"),
        F.count("channel").alias("unique_channels"),
        F.sum("_responses").cast("bigint").alias("reminder_response_count"),
    )
    as_of_col = as_of_literal(as_of)
    return agg.select(
        "patient_id",
        "num_short_refills",
        "num_refill_events",
        "short_supply_rate",
        "mean_adherence_ratio",
        "avg_supply_days",
        "event_count",
        "first_activity",
        "last_activity",
        "unique_channels",
        "reminder_response_count",
        F.coalesce(
            F.try_divide(F.col("num_short_refills"), F.col("num_refill_events")), F.lit(0.0)
        ).alias("multiple_short_refills_rate"),
        whole_days_between("last_activity", as_of_col).alias("days_since_last"),
        whole_days_between("first_activity", F.col("last_activity")).alias("active_days_span"),
    )


def _components(
    patients: DataFrame,
    rollup: DataFrame,
    income: DataFrame,
    risky_occupations: Sequence[str],
) -> DataFrame:
    rows = income_lookup(patients, income)
    joined = rows.join(rollup, rows["id"] == rollup["patient_id"], "left")
    condition = F.col("patient_condition")
    condition_numeric = (
        F.when(condition == F.lit("acute"), F.lit(0)).when(condition == F.lit("chronic"), F.lit(1))
    )
    digital = F.when(F.col("email").isNotNull() & F.col("phone").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumns(
        {
            "occupation_risk": F.when(F.lower("occupation").isin(*risky_occupations), F.lit(1.0)).otherwise(
                F.lit(V1_OTHER_OCCUPATION_RISK)
            ),
            "condition_numeric": condition_numeric,
        }
    ).withColumns(
        {
            "condition_score": scaled_or_zero("condition_numeric", 0, 1),
            "age_score": scaled_or_zero("age", 18, 100),
            "digital_access_score": digital,
            "channel_mismatch_score": F.lit(1.0)
            - scaled_or_zero(F.coalesce(F.col("unique_channels"), F.lit(0)), 1, 5),
            "notification_gap_score": F.lit(1.0) - scaled_or_zero("reminder_response_count", 0, 10),
        }
    )


def components(
    patients: DataFrame,
    activity: DataFrame,
    income: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    risky_occupations: Sequence[str] = V1_RISKY_OCCUPATIONS,
) -> DataFrame:
    """Per patient row: the component scores of the older model."""
    c = _components(patients, activity_rollup(activity, as_of), income, risky_occupations)
    return c.select(
        "id",
        "income_score",
        "occupation_risk",
        "condition_numeric",
        "condition_score",
        "age_score",
        "digital_access_score",
        "channel_mismatch_score",
        "notification_gap_score",
    )


def with_v1_scores(c: DataFrame) -> DataFrame:
    """Add the four unrounded older-model scores to a components frame."""
    one = F.lit(1.0)
    no_digital = one - F.col("digital_access_score")
    return c.withColumns(
        {
            "score_price_sensitivity": F.coalesce(F.col("short_supply_rate"), F.lit(0.0)) * F.lit(0.3)
            + F.coalesce(F.col("multiple_short_refills_rate"), F.lit(0.0)) * F.lit(0.2)
            + (one - F.coalesce(F.col("mean_adherence_ratio"), F.lit(1.0))) * F.lit(0.2)
            + F.col("income_score") * F.lit(0.2)
            + F.col("occupation_risk") * F.lit(0.1),
            "score_awareness_gap": scaled(F.coalesce(F.col("days_since_last"), F.lit(90)), 0, 90) * F.lit(0.4)
            + (one - F.col("condition_score")) * F.lit(0.3)
            + no_digital * F.lit(0.3),
            "score_coverage_confusion": F.col("age_score") * F.lit(0.4)
            + no_digital * F.lit(0.3)
            + F.col("channel_mismatch_score") * F.lit(0.3),
            "score_notification_response": F.col("notification_gap_score") * F.lit(0.6)
            + no_digital * F.lit(0.2)
            + F.col("channel_mismatch_score") * F.lit(0.2),
        }
    )


def v1_scores(
    patients: DataFrame,
    activity: DataFrame,
    income: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    risky_occupations: Sequence[str] = V1_RISKY_OCCUPATIONS,
) -> DataFrame:
    """Per patient row: the four unrounded older-model scores (never null)."""
    c = _components(patients, activity_rollup(activity, as_of), income, risky_occupations)
    return with_v1_scores(c).select("id", *V1_SCORE_COLUMNS)


def v1_patient_matrix(
    patients: DataFrame, activity: DataFrame, income: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Per patient row: profile, income band, activity summary, component scores and the four scores."""
    c = _components(patients, activity_rollup(activity, as_of), income, V1_RISKY_OCCUPATIONS)
    return with_v1_scores(c).select(
        *patients.columns,
        "grade", "income_range_low", "income_range_high",
        "patient_id", "num_short_refills", "num_refill_events", "short_supply_rate", "mean_adherence_ratio",
        "avg_supply_days", "event_count", "last_activity", "first_activity", "unique_channels",
        "reminder_response_count", "multiple_short_refills_rate", "days_since_last", "active_days_span",
        "income_score", "occupation_risk", "condition_numeric", "condition_score", "age_score",
        "digital_access_score", "channel_mismatch_score", "notification_gap_score",
        *V1_SCORE_COLUMNS,
    )


def v1_vs_current(
    patients: DataFrame,
    activity: DataFrame,
    income: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Current and older scores side by side per patient row, and whether the id has activity."""
    from refillwise.operators.scores import grade_value as _gv
    from refillwise.operators.scores import patient_scores, price_sensitivity_col

    current = patient_scores(activity, as_of).withColumnRenamed("patient_id", "_cur_id")
    c = with_v1_scores(_components(patients, activity_rollup(activity, as_of), income, V1_RISKY_OCCUPATIONS))
    joined = c.join(current, c["id"] == current["_cur_id"], "left")
    return joined.select(
        "id",
        F.col("patient_id").isNotNull().alias("has_activity"),
        price_sensitivity_col(_gv(), F.col("short_refill_count")).alias("price_sensitivity_score"),
        "score_price_sensitivity",
        "awareness_score",
        "score_awareness_gap",
        "coverage_confusion_score",
        "score_coverage_confusion",
        "refill_reminder_score",
        "score_notification_response",
    )
