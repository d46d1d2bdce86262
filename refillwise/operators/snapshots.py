"""Adherence as it stood at the start of each month.

Rather than rescoring once per month (one scan and one shuffle per month), the
events are reduced once to one row per patient and month bucket (the first
snapshot after the event), with partial aggregation before the shuffle, so a
very active patient is shrunk on the map side. Each bucket row is then rolled
forward to every later snapshot and summed again: at most one row per
snapshot per bucket, a table far smaller than the activity log.

Every per-patient measure is additive over buckets. Event ages are too: for a
snapshot at midnight of day ``k`` (days since 1970-01-01), the whole-day age
of an event at time ``t`` is ``k - ceil(t / 1 day)``, so the sum of ages is
``k * events - sum(ceil(t / 1 day))``. The latest event is a maximum, which is
also order-free.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.functions import parse_event_time, whole_days_between
from refillwise.operators.features import event_features
from refillwise.operators.scores import (
    adherence_col,
    demographic_score_col,
    grade_value,
    price_sensitivity_col,
    scores_from_summary,
)

_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_DAY = 86_400_000_000


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def day_ceiling(t: Column) -> Column:
    """``ceil`` of the days from 1970-01-01 to ``t`` (an exact midnight is its own day)."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), t)
    return F.ceil(micros / F.lit(_MICROS_PER_DAY))


def month_starts(first: str, last: str) -> list[_dt.datetime]:
    """First days of each month from ``first`` to ``last`` inclusive (yyyy-MM-dd)."""
    start = _dt.datetime.strptime(first, "%Y-%m-%d").replace(day=1)
    stop = _dt.datetime.strptime(last, "%Y-%m-%d")
    out = []
    cur = start
    while cur <= stop:
        out.append(cur)
        cur = cur.replace(year=cur.year + 1, month=1) if cur.month == 12 else cur.replace(month=cur.month + 1)
    return out


def _first_snapshot_after(event_time: Column, times: list[Column]) -> Column:
    """The earliest snapshot time strictly after the event (null after the last one)."""
    bucket = F.when(event_time < times[0], times[0])
    for t in times[1:]:
        bucket = bucket.when(event_time < t, t)
    return bucket


def _snapshot_times(first: str, last: str) -> list[Column]:
    return [F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") for t in month_starts(first, last)]


def monthly_patient_scores(activity: DataFrame, times: list[Column]) -> DataFrame:
    """Per snapshot and patient id with events by then: number of events and the id-level scores.

    A snapshot at time ``s`` uses the events whose parsed time is before ``s``
    (events with a missing time are in no snapshot) and evaluates ages at ``s``.
    """
    snapshot_times = F.array(*times)
    # Events with a missing time, or after the last snapshot, fall in a null
    # bucket that the roll-forward drops. They are not filtered out earlier on
    # purpose: a filter on the bucket would be pushed into the scan with the
    # time parsing inlined once per snapshot.
    timed = activity.where(F.col("patient_id").isNotNull()).withColumn(
        "event_time", parse_event_time("time_stamp")
    )
    feats = event_features(timed).withColumn("bucket", _first_snapshot_after(F.col("event_time"), times))
    per_bucket = (
        feats.groupBy("patient_id", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum("short_refill").alias("short_refill_count"),
            F.sum("coverage_check").alias("coverage_check_attempts"),
            F.sum("coverage_check_fail").alias("coverage_check_fails"),
            F.sum("reminder_ignored").alias("reminders_ignored"),
            F.sum(day_ceiling(F.col("event_time"))).alias("sum_day_ceiling"),
            F.max(
                F.struct(
                    F.col("event_time"),
                    F.col("id").alias("event_id"),
                    F.col("f_response"),
                    F.col("f_session"),
                )
            ).alias("latest"),
        )
    )
    # Buckets share no event time, so from here on ids break no tie and needn't be copied to every snapshot.
    latest = F.struct("latest.event_time", "latest.f_response", "latest.f_session")
    rolled = (
        per_bucket.withColumn("latest", latest).withColumn("as_of", F.explode(snapshot_times))
        # coalesce keeps the optimizer from inferring "bucket is not null"
        # and pushing that (with the time parsing) into the scan.
        .where(F.coalesce(F.col("as_of") >= F.col("bucket"), F.lit(False)))
        .groupBy("as_of", "patient_id")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in (
                    "n_events",
                    "short_refill_count",
                    "coverage_check_attempts",
                    "coverage_check_fails",
                    "reminders_ignored",
                    "sum_day_ceiling",
                )
            ],
            F.max("latest").alias("latest"),
        )
    )
    snapshot_day = whole_days_between(_epoch(), F.col("as_of"))
    summary = rolled.select(
        "as_of",
        "patient_id",
        "n_events",
        "short_refill_count",
        "coverage_check_attempts",
        "coverage_check_fails",
        "reminders_ignored",
        (snapshot_day * F.col("n_events") - F.col("sum_day_ceiling")).alias("sum_days_since_last"),
        F.struct(
            F.col("latest.f_response").alias("f_response"),
            F.col("latest.f_session").alias("f_session"),
            whole_days_between(F.col("latest.event_time"), F.col("as_of")).alias("days_since_last"),
        ).alias("latest"),
    )
    return scores_from_summary(summary, keys=("as_of",))


def _with_profiles(patients: DataFrame, scores: DataFrame, times: list[Column], carry: tuple[str, ...] = ()) -> DataFrame:
    """Every patient row at every snapshot, with its id's scores (null without events by then)."""
    profile = ["id", "age", "annual_income_grade", "no_of_dependant", "gender", "state"]
    rows = patients.select(*profile, *[c for c in carry if c not in profile]).withColumn(
        "as_of", F.explode(F.array(*times))
    )
    # Hashing the scores spares sorts of both sides, each of which holds its rows in memory.
    return rows.join(
        scores.hint("shuffle_hash"),
        (rows["as_of"] == scores["as_of"]) & (rows["id"] == scores["patient_id"]),
        "left",
    ).drop(scores["as_of"])


def monthly_snapshots(
    patients: DataFrame, activity: DataFrame, first: str, last: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per snapshot and patient row: events used and the adherence score then.

    ``carry`` names further patient columns to keep (for example ``state``).
    """
    times = _snapshot_times(first, last)
    joined = _with_profiles(patients, monthly_patient_scores(activity, times), times, carry)
    price = price_sensitivity_col(grade_value(), F.col("short_refill_count"))
    return joined.select(
        "as_of",
        "id",
        *carry,
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("events_used"),
        adherence_col(price=price, demographic=demographic_score_col()).alias("adherence_score"),
    )


def scored_rows(patients: DataFrame, activity: DataFrame, first: str, last: str) -> DataFrame:
    """Per snapshot and patient row: the four behaviour scores and the adherence score then."""
    times = _snapshot_times(first, last)
    joined = _with_profiles(patients, monthly_patient_scores(activity, times), times)
    price = price_sensitivity_col(grade_value(), F.col("short_refill_count"))
    return joined.select(
        "as_of",
        "id",
        price.alias("price_sensitivity_score"),
        "awareness_score",
        "coverage_confusion_score",
        "refill_reminder_score",
        adherence_col(price=price, demographic=demographic_score_col()).alias("adherence_score"),
    )


def monthly_changes(patients: DataFrame, activity: DataFrame, first: str, last: str) -> DataFrame:
    """Per patient row and snapshot after the first: adherence then, a month earlier, and the change.

    A patient with events at one snapshot has them at every later one, so the
    row before in time is that of the month before. The window holds one row
    per snapshot of a patient id; each patient row then takes both months'
    scores, so rows that share an id are compared with themselves only.
    """
    times = _snapshot_times(first, last)
    scores = monthly_patient_scores(activity, times)
    measures = ("short_refill_count", "awareness_score", "coverage_confusion_score", "refill_reminder_score")
    before = F.lag(F.struct(*measures)).over(Window.partitionBy("patient_id").orderBy("as_of"))
    joined = _with_profiles(patients, scores.withColumn("before", before), times[1:])

    def adherence(prefix: str) -> Column:
        short, awareness, coverage, refill = (F.col(prefix + m) for m in measures)
        price = price_sensitivity_col(grade_value(), short)
        return adherence_col(price, awareness, coverage, refill, demographic_score_col())

    both = joined.select("as_of", "id", adherence("before.").alias("previous_score"), adherence("").alias("adherence_score"))
    return both.withColumn("change", F.col("adherence_score") - F.col("previous_score"))


def score_drift_by_state(patients: DataFrame, activity: DataFrame, first: str, last: str) -> DataFrame:
    """Per snapshot and state: patient rows, rows with events by then, and the mean of each behaviour score.

    Scores have two decimals and are summed as such, so the means don't depend on the order of the rows.
    """

    def mean(score: Column | str) -> Column:
        return F.try_divide(F.sum((F.col(score) if isinstance(score, str) else score).cast("decimal(20,2)")).cast("double"), F.count(score))

    times = _snapshot_times(first, last)
    joined = _with_profiles(patients, monthly_patient_scores(activity, times), times)
    return joined.groupBy("as_of", "state").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("n_events").alias("active_patients"),
        mean(price_sensitivity_col(grade_value(), F.col("short_refill_count"))).alias("mean_price_sensitivity"),
        mean("awareness_score").alias("mean_awareness"),
        mean("coverage_confusion_score").alias("mean_coverage_confusion"),
        mean("refill_reminder_score").alias("mean_refill_reminder"),
    )
