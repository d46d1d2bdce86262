"""Event features and per-patient activity summaries.

The behaviour scores read five per-patient measures (short refills, coverage
checks, failed checks, ignored reminders, mean event age) and three values of
the patient's latest event. All of them come from one ``groupBy(patient_id)``
with partial aggregation, so a very active patient is reduced on the map side
before the shuffle; the scores then need only a join to the patient rows.

Two deliberate readings of the scoring model are kept: both "rates" divide by
*all* of the patient's events (every type, repeats counted), and the "reminder
response delay" is the mean age of *all* events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.config import (
    COVERAGE_CHECK,
    DEFAULT_AS_OF,
    FAILED_OUTCOMES,
    MISSING_EVENT_AGE_DAYS,
    REFILL_REQUEST,
    REMINDER,
    SHORT_REFILL_SHARE,
)
from refillwise.functions import as_of_literal, flag, parse_event_time, whole_days_between
from refillwise.operators.joins import join_summary
from refillwise.operators.ranking import rank_within_groups

# Events without a time are ranked in slices of equal event-id prefix, and these lie in spans of a shorter one.
TIMELINE_ID_SLICE_CHARS = 12
TIMELINE_ID_SPAN_CHARS = 9

# What medication cover, and the refills that follow reminders, read from the activity log.
COVER_COLUMNS = ("patient_id", "event_type", "event_outcome", "supply_days", "time_stamp")
REMINDER_COLUMNS = ("patient_id", "event_type", "channel", "refill_reminder_response", "time_stamp")

EVENT_FEATURE_COLUMNS = (
    "id",
    "patient_id",
    "event_time",
    "f_supply",
    "f_prescribed",
    "f_response",
    "f_session",
    "f_attempts",
    "days_diff",
    "short_refill",
    "coverage_check",
    "coverage_check_fail",
    "reminder_event",
    "reminder_ignored",
    "days_since_last",
)


def with_event_time(activity: DataFrame) -> DataFrame:
    """Add ``event_time``: the leniently parsed ``time_stamp`` (null when unreadable)."""
    return activity.withColumn("event_time", parse_event_time("time_stamp"))


def event_features(
    activity: DataFrame,
    as_of: _dt.datetime | str | Column = DEFAULT_AS_OF,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per event: default fills and the 0/1 flags the behaviour scores use.

    Fills: missing supply is 0, missing prescribed days take the filled supply,
    a missing response is "no", a missing session is 0 s, missing attempts 1.
    Event types and outcomes are lower-cased but not trimmed. ``days_since_last``
    is the floor of whole days from the event to ``as_of`` (90 when the time is
    missing); events after ``as_of`` get negative ages and are kept.
    ``as_of`` may be a column (one evaluation time per row); ``keep`` names
    extra input columns to carry through.
    """
    event_type = F.lower("event_type")
    outcome = F.lower("event_outcome")
    f_supply = F.coalesce(F.col("supply_days"), F.lit(0))
    f_prescribed = F.coalesce(F.col("prescribed_medication_days"), f_supply)
    f_response = flag(F.col("refill_reminder_response"))
    is_coverage = event_type == F.lit(COVERAGE_CHECK)
    is_reminder = event_type == F.lit(REMINDER)
    # An already parsed event time (for example from a snapshot copy) is reused.
    event_time = F.col("event_time") if "event_time" in activity.columns else parse_event_time("time_stamp")
    days = whole_days_between(event_time, as_of_literal(as_of))
    return activity.select(
        *keep,
        "id",
        "patient_id",
        event_time.alias("event_time"),
        f_supply.alias("f_supply"),
        f_prescribed.alias("f_prescribed"),
        f_response.alias("f_response"),
        F.coalesce(F.col("session_duration"), F.lit(0)).alias("f_session"),
        F.coalesce(F.col("attempt_count"), F.lit(1)).alias("f_attempts"),
        (f_prescribed - f_supply).alias("days_diff"),
        flag(f_supply < F.lit(SHORT_REFILL_SHARE) * f_prescribed).alias("short_refill"),
        flag(is_coverage).alias("coverage_check"),
        flag(is_coverage & outcome.isin(*FAILED_OUTCOMES)).alias("coverage_check_fail"),
        flag(is_reminder).alias("reminder_event"),
        flag(is_reminder & (f_response == 0)).alias("reminder_ignored"),
        F.coalesce(days, F.lit(MISSING_EVENT_AGE_DAYS).cast("bigint")).alias("days_since_last"),
    )


def activity_summary(
    activity: DataFrame,
    as_of: _dt.datetime | str | Column = DEFAULT_AS_OF,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per non-null ``patient_id`` with every measure the scores need.

    Columns: ``patient_id``, ``n_events``, ``short_refill_count``,
    ``coverage_check_attempts``, ``coverage_check_fails``, ``reminders_ignored``,
    ``sum_days_since_last`` and ``latest``, a struct of the latest event
    (missing time ranks latest; ties go to the greatest event id, then the
    larger response, then the longer session). ``keys`` adds grouping columns
    in front of ``patient_id`` (for example one evaluation time per snapshot).
    """
    feats = event_features(activity.where(F.col("patient_id").isNotNull()), as_of, keys)
    latest_key = F.struct(
        F.col("event_time").isNull().alias("time_missing"),
        F.col("event_time"),
        F.col("id").alias("event_id"),
        F.col("f_response"),
        F.col("f_session"),
        F.col("days_since_last"),
    )
    return feats.groupBy(*keys, "patient_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("short_refill").alias("short_refill_count"),
        F.sum("coverage_check").alias("coverage_check_attempts"),
        F.sum("coverage_check_fail").alias("coverage_check_fails"),
        F.sum("reminder_ignored").alias("reminders_ignored"),
        F.sum("days_since_last").alias("sum_days_since_last"),
        F.max(latest_key).alias("latest"),
    )


def merged_summaries(parts: DataFrame) -> DataFrame:
    """One summary per patient from the summaries of several batches of their events, all as of the same time."""
    sums = [c for c in parts.columns if c not in ("patient_id", "latest")]
    return parts.groupBy("patient_id").agg(*[F.sum(c).alias(c) for c in sums], F.max("latest").alias("latest"))


def summary_rates(summary: DataFrame) -> DataFrame:
    """Add the patient-wide rates derived from :func:`activity_summary` counts."""
    n = F.col("n_events")
    return summary.withColumns(
        {
            "coverage_check_fail_rate": F.col("coverage_check_fails") / n,
            "reminder_ignore_rate": F.col("reminders_ignored") / n,
            "avg_reminder_response_delay": F.col("sum_days_since_last") / n,
        }
    )


def known_patient_ids(patients: DataFrame) -> DataFrame:
    """Distinct patient ids of the profile table, as ``patient_id``."""
    return patients.select(F.col("id").alias("patient_id")).distinct()


def of_known_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """The rows whose ``patient_id`` has a profile.

    The profile ids are not made distinct first: then both sides of the
    semi-join come straight from a shuffle, and a very active patient's events
    can be split over tasks.
    """
    return rows.join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")


def patient_events(patients: DataFrame, activity: DataFrame) -> DataFrame:
    """Profile columns attached to each event (inner join on ``id = patient_id``).

    A patient row repeated k times and an event repeated m times give k*m rows,
    as an equi-join does. Events of unknown or null patients are dropped. A
    merge join would first sort all events of a very active patient id in one
    task; here a task holds profiles in memory and events pass by.
    """
    p = patients.select("id", "state", "gender", "age", "annual_income_grade")
    a = activity.select(
        F.col("id").alias("event_id"),
        "patient_id",
        "event_type",
        "supply_days",
        "prescribed_medication_days",
        "channel",
        "time_stamp",
        "event_outcome",
        "refill_reminder_response",
        "session_duration",
        "attempt_count",
    )
    columns = [*p.columns, *[c for c in a.columns if c != "patient_id"]]
    return a.join(p.hint("shuffle_hash"), p["id"] == a["patient_id"], "inner").select(*columns)


def event_window_features(
    patients: DataFrame, activity: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Each event of a known patient with that patient's totals and rates.

    Built as aggregate-then-join rather than a window over ``patient_id``: the
    aggregate shrinks a very active patient before the shuffle, and the join
    back can be split by adaptive skew handling (see :func:`join_summary`),
    whereas a window would send all of one patient's events to a single task.
    """
    summary = of_known_patients(summary_rates(activity_summary(activity, as_of)), patients)
    events = activity.where(F.col("patient_id").isNotNull()).select("id", "patient_id")
    return join_summary(events, summary, "patient_id", "inner").select(
        "id",
        "patient_id",
        "short_refill_count",
        "coverage_check_attempts",
        "coverage_check_fail_rate",
        "reminder_ignore_rate",
        "avg_reminder_response_delay",
    )


def latest_event(
    patients: DataFrame, activity: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Each known patient's latest event and the three values awareness reads."""
    summary = of_known_patients(activity_summary(activity, as_of), patients)
    return summary.select(
        "patient_id",
        F.col("latest.event_id").alias("event_id"),
        F.col("latest.event_time").alias("event_time"),
        F.col("latest.days_since_last").alias("days_since_last"),
        F.col("latest.f_session").alias("f_session"),
        F.col("latest.f_response").alias("f_response"),
    )


def patient_timeline(patients: DataFrame, activity: DataFrame) -> DataFrame:
    """Each known patient's events in time order with a position number.

    Order within a patient: event time ascending with missing times last, then
    event id. Rows equal in both share a position (rank semantics). Ranking is
    sliced by event minute (and, for missing times, by event id prefix) with
    :func:`rank_within_groups`, so one patient's history spans many tasks.
    """
    events = with_event_time(activity.where(F.col("patient_id").isNotNull())).select(
        "patient_id",
        F.col("id").alias("event_id"),
        "event_time",
        "event_type",
        F.col("event_time").isNull().alias("time_missing"),
    )

    def cut(unit: str, id_chars: int) -> Column:
        return F.struct(
            F.col("time_missing"),
            F.date_trunc(unit, F.col("event_time")).cast("timestamp_ntz"),
            F.when(F.col("time_missing"), F.substring("event_id", 1, id_chars)),
        )

    ranked = rank_within_groups(
        events,
        "patient_id",
        ["time_missing", "event_time", "event_id"],
        cut("minute", TIMELINE_ID_SLICE_CHARS),
        cut("day", TIMELINE_ID_SPAN_CHARS),
        "position",
    )
    # Unknown patients go last: ranking after a join by patient would keep that join's
    # partitioning, with all events of one patient in one task. The optimizer would move
    # a semi-join below the ranking, so this is an inner join with distinct ids.
    return join_summary(ranked, known_patient_ids(patients), "patient_id", "inner").select("patient_id", "event_id", "event_time", "event_type", "position")


def refill_gaps(patients: DataFrame, activity: DataFrame) -> DataFrame:
    """Per known patient with refill requests: count, first and last, longest and mean gap.

    Only events whose lower-cased type is a refill request and whose time
    parses are used. ``longest_gap_days`` is the largest number of whole days
    between two consecutive requests (null with a single request);
    ``mean_gap_days`` is the time from first to last request in days divided
    by the number of gaps.

    Two requests on the same calendar day are less than one whole day apart,
    so only gaps between consecutive active days can exceed 0. The requests
    are therefore reduced to one row per (patient, day) with partial
    aggregation, and the ordered window runs over those day rows, whose number
    is bounded by the calendar span, never over a patient's raw events.
    """
    refills = activity.where(F.col("patient_id").isNotNull() & (F.lower("event_type") == F.lit(REFILL_REQUEST)))
    requests = with_event_time(refills).where(F.col("event_time").isNotNull())
    per_day = requests.groupBy("patient_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    per_day = of_known_patients(per_day, patients)
    previous_last = F.lag("last").over(Window.partitionBy("patient_id").orderBy("day"))
    gaps = per_day.withColumn("gap", whole_days_between(previous_last, F.col("first")))
    per_patient = gaps.groupBy("patient_id").agg(
        F.sum("n").cast("bigint").alias("refill_requests"),
        F.min("first").alias("first_refill"),
        F.max("last").alias("last_refill"),
        F.greatest(F.max("gap"), F.max(F.when(F.col("n") > 1, F.lit(0).cast("bigint")))).alias("longest_gap_days"),
    )
    span_days = F.timestamp_diff("MICROSECOND", F.col("first_refill"), F.col("last_refill")).cast("double") / F.lit(
        86_400_000_000.0
    )
    return per_patient.withColumn(
        "mean_gap_days",
        F.when(F.col("refill_requests") > 1, span_days / (F.col("refill_requests") - 1).cast("double")),
    )


def completed_refill() -> Column:
    """Whether an event is a refill that did not fail and has a supply (never null)."""
    completed = ~F.coalesce(F.lower("event_outcome").isin("failed", "abandoned"), F.lit(False))
    return F.coalesce(F.lower("event_type").contains("refill") & completed & (F.col("supply_days") > 0), F.lit(False))


def covered_spans(patients: DataFrame, deliveries: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """:func:`spans_of_refills` for the completed refills of an activity log that holds each event id once."""
    refills = deliveries.where(completed_refill() & F.col("patient_id").isNotNull())
    return spans_of_refills(patients, with_event_time(refills).withColumn("day", F.to_date("event_time")), as_of)


def spans_of_refills(patients: DataFrame, refills: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per known patient and day with refills: how many (n), the longest supply, and the dates they cover that earlier refills don't.

    A refill (patient_id, day, supply_days) covers its supply days from its own
    date on; dates from ``as_of`` on don't count. The dates are those from
    ``from`` up to but without ``stop`` (none if ``stop`` is not later).
    Refills are first reduced to one row per patient and day, so the running
    window is bounded by the calendar, not by a patient's number of events.
    """
    end_day = F.to_date(as_of_literal(as_of))
    per_day = refills.where(F.col("day") < end_day).groupBy("patient_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.max("supply_days").alias("supply")
    )
    per_day = of_known_patients(per_day, patients)
    stop = F.least(F.date_add("day", F.col("supply")), end_day)
    earlier = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.withColumn("stop", stop).withColumn("from", F.greatest("day", F.max("stop").over(earlier)))


def days_covered(patients: DataFrame, deliveries: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per known patient with a refill: the share of days since the first one on which medication was at hand.

    Refills and covered dates are those of :func:`covered_spans`; a day counts once.
    """
    end_day = F.to_date(as_of_literal(as_of))
    out = covered_spans(patients, deliveries, as_of).groupBy("patient_id").agg(
        F.sum("n").cast("bigint").alias("refills"),
        F.min("day").alias("first_refill"),
        F.sum(F.greatest(F.date_diff("stop", "from"), F.lit(0))).cast("bigint").alias("covered_days"),
    )
    window_days = F.date_diff(end_day, F.col("first_refill")).cast("bigint")
    return out.select(
        "patient_id", "refills", "first_refill", window_days.alias("window_days"), "covered_days",
        (F.col("covered_days") / window_days).alias("proportion_covered"),
    )


def refills_after_reminders(
    deliveries: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF, window_days: int = 7
) -> DataFrame:
    """Per channel and response: reminders, how many a refill request followed within the window, and how soon.

    ``deliveries`` holds each event id once. Only reminders whose window ended
    by ``as_of`` count. Time is cut into periods as long as the window: a
    reminder's refill lies in its own period or the next, so each refill is
    listed in two periods and a task sees two periods of one patient at most.
    Within these, the window runs from the latest event back and only ever
    grows, so each event is read once however many a patient has.
    """
    span = window_days * 86_400_000_000
    event_type = F.lower("event_type")
    events = with_event_time(deliveries.where(F.col("patient_id").isNotNull())).where(F.col("event_time").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    events = events.select(
        "patient_id",
        "channel",
        F.coalesce("refill_reminder_response", F.lit(False)).alias("responded"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("event_time")).alias("at"),
        (event_type == F.lit(REMINDER)).alias("reminder"),
        event_type.contains("refill").alias("refill"),
    ).where("reminder or refill")
    period = F.floor(F.col("at") / F.lit(span))
    listed = events.withColumn("period", F.explode(F.when(F.col("refill"), F.array(period, period - 1)).otherwise(F.array(period))))
    later = Window.partitionBy("patient_id", "period").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(F.col("refill"), F.col("at"))).over(later) - F.col("at")
    last_start = F.timestamp_diff("MICROSECOND", epoch, as_of_literal(as_of)) - F.lit(span)
    reminders = listed.withColumn("wait", wait).where(F.col("reminder") & (F.col("at") <= last_start))
    reminders = reminders.withColumn("wait", F.when(F.col("wait") <= span, F.col("wait")))
    followed = F.count("wait")
    return reminders.groupBy("channel", "responded").agg(
        F.count(F.lit(1)).alias("reminders"),
        followed.alias("followed"),
        (followed / F.count(F.lit(1))).alias("follow_rate"),
        (F.avg("wait") / F.lit(3_600_000_000.0)).alias("avg_hours"),
    )
