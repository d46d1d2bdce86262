"""Scoring jobs over a table root: features, behaviour scores, adherence.

Each job takes a SparkSession and the root folder holding the tables, loads
what it reads with the declared schemas, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from refillwise.config import DEFAULT_AS_OF
from refillwise.functions import parse_event_time as _parse
from refillwise.operators import cover
from refillwise.operators import features as feat
from refillwise.operators import scores as sc
from refillwise.operators import snapshots as snap
from refillwise.plans.storage import latest_deliveries
from refillwise.sources import tables as tb

AsOf = _dt.datetime | str


def coerce_income_grade(spark: SparkSession, root: str) -> DataFrame:
    """Each patient row's text income grade read as a number (unreadable is null)."""
    return sc.coerce_income_grade(tb.patients(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each event's text time stamp parsed leniently into a zoneless date-time."""
    a = tb.activity(spark, root)
    return a.select("id", "time_stamp", _parse("time_stamp").alias("event_time"))


def event_features(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per event: default fills, supply/coverage/reminder flags and event age."""
    return feat.event_features(tb.activity(spark, root), as_of)


def patient_events(spark: SparkSession, root: str) -> DataFrame:
    """Patient profile attached to each event; events of unknown patients dropped."""
    return feat.patient_events(tb.patients(spark, root), tb.activity(spark, root))


def event_window_features(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per event of a known patient, the patient-wide totals and rates."""
    return feat.event_window_features(tb.patients(spark, root), tb.activity(spark, root), as_of)


def latest_event(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each known patient's latest event with age, session and response."""
    return feat.latest_event(tb.patients(spark, root), tb.activity(spark, root), as_of)


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each known patient's events in time order with a position number."""
    return feat.patient_timeline(tb.patients(spark, root), tb.activity(spark, root))


def refill_gap_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Per known patient: refill requests, first and last, longest and mean gap in days."""
    return feat.refill_gaps(tb.patients(spark, root), tb.activity(spark, root))


def price_sensitivity(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Price sensitivity score per patient row."""
    return sc.price_sensitivity(tb.patients(spark, root), tb.activity(spark, root), as_of)


def awareness(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Awareness score per distinct patient id."""
    return sc.awareness(tb.patients(spark, root), tb.activity(spark, root), as_of)


def coverage_confusion(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Coverage confusion score per distinct patient id."""
    return sc.coverage_confusion(tb.patients(spark, root), tb.activity(spark, root), as_of)


def refill_reminder(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Refill reminder score per distinct patient id."""
    return sc.refill_reminder(tb.patients(spark, root), tb.activity(spark, root), as_of)


def behaviour_scores(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The four behaviour scores per patient row."""
    return sc.behaviour_scores(tb.patients(spark, root), tb.activity(spark, root), as_of)


def demographic_score(spark: SparkSession, root: str) -> DataFrame:
    """Demographic barrier score per patient row."""
    return sc.demographic_score(tb.patients(spark, root))


def adherence_score(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Adherence score per patient row."""
    return sc.adherence_score(tb.patients(spark, root), tb.activity(spark, root), as_of)


def patient_matrix(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The full patient matrix (profile, four scores, adherence), not stored."""
    return sc.patient_matrix(tb.patients(spark, root), tb.activity(spark, root), as_of)


def score_snapshots_by_month(
    spark: SparkSession,
    root: str,
    first: str = "2024-12-01",
    last: str = "2025-06-01",
) -> DataFrame:
    """Adherence of every patient row at the start of each month, from events known then.

    The activity log is read once. Each event is assigned to every snapshot
    whose time is after the event (an event is "known" from then on), so one
    aggregation over (snapshot, patient) computes all snapshots together; events
    with a missing time belong to no snapshot.
    """
    return snap.monthly_snapshots(tb.patients(spark, root), tb.activity(spark, root), first, last)


def adherence_change_by_month(
    spark: SparkSession, root: str, first: str = "2024-12-01", last: str = "2025-06-01"
) -> DataFrame:
    """Per patient row, how adherence changed from one monthly snapshot to the next."""
    return snap.monthly_changes(tb.patients(spark, root), tb.activity(spark, root), first, last)


def score_drift_by_state(
    spark: SparkSession, root: str, first: str = "2024-12-01", last: str = "2025-06-01"
) -> DataFrame:
    """Mean of each behaviour score per state at the start of each month."""
    return snap.score_drift_by_state(tb.patients(spark, root), tb.activity(spark, root), first, last)


def days_covered_by_patient(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per patient, the share of days covered by the supply of a refill."""
    return feat.days_covered(tb.patients(spark, root), latest_deliveries(spark, root, feat.COVER_COLUMNS), as_of)


def refills_after_reminders(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per channel and response, how many reminders a refill request followed within a week."""
    return feat.refills_after_reminders(latest_deliveries(spark, root, feat.REMINDER_COLUMNS), as_of)


def therapy_persistence_curve(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, gap_days: int = 30) -> DataFrame:
    """Share of patients still on medication by days since their first refill, per starting month."""
    return cover.persistence_curve(tb.patients(spark, root), latest_deliveries(spark, root, feat.COVER_COLUMNS), as_of, gap_days)


def score_validation_by_month(
    spark: SparkSession, root: str, first: str = "2024-12-01", last: str = "2025-06-01", as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Per monthly snapshot and score level, the medication cover in the month that followed."""
    return cover.score_validation(tb.patients(spark, root), tb.activity(spark, root), latest_deliveries(spark, root, feat.COVER_COLUMNS), first, last, as_of)
