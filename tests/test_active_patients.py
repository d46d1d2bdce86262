"""Plans that stay usable when one patient holds a large share of all events."""

from __future__ import annotations

from refillwise.operators import features as feat
from refillwise.operators.snapshots import monthly_snapshots
from refillwise.sources.tables import ACTIVITY_SCHEMA, PATIENT_SCHEMA


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_events_are_not_sorted_to_attach_profiles(spark):
    """A sort holds all events of one patient id in the memory of one task."""
    patients, activity = (spark.createDataFrame([], s) for s in (PATIENT_SCHEMA, ACTIVITY_SCHEMA))
    plan = feat.patient_events(patients, activity)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan


def test_waits_are_found_without_a_sliding_window(spark):
    """A window that slides over a patient's events is read anew for each of them."""
    rows = [("r1", 1, "reminder", "2025-01-01 00:00:00"), ("f1", 1, "refill_request", "2025-01-01 00:00:00"),
            ("f2", 1, "refill_request", "2025-01-08 00:00:00"), ("r2", 1, "reminder", "2025-01-08 00:00:00"),
            ("f3", 1, "refill_request", "2025-01-15 00:00:01")]
    activity = spark.createDataFrame(rows, "id string, patient_id bigint, event_type string, time_stamp string")
    activity = activity.selectExpr("*", "'app' AS channel", "false AS refill_reminder_response")
    out = feat.refills_after_reminders(activity)
    # A refill at the reminder's own time doesn't follow it; one a week later does, one a second after that doesn't.
    assert [tuple(r) for r in out.collect()] == [("app", False, 2, 1, 0.5, 168.0)]
    assert "unboundedpreceding" in _optimized(out)


def test_snapshots_are_joined_without_sorting_both_sides(spark):
    """Each patient row is there once per snapshot, and a sort would hold them all in memory."""
    patients, activity = (spark.createDataFrame([], s) for s in (PATIENT_SCHEMA, ACTIVITY_SCHEMA))
    plan = monthly_snapshots(patients, activity, "2025-01-01", "2025-03-01")._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
