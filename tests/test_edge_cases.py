"""Hand-built patients and events covering the edge cases of the current scores.

Expected values follow from the formulas (evaluated by hand and in two
engines); evaluation time 2025-06-01 00:00:00. Columns left out do not
affect the current scores.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refillwise.operators import features as feat
from refillwise.operators import scores as sc
from refillwise.sources.tables import ACTIVITY_SCHEMA, PATIENT_SCHEMA

AS_OF = "2025-06-01 00:00:00"

# (id, age, gender, state, annual_income_grade, no_of_dependant)
PATIENTS = [
    (1, 54, "Female", "CA", "2", 2),  # ordinary case; rates divide by all events
    (2, 90, " NON-BINARY ", "MS", "5", 7),  # clipping, strip and case, rural state, missing supply
    (3, 30, "Male", "TX", "1", 0),  # no activity
    (4, None, None, "ms", None, None),  # missing grade; state match is case-sensitive
    (5, 40, "Male", "NY", "3", 1),  # a missing time wins "latest"
    (6, 18, "Female", "WV", "4", 5),  # timestamp tie, greatest event id wins
    (7, 66, "Male", "CA", "2", 3),  # event after the evaluation time
]

# (id, patient_id, event_type, supply, prescribed, time_stamp, outcome, response, session)
EVENTS = [
    ("E01", 1, "refill_request", 15, 30, "2025-04-01 00:00:00", "success", False, 100),
    ("E02", 1, "coverage_check", 30, 45, "2025-05-01 12:00:00", "failed", True, 200),
    ("E03", 1, "reminder", 30, 30, "2025-05-22 00:00:00", "ignored", False, 300),
    ("E04", 2, "COVERAGE_CHECK", None, 30, "2024-01-01 00:00:00", "Abandoned", None, 900),
    ("E05", 4, "reminder", 30, None, "2025-05-31 23:00:00", "sent", None, None),
    ("E06", 5, "reminder", 90, 90, "2025-05-30 00:00:00", "sent", True, 600),
    ("E07", 5, "info_page_view", 60, 75, None, "success", False, 60),
    ("E08", 6, "reminder", 30, 30, "2025-05-02 00:00:00", "sent", True, 120),
    ("E09", 6, "refill_request", 15, 15, "2025-05-02 00:00:00", "success", False, 480),
    ("E10", 7, "info_page_view", 30, 30, "2025-06-01 01:00:00", "success", True, 0),
    ("E11", 7, "reminder", 30, 30, "2025-05-02 00:00:00", "ignored", False, 10),
    ("E12", 99, "reminder", 30, 30, "2025-05-01 00:00:00", "sent", True, 10),  # no such patient
]

# id: (price, awareness, coverage, refill, demographic, adherence)
EXPECTED = {
    1: (0.56, 0.19, 0.27, 0.40, 0.41, 0.59),
    2: (0.08, 0.70, 0.60, 0.50, 0.44, 0.52),
    3: (None, None, None, None, 0.35, None),
    4: (None, 0.00, 0.00, 0.50, 0.31, None),
    5: (0.20, 0.43, 0.00, 0.32, 0.22, 0.64),
    6: (0.00, 0.37, 0.00, 0.21, 0.18, 0.71),
    7: (0.40, 0.30, 0.00, 0.35, 0.47, 0.67),
}


@pytest.fixture(scope="module")
def tables(spark):
    names = ["id", "age", "gender", "state", "annual_income_grade", "no_of_dependant"]
    p = spark.createDataFrame(PATIENTS, names)
    patients = p.select(*[
        (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in PATIENT_SCHEMA.fields
    ])
    ev_names = ["id", "patient_id", "event_type", "supply_days", "prescribed_medication_days", "time_stamp",
                "event_outcome", "refill_reminder_response", "session_duration"]
    e = spark.createDataFrame(EVENTS, ev_names)
    activity = e.select(*[
        (F.col(f.name) if f.name in ev_names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ACTIVITY_SCHEMA.fields
    ])
    return patients, activity


def test_scores_match_hand_derived_values(tables):
    patients, activity = tables
    m = sc.patient_matrix(patients, activity, AS_OF).withColumn("demographic_score", sc.demographic_score_col())
    got = {
        r["id"]: (r["price_sensitivity_score"], r["awareness_score"], r["coverage_confusion_score"],
                  r["refill_reminder_score"], r["demographic_score"], r["adherence_score"])
        for r in m.collect()
    }
    assert got == EXPECTED


def test_event_after_as_of_has_age_minus_one(tables):
    _, activity = tables
    ages = {r["id"]: r["days_since_last"] for r in feat.event_features(activity, AS_OF).collect()}
    assert ages["E10"] == -1
    assert ages["E07"] == 90


def test_latest_event_rules(tables):
    patients, activity = tables
    latest = {r["patient_id"]: r["event_id"] for r in feat.latest_event(patients, activity, AS_OF).collect()}
    assert latest[5] == "E07"  # missing time ranks latest
    assert latest[6] == "E09"  # tie on time: greatest event id
    assert 99 not in latest and 3 not in latest


def test_repeated_patient_rows_are_not_inflated(spark, tables):
    patients, activity = tables
    doubled = patients.unionByName(patients.where(F.col("id") == 1))
    rows = sc.patient_matrix(doubled, activity, AS_OF).where(F.col("id") == 1).collect()
    assert len(rows) == 2
    assert all(r["price_sensitivity_score"] == 0.56 for r in rows)


def test_refill_gaps_on_hand_built_rows(spark):
    from refillwise.operators.features import refill_gaps
    from refillwise.sources.tables import ACTIVITY_SCHEMA, PATIENT_SCHEMA

    # Made-up patients and events for the test: repeated and same-day requests,
    # a gap that crosses midnight, mixed case, an unreadable time and an
    # unknown patient.
    patients = spark.createDataFrame(
        [(1,) + (None,) * 16, (1,) + (None,) * 16, (2,) + (None,) * 16, (3,) + (None,) * 16], PATIENT_SCHEMA
    )
    ev = [
        ("a", 1, "refill_request", "2025-01-01 23:00:00"),
        ("b", 1, "Refill_Request", "2025-01-02 01:00:00"),
        ("c", 1, "refill_request", "2025-01-02 05:00:00"),
        ("d", 1, "refill_request", "2025-01-12 04:59:59"),
        ("d", 1, "refill_request", "2025-01-12 04:59:59"),
        ("e", 1, "reminder", "2025-03-01 00:00:00"),
        ("f", 2, "refill_request", "2025-02-01 00:00:00"),
        ("g", 2, "refill_request", "not a time"),
        ("h", 3, "refill_request", "2025-01-01 00:00:00"),
        ("i", 3, "refill_request", "2025-03-02 12:00:00"),
        ("j", 9, "refill_request", "2025-01-01 00:00:00"),
    ]
    activity = spark.createDataFrame(
        [(i, p, t, None, None, None, ts, None, None, None, None) for i, p, t, ts in ev], ACTIVITY_SCHEMA
    )
    got = {r["patient_id"]: r for r in refill_gaps(patients, activity).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["refill_requests"], got[1]["longest_gap_days"]) == (5, 9)
    assert abs(got[1]["mean_gap_days"] - (10 + 5 / 24 + 59 / 60 / 24 + 59 / 86400) / 4) < 1e-12
    assert (got[2]["refill_requests"], got[2]["longest_gap_days"], got[2]["mean_gap_days"]) == (1, None, None)
    assert (got[3]["refill_requests"], got[3]["longest_gap_days"]) == (2, 60)
