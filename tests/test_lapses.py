"""The lapse forecast beats the plain share of lapses, and later events don't change it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from refillwise.models.lapse import fit_lapse_model, lapse_probability, patients_at_risk
from refillwise.operators.features import spans_of_refills
from refillwise.plans.lapses import OUTREACH, refill_lapse_forecast
from refillwise.sources import tables as tb
from refillwise.sources.store import TableStore

MONTHS = [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]


def test_risk_and_outcome_by_hand(spark):
    day = lambda m, d: dt.date(2025, m, d)
    refills = [
        (1, day(4, 25), 10), (1, day(5, 5), 30),  # refilled just in time
        (2, day(4, 25), 10), (2, day(5, 6), 30),  # a day late
        (3, day(4, 1), 90),  # enough for the whole month
        (4, day(4, 20), 11),  # runs out on the day before
        (5, day(5, 1), 30),  # starts only then
    ]
    refills = spark.createDataFrame(refills, "patient_id long, day date, supply_days int")
    patients = spark.createDataFrame([(i, None) for i in range(1, 6)] + [(1, 70)], "id long, age int")
    risks = patients_at_risk(patients, spans_of_refills(patients, refills, "2025-06-01 00:00:00"), MONTHS)
    may = {tuple(r) for r in risks.where(F.col("month") == MONTHS[1]).select("patient_id", "days_left", "lapsed").collect()}
    assert may == {(1, 4, False), (2, 4, True), (3, 60, False)}
    nobody = risks.limit(0)
    assert lapse_probability(fit_lapse_model(nobody), nobody).collect() == []


def test_forecast_beats_the_share_of_lapses(spark, mid_root, tmp_path):
    rows = refill_lapse_forecast(spark, mid_root, store_root=str(tmp_path / "store")).toPandas()
    lapsed, chance = rows.lapsed.to_numpy(float), rows.lapse_probability.to_numpy()
    assert rows.patient_id.is_unique and ((chance >= 0) & (chance <= 1)).all()

    def loss(p):
        p = np.clip(p, 0.001, 0.999)
        return -(lapsed * np.log(p) + (1 - lapsed) * np.log(1 - p)).mean()

    assert min(lapsed.sum(), (1 - lapsed).sum()) >= 100 and loss(chance) < loss(lapsed.mean())
    assert not TableStore(spark, str(tmp_path / "store")).read(OUTREACH).isEmpty()
    assert PipelineModel.load(str(tmp_path / "store" / "lapse_model")).stages


def test_later_events_do_not_change_the_forecast(spark, small_root, tmp_path):
    before = {r.patient_id: r.lapse_probability for r in refill_lapse_forecast(spark, small_root).collect()}
    activity = tb.activity(spark, small_root)
    # Made-up refills of every patient within the month that is forecast.
    later = activity.withColumns({
        "id": F.concat(F.lit("later-"), "id"), "time_stamp": F.lit("2025-05-01 00:00:00"), "event_type": F.lit("refill_request"),
        "event_outcome": F.lit("completed"), "supply_days": F.lit(5),
    })
    activity.unionByName(later).write.parquet(str(tmp_path / "activity_log"))
    tb.patients(spark, small_root).write.parquet(str(tmp_path / "patient_dtl"))
    assert {r.patient_id: r.lapse_probability for r in refill_lapse_forecast(spark, str(tmp_path)).collect()} == before
