"""Which patients will run out of medication this month: the forecast, its trial on the month before, and the list to act on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.config import DEFAULT_AS_OF
from refillwise.models.lapse import fit_lapse_model, lapse_probability, patients_at_risk
from refillwise.operators.features import COVER_COLUMNS, covered_spans
from refillwise.plans.storage import latest_deliveries
from refillwise.session import checkpoint_root, work_folder
from refillwise.sources import tables as tb
from refillwise.sources.store import TableStore

OUTREACH = "patients_about_to_lapse"
MONTHS_LEARNED = 4


def _months_around(day: _dt.date, before: int) -> list[_dt.date]:
    """First dates of the ``before`` months before a day's month, of that month and of the next."""
    number = day.year * 12 + day.month - 1
    return [_dt.date(m // 12, m % 12 + 1, 1) for m in range(number - before, number + 2)]


def refill_lapse_forecast(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Patients at risk in the latest full month, with the forecast made before it and what happened.

    The model learns from the four months before that one and is saved under the store's root as
    ``lapse_model``. The patients at risk in the month of ``as_of`` are stored with their probability
    as the table ``patients_about_to_lapse``.
    """
    checkpoint_root(spark)
    store = TableStore(spark, store_root or work_folder(spark, "lapses"))
    months = _months_around(as_of.date(), MONTHS_LEARNED + 1)
    patients = tb.patients(spark, root)
    spans = covered_spans(patients, latest_deliveries(spark, root, COVER_COLUMNS), months[-2].isoformat() + " 00:00:00")
    risks = patients_at_risk(patients, spans, months).checkpoint()
    judged, current = (F.lit(m) for m in months[-3:-1])
    model = fit_lapse_model(risks.where(F.col("month") < judged))
    model.write().overwrite().save(f"{store.root}/lapse_model")
    store.replace(lapse_probability(model, risks.where(F.col("month") == current)).drop("lapsed"), OUTREACH)
    return lapse_probability(model, risks.where(F.col("month") == judged))
