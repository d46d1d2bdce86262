"""Publish patients, scores and activity without identities."""

from __future__ import annotations

import datetime as _dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from refillwise.config import DEFAULT_AS_OF
from refillwise.operators import deidentify
from refillwise.operators.scores import patient_matrix
from refillwise.plans.nightly import RUNS, published
from refillwise.session import work_folder
from refillwise.sources import tables as tb
from refillwise.sources.store import TableStore

EXTRACT = "deidentified_patients"
EXTRACT_ACTIVITY = "deidentified_activity"


def deidentified_extract(
    spark: SparkSession,
    root: str,
    secret: bytes | None = None,
    k: int = 5,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Store patients with their scores, and their activity, under pseudonyms; returns the patient table.

    Each profile shown is shared by at least ``k`` patients. Without a ``secret`` (at most 64 bytes) a
    new one is drawn and forgotten, so extracts can't be linked. The secret is in neither table, but it
    is part of the query plan: keep the event log of a run with a lasting secret private. Both tables
    are published together (:func:`refillwise.plans.nightly.published` reads them).
    """
    secret = secret or secrets.token_bytes(32)
    patients, activity = tb.patients(spark, root), tb.activity(spark, root)
    runs = TableStore(spark, store_root or work_folder(spark, "extract"))
    run = TableStore(spark, f"{runs.root}/run-{uuid.uuid4().hex[:12]}")
    shown, ids = deidentify.shown_profiles(patients, k)
    run.replace(deidentify.deidentified_patients(patient_matrix(patients, activity, as_of), shown, secret), EXTRACT)
    run.replace(deidentify.deidentified_activity(activity, ids, secret), EXTRACT_ACTIVITY)
    runs.replace(spark.createDataFrame([(run.root,)], "folder string"), RUNS)
    return published(spark, runs.root).read(EXTRACT)
