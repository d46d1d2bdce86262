"""Refreshing stored scores: by batches in buckets, and by nightly runs that publish all tables at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from refillwise.operators.scores import patient_matrix
from refillwise.plans import storage
from refillwise.sources import tables as tb
from refillwise.sources.store import TableStore


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_batch_rewrites_only_the_buckets_of_its_patients(spark, odd_root, tmp_path, monkeypatch):
    patients, activity = tb.patients(spark, odd_root), tb.activity(spark, odd_root)
    store = TableStore(spark, str(tmp_path))
    few = [r[0] for r in patients.select("id").distinct().orderBy("id").limit(3).collect()]
    late = F.coalesce(F.col("patient_id").isin(few) & (F.crc32("id") % 2 == 0), F.lit(False))
    storage.build_refreshable_matrix(store, patients, store.replace(activity.where(~late), storage.ACTIVITY))
    before = {name: set(store.head(name)["paths"]) for name in (storage.SUMMARIES, storage.MATRIX)}

    # The first try stops between the summaries and the matrix.
    write = TableStore.write_buckets

    def stopping(self, df, name, *args):
        if name == storage.MATRIX:
            raise RuntimeError("stopped midway")
        return write(self, df, name, *args)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped midway"):
        m.setattr(TableStore, "write_buckets", stopping)
        storage.refresh_patient_matrix(store, activity.where(late), "late")
    for _ in range(2):
        matrix = storage.refresh_patient_matrix(store, activity.where(late), "late")
        assert same_rows(matrix, patient_matrix(patients, activity))
        assert store.read(storage.ACTIVITY).count() == activity.count()
    for name, paths in before.items():
        assert 1 <= len(paths - set(store.head(name)["paths"])) <= 3
    assert same_rows(storage.refresh_patient_matrix(store, activity.limit(0), "nothing new"), matrix)
    with pytest.raises(ValueError, match="2025-06-01"):
        storage.refresh_patient_matrix(store, activity.limit(1), "other", "2025-07-01 00:00:00")
