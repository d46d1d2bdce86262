"""Table store: all-or-nothing replace, append once per batch, merge by key, write modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refillwise.sources.store import TableExistsError, TableStore, latest_per_key


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_is_all_or_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.replace(old, "t")
    failing = spark.range(0, 1000, numPartitions=4).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 777, F.raise_error(F.lit("stopped midway"))).otherwise(F.lit("new")).alias("v"),
    )
    with pytest.raises(Exception):
        store.replace(failing, "t")
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]


def test_append_once_per_batch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace(spark.createDataFrame([(1,)], "k int"), "t")
    batch = spark.createDataFrame([(2,), (2,)], "k int")
    store.append(batch, "t", "b1")
    store.append(batch, "t", "b1")  # a restart offers the batch again
    assert rows(store.read("t")) == [(1,), (2,), (2,)]
    store.append(batch, "t", "b2")
    assert len(rows(store.read("t"))) == 5


def test_merge_keeps_latest_delivery_per_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([("e1", "x", 0), ("e2", "y", 1), ("e1", "z", 2)], "id string, v string, o long")
    store.merge_latest(first, "t", ["id"], "o", "b1")
    second = spark.createDataFrame([("e2", "w", 0), ("e3", "q", 1)], "id string, v string, o long")
    store.merge_latest(second, "t", ["id"], "o", "b2")
    store.merge_latest(second, "t", ["id"], "o", "b2")
    assert rows(store.read("t")) == [("e1", "z"), ("e2", "w"), ("e3", "q")]


def test_latest_row_is_chosen_without_carrying_its_order(spark):
    rows_in = spark.createDataFrame([("e1", "x", "f1", 0), ("e1", "z", "f2", 0)], "id string, v string, file string, row long")
    latest = latest_per_key(rows_in, ["id"], ["file", "row"])
    assert latest.columns == ["id", "v"] and rows(latest) == [("e1", "z")]


def test_fail_mode_refuses_existing_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1,)], "k int")
    store.write(df, "t", "fail")
    with pytest.raises(TableExistsError):
        store.write(df, "t", "fail")
    assert store.tables() == ["t"]
