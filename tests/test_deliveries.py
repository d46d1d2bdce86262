"""Work tables, delivery order, skewed joins and model folders on small made-up inputs."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from refillwise.operators.scores_v1 import V1_SCORE_COLUMNS
from refillwise.plans import older_model, storage
from refillwise.sources import csv as csv_io
from refillwise.sources import tables as tb
from refillwise.sources.store import TableExistsError, TableStore


def test_last_delivery_wins_over_several_files(spark, small_root, tmp_path):
    activity = tb.activity(spark, small_root).limit(300)
    # Made-up re-deliveries: three files that each hold every event, told apart by attempt_count.
    for n in range(3):
        rows = activity.withColumn("attempt_count", F.lit(n)).orderBy("id" if n % 2 else F.desc("id")).coalesce(1)
        rows.toPandas().to_parquet(tmp_path / f"part-{n}.parquet")
    delivered = storage.in_delivery_order(spark, str(tmp_path))
    merged = storage.upsert_activity_by_id(TableStore(spark, str(tmp_path / "store")), delivered, ["_file", "_row_index"], "b")
    assert merged.count() == activity.select("id").distinct().count()
    assert [r[0] for r in merged.select("attempt_count").distinct().collect()] == [2]


def test_fail_mode_refuses_an_existing_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t", "fail")
    with pytest.raises(TableExistsError):
        store.write(spark.range(3), "t", "fail")


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "bands.csv").write_text("income_range_high,note,grade,income_range_low\n29999,x,1,0\n")
    assert tuple(csv_io.read_income_csv(spark, str(tmp_path / "bands.csv")).first()) == (1, 0, 29999)
    (tmp_path / "short.csv").write_text("grade,income_range_low\n1,0\n")
    with pytest.raises(ValueError, match="income_range_high"):
        csv_io.read_income_csv(spark, str(tmp_path / "short.csv"))


def test_series_is_one_record(spark):
    assert tb.records_frame(spark, pd.Series({"id": 7, "age": 50})).select("id", "age").first() == (7, 50)


def test_older_model_on_one_row(spark, odd_root):
    rows = older_model.v1_patient_matrix(spark, odd_root)
    assert rows.count() == tb.patients(spark, odd_root).count() and len(rows.columns) == 46
    scores = older_model.v1_scores(spark, odd_root)
    both = rows.select("id", *V1_SCORE_COLUMNS)
    assert both.exceptAll(scores).isEmpty() and scores.exceptAll(both).isEmpty()
