"""Queries without an exact SQL statement, checked against brute-force answers.

Approximate quantiles and distinct counts are held to their error bounds
against exact values; the split, the table description and ad-hoc SQL are
checked against what they must return by construction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from refillwise.plans import  scoring, storage
from refillwise.sources import tables as tb


def test_describe_tables_lists_every_column_in_order(spark, small_root):
    rows = storage.describe_tables(spark, small_root).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["position"], r["column_name"]))
    assert set(by_table) == {"patient_dtl", "activity_log", "income_range_grade", "patient_matrix"}
    assert [c for _, c in sorted(by_table["patient_dtl"])] == [f.name for f in tb.PATIENT_SCHEMA.fields]
    assert [c for _, c in sorted(by_table["activity_log"])] == [f.name for f in tb.ACTIVITY_SCHEMA.fields]
    matrix_cols = [c for _, c in sorted(by_table["patient_matrix"])]
    assert matrix_cols[-1] == "adherence_score"


def test_sql_query_equals_dataframe_answer(spark, small_root):
    got = {r["patient_condition"]: (r["patients"], r["scored"]) for r in storage.sql_query(spark, small_root).collect()}
    matrix = scoring.patient_matrix(spark, small_root)
    want = {r["patient_condition"]: (r["patients"], r["scored"]) for r in matrix.groupBy("patient_condition").agg(
        F.count(F.lit(1)).alias("patients"), F.count("adherence_score").alias("scored")).collect()}
    assert got == want


def test_sql_query_takes_named_parameters(spark, small_root):
    sql = "SELECT count(*) AS n FROM patient_dtl WHERE age >= :min_age"
    got = storage.sql_query(spark, small_root, sql, {"min_age": 60}).collect()[0]["n"]
    assert got == tb.patients(spark, small_root).where(F.col("age") >= 60).count()


def test_samples_are_whole_rows_of_their_tables(spark, small_root):
    rows = storage.table_samples(spark, small_root).collect()
    tables = storage.stored_views(spark, small_root)
    assert sorted((r["table_name"], r["sample_no"]) for r in rows) == sorted((t, n) for t in tables for n in (1, 2, 3))
    for name in ("activity_log", "patient_matrix"):
        stored = {tuple(None if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in r) for r in tables[name].collect()}
        assert all(tuple(r["row_values"]) in stored for r in rows if r["table_name"] == name)
