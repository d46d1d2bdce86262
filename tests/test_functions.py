"""Column builders: rounding, scaling, parsing, whole days."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refillwise.functions import (
    coerce_number,
    parse_event_time,
    round2_even,
    round2_exact,
    scaled,
    scaled_or_zero,
    whole_days_between,
)


def test_rounding_cases_that_separate_the_helpers(spark):
    rows = spark.createDataFrame([(0.015,), (0.025,), (0.125,), (0.575,)], "x double").select(
        "x", round2_even("x").alias("even"), round2_exact("x").alias("exact")
    ).collect()
    got = {r["x"]: (r["even"], r["exact"]) for r in rows}
    assert got == {0.015: (0.02, 0.01), 0.025: (0.02, 0.03), 0.125: (0.12, 0.12), 0.575: (0.57, 0.57)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=1, max_size=200))
def test_rounding_equals_numpy_and_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", round2_even("x").alias("e"), round2_exact("x").alias("p")).collect()
    for r in rows:
        assert r["e"] == float(np.round(r["x"], 2)) or (r["e"] == 0 and np.round(r["x"], 2) == 0)
        assert r["p"] == round(r["x"], 2)


def test_scaling_keeps_or_zeroes_nulls(spark):
    df = spark.createDataFrame([(None,), (0.0,), (2.5,), (9.0,)], "x double")
    rows = df.select(scaled("x", 1, 4).alias("n"), scaled_or_zero("x", 1, 4).alias("z")).collect()
    assert [r["n"] for r in rows][0] is None and [r["z"] for r in rows][0] == 0.0
    assert rows[1]["n"] == 0.0 and rows[3]["n"] == 1.0
    assert math.isclose(rows[2]["n"], 1.5 / (3 + 1e-9))


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-22 06:11:00", "2025-01-22 06:11:00"),
        (" 2025-01-22T06:11:00 ", "2025-01-22 06:11:00"),
        ("\t2024-02-29 12:00:00", "2024-02-29 12:00:00"),
        ("2025-02-30 10:15:00", None),
        ("2025-13-01 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2025-01-01 24:00:00", None),
        ("2025-01-01 23:59:60", None),
        ("31/12/2024 09:00", None),
        ("2025-1-01 00:00:00", None),
        ("unknown", None),
        ("", None),
        ("   ", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").cast("string").alias("v")).first()
    assert row["v"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2", 2.0), (" 2", 2.0), ("3 ", 3.0), ("2.0", 2.0), ("0", 0.0), ("5", 5.0), ("-1", -1.0),
     ("NaN", None), ("n/a", None), ("unknown", None), ("", None), (" ", None), (None, None), ("2.", None)],
)
def test_grade_coercion(spark, text, expected):
    row = spark.createDataFrame([(text,)], "g string").select(coerce_number("g").alias("v")).first()
    assert row["v"] == expected


def test_whole_days_floor(spark):
    df = spark.createDataFrame(
        [("2025-06-01 01:00:00",), ("2025-05-31 00:00:01",), ("2025-05-31 00:00:00",)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("t"))
    end = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    assert [r["d"] for r in df.select(whole_days_between("t", end).alias("d")).collect()] == [-1, 0, 1]
