"""Skew-safe ranking equals a plain rank window, including a very hot group."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from refillwise.operators.ranking import rank_within_groups


def test_matches_window_rank_with_hot_group_and_ties(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 1 if i % 3 else rng.randint(2, 50)  # group 1 holds two thirds of the rows
        t = rng.randint(0, 400) if rng.random() > 0.05 else None
        rows.append((g, t, f"k{rng.randint(0, 900):04d}"))
    rows += rows[:40]  # exact repeats tie
    df = spark.createDataFrame(rows, "g int, t int, k string").withColumn("missing", F.col("t").isNull())
    order = ["missing", "t", "k"]

    def cut(step, chars):
        return F.struct(F.col("missing"), F.floor(F.col("t") / step), F.when(F.col("missing"), F.substring("k", 1, chars)))

    got = rank_within_groups(df, "g", order, cut(10, 3), cut(100, 2), "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))
