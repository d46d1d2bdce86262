"""Rank rows within groups without sending a whole group to one task.

``rank() OVER (PARTITION BY g ORDER BY k)`` hash-partitions on ``g``: a group
holding a third of all rows lands in a single task and must be sorted there.
:func:`rank_within_groups` cuts each group into slices by a coarse key that
is monotone in the order (for example the event minute), so that:

1. rows are ranked inside their ``(g, slice)``, which is small and spreads a
   large group across many tasks;
2. row counts per ``(g, slice)`` (partially aggregated) give each slice the
   number of the group's rows in earlier slices, by prefix sums in two levels:
   over the slices of one span (for example a day), and over a group's spans, so
   that no task needs all slices of a group;
3. the rank is that offset plus the rank inside the slice.

The slice key is derived from the data, so every re-evaluation assigns the
same slices (unlike partition ids of a sampled range partitioning).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    slice_key: Column,
    span_key: Column,
    out_col: str = "rank",
) -> DataFrame:
    """Add ``out_col``: 1 + the number of rows of the same group strictly before.

    ``order_cols`` sort ascending, nulls first. ``slice_key`` must be monotone
    in that order: if row a sorts before row b then slice(a) <= slice(b). So must
    ``span_key``, which is equal for all rows of a slice.
    """
    sliced = df.withColumn("_slice", slice_key).withColumn("_span", span_key)
    in_slice = Window.partitionBy(group_col, "_span", "_slice").orderBy(*order_cols)
    local = sliced.withColumn("_local_rank", F.rank().over(in_slice))

    def sum_before(rows: str, within: Sequence[str], key: str) -> Column:
        before = Window.partitionBy(*within).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(rows).over(before), F.lit(0))

    slices = sliced.groupBy(group_col, "_span", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    spans = slices.groupBy(group_col, "_span").agg(F.sum("_rows").alias("_rows"))
    spans = spans.select(group_col, "_span", sum_before("_rows", [group_col], "_span").alias("_before_span"))
    slices = slices.select(group_col, "_span", "_slice", sum_before("_rows", [group_col, "_span"], "_slice").alias("_before_slice"))
    offsets = slices.join(spans, [group_col, "_span"])
    return (
        local.join(offsets, [group_col, "_span", "_slice"], "inner")
        .withColumn(out_col, (F.col("_before_span") + F.col("_before_slice") + F.col("_local_rank")).cast("bigint"))
        .drop("_span", "_slice", "_local_rank", "_before_span", "_before_slice")
    )
