"""Arrays of fixed size that every partition adds to, summed by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_sums(rows: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Run ``add(total, batch)`` over all batches, each partition with its own total, and sum the totals.

    Only ``size`` numbers, which must not depend on the number of rows, reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            add(total, batch)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return total


def learned_from(parts: int, left_out: int) -> F.Column:
    """Whether a document is learned from: the CRC-32 of its id as text, modulo ``parts``, is not ``left_out``.

    A row without a doc_id is never learned from.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts != left_out, F.lit(False))
