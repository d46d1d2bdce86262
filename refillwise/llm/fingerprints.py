"""Fingerprints of texts that tell how much two texts share without the texts.

With c_0, c_1, ... the code points of a text, the prefix hash at i is the sum of
(c_j + 1) * B^j over all j < i, modulo a prime. Two prefix hashes give the hash of
the span between them, so any two spans can be compared in one step, and the
longest common extension from a place is found by binary search.

A fingerprint keeps the prefix hashes at multiples of a step, a power of two
chosen so that there are at most CELLS of them, and those at the same distances
from the end. Steps of different fingerprints divide each other, so texts of any
two lengths have places in common.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.words import text_slices

CELLS = 32
PRIME = 2**31 - 1
BASE = 1_103_515_245
BLOCK = 1 << 20
NO_ID = -(2**63)
EDITS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    """BASE ** 0, 1, ... BLOCK - 1 modulo PRIME."""
    powers = np.ones(1, np.int64)
    while len(powers) < BLOCK:
        powers = np.concatenate([powers, powers * pow(BASE, len(powers), PRIME) % PRIME])
    return powers


def prefix_hashes(text: str, places: np.ndarray) -> np.ndarray:
    """Hashes of the text's prefixes of these lengths, which ascend; the text is read in blocks of bounded size."""
    found, before = np.zeros(len(places), np.int64), 0
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        sums = np.concatenate([[0], np.cumsum(codes * _powers()[: len(codes)] % PRIME)])
        here = slice(*np.searchsorted(places, [start + 1, start + len(codes) + 1]))
        shift = pow(BASE, start, PRIME)
        found[here] = (before + sums[places[here] - start] % PRIME * shift) % PRIME
        before = (before + int(sums[-1]) % PRIME * shift) % PRIME
    return found


class Fingerprint:
    """A text's length and prefix hashes, from its start (``front``) and from its end (``back``)."""

    def __init__(self, length: int, front: list[int], back: list[int]):
        self.length, self.front, self.back = length, front, back

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        step = step_of(len(text))
        cells = len(text) // step
        ahead = np.arange(cells + 1) * step
        places = np.concatenate([ahead, len(text) - ahead])
        order = np.argsort(places, kind="stable")
        hashes = np.zeros(len(places), np.int64)
        hashes[order] = prefix_hashes(text, places[order])
        return cls(len(text), hashes[: cells + 1].tolist(), hashes[cells + 1 :].tolist())

    def __str__(self) -> str:
        """The length in hex, a dot, and all hashes but the first (which is 0) as base64."""
        return f"{self.length:x}." + base64.b64encode(np.array(self.front[1:] + self.back, "<u4").tobytes()).decode()

    @classmethod
    def read(cls, fingerprint: str) -> Fingerprint:
        length, hashes = fingerprint.split(".")
        values = np.frombuffer(base64.b64decode(hashes), "<u4").tolist()
        cells = len(values) // 2
        return cls(int(length, 16), [0, *values[:cells]], values[cells:])

    def spans(self, step: int, backwards: bool) -> Callable[[int, int], int]:
        """The hash of the span from cell i to cell j of this size, counted from the start or from the end."""
        stride = step // step_of(self.length)
        if not backwards:
            return lambda i, j: (self.front[j * stride] - self.front[i * stride]) % PRIME
        # From the end, equal spans begin at different places: take the place out of the hash.
        return lambda i, j: (self.back[i * stride] - self.back[j * stride]) * pow(BASE, j * step - self.length, PRIME) % PRIME


def step_of(length: int) -> int:
    """The least power of two that cuts a text of this length into at most CELLS whole cells."""
    step = 1
    while length // step > CELLS:
        step *= 2
    return step


def common_extension(same: Callable[[int, int], bool], start: int, end: int) -> int:
    """The last cell up to which both texts agree from cell ``start`` on, by binary search."""
    low, high = start, end
    while low < high:
        middle = (low + high + 1) // 2
        if same(start, middle):
            low = middle
        else:
            high = middle - 1
    return low


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of the longer text that lies in equal spans at the same distance from both starts or both ends.

    Equal texts give 1, also two empty ones. A span counts in whole cells, of which the
    longer text has up to 32 (17 at least, if it is that long), so the result
    is low by at most two cells for each edit. Text that an edit moves against both the
    start and the end, as between two insertions, isn't found.
    """
    if a.length == b.length and a.back[0] == b.back[0] and a.front == b.front:
        return 1.0
    longer = max(a.length, b.length)
    step = step_of(longer)
    cells = min(a.length, b.length) // step
    equal = []
    for backwards in (False, True):
        of_a, of_b = a.spans(step, backwards), b.spans(step, backwards)
        at = 0
        while at < cells:
            stop = common_extension(lambda i, j: of_a(i, j) == of_b(i, j), at, cells)
            if stop > at:
                span = (at * step, stop * step)
                equal.append((longer - span[1], longer - span[0]) if backwards else span)
            at = stop + 1
    covered, reached = 0, 0
    for start, end in sorted(equal):
        covered += max(0, end - max(start, reached))
        reached = max(reached, end)
    return min(covered / longer, 1.0)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id and text in about ``parts`` ranges of doc_id, each with the row that follows its last one as a guest.

    The row after the last of all is the first of all. Texts are moved once; only
    a bound and a first doc_id per range reach the driver.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("key"))
    quantiles = F.percentile_approx("key", [i / parts for i in range(parts)], 5 * parts)
    bounds = np.unique(docs.agg(quantiles).first()[0] or [])

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key, side="right"))

    firsts = sorted(docs.groupBy(range_of("key").alias("range")).agg(F.min("key").alias("key")).collect())
    guest_of = pd.Series([f.range for f in firsts[-1:] + firsts[:-1]], [f.key for f in firsts], "Int64")

    @F.pandas_udf("long")
    def host_of(key: pd.Series) -> pd.Series:
        return key.map(guest_of)

    own, guest = (F.struct(r.alias("range"), F.lit(g).alias("guest")) for r, g in ((range_of("key"), False), (host_of("key"), True)))
    placed = docs.select("doc_id", "text", "key", F.explode(F.array(own, guest)).alias("at")).where("at.range is not null")
    return placed.repartition("at.range").sortWithinPartitions("at.range", "at.guest", "key", "text").select("doc_id", "text", "at.range", "at.guest")


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the text with an edited end, and their likeness.

    The edit replaces the last quarter of the code points, rounded down, by the
    first as many of the next document in ascending order of doc_id (all it has,
    if fewer); the first document follows the last. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the
    edited text) and near_next (to the next document). A null text counts as
    empty. Rows without a doc_id come first; rows that share one follow each
    other in order of their texts. Other columns are ignored.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, place, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                print_ = Fingerprint.of(text)
                if last and last[0] == place:
                    _, last_id, last_text, last_print = last
                    cut = len(last_text) // 4
                    edited = last_text[: len(last_text) - cut] + text[:cut]
                    edited_print = Fingerprint.of(edited)
                    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    near = likeness(last_print, edited_print), likeness(last_print, print_)
                    rows.append((last_id, len(last_text), digest, str(last_print), str(edited_print), *near))
                # Nothing follows a guest: its own range has its row.
                last = None if guest else (place, doc_id, text, print_)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in EDITS.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in EDITS.split(", ")]
    return with_next(docs, parts).mapInArrow(run, EDITS)
