"""Quality classifier: kernel ridge scores from random Fourier features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.quality_rules import rule_counts
from refillwise.llm.storage import stored
from refillwise.llm.sums import partition_sums
from refillwise.llm.words import Texts, repeats, text_slices

FEATURES = 256
BINS = 1000
RIDGE = 1.0
STATISTICS = 15


def _table(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


_CLASSES = [_table(bytes(range(65, 91))), _table(b"0123456789"), _table(b"!?"), _table(b".,;:"), _table(b"#*$%&|<>"), _table(bytes(range(128, 256)))]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers per text: size, and shares of characters, words and lines of certain kinds."""
    read = Texts(texts)
    n_words, characters, _, dup_lines, repeated = rule_counts(texts)
    words, characters = np.maximum(n_words, 1), np.maximum(characters, 1)
    owner, starts, _ = read.lines()
    n_lines = np.maximum(np.bincount(owner, minlength=len(words)), 1)
    owner, hashes = read.text_of_word(), read.word_hashes(lower=True)
    follows = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    known = repeats(owner, hashes)[1]
    return np.column_stack([
        np.log1p(n_words), characters / words, *(read.per_text(flags[read.data]) / characters for flags in _CLASSES),
        dup_lines / n_lines, repeated / words, np.log1p(words / n_lines), np.bincount(owner[follows], minlength=len(words)) / words,
        np.bincount(owner[known], minlength=len(words)) / words, n_words < 20, n_words == 0,
    ]).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """Maps text statistics to the chance of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(statistics, self.mean, self.scale) @ self.weights, self.raw, self.chance)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random cosines whose products approximate a Gaussian kernel over standardised statistics, and a constant."""
    random = np.random.Generator(np.random.PCG64(5))
    directions = random.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((statistics - mean) / scale, -6, 6)
    return np.hstack([np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES), np.ones((len(standard), 1))])


def isotonic(ones: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Rising shares of ones over bins in order, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for one, total in zip(ones, totals):
        blocks.append([one, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    return np.repeat([b[0] / b[1] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)


def statistics_table(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id and the statistics of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = text_statistics(batch.column("text"))
            ends = np.arange(len(values) + 1, dtype=np.int32) * STATISTICS
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``labels`` (doc_id, quality 0 or 1) that have statistics.

    Ridge regression needs only sums over rows, which the partitions add up.
    Without any label, every score is 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = stored(statistics.join(known, "doc_id").select("statistics", "quality"), "quality-training")

    def moments(total: np.ndarray, batch: pa.RecordBatch) -> None:
        x = _matrix(batch)
        total += np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])

    n, *sums = partition_sums(rows, 1 + 2 * STATISTICS, moments)
    mean, square = np.array(sums).reshape(2, STATISTICS) / max(n, 1)
    scale = np.sqrt(np.maximum(square - mean**2, 1e-6))
    size = FEATURES + 1
    if not n:
        return QualityModel(mean, scale, np.zeros(size), np.array([0.0]), np.array([0.5]))

    def equations(total: np.ndarray, batch: pa.RecordBatch) -> None:
        z = fourier_features(_matrix(batch), mean, scale)
        total += np.concatenate([(z.T @ z).ravel(), z.T @ batch.column("quality").to_numpy()])

    summed = partition_sums(rows, size * size + size, equations)
    weights = np.linalg.solve(summed[: size * size].reshape(size, size) + RIDGE * np.eye(size), summed[size * size :])

    def outcomes(total: np.ndarray, batch: pa.RecordBatch) -> None:
        raw = fourier_features(_matrix(batch), mean, scale) @ weights
        place = np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int64)
        np.add.at(total, place, batch.column("quality").to_numpy())
        np.add.at(total, place + BINS, 1)

    ones, totals = partition_sums(rows, 2 * BINS, outcomes).reshape(2, BINS)
    used = totals > 0
    return QualityModel(mean, scale, weights, ((np.arange(BINS) + 0.5) * 2 / BINS - 0.5)[used], isotonic(ones[used], totals[used]))


def scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of statistics: doc_id and score, the chance of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch)))], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every document row: doc_id and score from 0 to 1.

    Only the text counts. A null text is scored like an empty one, repeated rows
    each get a score, and other columns are ignored. Labels other than 0 and 1
    are left out; a document with both counts as 1.
    """
    statistics = stored(statistics_table(docs), "text-statistics")
    return scores(statistics, fit(statistics, labels))


def good_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents that score at least ``least_score``, with all their columns."""
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = fit(statistics_table(labelled), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.score(text_statistics(batch.column("text"))) >= least_score))

    return docs.mapInArrow(run, docs.schema)
