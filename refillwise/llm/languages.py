"""Language identification with high-dimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A run of three letters is
the product of their vectors, each permuted by its place; a text is the sum of
its runs, and a language the sum of its texts. A document gets the language
whose vector has the largest cosine with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from refillwise.llm.sums import partition_sums
from refillwise.llm.words import text_slices

DIMENSIONS = 512
LETTERS = 64
SHARPNESS = 20.0
_random = np.random.Generator(np.random.PCG64(9))
_VECTORS = (_random.integers(0, 2, (LETTERS, DIMENSIONS)) * 2 - 1).astype(np.int8)
_FIRST, _SECOND = _VECTORS[:, _random.permutation(DIMENSIONS)], _VECTORS[:, _random.permutation(DIMENSIONS)]
_PAIRS = np.ascontiguousarray(_FIRST[:, None] * _SECOND[None]).reshape(-1, DIMENSIONS)


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """Class of each code point: 0 for no letter, 1 to 26 for a to z in any case, the other letters spread over the rest."""
    classes = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            small = ord(letter.lower()[0])
            classes[code] = small - 96 if 97 <= small <= 122 else 27 + small % (LETTERS - 27)
    return classes


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, run of three classes and count, for each distinct run of each text; other characters part words."""
    points = [np.frombuffer(f" {t or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts.to_pylist()]
    owner = np.repeat(np.arange(len(points), dtype=np.uint64), [len(p) for p in points])
    classes = letter_classes()[np.concatenate(points)]
    runs = (classes[:-2] * LETTERS + classes[1:-1]) * LETTERS + classes[2:]
    # Runs within one text, around at least one letter in the middle.
    use = (owner[:-2] == owner[2:]) & (classes[1:-1] > 0)
    keys, counts = np.unique(owner[:-2][use] * np.uint64(LETTERS**3) + runs[use], return_counts=True)
    return (keys // np.uint64(LETTERS**3)).astype(np.int64), (keys % np.uint64(LETTERS**3)).astype(np.int64), counts


def bundle(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the vectors of runs, each taken ``counts`` times."""
    total = np.zeros(DIMENSIONS)
    for i in range(0, len(runs), 4096):
        part = runs[i : i + 4096]
        total += counts[i : i + 4096].astype(np.float32) @ (_PAIRS[part // LETTERS] * _VECTORS[part % LETTERS]).astype(np.float32)
    return total


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` and the unit vector of each, learned from all rows that have a text and a language."""
    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    place = {lang: i for i, lang in enumerate(languages)}

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in text_slices(iter([batch])):
            text, runs, counts = letter_runs(part.column("text"))
            share = counts / np.bincount(text, counts)[text]
            lang = np.array([place[x] for x in part.column("lang").to_pylist()])[text]
            for i in np.unique(lang):
                own = lang == i
                weight = np.bincount(runs[own], share[own])
                used = np.flatnonzero(weight)
                total[i * DIMENSIONS : (i + 1) * DIMENSIONS] += bundle(used, weight[used])

    profiles = partition_sums(rows, len(languages) * DIMENSIONS, add).reshape(-1, DIMENSIONS)
    return languages, profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)


def identify(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Per document row: doc_id, lang_pred and score.

    The score rises from 0 to 1 with the lead of the best cosine over the
    others. A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Of languages that fit equally well,
    the first in alphabetical order is taken. Only the text counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, score = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            text, runs, counts = letter_runs(batch.column("text"))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for i in np.flatnonzero(np.diff(bounds)) if languages else []:
                own = slice(bounds[i], bounds[i + 1])
                vector = bundle(runs[own], counts[own])
                cosines = profiles @ vector / max(np.linalg.norm(vector), 1e-12)
                # Equal profiles may differ in the last bits of their products.
                found[i] = languages[int((cosines >= cosines.max() - 1e-12).argmax())]
                score[i] = 1 / np.exp(SHARPNESS * (cosines - cosines.max())).sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
