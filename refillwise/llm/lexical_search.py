"""Ranked search for many queries at once, over the terms that documents and queries share.

A term is a run of letters, digits and characters outside ASCII, with A-Z read
as a-z. Only the queries' terms are counted in the documents, so what is stored
per document is a short list of (term, occurrences). For each query, documents
that hold the same subset of its terms form a group, named by a bit mask. No
document of a group can score more than the sum of the highest gains of the
mask's terms, so groups are scored from the highest such bound down, until the
bound falls below the lowest score that still makes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refillwise.llm.storage import stored
from refillwise.llm.sums import partition_sums
from refillwise.llm.words import PUNCTUATION, Texts, text_slices

BLOCK_TERMS = 100_000
MASK_BITS = 48
HITS = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, all their distinct terms by hash, and each query's places among these."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


def query_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Read the queries in blocks of about ``block_terms`` terms, so that the driver never holds more than a block."""

    def block() -> Queries:
        all_terms = np.unique(np.concatenate(terms))
        return Queries(ids.copy(), all_terms, [np.searchsorted(all_terms, t) for t in terms])

    ids, terms = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        text = Texts([row.text], PUNCTUATION)
        ids.append(row.item_id)
        terms.append(np.unique(text.word_hashes(lower=True)))
        if sum(map(len, terms)) >= block_terms:
            yield block()
            ids, terms = [], []
    if ids:
        yield block()


def matched_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: doc_id, n (its terms with repeats), and how often it holds each of ``terms``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text = Texts(batch.column("text"), PUNCTUATION)
            hashes, owner = text.word_hashes(lower=True), text.text_of_word()
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[place] == hashes
            found, times = np.unique(owner[hit] * len(terms) + place[hit], return_counts=True)
            bounds = pa.array(np.searchsorted(found, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (found % len(terms), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text.n_words), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select("doc_id", "text").mapInArrow(match, "doc_id long, n long, term array<int>, tf array<int>")


def _postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term lengths of the documents, and document, term and count of every match."""
    lists = batch.column("term")
    owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
    return batch.column("n").to_numpy(), owner, lists.flatten().to_numpy(), batch.column("tf").flatten().to_numpy()


class BestOf:
    """The ``k`` best documents so far of one query: highest score first, then lowest doc_id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[best], docs[best]


def score_by_masks(best: BestOf, doc_ids: np.ndarray, found: list[np.ndarray], gains: list[np.ndarray]) -> int:
    """Add a batch's documents to ``best``; returns how many documents had to be scored.

    ``found`` holds, per term of the query, the documents with the term in
    ascending order, and ``gains`` what the term adds to each one's score.
    """
    group, ceilings = np.zeros(len(doc_ids), np.int64), np.zeros(1, np.int64)
    # Masks of many terms are built in pieces: a group is split by its documents' bits of the next terms.
    for first in range(0, len(found), MASK_BITS):
        part = range(first, min(first + MASK_BITS, len(found)))
        mask = np.zeros(len(doc_ids), np.int64)
        for bit, t in enumerate(part):
            mask[found[t]] |= 1 << bit
        masks, place = np.unique(mask, return_inverse=True)
        bound = sum(((masks >> bit) & 1) * int(gains[t].max(initial=0)) for bit, t in enumerate(part))
        both, group = np.unique(group * len(masks) + place, return_inverse=True)
        ceilings = ceilings[both // len(masks)] + bound[both % len(masks)]
    by_group = np.argsort(group, kind="stable")
    order = np.argsort(-ceilings, kind="stable")
    first_of = np.searchsorted(group[by_group], np.arange(len(ceilings) + 1))
    sizes = np.diff(first_of)[order]
    scored, at, step = 0, 0, best.k
    while at < len(order) and ceilings[order[at]] >= best.needed:
        # Whole groups, twice as many documents each time.
        stop = at + 1 + int(np.searchsorted(np.cumsum(sizes[at:]), step))
        stop = min(stop, int(np.searchsorted(-ceilings[order], -best.needed, side="right")))
        chosen = np.sort(np.concatenate([by_group[first_of[g] : first_of[g + 1]] for g in order[at:stop]]))
        scores = np.zeros(len(chosen), np.int64)
        for docs, gain in zip(found, gains):
            if len(docs):
                place = np.minimum(np.searchsorted(docs, chosen), len(docs) - 1)
                scores += np.where(docs[place] == chosen, gain[place], 0)
        enough = scores >= best.needed
        best.add(scores[enough], doc_ids[chosen[enough]])
        scored, at, step = scored + len(chosen), stop, 2 * step
    return scored


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    terms = queries.terms
    matches = stored(matched_terms(docs, terms), "matched-terms")

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        n, _, term, _ = _postings(batch)
        total[:-2] += np.bincount(term, minlength=len(terms))
        total[-2:] += (n > 0).sum(), n.sum()

    sums = partition_sums(matches, len(terms) + 2, count)
    with_terms, all_terms = int(sums[-2]), int(sums[-1])
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in sums[:-2]], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestOf(k) for _ in queries.ids]
        for batch in batches:
            if batch.num_rows == 0 or all_terms == 0:
                continue
            n, owner, term, tf = _postings(batch)
            length = 50 + 50 * n * with_terms // all_terms
            gain = weights[term] * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * length[owner]))
            by_term = np.argsort(term, kind="stable")
            bounds = np.searchsorted(term[by_term], np.arange(len(terms) + 1))
            owner, gain = owner[by_term], gain[by_term]
            doc_ids = batch.column("doc_id").to_numpy()
            for places, top in zip(queries.places, best):
                spans = [slice(bounds[t], bounds[t + 1]) for t in places]
                score_by_masks(top, doc_ids, [owner[s] for s in spans], [gain[s] for s in spans])
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in ([b.docs for b in best], [b.scores for b in best])]
        items = pa.array([i for i, b in zip(queries.ids, best) for _ in b.docs], pa.int64())
        yield pa.RecordBatch.from_arrays([items, *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    return matches.where("doc_id is not null").mapInArrow(rank, HITS)


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    Scores are positive whole numbers; equal scores rank by ascending doc_id, and
    an item gets fewer rows if fewer documents share a term with it. Null and
    empty texts hold no term and match nothing. Rows without a doc_id count in
    the statistics but are never returned; rows that repeat a doc_id each rank.
    Items that share an item_id are ranked together, as one list. Other columns
    are ignored. Each task hands on at most ``k`` documents an item.
    """
    found = docs.sparkSession.createDataFrame([], HITS)
    for queries in query_blocks(items, block_terms):
        if len(queries.terms):
            found = found.unionByName(_search_block(docs, queries, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
