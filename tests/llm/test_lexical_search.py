"""Ranked search against a plain scan, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from refillwise.llm.lexical_search import BestOf, score_by_masks, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n_docs, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for (doc, c), n in zip(held, lengths):
            score = 0
            for t in set(terms(text)) & set(c):
                m = 50 + 50 * n * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Été", "中文", "a1", "THE"]
    docs = [(i, " ".join(rnd.choices(words, [1 / (j + 1) for j in range(len(words))], k=rnd.randint(1, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(20)]  # equal texts tie
    docs += [(2000, None), (2001, ""), (2002, "...!"), (2003, "the " * 20000 + "w7,w9"), (None, "w1 w2 w3")]
    items = [(i, ", ".join(rnd.choices(words, k=rnd.randint(1, 12)))) for i in range(8)]
    return docs, items + [(90, None), (91, "?"), (92, "unseen"), (93, docs[3][1].upper()), (94, " ".join(words))]


@pytest.mark.parametrize("block_terms", [5, 100_000])
def test_search_equals_a_plain_scan(spark, rows, block_terms):
    docs, items = rows
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, item_id int").repartition(3)
    found = search(frame, spark.createDataFrame(items, "item_id long, text string"), 10, block_terms)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, items, 10)


def test_empty_tables_find_nothing(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], "doc_id long, text string")
    items = spark.createDataFrame(rows[1][:2], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == [] == search(docs, items.limit(0)).collect()


def test_groups_below_the_needed_score_are_left_out():
    # 1,000 documents hold the weak term alone, five both terms.
    best = BestOf(5)
    found, gains = [np.arange(1000), np.arange(5)], [np.full(1000, 1), np.full(5, 100)]
    assert score_by_masks(best, np.arange(1000), found, gains) == 5
    assert best.scores.tolist() == [101] * 5
