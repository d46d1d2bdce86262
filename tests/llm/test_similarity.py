"""Near duplicates, repeated lines and embeddings against brute force on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from refillwise.llm.jaccard import near_duplicates, one_per_group
from refillwise.llm.line_runs import without_repeated_lines
from refillwise.llm.vectors import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component_id string"


def lowest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def texts_with_copies(seed=1):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randint(5, 120))
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(" ".join(copy))
    rnd.shuffle(rows)
    return rows + ["", None, " \n ", "One word", "one WORD", "x"]


def texts_with_a_common_passage(seed=2):
    """Two large groups of near copies and many other texts, all of which hold the same passage."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(4000)]
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for base in [rnd.choices(words, k=150) for _ in range(2)]:
        for _ in range(45):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(" ".join(copy + passage))
    for _ in range(90):
        rows.append(" ".join(rnd.choices(words, k=rnd.choice([2, 6, 12, 60, 200])) + passage))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "texts,width,percent,tile",
    [
        (texts_with_copies, 3, 90, 4_000_000),
        (texts_with_copies, 5, 80, 4_000_000),
        (texts_with_copies, 2, 80, 300),
        (texts_with_a_common_passage, 5, 80, 4_000_000),
        (texts_with_a_common_passage, 3, 90, 2_000),
    ],
)
def test_groups_equal_all_pairs(spark, texts, width, percent, tile):
    rows = list(enumerate(texts()))
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = {(i, len(sets[i]), low) for i, low in lowest_reachable(sets, links).items()}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], DOCS)
    assert {tuple(r) for r in near_duplicates(docs, width, percent, tile).collect()} == want


def test_similar_documents_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    docs = spark.createDataFrame([(4, text, "a"), (4, text, "a"), (None, text, None), (2, text.upper(), "b"), (9, None, None)], DOCS)
    groups = sorted(((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert groups == [(-1, 2), (2, 2), (4, 2), (4, 2), (9, 9)]
    assert sorted(r.doc_id or -1 for r in one_per_group(docs).collect()) == [-1, 2, 9]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_later_copies_of_line_runs_go(spark):
    long, short = " ".join(["long"] * 30), "All rights reserved."
    docs = spark.createDataFrame(
        [
            (1, f"start\n{long} a\n\n{long} b\nend", None),
            (2, f"other\n{long} a\n{long} b\n{short}", None),
            (3, f"{long} b\n{short}", None),
            (4, "\n".join([f"{long} c"] * 5), None),
            (5, None, None),
            (6, "", None),
        ],
        DOCS,
    )
    got = {r.doc_id: (r.text, r.n_deleted) for r in without_repeated_lines(docs).collect()}
    assert got[1] == (f"start\n{long} a\n\n{long} b\nend", 0)
    assert got[2] == (f"other\n{short}", 2)
    assert got[3] == (f"{long} b\n{short}", 0)  # 34 words are too few to count as a run
    assert got[4] == (f"{long} c\n{long} c", 3)  # the first run of 50 words stays whole
    assert got[5] == (None, 0) and got[6] == ("", 0)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def plain_line_deletion(docs, min_words):
    """Deleted lines per document: later copies of the shortest long enough runs from each line on and up to each line."""
    first, runs = {}, []
    for doc_id, text in sorted(docs):
        lines = [(place, line) for place, line in enumerate(text.split("\n")) if WORD.search(line)]
        words = [len(WORD.findall(line)) for _, line in lines]
        spans = {(i, next((j for j in range(i + 1, len(lines) + 1) if sum(words[i:j]) >= min_words), None)) for i in range(len(lines))}
        spans |= {(next((i for i in range(j - 1, -1, -1) if sum(words[i:j]) >= min_words), None), j) for j in range(1, len(lines) + 1)}
        for i, j in sorted(s for s in spans if None not in s):
            key = tuple(line for _, line in lines[i:j])
            origin = first.setdefault(key, (doc_id, i))
            if origin[0] != doc_id or i - origin[1] >= j - i:
                runs.append((doc_id, [place for place, _ in lines[i:j]]))
    gone = {doc_id: set() for doc_id, _ in docs}
    for doc_id, places in runs:
        gone[doc_id].update(places)
    return gone


def test_deleted_lines_equal_those_of_a_plain_scan(spark):
    rnd = random.Random(6)
    lines = [" ".join([f"l{i}"] * rnd.randint(1, 5)) for i in range(12)] + ["", "  "]
    passages = [rnd.choices(lines, k=rnd.randint(2, 9)) for _ in range(8)]
    docs = [(i, "\n".join(line for _ in range(rnd.randint(1, 5)) for line in rnd.choice(passages))) for i in range(60)]
    docs.append((60, "\n".join(f"own line {i}" for i in range(3000))))
    docs.append((61, docs[60][1]))
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_lines int").repartition(4)
    got = {r.doc_id: r for r in without_repeated_lines(frame, 8).collect()}
    for (doc_id, gone), (_, text) in zip(plain_line_deletion(docs, 8).items(), docs):
        rest = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
        assert (got[doc_id].text, got[doc_id].n_deleted, got[doc_id].n_lines) == (rest, len(gone), text.count("\n") + 1)


@pytest.mark.parametrize("tile_rows", [4096, 40])
def test_vector_links_equal_all_pairs(spark, tile_rows):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + random_.normal(size=16) * 0.25 * (i % 3)]) for i in range(150)]
    rows += [(150, rows[3][1]), (151, rows[3][1]), (152, [0.0] * 16), (153, None), (154, [float("nan")] * 16), (155, [1.0]), (156, [])]
    usable = {i: np.array(v) for i, v in rows if i < 152}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(a, b) for a in usable for b in usable if a < b and cosine(usable[a], usable[b]) >= 0.9]
    assert len(links) > 100
    label = lowest_reachable([i for i, _ in rows], links)
    degree = {i: sum(i in pair for pair in links) for i, _ in rows}
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n long")
    got = {tuple(r) for r in near_duplicate_vectors(vectors, tile_rows=tile_rows).collect()}
    assert got == {(i, degree[i], label[i], label[i] == i) for i, _ in rows}
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_vectors_of_every_size_link(spark):
    random_ = np.random.default_rng(5)
    rows = []
    for size, n in ((8, 40), (3, 25), (1, 3), (5, 1)):
        centres = random_.normal(size=(6, size))
        rows += [[float(x) for x in centres[i % 6] + random_.normal(size=size) * 0.1 * (i % 3)] for i in range(n)]
    rows = list(enumerate([*rows, rows[45], [2.0, 1.0], [2.0, 1.0], None]))
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    links = [(i, j) for i, a in rows for j, b in rows if i < j and a and b and len(a) == len(b) and cosine(a, b) >= 0.9]
    assert {len(rows[i][1]) for i, _ in links} == {8, 3, 2, 1}
    label = lowest_reachable([i for i, _ in rows], links)
    want = {(i, sum(i in pair for pair in links), label[i], label[i] == i) for i, _ in rows}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_duplicate_vectors(vectors, tile_rows=16).collect()} == want
