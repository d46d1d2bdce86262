"""Fingerprints against the texts themselves, on small texts made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from refillwise.llm import fingerprints as fp
from refillwise.llm.fingerprints import Fingerprint, common_extension, fingerprint_edits, likeness, prefix_hashes


def near(a, b):
    return likeness(Fingerprint.read(str(Fingerprint.of(a))), Fingerprint.of(b))


@pytest.fixture(scope="module")
def letters():
    return "".join(random.Random(1).choices("abcdefgh é中😀\n", k=20_000))


def test_prefix_hashes_compare_any_spans(letters, monkeypatch):
    text = letters[:60] + letters[20:50]
    want = [sum((ord(c) + 1) * pow(fp.BASE, j, fp.PRIME) for j, c in enumerate(text[:i])) % fp.PRIME for i in range(len(text) + 1)]
    monkeypatch.setattr(fp, "BLOCK", 7)
    fp._powers.cache_clear()
    assert prefix_hashes(text, np.arange(len(text) + 1)).tolist() == want
    fp._powers.cache_clear()


def test_longest_common_extension():
    a, b = "abcdefXhij", "abcdefYhij"
    assert [common_extension(lambda i, j: a[i:j] == b[i:j], start, 10) for start in (0, 3, 6, 7)] == [6, 6, 6, 10]


@pytest.mark.parametrize("n", [0, 1, 3, 31, 32, 33, 64, 65, 1000, 20_000])
def test_likeness_follows_the_shared_text(letters, n):
    text = letters[:n]
    assert near(text, text) == 1
    if n < 31:
        return
    other = "Z" * n
    assert near(text, other) == 0 == near(text, "")
    cell = 2 * fp.step_of(n) / n
    for edited, shared in (
        (text[: n - n // 4] + other[: n // 4], 0.75),  # at the end
        (other[: n // 4] + text[n // 4 :], 0.75),  # at the start
        (text[: n // 2] + "Z" + text[n // 2 :], 1),  # an insertion moves the rest
        (text[: n // 3] + "Z" + text[n // 3 + 1 : n // 2] + "Z" + text[n // 2 + 1 :], 1),  # two letters
        (text[: n // 2], 0.5),
    ):
        assert shared - 2 * cell - 1 / n <= near(text, edited) <= shared + 1 / n, (n, shared)


@pytest.mark.parametrize("parts", [1, 2, 40])
def test_every_document_meets_the_next_one(spark, letters, parts):
    rnd = random.Random(2)
    docs = {i * 11: letters[rnd.randrange(9000) :][: rnd.randint(0, 400)] for i in range(60)} | {5: None, 7: "", 8: letters, 700: "x", 701: "x"}
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, key string").repartition(3)
    rows = {r.doc_id: r for r in fingerprint_edits(frame, parts).collect()}
    ids = sorted(docs)
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after, r = docs[i] or "", docs[following] or "", rows[i]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (str(Fingerprint.of(text)), str(Fingerprint.of(edited)))
        assert (r.near_edited, r.near_next) == (near(text, edited), near(text, after))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_chars, r.near_next) for r in fingerprint_edits(docs, 3).collect()) == [(0, 0, 0), (0, 1, 0), (3, 1, 0), (3, 1, 1)]
    assert [r.near_next for r in fingerprint_edits(docs.limit(1), 3).collect()] == [1]
    assert fingerprint_edits(docs.limit(0), 3).collect() == []
