"""Quality rules and learned models on small rows made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from refillwise.llm.languages import identify, language_profiles
from refillwise.llm.markov import HiddenMarkovModel, score_texts
from refillwise.llm.quality_model import good_documents, isotonic, score_quality
from refillwise.llm.quality_rules import judge, passing, rule_counts

DOCS = "doc_id long, text string, lang string, source string, score string"
KINDS = {"aa": "the and of with house street there".split(), "bb": "der und ein mit haus straße über".split()}


def sentences(n, seed=0):
    rnd = random.Random(seed)
    langs = [rnd.choice(sorted(KINDS)) for _ in range(n)]
    return [(i, " ".join(rnd.choices(KINDS[lang], k=40)), lang, f"s{i % 3}", None) for i, lang in enumerate(langs)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*sentences(120), (500, None, None, None, None), (501, "", "aa", "s1", None), (501, "12 %", None, "s1", None)], DOCS)


def test_rule_counts(spark):
    window = "a b c d e f g h"
    rows = [(1, f"{window} x {window} é #\nsame line\nsame line\n\n\n", None, "h", None), (2, None, None, None, None), (3, " ".join(map(str, range(30))), None, None, None)]
    got = {r.doc_id: tuple(r)[1:] for r in judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1] == (23, 35, 1, 1, 16, True, False)
    assert got[2] == (0, 0, 0, 0, 0, True, False)
    assert got[3] == (30, 50, 0, 0, 0, False, True)


def plain_counts(text):
    """The five counts of a text, word by word."""
    split = lambda t: [w for w in re.split("[ \\t-\\r]+", t) if w]
    words, lines = split(text), [line for line in text.split("\n") if split(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_count():
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(["a", "b", "é", "|"]) + rnd.choice([" ", " ", "\n", "\t", "", "\u00a0"]) for _ in range(n)) for n in [*range(60), 300, 300, 50_000]]
    texts += [texts[-2], " \n\n ", "\n".join(["one line of the text"] * 5000)]
    got = zip(*(c.tolist() for c in rule_counts(pa.array(texts))))
    assert list(got) == [plain_counts(t) for t in texts]


def test_bad_hosts_lose_all_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 else "too short", None, "bad", None) for i in range(200)]
    rows += [(1000 + i, good, None, "fine", None) for i in range(200)] + [(2000, "too short", None, "small", None), (2001, good, None, "small", None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {*range(1000, 1200), 2001}
    assert {r.doc_id for r in passing(docs).collect()} == kept
    assert passing(docs.limit(0)).collect() == [] and judge(docs.limit(0)).collect() == []


def test_texts_full_of_symbols_fail(spark):
    words = [f"word{i}" for i in range(100)]
    # Noise made up for the test: 30 symbols in 100 words, and 10 in 100, which is still allowed.
    noisy, allowed = (" ".join(w + "|" * (i < n) for i, w in enumerate(words)) for n in (30, 10))
    rows = [(i, noisy if i % 10 else " ".join(words), None, "noise", None) for i in range(200)]
    rows += [(1000 + i, allowed if i % 2 else " ".join(words), None, "fine", None) for i in range(200)] + [(2000, noisy, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {*range(1000, 1200)}
    assert {r.doc_id for r in passing(docs).collect()} == kept


def test_language_of_unseen_texts(spark, docs):
    known, profiles = language_profiles(docs)
    assert known == ["aa", "bb"]
    unseen = sentences(40, seed=9)
    got = {r.doc_id: r for r in identify(spark.createDataFrame(unseen, DOCS), known, profiles).collect()}
    assert all(got[row[0]].lang_pred == row[2] and 0.5 < got[row[0]].score <= 1 for row in unseen)
    assert {r.lang_pred for r in identify(docs.where("doc_id >= 500"), known, profiles).collect()} == {"und"}
    known, profiles = language_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, known, profiles).collect()} == {"und"}


def test_first_language_wins_a_tie(spark):
    same = spark.createDataFrame([(i, "the same words", lang, None, None) for i, lang in enumerate(["xx", "bb", "cc"])], DOCS)
    got = identify(same, *language_profiles(same)).collect()
    assert {r.lang_pred for r in got} == {"bb"} and all(abs(r.score - 1 / 3) < 1e-9 for r in got)


def test_quality_of_unseen_texts(spark):
    rows = [(i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, lang, s, None) for i, text, lang, s, _ in sentences(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(200)] + [(3, None, 0)], "doc_id long, quality int, score int")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(got) == 301 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 4 != 0) for i in range(200, 300))
    assert {r.doc_id for r in good_documents(docs, labels).where("doc_id < 900").collect()} == {i for i in range(300) if i % 4}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_falling_neighbours():
    assert isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_forward_recursion_sums_over_all_state_paths():
    random_ = np.random.default_rng(1)
    rows = lambda *shape: (x := random_.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = HiddenMarkovModel(rows(2), rows(2, 2), rows(2, 5).T)
    sequences = [[0, 3, 1, 4], [2], [4, 4, 0]]
    want = []
    for seq in sequences:
        total = 0.0
        for path in itertools.product(range(2), repeat=len(seq)):
            p = model.start[path[0]] * model.emit[seq[0], path[0]]
            for t in range(1, len(seq)):
                p *= model.move[path[t - 1], path[t]] * model.emit[seq[t], path[t]]
            total += p
        want.append(math.log10(total))
    got = model.log10_likelihood(np.array(sum(sequences, [])), np.array([len(s) for s in sequences]))
    assert np.allclose(got, want)


def test_language_model_beats_word_frequencies(spark, docs):
    rows = score_texts(docs, docs.doc_id % 5 != 0).collect()
    # 96 sentences of 40 words, "12 %" and an empty text, each with its end.
    assert len(rows) == 123 and {r.train_tokens for r in rows} == {96 * 41 + 3 + 1}
    unseen = [r for r in rows if r.doc_id % 5 == 0 and r.n_tokens > 10]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    empty = next(r for r in rows if r.doc_id == 500)
    assert (empty.n_tokens, empty.n_known) == (1, 1) and empty.score < 0
    assert score_texts(docs.limit(0), docs.doc_id > 0).collect() == []
