"""Dataset manifest against a tree built level by level, on small rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from refillwise.llm.manifest import build_log, height_of, place, prove, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The top digest and each leaf's siblings, level by level."""
    level, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, node in enumerate(at):
            run = range(node // 3 * 3, min(node // 3 * 3 + 3, len(level)))
            proofs[leaf] += [level[i] for i in run if i != node]
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        at = [node // 3 for node in at]
    return level[0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    sizes = {None: 4, "": 1, "a": 100, "é": 27, "b": 10, "z": 2}
    rows = [(i * 7 % 1009, source, None if i % 5 == 0 else f"x{i}\ny") for source, n in sizes.items() for i in range(n)]
    return sorted(rows, key=lambda r: ((r[1] or "").encode(), r[1] is not None, r[0]))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, rows, levels):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, root string").repartition(5)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    frame = frame.select(
        "doc_id", "source", "text", "root", F.lit(1).alias("size"), F.lit(2).alias("tree"), F.lit(3).alias("block"), row_digest([F.col("doc_id"), F.col("text")]).alias("digest"), row_digest([F.col("doc_id"), text]).alias("present")
    )
    got = {(r.source, r.doc_id): r for r in prove(frame, "source", ["doc_id"], levels).collect()}
    by_source = {}
    for doc, source, body in rows:
        leaf = digest(f"{len(str(doc))}:{doc}" + ("-" if body is None else f"{len(body.encode())}:{body}"))
        by_source.setdefault(source, []).append((doc, body, leaf))
    built = {s: plain_tree([leaf for *_, leaf in docs]) for s, docs in by_source.items()}
    root, upper = plain_tree([top for top, _ in built.values()])
    assert len(got) == len(rows)
    for (source, docs), above in zip(by_source.items(), upper):
        top, proofs = built[source]
        for (doc, body, leaf), proof in zip(docs, proofs):
            r = got[source, doc]
            assert (r.digest, r.subroot, r.root) == (leaf, top, root)
            assert r.proof_sha256 == digest("".join(proof + above))
            assert (r.folded_root == root) == (doc % 2 == 1 or body is None)


def test_an_empty_table_gives_no_rows(spark):
    assert prove(spark.createDataFrame([], "doc_id long, source string, digest string, present string"), "source", ["doc_id"]).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28])
def test_places_follow_from_subtree_sizes(leaves):
    for height in (height_of(leaves), 4):
        level = [digest(str(i)).encode() for i in range(leaves)]
        log = build_log(level, height)
        for depth in range(height + 1):
            for node, want in enumerate(level):
                at = 64 * place(depth, node, leaves, height)
                assert log[at : at + 64] == want
            level = [digest(b"".join(level[i : i + 3]).decode()).encode() for i in range(0, len(level), 3)]
