"""The pipeline on a few documents made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def store(spark, folder, rows):
    docs = spark.createDataFrame([(i, text, None, "host", None if text is None else len(text)) for i, text in rows], DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_only_whole_and_new_documents_are_packed(spark, tmp_path):
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choices("aeioulmnrst", k=6)) for _ in range(80)) for _ in range(30)]
    rows = list(enumerate(texts))
    rows += [(100, texts[1] + " more"), (101, texts[2]), (101, texts[2]), (102, "too short"), (103, None), (104, "")]
    store(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(30))
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_no_documents(spark, tmp_path):
    store(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
