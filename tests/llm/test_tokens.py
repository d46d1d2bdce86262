"""Token files, packing and byte pairs against the tokenizers library, on small texts made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refillwise.llm import encoding
from refillwise.llm.byte_pairs import byte_pair_encoder, decode, encode, round_trip_digests
from refillwise.llm.packing import best_fit, pack
from refillwise.llm.token_files import TokenFile, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t", "Don't, 'tis I'LL. a.b", "İ ΣΣ é é 中文 😀 ½", "a <|endoftext|>x 12ab\x85z # #", "\x00 qzxj kqvzzq", "wörd " * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i % 8, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")


def ids_by_doc(docs, library):
    return {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_token_files_round_trip(spark, docs, library, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(docs, folder, FILE, file_ids=500)
    want, start = [], 0
    for doc_id, ids in sorted(ids_by_doc(docs, library).items()):
        flat = np.array([*ids, 2], "<u4")
        want.append((doc_id, start, len(flat), zlib.crc32(flat)))
        start += len(flat)
    assert sorted(tuple(r) for r in read_token_files(spark, folder).collect()) == want
    files = [TokenFile.map(os.path.join(folder, f)) for f in sorted(os.listdir(folder)) if f.startswith("part-")]
    mapped = [(int(f.doc_ids[i]), f[i].tolist()) for f in files for i in range(len(f))]
    assert mapped == [(i, [*ids, 2]) for i, ids in sorted(ids_by_doc(docs, library).items())]


def test_files_of_a_task_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    docs = spark.range(1100).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    # One document a batch gives one a file. Bytes of the end id may lie outside ASCII.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        write_token_files(docs.coalesce(1), str(tmp_path / "many"), FILE, end_id=200, file_ids=1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = read_token_files(spark, str(tmp_path / "many")).orderBy("doc_id").collect()
    assert len(list((tmp_path / "many").glob("part-*-c1000*"))) > 0
    assert [r.start for r in rows] == [2 * i for i in range(1100)]
    first = TokenFile.map(str(min((tmp_path / "many").glob("part-*"))))
    assert first[0].tolist()[1:] == [200]


def test_a_full_memory_of_words_changes_nothing(library, monkeypatch):
    texts = [" ".join(f"{a}{b}x{a}" for a in "abcdef") for b in "ghijkl"] + [t for t in ODD if t]
    monkeypatch.setattr(encoding, "KNOWN_WORDS", 7)
    encoder = encoding.TextEncoder(FILE)
    for _ in range(2):
        for text in texts:
            ids, sizes = encoder.encode([text, None, text])
            want = library.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == want * 2 and sizes.tolist() == [len(want), 0, len(want)]


def test_no_documents_give_no_tokens(spark, docs, tmp_path):
    write_token_files(docs.limit(0), str(tmp_path / "none"), FILE)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    assert pack(docs.limit(0), FILE).collect() == []


def test_packing_places_every_id_once(docs, library):
    ids = {i: np.array([*x, 2], "<u4") for i, x in ids_by_doc(docs, library).items()}
    sequences, seen = defaultdict(list), defaultdict(int)
    for r in pack(docs, FILE, window=256, shelf_pieces=20).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_best_fit_takes_the_tightest_window():
    rnd = random.Random(2)
    sizes = np.array([rnd.randint(1, 100) for _ in range(300)])
    rooms, want = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        fitting = [r for r in rooms if r >= sizes[i]]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        want[i] = 100 - room
        rooms.append(room - sizes[i])
    number, offset = best_fit(sizes, 100)
    assert offset.tolist() == [want[i] for i in range(300)] and number.max() + 1 == len(rooms)


def test_byte_pairs_equal_the_library(docs, library):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in round_trip_digests(docs, FILE).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    decoded = {r.doc_id: r.text for r in decode(encode(docs, FILE), FILE).collect()}
    assert decoded == {i: library.decode(x, skip_special_tokens=False) for i, x in ids_by_doc(docs, library).items()}


def test_forced_boundaries_part_what_no_token_joins():
    coder = byte_pair_encoder(FILE)
    assert coder.fragments("the") == ["the"]
    assert len(coder.fragments("qzxjkqvzzq")) > 1
