"""Token ids as flat binary files that training jobs map into memory.

A file holds whole documents in ascending order of doc_id:

    int64   number of documents n
    int64   bytes per id: 2 or 4
    int64   n document ids; the smallest int64 stands for null
    int64   n + 1 offsets into the ids: where each document begins, and the end
    uint    the ids, flat, each document closed by the end id

All numbers are little-endian. Files are named in document order. Offsets start
at 0 in every file; a file's base in the whole corpus is the sum of the ids in
the files before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillwise.llm.encoding import encode_with_end, encoder
from refillwise.llm.storage import stored
from refillwise.llm.words import text_slices

FILE_IDS = 8_000_000
NO_ID = -(2**63)


class TokenFile:
    """One file's documents, read from bytes or, with ``map``, in place from a local file."""

    def __init__(self, data: np.ndarray):
        n, width = (int(x) for x in data[:16].view("<i8"))
        head = 16 + 8 * (2 * n + 1)
        self.doc_ids = data[16 : 16 + 8 * n].view("<i8")
        self.offsets = data[16 + 8 * n : head].view("<i8")
        self.ids = data[head:].view(f"<u{width}")

    @classmethod
    def map(cls, path: str) -> TokenFile:
        return cls(np.memmap(path, np.uint8, "r"))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i] : self.offsets[i + 1]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, file_ids: int = FILE_IDS) -> None:
    """Encode every text and write all documents, in ascending order of doc_id, as token files.

    A null text counts as empty and gives the end id alone. Rows without a
    doc_id come first, and rows that repeat one each count as a document. A
    file takes about ``file_ids`` ids; a longer document has a file of its own.
    Columns other than doc_id and text are ignored. An empty table writes no
    document. Files go through Spark's committer, so a lost executor's part is
    written again and never twice.
    """
    width = 2 if encoder(tokenizer_file).vocabulary_size <= 2**16 else 4
    end = end_id.to_bytes(width, "little")

    def file_of(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        doc_ids = np.concatenate([p[0] for p in parts])
        sizes = np.concatenate([p[1] for p in parts])
        head = np.concatenate([[len(doc_ids), width], doc_ids, [0], np.cumsum(sizes)]).astype("<i8")
        flat = head.tobytes() + b"".join(p[2].astype(f"<u{width}").tobytes() for p in parts)
        # The writer puts the last end id after the row.
        return pa.RecordBatch.from_arrays([pa.array([flat[:-width]], pa.binary())], ["file"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in text_slices(batches):
            ids, bounds = encode_with_end(tokenizer_file, batch.column("text"), end_id)
            if held and held + len(ids) > file_ids:
                yield file_of(parts)
                parts, held = [], 0
            parts.append((batch.column("doc_id").fill_null(NO_ID).to_numpy(), np.diff(bounds), ids))
            held += len(ids)
        if parts:
            yield file_of(parts)

    files = docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(write, "file binary")
    # A row's bytes reach the file as they are; one row makes one file.
    files.select(F.col("file").cast("string")).write.options(encoding="ISO-8859-1", lineSep=end.decode("latin-1"), maxRecordsPerFile=1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                if not len(data := np.frombuffer(content.as_buffer(), np.uint8)):
                    continue
                file = TokenFile(data)
                crcs = [zlib.crc32(file[i].astype("<u4")) for i in range(len(file))]
                doc_id = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                columns = [pa.array([path] * len(file)), doc_id, pa.array(file.offsets[:-1]), pa.array(np.diff(file.offsets)), pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "offset", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    docs = stored(files.mapInArrow(read, "path string, doc_id long, offset long, n_tokens long, ids_crc32 long"), "token-index")
    # One row per file: prefix sums give each file's base.
    totals = docs.groupBy("path").agg(F.sum("n_tokens").alias("n"))
    # part-<task>-<job>-c<file of the task>: as numbers, since c1000 comes after c101.
    task, file = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    base = F.sum("n").over(Window.orderBy(task, file)) - F.col("n")
    return docs.join(totals.select("path", base.alias("base")), "path").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
