"""Packing of documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.encoding import encode_with_end
from refillwise.llm.words import text_slices

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SHELF_PIECES = 50_000


class RoomIndex:
    """Open windows by the room left in them, with a segment tree over the room sizes."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window_id: int, room: int) -> None:
        if room:
            self.open[room].append(window_id)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open window with the least room that still holds ``size``, with its room."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece: largest first, each into the tightest open window that holds it."""
    number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    rooms, opened = RoomIndex(window), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take(size)
        if found is None:
            found, opened = (opened, window), opened + 1
        number[i], offset[i] = found[0], window - found[1]
        rooms.put(found[0], found[1] - size)
    return number, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Each document's ids with the end id, cut into full windows and a rest: place, length and checksum."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, bounds = encode_with_end(tokenizer_file, batch.column("text"), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * window
            length = np.minimum(window, sizes[doc] - start)
            at = bounds[doc] + start
            crcs = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length, np.array(crcs, np.int64), sizes[doc]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, shelf_pieces: int = SHELF_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; returns one row per piece.

    A document is its text's ids and the end id; a null text counts as empty.
    Documents longer than the window are first cut into full windows, and only
    the rest is packed. Pieces are dealt evenly into shelves of about
    ``shelf_pieces``, and each shelf is packed by best-fit decreasing, so no task
    sees more than a shelf. Every row of the input is packed, also without a
    doc_id or with a repeated one; other columns are ignored. Columns: doc_id,
    start and length of the piece within the document, ids_crc32 (ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset.
    """
    from refillwise.llm.storage import stored

    pieces = stored(token_pieces(docs, tokenizer_file, window, end_id), "token-pieces")
    shelves = max(1, -(-pieces.count() // shelf_pieces))

    def fill(table: pa.Table) -> pa.Table:
        number, offset = best_fit(table.column("length").to_numpy(), window)
        shelf = table.column("shelf").to_numpy()
        return table.drop_columns(["shelf"]).append_column("sequence_id", pa.array(number * shelves + shelf)).append_column("offset", pa.array(offset))

    shelf = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shelves))
    return pieces.withColumn("shelf", shelf).groupBy("shelf").applyInArrow(fill, f"{PIECE}, sequence_id long, offset long")
