"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

A merge can only join two neighbouring symbols if some vocabulary token holds
their characters side by side. Where a pair of characters occurs inside no
token, no merge ever crosses: the text is cut there, each fragment is encoded
on its own, and the ids are laid end to end.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from refillwise.llm.encoding import TextEncoder
from refillwise.llm.words import text_slices


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on, in ascending order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


BYTE_CHARACTERS = _byte_characters()


class BytePairEncoder(TextEncoder):
    """Encodes fragments between forced boundaries; for vocabularies with a word-end mark that drop white space."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.word_end = model["end_of_word_suffix"]
        merges = [tuple(m) for m in model["merges"]]
        self._inner = models.BPE(vocab=model["vocab"], merges=merges)
        self._last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.word_end)
        bodies = [token.removesuffix(self.word_end) for token in model["vocab"]]
        self._joined = {pair for body in bodies for pair in zip(body, body[1:])}
        self._pieces = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._seen: dict[str, list[int]] = {}
        super().__init__(tokenizer_file)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.vocabulary_size)]

    def fragments(self, piece: str) -> list[str]:
        """Cut a piece of byte characters where no token holds both neighbours."""
        cuts = [0, *(i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self._joined), len(piece)]
        return [piece[a:b] for a, b in zip(cuts, cuts[1:])]

    def _piece_ids(self, piece: str) -> list[int]:
        *inner, last = self.fragments("".join([BYTE_CHARACTERS[b] for b in piece.encode()]))
        ids = [t.id for fragment in inner for t in self._inner.tokenize(fragment)]
        return ids + [t.id for t in self._last.tokenize(last)]

    def _ids(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._split.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            # Letter by letter, a capital sigma has one small form, also at a word's end.
            for piece in self._pieces.findall(normalize("NFC", part).replace("Σ", "σ").lower()):
                if piece not in self._seen:
                    self._seen[piece] = self._piece_ids(piece)
                ids += self._seen[piece]
        return ids

    def _ids_of(self, words: list[bytes]) -> list[list[int]]:
        if len(self._seen) > 200_000:
            self._seen.clear()
        return [self._ids(word.decode("utf-8", "replace")) for word in words]

    def decode(self, ids: list[int]) -> str:
        """The text of all ids, special tokens included, as the tokenizers library gives it."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def byte_pair_encoder(tokenizer_file: str) -> BytePairEncoder:
    """The encoder of a file, kept between the tasks of a Python process."""
    return BytePairEncoder(tokenizer_file)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document row: doc_id and its ids as array<int>; a null or blank text gives no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, sizes = byte_pair_encoder(tokenizer_file).encode(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of doc_id and ids: doc_id and the decoded text; null ids decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [byte_pair_encoder(tokenizer_file).decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text and return what identifies both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ids_sha256 is that of the decimal ids joined by one space, decoded_sha256
    that of the decoded text in UTF-8. Null texts count as empty, every input
    row gives one row, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pair_encoder(tokenizer_file)
        numbers = [str(i) for i in range(coder.vocabulary_size)]
        for batch in text_slices(batches):
            ids, sizes = coder.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            of_ids, of_text = [], []
            for start, end in zip((ends - sizes).tolist(), ends.tolist()):
                own = ids[start:end].tolist()
                of_ids.append(hashlib.sha256(" ".join([numbers[i] for i in own]).encode()).hexdigest())
                of_text.append(hashlib.sha256(coder.decode(own).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
