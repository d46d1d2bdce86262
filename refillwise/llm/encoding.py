"""Token ids of many texts with a tokenizer file, each distinct word being encoded once."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from refillwise.llm.words import Texts

KNOWN_WORDS = 1_500_000
KNOWN_IDS = 16 * KNOWN_WORDS
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, laid end to end."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)


def _part_marks(read: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words, a full stop or comma right after a last letter standing alone."""
    last = read.data[read.ends - 1]
    marked = ((last == ord(".")) | (last == ord(","))) & (read.ends - read.starts > 1) & _LETTER[read.data[read.ends - 2]]
    starts, ends = np.repeat(read.starts, 1 + marked), np.repeat(read.ends, 1 + marked)
    mark = np.cumsum(1 + marked)[marked] - 1
    starts[mark] = ends[mark] - 1
    ends[mark - 1] -= 1
    return starts, ends


class TextEncoder:
    """Encodes texts as the tokenizers library does, without special tokens, truncation or padding.

    The tokenizer must drop white space, read A-Z as a-z and part a word from a
    full stop or comma after it, so that a text's ids are those of its words in
    turn. Words are remembered between calls, about KNOWN_WORDS of them at most, in
    flat arrays that take some 40 bytes a word: hashes in ascending order, and where
    each word's ids begin and end.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._forget()
        for text, parts in (("Ab\t\nab cd", "ab ab cd"), ("Words, of.", "words , of .")):
            if self._ids(text) != [i for part in parts.split() for i in self._ids(part)]:
                raise ValueError("this tokenizer's ids depend on white space or case; texts can't be encoded word by word")
        # The model alone encodes a word of letters if the tokenizer's other steps leave such words as they are.
        self._direct = self._ids("tokenizers") == [t.id for t in self.tokenizer.model.tokenize("tokenizers")]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._hashes, self._ends = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._sizes, self._known_ids = np.zeros(0, np.int32), np.zeros(0, np.min_scalar_type(self.vocabulary_size))

    def _ids_of(self, words: list[bytes]) -> list[list[int]]:
        """The ids of single words."""
        found = [None] * len(words)
        rest = []
        for i, word in enumerate(words):
            if self._direct and word.isalpha():
                found[i] = [t.id for t in self.tokenizer.model.tokenize(word.lower().decode())]
            else:
                rest.append(i)
        texts = [words[i].decode("utf-8", "replace") for i in rest]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = encoded.ids
        return found

    def _learn(self, places: np.ndarray, hashes: np.ndarray, words: list[bytes]) -> None:
        """Put words that aren't known yet before those at ``places``."""
        found = self._ids_of(words)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), self._known_ids.dtype, int(sizes.sum()))
        self._hashes = np.insert(self._hashes, places, hashes)
        self._ends = np.insert(self._ends, places, len(self._known_ids) + np.cumsum(sizes))
        self._sizes = np.insert(self._sizes, places, sizes)
        self._known_ids = np.concatenate([self._known_ids, ids])

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text; null counts as empty."""
        read = Texts(texts)
        starts, ends = _part_marks(read)
        hashes, at, word = np.unique(read.hashes(starts, ends, lower=True), return_index=True, return_inverse=True)
        if len(self._hashes) > KNOWN_WORDS or len(self._known_ids) > KNOWN_IDS:
            self._forget()
        place = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self._hashes)
        new[inside] = self._hashes[place[inside]] != hashes[inside]
        spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
        self._learn(place[new], hashes[new], [read.raw[start:end] for start, end in spans])
        place += np.cumsum(new) - new
        sizes = self._sizes[place].astype(np.int64)
        first = self._ends[place] - sizes
        per_word = sizes[word]
        total = np.concatenate([[0], np.cumsum(per_word)])
        ids = self._known_ids[ranges(first[word], per_word)].astype(np.uint32)
        return ids, np.diff(total[np.searchsorted(starts, read.text_start)])


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, kept between the tasks of a Python process."""
    return TextEncoder(tokenizer_file)


def encode_with_end(tokenizer_file: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with ``end_id`` after each, and where each text's ids begin; one more entry ends the last."""
    ids, sizes = encoder(tokenizer_file).encode(texts)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    closed = np.full(bounds[-1], end_id, np.uint32)
    closed[ranges(bounds[:-1], sizes)] = ids
    return closed, bounds
