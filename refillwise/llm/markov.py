"""Hidden Markov language model of words: trained by Baum-Welch, scored by the scaled forward recursion.

A hidden state emits a symbol. A frequent word is a symbol of its own; the
other words share symbols by their last letters, and a symbol emits each of its
words in proportion to the word's count in the training texts. So the model
covers every word with a table of bounded size, while the word counts behind it
grow with the corpus. They never leave the executors: documents are gathered in
chunks with a list of distinct words, the lists meet by word to be counted, and
each chunk gets its words' counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.storage import stored
from refillwise.llm.sums import partition_sums
from refillwise.llm.words import Texts, mix, text_slices

STATES = 6
ROUNDS = 4
ENDINGS = 1024
FREQUENT = 4000
SEGMENT = 128
CHUNK_WORDS = 1_000_000
BUCKET_WORDS = 1_000_000


def _ending_symbols(read: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    last = np.maximum(ends - 3, starts)
    return (read.hashes(last, ends, lower=True) % np.uint64(ENDINGS)).astype(np.uint16)


def _chunk(parts: list[dict]) -> pa.RecordBatch:
    """One row for several slices of texts: their documents, distinct words by falling count, and each token's word."""
    words, back = np.unique(np.concatenate([p["words"] for p in parts]), return_inverse=True)
    learned = np.bincount(back, np.concatenate([p["learned"] for p in parts]), len(words)).astype(np.uint32)
    total = np.bincount(back, np.concatenate([p["total"] for p in parts]), len(words))
    endings = np.zeros(len(words), np.uint16)
    endings[back] = np.concatenate([p["endings"] for p in parts])
    order = np.argsort(-total, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    place, tokens = rank[back], []
    for p in parts:
        tokens.append(place[: len(p["words"])][p["tokens"]])
        place = place[len(p["words"]) :]
    doc_ids = pa.concat_arrays([p["doc_ids"] for p in parts])
    cells = [words[order], learned[order], endings[order], np.concatenate(tokens), *(np.concatenate([p[c] for p in parts]) for c in ("sizes", "train"))]
    columns = [pa.array([int(np.random.default_rng().integers(2**62))]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([c.tobytes()], pa.binary()) for c in cells)], _CHUNK_COLUMNS)


_CHUNK_COLUMNS = ["chunk", "doc_ids", "words", "learned", "endings", "tokens", "sizes", "train"]
_CHUNKS = "chunk long, doc_ids array<long>, words binary, learned binary, endings binary, tokens binary, sizes binary, train binary"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in text_slices(batches):
        read = Texts(batch.column("text"))
        words, at, tokens = np.unique(read.word_hashes(lower=True), return_index=True, return_inverse=True)
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
        learned = np.bincount(tokens[train[read.text_of_word()]], minlength=len(words))
        endings = _ending_symbols(read, read.starts[at], read.ends[at])
        parts.append({
            "doc_ids": batch.column("doc_id"), "words": words, "tokens": tokens, "learned": learned, "endings": endings,
            "total": np.bincount(tokens, minlength=len(words)), "sizes": read.n_words.astype(np.int64), "train": train,
        })
        held += len(tokens)
        if held >= CHUNK_WORDS:
            yield _chunk(parts)
            parts, held = [], 0
    if parts:
        yield _chunk(parts)


def _array(cell: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), kind)


def _word_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """Each chunk's words in ``buckets`` parts, with the words' training counts over all chunks."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *cells in zip(*(batch.column(c) for c in ("chunk", "words", "learned", "endings"))):
                words, learned, endings = (_array(c, k) for c, k in zip(cells, (np.uint64, np.uint32, np.uint16)))
                bucket = mix(words) % np.uint64(buckets)
                parts = [(b, np.flatnonzero(bucket == b)) for b in range(buckets)]
                rows = [(b, *(x[at].tobytes() for x in (words, learned, endings)), at.astype(np.uint32).tobytes()) for b, at in parts if len(at)]
                columns = [pa.array([chunk.as_py()] * len(rows), pa.int64()), *(pa.array(list(c)) for c in zip(*rows))] if rows else []
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["chunk", "bucket", "words", "learned", "endings", "at"])

    def count(table: pa.Table) -> pa.Table:
        cells = [[_array(c, k) for c in table.column(n)] for n, k in (("words", np.uint64), ("learned", np.uint32), ("endings", np.uint16))]
        words, first, back = np.unique(np.concatenate(cells[0]), return_index=True, return_inverse=True)
        counts = np.bincount(back, np.concatenate(cells[1]), len(words)).astype(np.int64)
        ends = np.cumsum([len(c) for c in cells[0]])[:-1]
        own = [c.tobytes() for c in np.split(counts[back], ends)]
        # The bucket's own list of words goes with its first row.
        listed = np.rec.fromarrays([words, counts, np.concatenate(cells[2])[first]], dtype=_WORD)[counts > 0].tobytes()
        return pa.table({"chunk": table.column("chunk"), "at": table.column("at"), "counts": own, "listed": [listed, *[b""] * (len(own) - 1)]})

    dealt = chunks.select("chunk", "words", "learned", "endings").mapInArrow(
        deal, "chunk long, bucket long, words binary, learned binary, endings binary, at binary"
    )
    return dealt.groupBy("bucket").applyInArrow(count, "chunk long, at binary, counts binary, listed binary")


_WORD = [("word", "<u8"), ("count", "<i8"), ("ending", "<u2")]


@dataclass(frozen=True)
class Vocabulary:
    """Totals of the training texts, and the words with a symbol of their own."""

    n_texts: int
    n_tokens: int
    n_types: int
    frequent: np.ndarray
    share: np.ndarray

    @property
    def end(self) -> int:
        return ENDINGS + len(self.frequent)

    def symbols(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return endings
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, ENDINGS + at, endings).astype(np.uint16)


def _vocabulary(counted: DataFrame, n_texts: int, n_words: int) -> Vocabulary:
    least = max(n_words / FREQUENT, 1)
    lists = counted.where("length(listed) > 0").select("listed")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([_array(c, _WORD) for c in batch.column("listed")])
            yield pa.RecordBatch.from_arrays([pa.array(words["word"][words["count"] >= least].view(np.int64))], ["word"])

    # At most FREQUENT words can each make up that share of all.
    frequent = np.sort(lists.mapInArrow(pick, "word long").toArrow().column("word").to_numpy().view(np.uint64))

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for cell in batch.column("listed"):
            words = _array(cell, _WORD)
            rare = ~np.isin(words["word"], frequent)
            total[:ENDINGS] += np.bincount(words["ending"][rare], words["count"][rare] + 1, ENDINGS)
            total[ENDINGS] += len(words)

    sums = partition_sums(lists, ENDINGS + 1, add)
    # One share more is left for words never seen.
    return Vocabulary(n_texts, n_words + n_texts, int(sums[-1]) + (n_texts > 0), frequent, np.concatenate([sums[:-1] + 1, np.ones(len(frequent) + 1)]))


def _sequences(chunks: DataFrame, counted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per chunk: each document's symbols, and the sums over its words that no state changes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name, kind: _array(batch.column(name)[row], kind)
                words, tokens, sizes = cell("words", np.uint64), cell("tokens", np.uint32), cell("sizes", np.int64)
                counts = np.zeros(len(words), np.int64)
                for part in batch.column("parts")[row].values or []:
                    counts[_array(part["at"], np.uint32)] = _array(part["counts"], np.int64)
                symbols = vocabulary.symbols(words, cell("endings", np.uint16))
                log_count = np.log10(counts + 1.0)
                within = np.where(symbols < ENDINGS, log_count - np.log10(vocabulary.share[symbols]), 0.0)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.bincount(owner, x[tokens], len(sizes)) for x in (counts > 0, log_count, within)]
                closed = np.full(len(tokens) + len(sizes), vocabulary.end, np.uint16)
                closed[np.arange(len(tokens)) + owner] = symbols[tokens]
                cells = [pa.array([c.tobytes()], pa.binary()) for c in (closed, sizes + 1, cell("train", bool), np.concatenate(sums))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids").slice(row, 1), *cells], ["doc_ids", "symbols", "sizes", "train", "sums"])

    parts = counted.groupBy("chunk").agg(F.collect_list(F.struct("at", "counts")).alias("parts"))
    joined = chunks.select("chunk", "doc_ids", "words", "endings", "tokens", "sizes", "train").join(parts, "chunk", "left")
    return joined.mapInArrow(run, "doc_ids array<long>, symbols binary, sizes binary, train binary, sums binary")


@dataclass(frozen=True)
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first_guess(cls, frequency: np.ndarray, states: int) -> HiddenMarkovModel:
        """States that stay as they are, each with the overall frequencies slightly changed at random."""
        random = np.random.Generator(np.random.PCG64(3))
        emit = frequency[:, None] * np.exp(0.5 * random.normal(size=(len(frequency), states)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    def expected_counts(self, sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions; rows of symbols, longest first, with their lengths."""
        steps, states = sequences.shape[1], len(self.start)
        active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]
        ahead, scale = [], []
        for t in range(steps):
            now = self.start if not t else ahead[-1][: active[t]] @ self.move
            now = now * self.emit[sequences[: active[t], t]]
            scale.append(now.sum(axis=1, keepdims=True))
            ahead.append(now / scale[-1])
        moves, emitted = np.zeros((states, states)), np.zeros_like(self.emit)
        after = np.ones((len(sequences), states))
        for t in range(steps - 1, -1, -1):
            live = active[t]
            chance = ahead[t] * after[:live]
            for k in range(states):
                emitted[:, k] += np.bincount(sequences[:live, t], chance[:, k], len(self.emit))
            if t:
                weighted = self.emit[sequences[:live, t]] * after[:live] / scale[t]
                moves += ahead[t - 1][:live].T @ weighted
                after[:live] = weighted @ self.move.T
        return np.concatenate([(ahead[0] * after).sum(axis=0), (moves * self.move).ravel(), emitted.ravel()])

    def updated(self, counts: np.ndarray, frequency: np.ndarray) -> HiddenMarkovModel:
        """The model that the counts make most likely, with one more symbol per state spread by overall frequency."""
        states = len(self.start)
        start, move, emit = counts[:states] + 1, counts[states : states * (states + 1)].reshape(states, states) + 1, counts[states * (states + 1) :]
        emit = emit.reshape(-1, states) + frequency[:, None]
        return HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def log10_likelihood(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each sequence; the sequences lie end to end."""
        order = np.argsort(-sizes, kind="stable")
        begin, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
        total, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        live = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
        for t, n in enumerate(live.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[begin[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def _segments(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences cut into rows of at most SEGMENT symbols, longest first."""
    pieces = -(-sizes // SEGMENT)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    begin = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * SEGMENT
    length = np.minimum(sizes[doc] - begin, SEGMENT)
    begin += (np.cumsum(sizes) - sizes)[doc]
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    return symbols[np.minimum(begin[:, None] + np.arange(SEGMENT), len(symbols) - 1)], length


def _train(sequences: DataFrame, vocabulary: Vocabulary, states: int, rounds: int) -> HiddenMarkovModel:
    size = vocabulary.end + 1

    def trained(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for cells in zip(*(batch.column(c) for c in ("symbols", "sizes", "train"))):
            symbols, sizes, train = (_array(c, k) for c, k in zip(cells, (np.uint16, np.int64, bool)))
            yield symbols[np.repeat(train, sizes)], sizes[train]

    def frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for symbols, _ in trained(batch):
            total += np.bincount(symbols, minlength=size)

    rows = sequences.select("symbols", "sizes", "train")
    frequency = partition_sums(rows, size, frequencies) + 1
    frequency /= frequency.sum()
    model = HiddenMarkovModel.first_guess(frequency, states)
    for _ in range(rounds):

        def counts(total: np.ndarray, batch: pa.RecordBatch, model: HiddenMarkovModel = model) -> None:
            for symbols, sizes in trained(batch):
                if len(sizes):
                    segments, lengths = _segments(symbols, sizes)
                    for i in range(0, len(segments), 4096):
                        total += model.expected_counts(segments[i : i + 4096], lengths[i : i + 4096])

        model = model.updated(partition_sums(rows, states + states**2 + states * size, counts), frequency)
    return model


def score_texts(docs: DataFrame, train: F.Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Learn from the rows for which ``train`` holds and score every row.

    Words are read with A-Z as a-z, and each text is closed by an end token.
    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word frequencies) and score
    (log10 probability under the model). A null text counts as empty and has the
    end token alone. Repeated rows each count; without training rows every
    word is unknown and the model is uniform. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    chunks = stored(rows.mapInArrow(_gather, _CHUNKS), "word-chunks")

    def totals(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for words, learned, trained in zip(*(batch.column(c) for c in ("words", "learned", "train"))):
            total += [len(_array(words, np.uint64)), _array(learned, np.uint32).sum(), _array(trained, bool).sum()]

    listed, n_words, n_texts = partition_sums(chunks.select("words", "learned", "train"), 3, totals)
    counted = stored(_word_counts(chunks, int(listed // BUCKET_WORDS) + 1), "word-counts")
    vocabulary = _vocabulary(counted, int(n_texts), int(n_words))
    sequences = stored(_sequences(chunks, counted, vocabulary), "symbol-sequences")
    model = _train(sequences, vocabulary, states, rounds)
    unit = np.log10(vocabulary.n_tokens + vocabulary.n_types + 1)
    known_end = n_texts > 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, *cells in zip(*(batch.column(c) for c in ("doc_ids", "symbols", "sizes", "sums"))):
                symbols, sizes, sums = (_array(c, k) for c, k in zip(cells, (np.uint16, np.int64, float)))
                known, log_count, within = sums.reshape(3, -1)
                base = log_count + np.log10(n_texts + 1) - sizes * unit
                n_known = known.astype(np.int64) + known_end
                train_tokens = np.full(len(sizes), vocabulary.n_tokens)
                columns = [sizes, n_known, train_tokens, base, model.log10_likelihood(symbols, sizes) + within]
                yield pa.RecordBatch.from_arrays([doc_ids.values, *map(pa.array, columns)], _SCORES)

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return sequences.select("doc_ids", "symbols", "sizes", "sums").mapInArrow(score, kinds)


_SCORES = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
