"""Quality rules per document, and a verdict per host from how often its documents fail them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.storage import stored
from refillwise.llm.words import Texts, repeats, text_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
SALTS = 16
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Rules:
    """Limits in percent of a document's words, and the highest share of failing documents a host may have."""

    least_words: int = 20
    most_repeated: int = 30
    most_symbols: int = 10
    worst_host: float = 0.5


def rule_counts(texts: pa.Array) -> list[np.ndarray]:
    """The counts named in COUNTS for each text."""
    read = Texts(texts)
    characters = read.per_text(~read.space & ((read.data & 0xC0) != 0x80))
    symbols = read.per_text(_SYMBOL[read.data])
    owner, starts, ends = read.lines()
    later = repeats(owner, read.hashes(starts, ends))[1]
    dup_lines = np.bincount(owner[later], minlength=len(read.n_words))
    owner, runs, left = read.runs(WINDOW)
    whole = np.flatnonzero(left >= WINDOW)
    again = whole[repeats(owner[whole], runs[whole])[0]]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    repeated = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=len(read.n_words))
    return [read.n_words, characters, symbols, dup_lines, repeated]


def _failures(rules: Rules) -> dict[str, F.Column]:
    short = f"n_words < {rules.least_words} or 100 * n_repeat_words > {rules.most_repeated} * n_words"
    return {"base_failed": F.expr(short), "failed": F.expr(f"{short} or 100 * n_symbols > {rules.most_symbols} * n_words")}


def document_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document row: doc_id, host and the counts of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [batch.column("doc_id"), batch.column("host"), *map(pa.array, rule_counts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", *COUNTS])

    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    return rows.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_rates(rows: DataFrame) -> DataFrame:
    """Per host: documents, failed documents, and the failure rate shrunk towards the rate over all hosts.

    The beta prior has the mean of all documents and the spread of the hosts'
    own rates (by moments). A host with few documents therefore needs the
    evidence of more to be judged bad.
    """
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    total = hosts.agg(
        F.sum("n").alias("n"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"), F.sum(F.expr("n_failed * n_failed / n")).alias("squares")
    ).first()
    n, mean = total.n or 1, (total.failed or 0) / (total.n or 1)
    binomial = mean * (1 - mean)
    # Variance of host rates, weighted by documents, less what chance alone gives.
    between = max((total.squares or 0) / n - mean**2 - binomial * (total.hosts or 0) / n, 0.0)
    strength = min(max(binomial / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return hosts.withColumn("rate", (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))


def _of_bad_hosts(rows: DataFrame, host: str, salt: F.Column, rates: DataFrame, rules: Rules) -> DataFrame:
    """Add bad_host; each bad host is repeated per salt, so that a large host's rows spread over tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    bad = rates.where(F.col("rate") > rules.worst_host).select(F.col("host").alias("_host"), salts.alias("_salt"), F.lit(True).alias("_bad"))
    joined = rows.join(bad, (F.col(host).cast("string") == F.col("_host")) & (F.pmod(salt, F.lit(SALTS)) == F.col("_salt")), "left")
    return joined.withColumn("_bad", F.coalesce("_bad", F.lit(False))).drop("_host", "_salt")


def judge(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """Per document row: doc_id, the five counts, base_failed and kept.

    A document goes if it has too few words, too many of them in repeated
    8-word windows or too many symbols, or if its host's shrunk failure rate is
    too high. A null text has no words and fails. A null host gets no verdict.
    Every input row is judged, also without a doc_id or with a repeated one;
    other columns are ignored.
    """
    rows = stored(document_counts(docs, host), "rule-counts").withColumns(_failures(rules))
    judged = _of_bad_hosts(rows, "host", F.xxhash64("doc_id"), host_rates(rows), rules)
    return judged.select("doc_id", *COUNTS, "base_failed", F.expr("not failed and not _bad").alias("kept"))


def passing(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    rates = host_rates(document_counts(docs, host).withColumns(_failures(rules)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, _, n_symbols, _, n_repeat = rule_counts(batch.column("text"))
            failed = (n_words < rules.least_words) | (100 * n_repeat > rules.most_repeated * n_words) | (100 * n_symbols > rules.most_symbols * n_words)
            yield batch.filter(pa.array(~failed))

    good = docs.mapInArrow(run, docs.schema)
    return _of_bad_hosts(good, host, F.xxhash64("doc_id"), rates, rules).where("not _bad").drop("_bad")
