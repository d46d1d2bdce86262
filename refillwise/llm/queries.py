"""Jobs over a folder of tables: each operator on its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.llm import byte_pairs, fingerprints, jaccard, languages, lexical_search, line_runs, manifest, markov, packing, quality_model, quality_rules, token_files, vectors
from refillwise.llm.sums import learned_from
from refillwise.session import work_folder


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def write_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return their index, read back from the files."""
    folder = work_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, root), folder, tokenizer_file())
    return token_files.read_token_files(spark, folder)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs overlap by nine tenths of their union."""
    return jaccard.near_duplicates(documents(spark, root), width=3, percent=90)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality rule counts and verdict of every document, with its source as host."""
    return quality_rules.judge(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that never saw a seventh of them."""
    docs = documents(spark, root)
    return markov.score_texts(docs, learned_from(7, 2)).withColumn("held_out", ~learned_from(7, 2))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels of four fifths of them."""
    scored = quality_model.score_quality(documents(spark, root), labels(spark, root).where(learned_from(5, 0)))
    return scored.withColumns({"held_out": ~learned_from(5, 0), "predicted": (F.col("score") >= 0.3).cast("int")})


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.round_trip_digests(documents(spark, root), tokenizer_file())


def delete_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    return line_runs.without_repeated_lines(documents(spark, root))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, root)
    known, profiles = languages.language_profiles(docs.where(learned_from(4, 2)))
    return languages.identify(docs, known, profiles).withColumn("held_out", ~learned_from(4, 2))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 4096 tokens."""
    return packing.pack(documents(spark, root), tokenizer_file())


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), 50)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its end, and how alike they are."""
    return fingerprints.fingerprint_edits(documents(spark, root))


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document checked against a manifest of all, after half of them have lost their line breaks."""
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents(spark, root).select(
        "doc_id", "source", manifest.row_digest([*fields, F.col("text")]).alias("digest"), manifest.row_digest([*fields, text]).alias("present")
    )
    return manifest.prove(leaves, "source", ["doc_id", "digest"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
