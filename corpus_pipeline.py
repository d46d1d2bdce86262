"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) with the documents that the stage before
has kept. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.llm import jaccard, line_runs, packing, quality_model, quality_rules
from refillwise.llm.queries import documents, labels, tokenizer_file
from refillwise.llm.storage import stored
from refillwise.llm.sums import learned_from


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a bad source."""
    return quality_rules.passing(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality."""
    return quality_model.good_documents(docs, labels(spark, sf_dir).where(learned_from(5, 0)))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs from the texts; a document that loses every word goes."""
    rest = line_runs.without_repeated_lines(docs).where(r"n_deleted = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.expr("if(n_deleted = 0, n_chars, length(text))"))
    return rest.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result being written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
