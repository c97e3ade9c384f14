"""Prepare a document table for training: drop junk, drop near copies, mask secrets, pack.

Each stage reads what the one before it kept. Texts without words and documents that the quality
rules reject go first; of each group of near copies one stays; credentials are replaced in the
texts; last, the documents are laid out in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm import jobs, near_duplicates, packing, quality, secrets


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    measured = stored(quality.measure(docs).select("votes"))
    return quality.keep_good(docs, quality.fit(measured))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80%."""
    return near_duplicates.deduplicate(docs, size=5, percent=80)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without credentials in their texts; ``n_chars`` follows the text."""
    masked = secrets.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    cut = stored(packing.cut(docs, jobs.vocabulary("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS, end_id=0))
    return packing.pack(cut, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = jobs.working_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
