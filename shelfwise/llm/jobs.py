"""Jobs over the text tables of a source folder: each applies one operator to a whole table.

Every function takes ``(spark, source_dir)``. Results carry ids, counts and digests, so two runs
(or two implementations) can be compared without moving texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm import bpe, chat, class_model, near_duplicates, neighbours, packing, phrases, quality, repair, repeats, secrets, sharding, token_store

SHARDS = 40
SEQUENCE_TOKENS = 2048


def vocabulary(file: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that the cluster shares."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training text, then read the output back and digest it."""
    return chat.read_back(chat.format_conversations(turns))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document and whether it is good enough to train on."""
    measured = stored(quality.measure(table(spark, source_dir, "documents")))
    model = quality.fit(measured)
    failed = quality.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    good = quality.good_probability(model)
    return measured.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & (good >= 0.5)).alias("kept"),
        good.alias("good_probability"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in every document, as counts and spans."""
    found = secrets.scan(table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of 40 shards that share the mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.interleaved_shards(
        table(spark, source_dir, "documents"),
        SHARDS,
        size=(F.octet_length(text) + 16).cast("long"),
        text_crc32=F.crc32(text.cast("binary")),
    )
    return placed.select(
        *["doc_id", "size", "text_crc32"],
        F.lit("rows").alias("law"),
        *["shard", "slot"],
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids as binary shards, then look every document up in them."""
    docs = table(spark, source_dir, "documents")
    folder = working_folder(spark, "token-store")
    token_store.write_store(docs, folder, vocabulary("word_bpe_49k.json"), end_id=2)
    found = token_store.read_documents(spark, folder, docs.select("doc_id"))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents, tokenised, into training sequences of 2048 tokens."""
    docs = table(spark, source_dir, "documents")
    cut = stored(packing.cut(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0))
    return packing.pack(cut, SEQUENCE_TOKENS).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode its ids again, as counts and digests."""
    file = vocabulary("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(table(spark, source_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose two-word shingles agree by 80%, and mark the one that stays."""
    grouped = near_duplicates.group(table(spark, source_dir, "documents"), size=2, percent=80)
    return grouped.withColumn("kept", near_duplicates.kept())


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return neighbours.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is under a class-based language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = class_model.score(table(spark, source_dir, "documents"), learn=~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and sum up what was wrong with each of ``conversations`` (column
    ``conv_id``); those without turns have nothing wrong and need no edits."""
    found = repair.summarise(repair.repair(turns)).withColumn("_conv", F.struct("conv_id")).drop("conv_id")
    every = conversations.select("conv_id").distinct().withColumn("_conv", F.struct("conv_id"))
    joined = every.join(found, "_conv", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that stand in several places from all documents."""
    left = repeats.remove_repeats(table(spark, source_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language in all documents."""
    return phrases.collocations(table(spark, source_dir, "documents"), least=100, best=2000)
