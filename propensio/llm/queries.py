"""The operators with their usual settings over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.llm import (
    bpe, byte_spans, decontaminate, hard_negatives, line_runs, merkle, shards, simhash, token_store, toxicity, warc, whitening, wrappers,
)
from propensio.sources.tables import fresh_location, read_tables


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_tables(spark, folder, [name])[name]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and in which items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return shards.balanced_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, repeated payloads as revisits."""
    path = fresh_location(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False).where("gap is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, radius=2)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    file = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to files and read back: place, number and checksum."""
    path = fresh_location(spark, "token-files")
    dictionary = token_store.write_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_store.read_tokens(spark, path, dictionary, ids=False).drop("ids")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of runs of three or more lines, or of fifty or more words."""
    return line_runs.remove_repeated_lines(_table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, compared with a half-edited version and the next document."""
    return merkle.half_edits(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a network fitted on the labels that are not held out."""
    return toxicity.score(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    return byte_spans.remove_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the four leading components, each scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; the label of every seventh is moved on by one first."""
    rows = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumns({"label": moved, "anchor": F.col("vec_id") % 100 == 0}), "anchor")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, by wrappers inferred from all pages of its host."""
    return wrappers.extract_articles(_table(spark, folder, "pages"))
