"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage reads what the stage before has written, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from propensio.llm import bpe, decontaminate, line_runs, simhash, toxicity
from propensio.sources.tables import fresh_location, scan_table, table_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, fitted on the labels of the folder, does not reject."""
    return toxicity.drop_toxic(docs, scan_table(spark, table_path(sf_dir, "labels"), "parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of three lines or fifty words; whole copies go."""
    return line_runs.keep_first_runs(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked at two bits or fewer."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return decontaminate.drop_contaminated(docs, scan_table(spark, table_path(sf_dir, "benchmark"), "parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, file), file)


STAGES = [
    ("toxicity", filter_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is written before the next stage."""
    docs = scan_table(spark, table_path(sf_dir, "documents"), "parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
