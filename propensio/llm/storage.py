"""Intermediate tables in the cluster's shared folder, so that a lost executor costs a re-read only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.sources.tables import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the folder named by ``spark.checkpoint.dir`` and read it back."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bytes(df: DataFrame, path: str, end: bytes) -> None:
    """Write the one binary column of ``df`` to files at ``path``, one a partition, with ``end`` after each row.

    Spark's own writer commits the files, so a retried task leaves no half-written or doubled file, and any
    store that Spark can write to will do.
    """
    (column,) = df.columns
    writer = df.select(F.col(column).cast("string").alias("value")).write
    writer.option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(path)


def read_bytes(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of every file that ``write_bytes`` left at ``path``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
