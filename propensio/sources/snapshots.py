"""Loading raw daily snapshot files into the day-partitioned feature table, checking the declared schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.sources.tables import write_partitions
from propensio.spec import user_features_schema

# Stored types a declared column may be read from without changing any value.
_WIDENS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
}


class SnapshotSchemaError(ValueError):
    """A snapshot file lacks a declared column or stores it with an incompatible type."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str = "input") -> None:
    """Raise naming the first declared column that is missing or of an incompatible type."""
    found = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in found:
            raise SnapshotSchemaError(f"{source}: missing column {f.name}")
        ok = _WIDENS.get(type(f.dataType), (type(f.dataType),))
        if not isinstance(found[f.name], ok):
            raise SnapshotSchemaError(
                f"{source}: column {f.name} has type {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def check_files(spark: SparkSession, paths: Sequence[str], declared: T.StructType | None = None) -> None:
    """Check the schema of every file, those inside folders too, against the declared schema.

    Only the files' footers are read, several at a time. The first problem by path is raised.
    """
    declared = declared or user_features_schema()
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    files = sorted(r["path"] for r in listing.load(list(paths)).select("path").collect())
    with ThreadPoolExecutor(16) as pool:
        schemas = pool.map(inheritable_thread_target(spark)(lambda path: spark.read.parquet(path).schema), files)
        for path, actual in zip(files, schemas):
            check_schema(actual, declared, path)


def read_snapshots(spark: SparkSession, paths: Sequence[str], declared: T.StructType | None = None) -> DataFrame:
    """Read snapshot files with the declared schema, after checking each file."""
    declared = declared or user_features_schema()
    check_files(spark, paths, declared)
    return spark.read.schema(declared).parquet(*paths)


def ingest_snapshots(
    spark: SparkSession,
    paths: Sequence[str],
    target: str,
    declared: T.StructType | None = None,
    files_per_day: int | None = None,
) -> list[dt.date]:
    """Load snapshot files into the feature table at ``target``, replacing only the days they hold.

    Every file is checked before anything is written, so a bad file fails the load naming the column
    and leaves the table untouched. Loading the same files twice gives the same table.
    """
    rows = read_snapshots(spark, paths, declared)
    days = [r["ds"] for r in rows.select("ds").distinct().collect()]
    write_partitions(rows, target, "ds", files=files_per_day, reject_empty=False)
    return sorted(days)


def read_feature_table(spark: SparkSession, target: str, declared: T.StructType | None = None) -> DataFrame:
    """The feature table with its declared column order and types."""
    declared = declared or user_features_schema()
    df = spark.read.parquet(target)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
