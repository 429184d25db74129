"""Erase users who closed their account from stored tables that are partitioned by day."""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.sources import tables
from propensio.sources.tables import read_or_empty, scan_table
from propensio.spec import PLACEHOLDER_UUID

# copies are stored by day like their targets, so no row has to be shuffled to be put back
write_partitions = partial(tables.write_partitions, grouped=True)

COPY_SCHEMA = "target string, copy string, status string, recorded_at timestamp"
ERASED_SCHEMA = "table_name string, ds date, erased_rows long, kept_rows long"


def plain_id(column: str) -> Column:
    """An id without regard to letter case and outer spaces."""
    return F.lower(F.trim(F.col(column)))


def closed_accounts(users: DataFrame) -> DataFrame:
    """(closed_id) of users whose current rows all say closed; never the placeholder for unknown users."""
    closed = F.coalesce(plain_id("status") == "closed", F.lit(False))
    current = users.where("current_ind = 1").groupBy(plain_id("uuid").alias("closed_id")).agg(F.bool_and(closed).alias("closed"))
    return current.where(F.col("closed") & (F.col("closed_id") != PLACEHOLDER_UUID)).select("closed_id")


def _rows_by_day(table: DataFrame, closed: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Per day, how many rows are of ``closed`` users and how many are not."""
    ids = table.select("ds", plain_id("user_uuid").alias("closed_id"))
    known = ids.join(closed.withColumn("gone", F.lit(True)), "closed_id", "left")
    counts = known.groupBy("ds").agg(F.count("gone").alias("gone"), F.count("*").alias("rows"))
    return {r["ds"]: (r["gone"], r["rows"] - r["gone"]) for r in counts.collect()}


def _record(spark: SparkSession, journal: str, target: str, copy: str, status: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(target, copy, status, now)], COPY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{journal}/copies")


def _replace_from(spark: SparkSession, journal: str, target: str, copy: str) -> None:
    write_partitions(spark.read.parquet(copy), target, "ds")
    _record(spark, journal, target, copy, "replaced")


def _finish_stopped_run(spark: SparkSession, journal: str, target: str) -> None:
    """Put back the rows of days whose replacement was stopped, from the complete copy made before it."""
    copies = read_or_empty(spark, f"{journal}/copies", COPY_SCHEMA).where(F.col("target") == target)
    for r in copies.groupBy("copy").agg(F.bool_or(F.col("status") == "replaced").alias("done")).where("not done").collect():
        _replace_from(spark, journal, target, r["copy"])
        warnings.warn(f"finished a stopped erasure of {target}; its copy {r['copy']} is no longer needed")


def _remove_own_copy(spark: SparkSession, copy: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _erase(spark: SparkSession, target: str, closed: DataFrame, journal: str, days: dict[dt.date, tuple[int, int]]) -> None:
    hit = [ds for ds, (gone, kept) in days.items() if gone and kept]
    table = scan_table(spark, target)
    if hit:
        copy = f"{journal}/kept-{uuid.uuid4().hex}"
        rows = table.where(F.col("ds").isin(hit))
        rows.join(closed, plain_id("user_uuid") == F.col("closed_id"), "left_anti").write.partitionBy("ds").parquet(copy)
        _record(spark, journal, target, copy, "copied")
        _replace_from(spark, journal, target, copy)
        _remove_own_copy(spark, copy)
    for ds in (ds for ds, (gone, kept) in days.items() if gone and not kept):
        table.drop("ds").limit(0).write.mode("overwrite").parquet(f"{target.rstrip('/')}/ds={ds}")


def erase_users(spark: SparkSession, targets: Mapping[str, str], closed: DataFrame, journal: str) -> DataFrame:
    """Delete all rows of ``closed`` users from the tables in ``targets`` (name to path); returns counts per table and day.

    The tables have a ``user_uuid`` and are partitioned by ``ds``. Only days that hold such users are rewritten; a day of which nothing
    is kept becomes empty. What a day keeps is copied to the folder ``journal`` first, so a run that is stopped while it replaces
    days loses nothing: run it again, with the same ``journal`` and before other jobs write to these days, and it starts by putting
    the copied rows in place. A finished run removes its copies, since they would outlive a later erasure. Raises if a
    table still holds an erased user at the end.
    """
    found = []
    for name, target in targets.items():
        _finish_stopped_run(spark, journal, target)
        days = _rows_by_day(scan_table(spark, target), closed)
        _erase(spark, target, closed, journal, days)
        left = sum(gone for gone, _ in _rows_by_day(scan_table(spark, target), closed).values())
        if left:
            raise RuntimeError(f"{target} still holds {left} rows of erased users")
        found += [(name, ds, *counts) for ds, counts in days.items()]
    return spark.createDataFrame(found, ERASED_SCHEMA)
