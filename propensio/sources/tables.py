"""Reading the warehouse tables and writing day-partitioned outputs that can be rerun safely."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.spec import COEFFICIENT_SCHEMA, SCORE_SCHEMA


class EmptyPartitionError(ValueError):
    """Raised instead of writing an empty frame: an empty overwrite would silently keep stale rows."""


def scan_table(spark: SparkSession, source: str, format: str | None = None) -> DataFrame:
    """Read a table by catalog name, or a path when ``format`` is given or ``source`` looks like one."""
    if format is None and ("/" in source or source.endswith(".parquet")):
        format = "parquet"
    if format is None:
        return spark.table(source)
    return spark.read.format(format).load(source)


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several named Parquet tables from one folder."""
    return {name: scan_table(spark, table_path(folder, name), "parquet") for name in names}


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs keep their intermediate tables there.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can reach. Only a local-mode
    session, where the one machine is the whole cluster, gets a new private folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="propensio-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_partitions(
    df: DataFrame,
    target: str,
    partition_by: str | list[str],
    files: int | None = None,
    schema: T.StructType | None = None,
    reject_empty: bool = True,
    grouped: bool = False,
) -> None:
    """Replace only the partitions present in ``df`` at ``target``, a path or the name of a catalog table.

    Every other partition stays. A table that the catalog doesn't know yet is created, as Parquet.
    Dynamic partition overwrite makes a rerun idempotent: the same day written twice leaves one copy.
    ``files`` spreads the rows round-robin over that many tasks first, so each partition value gets at
    most ``files`` files (hashing on the partition columns instead would send a whole day to one task).
    Without it, a rebalance hint lets adaptive execution group rows of the same partition into few
    tasks (and split a very large partition over several), so a multi-day write does not leave one
    small file per task and day. Rows that are ``grouped``, read from files of one partition value each, are
    written as they lie, without a shuffle.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if reject_empty and df.isEmpty():
        raise EmptyPartitionError(f"refusing to write an empty frame to {target}")
    if files:
        df = df.repartition(files)
    elif not grouped:
        df = df.hint("rebalance", *cols)
    if "/" in target:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(target)
    elif df.sparkSession.catalog.tableExists(target):
        _replace_table_partitions(df, target)
    else:
        df.write.format("parquet").partitionBy(*cols).saveAsTable(target)


def _replace_table_partitions(df: DataFrame, table: str) -> None:
    """Columns are matched by name. For tables, Spark takes the overwrite mode from the session only."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def write_scores(df: DataFrame, target: str, files: int | None = None) -> None:
    """Replace the ``ds`` partitions present in ``df`` of the score table ``target``."""
    write_partitions(df, target, "ds", files=files, schema=SCORE_SCHEMA)


def write_coefficients(df: DataFrame, target: str) -> None:
    """Replace the ``retrain_date`` partition of the coefficient history at ``target``."""
    write_partitions(df, target, "retrain_date", files=1, schema=COEFFICIENT_SCHEMA)


def read_partitioned(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned output back with its declared column order and types."""
    df = scan_table(spark, target)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def wide_plans(spark: SparkSession) -> Iterator[None]:
    """Within this block, preparing rows of many columns is planned quickly and runs as compiled code.

    Spark merges the steps of a plan into one method. The JVM never compiles methods of over 8,000 bytes, and some 45 columns make longer
    ones. Such plans run step by step here, several times faster than as one interpreted method. Nor does the optimizer derive further
    filters from those on computed columns, which takes it minutes for so many.
    """
    settings = {"spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.constraintPropagation.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stabilize(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for several reads and cut its lineage.

    The rows go to the shared folder that the session names for checkpoints (see ``work_root``), so a lost
    executor costs a re-read instead of recomputing every upstream stage.
    """
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
