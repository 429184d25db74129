"""Streaming ingest of snapshot files and rescoring of the days they touch.

Both jobs are Structured Streaming queries over the names of arriving files, processed with ``foreachBatch``:
a batch's files are checked against the declared schema and then read like any table, so that each step reads
only the columns it needs. Each micro-batch is written idempotently: its rows land in partitions
``ds=<day>/load_batch=<batch id>`` through dynamic partition overwrite, so when a batch is replayed after
a failure (the checkpoint had not yet recorded it) the rewrite replaces its own earlier attempt instead
of appending a second copy. Together with the checkpoint this gives exactly-once appends across
restarts, with no transactional table format needed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from propensio.operators.model import LinearModel
from propensio.operators.prepare import scoring_features_all_days
from propensio.plans.scoring import rank_scored, scored_members
from propensio.sources.snapshots import check_files, read_feature_table
from propensio.sources.tables import stabilize, wide_plans, write_partitions
from propensio.spec import SCORE_SCHEMA, user_features_schema

BATCH = "load_batch"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def arriving_files(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The paths of arriving snapshot files as a stream; the files themselves aren't read.

    A trigger takes all files that wait, or the oldest ``files_per_trigger`` of them.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source).select("path")


def read_arrived(files: DataFrame, declared: T.StructType) -> DataFrame:
    """The rows of a micro-batch of ``arriving_files``."""
    return files.sparkSession.read.schema(declared).parquet(*sorted(r["path"] for r in files.collect()))


def batch_files(batch: DataFrame) -> list[str]:
    """The source files a micro-batch was read from (those that waited at its trigger)."""
    return sorted(r[0] for r in batch.select(F.input_file_name()).distinct().collect() if r[0])


def append_batch(batch: DataFrame, batch_id: int, table: str, declared: T.StructType | None = None) -> None:
    """Check each of the batch's files against the declared schema, then write its rows as
    partitions (ds, load_batch=batch_id)."""
    check_files(batch.sparkSession, batch_files(batch), declared or user_features_schema())
    rows = batch.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    write_partitions(rows, table, ["ds", BATCH], reject_empty=False)


def ingest_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    declared: T.StructType | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving snapshot rows to the day-partitioned feature table at ``table`` exactly once."""
    declared = declared or user_features_schema()
    writer = (
        arriving_files(spark, source, files_per_trigger)
        .writeStream.foreachBatch(lambda files, bid: append_batch(read_arrived(files, declared), bid, table, declared))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rescore_days(
    spark: SparkSession,
    table: str,
    days: list,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    score_table: str,
) -> None:
    """Score every stored row of ``days`` again and replace those days in the score table."""
    features = read_feature_table(spark, table).where(F.col("ds").isin(*days))
    with wide_plans(spark):
        scored = stabilize(scored_members(scoring_features_all_days(features), audience, model))
    write_partitions(rank_scored(scored, by_day=True), score_table, "ds", schema=SCORE_SCHEMA, reject_empty=False)


def score_arriving_stream(
    spark: SparkSession,
    source: str,
    table: str,
    score_table: str,
    checkpoint: str,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    declared: T.StructType | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving rows, then rescore each day the batch touched from all of that day's rows.

    A late row therefore replaces its day's scores with ones ranked over the complete day. As a batch holds
    all waiting files, a day that arrives in many files is rescored once a trigger. Both writes of a batch
    are idempotent, so a replayed batch leaves the same tables.
    """
    declared = declared or user_features_schema()

    def handle(files: DataFrame, batch_id: int) -> None:
        batch = read_arrived(files, declared)
        append_batch(batch, batch_id, table, declared)
        days = [r["ds"] for r in batch.select("ds").distinct().collect()]
        if days:
            rescore_days(spark, table, days, audience, model, score_table)

    writer = (
        arriving_files(spark, source, files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
