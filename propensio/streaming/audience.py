"""Keeping the eligible audience current while rows of the three dimensions stream in.

Each dimension row either qualifies (a current active brand user, an open active subscription, an open
rest period) or never matters, and appended rows never change earlier ones, so the audience is a
function of the qualifying rows seen so far. The three streams are projected to one shape, unioned into
a single query and, per micro-batch:

1. the qualifying rows are appended to a compact state table, partitioned by key bucket and batch id
   (idempotent on replay, like the snapshot ingest);
2. the audience is recomputed for the key buckets the batch touched only, from the state of those
   buckets, and written over those buckets of the audience table with dynamic partition overwrite.

Work per batch is proportional to the touched buckets, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from propensio.operators.audience import OPEN_END_DATE, OPEN_END_KEY
from propensio.sources.tables import write_partitions

USER, SUBSCRIPTION, RESTED = "user", "subscription", "rested"
BUCKET = "key_bucket"
MARKER = "is_marker"
STATE_COLUMNS = ("source", "user_key", "consumer_id", BUCKET)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def qualifying_rows(users: DataFrame, subscriptions: DataFrame, rested: DataFrame, brand: str, buckets: int) -> DataFrame:
    """The qualifying rows of the three dimensions in one shape: source, user_key, consumer_id, bucket."""
    u = users.where(
        (F.col("status") == "active")
        & (F.col("current_ind") == 1)
        & (F.col("user_brand_affiliation") == F.lit(brand))
        & F.col("uuid").isNotNull()
    ).select(F.lit(USER).alias("source"), F.col("true_user_key").cast("bigint").alias("user_key"), F.col("uuid").alias("consumer_id"))
    s = subscriptions.where(
        (F.col("status") == "active") & (F.col("valid_date_end_key") == F.lit(OPEN_END_KEY))
    ).select(F.lit(SUBSCRIPTION).alias("source"), F.col("user_key").cast("bigint"), F.lit(None).cast("string").alias("consumer_id"))
    r = rested.where(
        (F.col("rested_ind") == 1) & (F.col("valid_date_end") == F.lit(OPEN_END_DATE).cast("date"))
    ).select(F.lit(RESTED).alias("source"), F.col("user_key").cast("bigint"), F.lit(None).cast("string").alias("consumer_id"))
    rows = u.unionByName(s).unionByName(r)
    return rows.withColumn(BUCKET, _bucket(F.col("user_key"), buckets))


def audience_of(state: DataFrame) -> DataFrame:
    """Audience rows (consumer_id, bucket) from state rows: users x subscriptions, minus rested keys."""
    users = state.where(F.col("source") == USER).select("user_key", "consumer_id", BUCKET)
    subs = state.where(F.col("source") == SUBSCRIPTION).select("user_key")
    rested = state.where(F.col("source") == RESTED).select("user_key")
    pairs = users.join(subs, "user_key", "inner")
    return pairs.join(rested, "user_key", "left_anti").select("consumer_id", BUCKET)


def current_audience_stream(
    spark: SparkSession,
    users_source: str,
    subscriptions_source: str,
    rested_source: str,
    schemas: tuple[T.StructType, T.StructType, T.StructType],
    state_table: str,
    audience_table: str,
    checkpoint: str,
    brand: str = "test",
    buckets: int = 64,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the audience-maintenance query over the three arriving dimension streams.

    A trigger takes all files that wait, so each touched bucket is rewritten once, or at most
    ``files_per_trigger`` of each stream.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    streams = [
        spark.readStream.schema(schema).options(**limit).parquet(src)
        for src, schema in zip((users_source, subscriptions_source, rested_source), schemas)
    ]
    rows = qualifying_rows(*streams, brand, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [r[BUCKET] for r in batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        write_partitions(batch.withColumn("load_batch", F.lit(int(batch_id)).cast("bigint")), state_table, [BUCKET, "load_batch"], reject_empty=False)
        state = spark.read.parquet(state_table).where(F.col(BUCKET).isin(*touched)).select(*STATE_COLUMNS)
        members = audience_of(state).withColumn(MARKER, F.lit(False))
        # One marker row per touched bucket, so a bucket whose audience became empty is still replaced.
        markers = spark.createDataFrame([(None, b, True) for b in touched], f"consumer_id string, {BUCKET} int, {MARKER} boolean")
        write_partitions(members.unionByName(markers), audience_table, BUCKET, reject_empty=False)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_audience(spark: SparkSession, audience_table: str) -> DataFrame:
    """The maintained audience: one consumer_id row per eligible pair."""
    return spark.read.parquet(audience_table).where(~F.col(MARKER)).select("consumer_id")
