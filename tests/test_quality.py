from pyspark.sql import functions as F

from propensio.operators.quality import latest_snapshot
from propensio.plans import training


def test_latest_snapshot_laws(spark, odd):
    raw = spark.read.parquet(f"{odd}/user_features.parquet")
    out = latest_snapshot(raw)
    pairs = raw.select("user_uuid", "ds").distinct().count()
    assert out.count() == pairs
    assert out.select("user_uuid", "ds").distinct().count() == pairs
    assert out.exceptAll(raw).count() == 0
    latest = raw.groupBy("user_uuid", "ds").agg(F.max("load_ts").alias("m")).withColumnsRenamed({"user_uuid": "u", "ds": "d"})
    on = out["user_uuid"].eqNullSafe(latest["u"]) & (out["ds"] == latest["d"])
    joined = out.join(latest, on, "left").where(~F.col("load_ts").eqNullSafe(F.col("m")))
    assert joined.count() == 0


def test_late_days_cover_every_day(spark, sf001):
    out = training.late_snapshot_days(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/user_features.parquet")
    assert out.count() == raw.select("ds").distinct().count()
    assert out.agg(F.sum("rows")).first()[0] == raw.count()
