from pathlib import Path

import pytest
from pyspark.sql import functions as F

from propensio.sources.snapshots import SnapshotSchemaError, ingest_snapshots, read_feature_table
from propensio.streaming.snapshots import append_batch, arriving_files, ingest_stream


def _day_files(spark, folder, landing, days):
    rows = spark.read.parquet(f"{folder}/user_features.parquet")
    paths = []
    for d in days:
        path = f"{landing}/{d}"
        rows.where(F.col("ds") == d).write.parquet(path)
        paths.append(path)
    return rows, paths


def test_ingest_replaces_only_loaded_days(spark, sf0001, scratch):
    rows, paths = _day_files(spark, sf0001, f"{scratch}/in", ["2026-10-01", "2026-10-02"])
    target = f"{scratch}/table"
    ingest_snapshots(spark, paths, target)
    ingest_snapshots(spark, paths[1:], target)
    got = read_feature_table(spark, target)
    want = rows.where(F.col("ds").isin("2026-10-01", "2026-10-02"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bad_file_names_the_column_and_writes_nothing(spark, sf0001, scratch):
    rows, paths = _day_files(spark, sf0001, f"{scratch}/in", ["2026-10-01"])
    bad = f"{scratch}/in/bad"
    # A snapshot file made up for the test: one required column is missing.
    rows.where(F.col("ds") == "2026-10-02").drop("page_views_7d").write.parquet(bad)
    with pytest.raises(SnapshotSchemaError, match="page_views_7d"):
        ingest_snapshots(spark, paths + [bad], f"{scratch}/table")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/table").count()
    wrong = f"{scratch}/in/wrong"
    # Made up for the test: a count stored as text.
    rows.where(F.col("ds") == "2026-10-03").withColumn("opens_30d", F.col("opens_30d").cast("string")).write.parquet(wrong)
    with pytest.raises(SnapshotSchemaError, match="opens_30d"):
        ingest_snapshots(spark, [wrong], f"{scratch}/table")


def test_stream_stops_on_a_bad_file_naming_the_column(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/user_features.parquet")
    landing = f"{scratch}/landing"
    rows.where(F.col("ds") == "2026-10-01").coalesce(1).write.mode("append").parquet(landing)
    # Made up for the test: an arriving file whose label column is missing.
    rows.where(F.col("ds") == "2026-10-02").drop("next_7d_page_views").coalesce(1).write.mode("append").parquet(landing)
    query = ingest_stream(spark, landing, f"{scratch}/table", f"{scratch}/checkpoint")
    with pytest.raises(Exception, match="next_7d_page_views"):
        query.awaitTermination()


def test_replayed_batch_is_written_once(spark, sf0001, scratch):
    rows, paths = _day_files(spark, sf0001, f"{scratch}/in", ["2026-10-01", "2026-10-02"])
    batch = spark.read.schema(rows.schema).parquet(*paths)
    append_batch(batch, 7, f"{scratch}/table")
    append_batch(batch, 7, f"{scratch}/table")
    append_batch(spark.read.schema(rows.schema).parquet(paths[0]), 8, f"{scratch}/table")
    got = read_feature_table(spark, f"{scratch}/table")
    assert got.count() == batch.count() + rows.where(F.col("ds") == "2026-10-01").count()


def test_one_bad_file_in_a_folder_fails_the_load(spark, sf0001, scratch):
    good = spark.read.parquet(f"{sf0001}/user_features.parquet").limit(50)
    good.coalesce(1).write.parquet(f"{scratch}/in")
    good.drop("page_views_7d").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(SnapshotSchemaError, match="page_views_7d"):
        ingest_snapshots(spark, [f"{scratch}/in"], f"{scratch}/out")


def test_arriving_files_are_named_without_being_read(spark, scratch):
    # Made up for the test: nothing could read rows from this file.
    Path(scratch, "landing").mkdir()
    Path(scratch, "landing", "part-0.parquet").write_text("no snapshot")
    named = []
    stream = arriving_files(spark, f"{scratch}/landing").writeStream.foreachBatch(lambda files, _: named.extend(files.collect()))
    stream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert [r["path"].rsplit("/", 1)[1] for r in named] == ["part-0.parquet"]
