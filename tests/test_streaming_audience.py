import datetime as dt

from propensio.streaming.audience import current_audience_stream, read_audience

USERS = "user_sk long, true_user_key long, uuid string, status string, current_ind int, user_brand_affiliation string"
SUBS = "sub_history_id long, user_key long, list_name string, status string, valid_date_start_key int, valid_date_end_key int"
RESTED = "rest_id long, user_key long, rested_ind int, valid_date_start date, valid_date_end date"
OPEN = dt.date(9999, 12, 31)


def _append(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _run(spark, root, schemas):
    query = current_audience_stream(
        spark, f"{root}/u", f"{root}/s", f"{root}/r", schemas, f"{root}/state", f"{root}/audience",
        f"{root}/checkpoint", buckets=4,
    )
    query.awaitTermination()
    assert query.exception() is None
    return sorted(r[0] for r in read_audience(spark, f"{root}/audience").collect())


def test_later_rows_add_and_remove_users(spark, scratch):
    schemas = tuple(spark.createDataFrame([], s).schema for s in (USERS, SUBS, RESTED))
    # Dimension rows made up for the test.
    _append(spark, [(1, 1, "a", "active", 1, "test")], USERS, f"{scratch}/u")
    _append(spark, [(10, 1, "daily", "active", 20240101, 99991231)], SUBS, f"{scratch}/s")
    _append(spark, [(20, 9, 1, dt.date(2026, 1, 1), OPEN)], RESTED, f"{scratch}/r")
    assert _run(spark, scratch, schemas) == ["a"]

    _append(spark, [(21, 1, 1, dt.date(2026, 10, 1), OPEN)], RESTED, f"{scratch}/r")
    assert _run(spark, scratch, schemas) == []

    _append(spark, [(2, 2, "b", "active", 1, "test"), (3, 3, "c", "active", 1, "Test")], USERS, f"{scratch}/u")
    _append(spark, [(11, 2, "daily", "active", 20240101, 99991231), (12, 2, "weekly", "active", 20240101, 99991231)], SUBS, f"{scratch}/s")
    assert _run(spark, scratch, schemas) == ["b", "b"]
