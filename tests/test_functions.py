import hashlib
import math

from pyspark.sql import functions as F

from propensio.functions import bucket_by_cutpoints, is_finite, replace_infinite, safe_ratio, sigmoid, unit_hash

INF = float("inf")


def test_safe_ratio_edges(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (3, 2), (None, 2), (-3, 2), (2, None)], "n long, d long")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [0.0, 0.0, 1.5, 0.0, -1.5, 0.0]


def test_replace_infinite_edges(spark):
    df = spark.createDataFrame([(INF,), (-INF,), (float("nan"),), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(replace_infinite("x", 7.0)).collect()]
    assert got[:2] == [7.0, 7.0] and math.isnan(got[2]) and got[3] is None and got[4] == 0.0


def test_is_finite(spark):
    df = spark.createDataFrame([(INF,), (float("nan"),), (None,), (1.0,)], "x double")
    assert [r[0] for r in df.select(is_finite("x")).collect()] == [False, False, False, True]


def test_bucket_by_cutpoints_right_closed(spark):
    cuts = [round(0.1 * i, 1) for i in range(1, 11)]
    df = spark.createDataFrame([(0.0,), (0.1,), (0.11,), (1.0,), (1.5,)], "p double")
    got = [r[0] for r in df.select(bucket_by_cutpoints("p", cuts)).collect()]
    assert got == [0, 0, 1, 9, 9]


def test_bucket_equal_cuts_give_lower_index(spark):
    df = spark.createDataFrame([(0.5,)], "p double")
    assert df.select(bucket_by_cutpoints("p", [0.2, 0.5, 0.5, 0.9])).first()[0] == 1


def test_unit_hash_matches_md5_prefix(spark):
    df = spark.createDataFrame([("u1", "2026-10-01"), (None, "2026-10-02")], "u string, d string")
    df = df.withColumn("d", F.to_date("d"))
    got = [r[0] for r in df.select(unit_hash("2019", "u", "d")).collect()]
    for (u, d), value in zip([("u1", "2026-10-01"), ("U", "2026-10-02")], got):
        digest = hashlib.md5(f"2019|{u}|{d}".encode()).hexdigest()
        assert value == int(digest[:8], 16) / 2**32


def test_sigmoid_limits(spark):
    df = spark.createDataFrame([(INF,), (-INF,), (0.0,)], "m double")
    assert [r[0] for r in df.select(sigmoid("m")).collect()] == [1.0, 0.0, 0.5]
