import datetime as dt

from pyspark.sql import functions as F

from propensio.sources.tables import read_partitioned, wide_plans, write_coefficients
from propensio.spec import COEFFICIENT_SCHEMA


def test_named_table_keeps_its_other_partitions(spark, scratch):
    first, second = dt.date(2026, 10, 1), dt.date(2026, 11, 1)
    rows = spark.createDataFrame([("a", 1.0, 1.0, first), ("a", 2.0, 2.0, second)], COEFFICIENT_SCHEMA)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS models LOCATION '{scratch}/models'")
    try:
        write_coefficients(rows, "models.coefficients")
        again = rows.where(F.col("retrain_date") == second).withColumn("coef", F.lit(3.0))
        for _ in range(2):
            write_coefficients(again, "models.coefficients")
        found = read_partitioned(spark, "models.coefficients", COEFFICIENT_SCHEMA).collect()
        assert sorted((r.retrain_date, r.coef) for r in found) == [(first, 1.0), (second, 3.0)]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    finally:
        spark.sql("DROP DATABASE models CASCADE")


def test_wide_plans_leave_the_session_as_it_was(spark):
    settings = ("spark.sql.codegen.hugeMethodLimit", "spark.sql.constraintPropagation.enabled")
    before = [spark.conf.get(s) for s in settings]
    with wide_plans(spark):
        assert [spark.conf.get(s) for s in settings] == ["8000", "false"]
    assert [spark.conf.get(s) for s in settings] == before
