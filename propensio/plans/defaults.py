"""Default parameters of the daily workload and the table loader used by the ready-made queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from propensio.sources.tables import scan_table, table_path

# The natural run date of the snapshot tables: training covers 2026-09-23..2026-10-23, scoring 2026-10-30.
RUN_DATE = dt.date(2026, 11, 1)
MODEL_VERSION = "v20261010"
PREVIOUS_VERSION = "v20260912"
BRAND = "test"
SPLIT_SEED = 2019
SPLIT_SALT = "2019"
SAMPLE_SALT = "sample"
TRAIN_SHARE = 0.7


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the workload's tables, read from ``folder``."""
    return scan_table(spark, table_path(folder, name), "parquet")
