"""Data-quality views of the raw snapshot: value profiles, restatements and late loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def feature_quality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, NaNs, infinities, negatives, and min and max over finite values.

    One aggregation over the input computes every count for every column (partial aggregation runs
    map-side); the single result row is then turned into one row per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    structs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        is_double = isinstance(types[c], (T.DoubleType, T.FloatType))
        xd = x.cast("double")
        nan = F.isnan(xd) if is_double else F.lit(False)
        inf = (F.abs(xd) == F.lit(float("inf"))) if is_double else F.lit(False)
        finite = x.isNotNull() & ~nan & ~inf
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"_n{i}"),
            F.count(F.when(nan, 1)).alias(f"_nan{i}"),
            F.count(F.when(inf, 1)).alias(f"_inf{i}"),
            F.count(F.when(finite & (xd < 0), 1)).alias(f"_neg{i}"),
            F.min(F.when(finite, xd)).alias(f"_min{i}"),
            F.max(F.when(finite, xd)).alias(f"_max{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                F.col(f"_nan{i}").cast("bigint").alias("nans"),
                F.col(f"_inf{i}").cast("bigint").alias("infinities"),
                F.col(f"_neg{i}").cast("bigint").alias("negatives"),
                F.col(f"_min{i}").alias("minimum"),
                F.col(f"_max{i}").alias("maximum"),
            )
        )
    return df.agg(*aggs).select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def latest_snapshot(df: DataFrame, keys: Sequence[str] = ("user_uuid", "ds"), order: str = "load_ts") -> DataFrame:
    """One row per key: a row with the greatest ``order``; exact repeats collapse to one.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key with very many rows
    (the placeholder uuid holds about a tenth of each day) is reduced in every task before the shuffle
    instead of being gathered whole into one task as a ranking window would.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.col(order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def late_snapshot_days(df: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per day: stored rows, rows loaded after ``ds + late_after_days`` (by UTC date), latest load time."""
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("load_ts")) / F.lit(86400)).cast("int"))
    late = load_day > F.date_add(F.col("ds"), late_after_days)
    return df.groupBy("ds").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
        F.max("load_ts").alias("max_load_ts"),
    )
