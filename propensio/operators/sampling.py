"""Sampling and train/test splits: random per row, or repeatable by a hash of chosen keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensio.functions import unit_hash

SPLIT = "split"


def sample_rows(
    df: DataFrame,
    fraction: float = 0.01,
    seed: int | None = None,
    keys: Sequence[str] | None = None,
    salt: str = "sample",
) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``.

    With ``keys`` the choice is a hash of ``salt`` and the keys, so it is repeatable across runs and
    layouts and all copies of a key share one fate; without, it is Spark's per-row random sample.
    """
    if keys:
        return df.where(unit_hash(salt, *keys) < F.lit(float(fraction)))
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def _side(u: Column, train_share: float) -> Column:
    return F.when(u < F.lit(float(train_share)), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 2019,
    keys: Sequence[str] | None = None,
    salt: str = "2019",
) -> DataFrame:
    """Add ``split`` = 'train' or 'test'.

    Random mode draws ``rand(seed)`` per row: one pass, no sort, stable for a given input layout. Hash
    mode uses ``unit_hash(salt, *keys)``, so the assignment survives any change of layout; give the
    sample and the split different salts or the split would depend on the sample.
    """
    share = weights[0] / (weights[0] + weights[1])
    u = unit_hash(salt, *keys) if keys else F.rand(seed)
    return df.withColumn(SPLIT, _side(u, share))


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The train and test sides of a frame with a ``split`` column, without the column."""
    train = df.where(F.col(SPLIT) == "train").drop(SPLIT)
    test = df.where(F.col(SPLIT) == "test").drop(SPLIT)
    return train, test


def split_counts(df: DataFrame) -> DataFrame:
    """Rows on each side of the split: always two rows, 0 for an empty side."""
    counts = df.agg(
        F.count(F.when(F.col(SPLIT) == "train", 1)).alias("train"),
        F.count(F.when(F.col(SPLIT) == "test", 1)).alias("test"),
    )
    sides = F.array(
        F.struct(F.lit("train").alias(SPLIT), F.col("train").cast("bigint").alias("rows")),
        F.struct(F.lit("test").alias(SPLIT), F.col("test").cast("bigint").alias("rows")),
    )
    return counts.select(F.explode(sides).alias("_r")).select("_r.*")


def label_balance(df: DataFrame, label: str = "next_7d_page_views") -> DataFrame:
    """Rows and share of each label value on each side of the split."""
    counts = df.groupBy(SPLIT, F.col(label).cast("bigint").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    side_total = F.sum("rows").over(Window.partitionBy(SPLIT))
    return counts.select(SPLIT, "label", "rows", (F.col("rows") / side_total).alias("share"))


def training_guard(train: DataFrame, finite: Column, label: str = "next_7d_page_views") -> DataFrame:
    """One row: train rows, non-finite rows, fit rows, positives, negatives, and whether a fit makes sense."""
    ok_row = finite
    out = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok_row & (F.col(label) == 1), 1)).alias("positives"),
        F.count(F.when(ok_row & (F.col(label) == 0), 1)).alias("negatives"),
        F.count(F.when(~ok_row, 1)).alias("nonfinite_rows"),
    )
    return out.select(
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.col("nonfinite_rows").cast("bigint"),
        (F.col("rows") - F.col("nonfinite_rows")).cast("bigint").alias("fit_rows"),
        ((F.col("positives") > 0) & (F.col("negatives") > 0)).alias("ok"),
    )
