"""Probability deciles: exact percent-rank buckets at scale, and the approximate cut-point variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.functions import bucket_by_cutpoints
from propensio.operators.ordering import DEFAULT_RANGES, DEFAULT_VALUES_PER_RANGE, prefix_sums

DEFAULT_PROBS: tuple[float, ...] = tuple(round(0.1 * i, 1) for i in range(1, 11))


def decile_thresholds(
    df: DataFrame,
    col: str = "positive_probability",
    buckets: int = 10,
    by: Sequence[str] = (),
    weight: str | None = None,
    ranges: int = DEFAULT_RANGES,
    values_per_range: int = DEFAULT_VALUES_PER_RANGE,
) -> DataFrame:
    """Per group, ``_thresholds``: for k = 1..buckets-1 the smallest value whose decile is at least k.

    The decile of a value with ``less`` rows strictly below it among ``n`` rows is
    ``min(buckets-1, (buckets * less) div (n-1))``, or 0 when ``n = 1``: percent rank, times ten,
    floored, so ties share a decile. A threshold is +infinity when no value reaches that decile.
    The result has ``buckets - 1`` doubles per group, whatever the number of rows.
    """
    by = list(by)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    values = df.groupBy(*by, col).agg(F.sum(w).alias("_rows"))
    ranked = prefix_sums(values, col, ["_rows"], by=by, ranges=ranges, values_per_range=values_per_range)
    top = buckets - 1
    decile = F.when(F.col("total__rows") <= 1, F.lit(0).cast("bigint")).otherwise(
        F.least(F.lit(top).cast("bigint"), F.expr(f"({buckets} * before__rows) div (total__rows - 1)"))
    )
    # Deciles rise with the value, so the threshold of decile k is the smallest value whose decile is >= k.
    firsts = [F.min(F.when(decile >= k, F.col(col).cast("double"))) for k in range(1, buckets)]
    inf = F.lit(float("inf"))
    return ranked.groupBy(*by).agg(F.array(*[F.coalesce(m, inf) for m in firsts]).alias("_thresholds"))


def assign_deciles(
    df: DataFrame,
    col: str = "positive_probability",
    buckets: int = 10,
    by: Sequence[str] = (),
    weight: str | None = None,
    out: str = "prob_decile",
    ranges: int = DEFAULT_RANGES,
    values_per_range: int = DEFAULT_VALUES_PER_RANGE,
) -> DataFrame:
    """Add ``out``: the ascending percent-rank decile of ``col``, computed within each ``by`` group.

    Equal to ``least(9, floor(10 * percent_rank() over (order by col)))`` but without sending every row
    to one task: ranks are taken over distinct values in range pieces, reduced to nine thresholds per
    group, and the thresholds are attached to each row. ``weight`` names a column saying how many rows
    each input row stands for (audience copies), so duplicated users are ranked without being expanded.
    Groups must be few (days): their thresholds are broadcast. The input is read twice; materialise
    it when it is expensive (see ``stabilize``).
    """
    by = list(by)
    th = decile_thresholds(df, col, buckets, by, weight, ranges, values_per_range)
    # One row of nine doubles per group (per day). A shuffle join on so few keys would gather each
    # group into one task, so the thresholds are broadcast.
    joined = df.crossJoin(F.broadcast(th)) if not by else df.join(F.broadcast(th), by, "left")
    decile = F.size(F.filter("_thresholds", lambda t: t <= F.col(col))).cast("bigint")
    return joined.withColumn(out, decile).drop("_thresholds")


def decile_cutpoints(ranked: DataFrame, col: str = "positive_probability", decile: str = "prob_decile") -> DataFrame:
    """Size and probability range of each decile that holds rows."""
    return ranked.groupBy(decile).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(col).alias("min_probability"),
        F.max(col).alias("max_probability"),
    )


def score_quantiles(
    df: DataFrame,
    col: str = "positive_probability",
    probs: Sequence[float] = DEFAULT_PROBS,
    rel_error: float = 1e-4,
) -> DataFrame:
    """Approximate quantile cut points of ``col`` at rank error ``rel_error``: one row per probability."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    cuts = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("_cuts"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_cuts").alias("cut"))
    return cuts.select(F.explode(pairs).alias("_pc")).select(
        F.col("_pc.p").alias("p"), F.col("_pc.cut").alias("cut")
    )


def approximate_deciles(
    df: DataFrame,
    col: str = "positive_probability",
    rel_error: float = 1e-4,
    out: str = "prob_decile",
) -> DataFrame:
    """Deciles from ten approximate cut points: one aggregation and a one-row broadcast, no global sort."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    cuts = df.agg(F.percentile_approx(col, list(DEFAULT_PROBS), accuracy).alias("_cuts"))
    # A single row of ten doubles.
    return (
        df.crossJoin(F.broadcast(cuts))
        .withColumn(out, bucket_by_cutpoints(F.col(col), F.col("_cuts")))
        .drop("_cuts")
    )
