"""How far the values of many columns have moved between two sets of rows, in one pass over each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.operators.ranking import assign_deciles
from propensio.sources.tables import stabilize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_index, value, rows): how often each value of each column occurs, counted in a single scan."""
    cells = F.posexplode(F.array(*[F.col(f"`{c}`").cast("double") for c in columns])).alias("feature_index", "value")
    return df.select(cells).groupBy("feature_index", "value").agg(F.count("*").alias("rows"))


def input_drift(reference: DataFrame, current: DataFrame, columns: Sequence[str], share_floor: float = 1e-4) -> DataFrame:
    """(feature_index, feature, bins, stability_index, outside_rows) for each of ``columns``.

    The reference rows are cut into at most ten bins by rank, as scores are cut into deciles, so equal values share a bin.
    A current row falls in the lowest bin whose greatest reference value is not below its own, or else in the highest.
    The stability index sums (c - p) * ln(c / p) over the bins, with c and p the current and the reference share, each
    at least ``share_floor``. ``outside_rows`` are current rows beyond the reference's least and greatest value.
    Values must not be NULL or NaN; infinity is the greatest. A side without rows is an error.
    """
    expected, found = (stabilize(value_counts(df, columns)) for df in (reference, current))
    for side, counts in (("reference", expected), ("current", found)):
        if counts.isEmpty():
            raise ValueError(f"no {side} rows to compare")
    binned = assign_deciles(expected, "value", by=["feature_index"], weight="rows", out="bin")
    bins = binned.groupBy("feature_index", "bin").agg(
        F.max("value").alias("greatest"), F.min("value").alias("least"), F.sum("rows").alias("rows")
    )
    ordered = F.array_sort(F.collect_list(F.struct("bin", "greatest", "rows")))
    bins = bins.groupBy("feature_index").agg(ordered.alias("cut"), F.min("least").alias("least"))

    # a row of at most ten bins per column
    placed = found.join(F.broadcast(bins.select("feature_index", "least", "cut.greatest")), "feature_index")
    below = F.size(F.filter("greatest", lambda edge: edge < F.col("value")))
    outside = (F.col("value") < F.col("least")) | (below == F.size("greatest"))
    placed = placed.groupBy("feature_index", F.least(below, F.size("greatest") - 1).alias("bin")).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(outside, F.col("rows")).otherwise(0)).alias("outside")
    )
    now = placed.groupBy("feature_index").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("now"),
        F.sum("rows").alias("total"),
        F.sum("outside").alias("outside_rows"),
    )

    def total(rows: Column) -> Column:
        return F.aggregate(rows, F.lit(0).cast("long"), lambda a, b: a + b)

    def term(b: Column, i: Column) -> Column:
        p = F.greatest(b["rows"] / total(F.col("cut.rows")), F.lit(share_floor))
        c = F.greatest(F.coalesce(F.try_element_at("now", i), F.lit(0)) / F.col("total"), F.lit(share_floor))
        return (c - p) * F.log(c / p)

    return bins.join(F.broadcast(now), "feature_index").select(
        "feature_index",
        F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("feature_index") + 1).alias("feature"),
        F.size("cut").cast("long").alias("bins"),
        F.aggregate(F.transform("cut", term), F.lit(0.0), lambda a, b: a + b).alias("stability_index"),
        "outside_rows",
    )
