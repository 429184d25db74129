"""Areas under the ROC and precision-recall curves, exact and distributed.

The curve has one point per distinct score, accepting rows with score >= t for each threshold t in
descending order. Every trapezoid depends only on the cumulative true and false positives at its own
threshold and at the one before, and the one before is the cumulative count minus the point's own
counts. So after one aggregation by score (which collapses ties map-side) and the two-level running
totals of ``ordering.prefix_sums``, the areas are plain sums: nothing is sorted globally or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensio.operators.ordering import DEFAULT_ACCURACY, count_below, prefix_sums
from propensio.sources.tables import stabilize


def curve_points(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (within each ``by`` group): ``pos`` and ``neg`` rows at that score."""
    is_pos = (F.col(label).cast("double") == 1.0).cast("bigint")
    return scored.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )


def _with_cumulative(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    ranked = prefix_sums(points, "_s", ["pos", "neg"], by=by, descending=True)
    return ranked.select(
        *by,
        "pos",
        "neg",
        F.col("total_pos").alias("P"),
        F.col("total_neg").alias("N"),
        F.col("before_pos").alias("tp0"),
        F.col("before_neg").alias("fp0"),
        (F.col("before_pos") + F.col("pos")).alias("tp"),
        (F.col("before_neg") + F.col("neg")).alias("fp"),
    )


def _roc_term():
    return F.col("neg") * (F.col("tp") + F.col("tp0"))


def _pr_term():
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev = F.when((F.col("tp0") + F.col("fp0")) == 0, prec).otherwise(F.col("tp0") / (F.col("tp0") + F.col("fp0")))
    return F.col("pos") * (prec + prev) / F.lit(2.0)


def binary_metrics(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row: ``area_under_roc`` (NULL without both classes) and ``area_under_pr`` (NULL without positives).

    With ``by``, one row for each group that has rows, all in one job; groups must be few, such as days.
    The points of the curve are materialised, so ``scored`` is read once.
    """
    cum = _with_cumulative(stabilize(curve_points(scored, score, label, by)), by)
    agg = cum.groupBy(*by).agg(
        F.sum(_roc_term()).alias("roc2"),
        F.sum(_pr_term()).alias("pr"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    return agg.select(
        *by,
        F.when((p > 0) & (n > 0), F.col("roc2") / (F.lit(2.0) * p * n)).alias("area_under_roc"),
        F.when(p > 0, F.col("pr") / p).alias("area_under_pr"),
    )


def area_under_roc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact trapezoid area under the ROC curve; tied scores make one point."""
    return binary_metrics(scored, score, label).select("area_under_roc")


def area_under_pr(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve, starting at the first precision."""
    return binary_metrics(scored, score, label).select("area_under_pr")


def metrics_long(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Both areas as ``(metric, value)`` rows."""
    wide = binary_metrics(scored, score, label)
    pairs = F.array(
        F.struct(F.lit("area_under_roc").alias("metric"), F.col("area_under_roc").alias("value")),
        F.struct(F.lit("area_under_pr").alias("metric"), F.col("area_under_pr").alias("value")),
    )
    return wide.select(F.explode(pairs).alias("_m")).select("_m.*")


def area_under_roc_binned(scored: DataFrame, score: str, label: str, num_bins: int = 1000) -> DataFrame:
    """Area under a ROC curve reduced to at most ``num_bins`` points.

    Thresholds are grouped at approximate quantiles of the scored rows, so no group but that of a single
    score holds many rows, however the scores are spread. The reduced curve has a bounded number of rows,
    so its running totals are one small window. The scores and labels are materialised, so ``scored`` is read once.
    """
    scored = stabilize(scored.select(score, label))
    points = curve_points(scored, score, label)
    probs = [i / num_bins for i in range(1, num_bins)]
    edges = scored.agg(F.percentile_approx(F.col(score).cast("double"), probs, DEFAULT_ACCURACY).alias("_edges"))
    # A single row of at most ``num_bins`` doubles.
    binned = points.crossJoin(F.broadcast(edges)).withColumn(
        "_bin", count_below(F.col("_edges"), F.col("_s"), num_bins - 1)
    )
    bins = binned.groupBy("_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = bins.select(
        "pos", "neg", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(Window.partitionBy()).alias("P"), F.sum("neg").over(Window.partitionBy()).alias("N"),
    ).withColumn("tp0", F.col("tp") - F.col("pos"))
    agg = cum.agg(F.sum(_roc_term()).alias("roc2"), F.first("P").alias("P"), F.first("N").alias("N"))
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    return agg.select(F.when((p > 0) & (n > 0), F.col("roc2") / (F.lit(2.0) * p * n)).alias("area_under_roc"))


def compare_models(scored: dict[str, DataFrame], score: str, label: str) -> DataFrame:
    """Both curve areas for each model's scored test rows, as ``(model, metric, value)`` rows."""
    out = None
    for name, rows in scored.items():
        part = metrics_long(rows, score, label).select(F.lit(name).alias("model"), "metric", "value")
        out = part if out is None else out.unionByName(part)
    return out
