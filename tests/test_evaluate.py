import random

import pytest
from pyspark.sql import functions as F

from propensio.operators.evaluate import area_under_roc_binned, binary_metrics


def brute_areas(pairs):
    """ROC and PR areas by walking the distinct thresholds in descending order."""
    P = sum(y for _, y in pairs)
    N = len(pairs) - P
    tp = fp = 0
    roc = pr = 0.0
    prev_prec = None
    for t in sorted({s for s, _ in pairs}, reverse=True):
        pos = sum(1 for s, y in pairs if s == t and y == 1)
        neg = sum(1 for s, y in pairs if s == t and y == 0)
        tp0, fp0 = tp, fp
        tp, fp = tp + pos, fp + neg
        roc += (fp - fp0) / N * (tp + tp0) / P / 2 if N and P else 0
        prec = tp / (tp + fp)
        pr += (tp - tp0) / P * (prec + (prev_prec if prev_prec is not None else prec)) / 2 if P else 0
        prev_prec = prec
    return (roc if P and N else None), (pr if P else None)


def _metrics(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs], "s double, y long")
    r = binary_metrics(df, "s", "y").first()
    return r["area_under_roc"], r["area_under_pr"]


def test_example(spark):
    pairs = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    roc, pr = _metrics(spark, pairs)
    assert roc == pytest.approx(0.611111, abs=1e-6)
    assert pr == pytest.approx(0.544444, abs=1e-6)


def test_matches_brute_force_with_ties_and_repeats(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 40) / 40, int(rnd.random() < 0.4)) for _ in range(700)]
    pairs += pairs[:50]
    roc, pr = _metrics(spark, pairs)
    want_roc, want_pr = brute_areas(pairs)
    assert roc == pytest.approx(want_roc, abs=1e-12)
    assert pr == pytest.approx(want_pr, abs=1e-12)


def test_monotone_transform_invariance(spark):
    rnd = random.Random(5)
    pairs = [(rnd.random(), int(rnd.random() < 0.5)) for _ in range(300)]
    a = _metrics(spark, pairs)
    b = _metrics(spark, [(s ** 3 + 2, y) for s, y in pairs])
    assert a[0] == pytest.approx(b[0], abs=1e-12) and a[1] == pytest.approx(b[1], abs=1e-12)


def test_single_class_gives_null(spark):
    assert _metrics(spark, [(0.1, 0), (0.2, 0)]) == (None, None)
    roc, pr = _metrics(spark, [(0.1, 1), (0.2, 1)])
    assert roc is None and pr == pytest.approx(1.0)


def test_binned_within_tolerance(spark):
    rnd = random.Random(9)
    pairs = []
    for _ in range(5000):
        y = int(rnd.random() < 0.3)
        pairs.append((rnd.gauss(0.6 if y else 0.4, 0.2), y))
    df = spark.createDataFrame(pairs, "s double, y long")
    exact = binary_metrics(df, "s", "y").first()["area_under_roc"]
    binned = area_under_roc_binned(df, "s", "y", num_bins=100).first()["area_under_roc"]
    assert abs(binned - exact) <= min(0.005, 0.01 * exact)


def test_binned_area_on_heavy_tailed_scores(spark):
    rows = spark.range(300_000).select(
        F.floor(F.pow(F.rand(3), -1.5) * 3).cast("double").alias("s"), F.rand(4).alias("u")
    ).select("s", (F.col("u") < F.least(F.lit(0.9), F.log1p("s") / 12)).cast("int").alias("y"))
    rows = rows.persist()
    exact = binary_metrics(rows, "s", "y").first()["area_under_roc"]
    assert abs(area_under_roc_binned(rows, "s", "y").first()[0] - exact) < 0.002
