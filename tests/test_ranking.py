import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensio.operators.ranking import approximate_deciles, assign_deciles, score_quantiles


def brute_deciles(values, weights=None):
    """Percent-rank deciles by definition: rank r = 1 + rows strictly below, n rows in all."""
    weights = weights or [1] * len(values)
    n = sum(weights)
    out = []
    for v in values:
        less = sum(w for x, w in zip(values, weights) if x < v)
        out.append(0 if n == 1 else min(9, (10 * less) // (n - 1)))
    return out


def _deciles(spark, values, ranges=512, weights=None, by=None):
    rows = [(i, float(v), (weights[i] if weights else 1), (by[i] if by else 0)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i long, p double, w long, g long")
    out = assign_deciles(df, "p", weight="w" if weights else None, by=["g"] if by else [], ranges=ranges, values_per_range=3)
    return [r["prob_decile"] for r in sorted(out.collect(), key=lambda r: r["i"])]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([0.3], [0]),
        ([0.4] * 4, [0, 0, 0, 0]),
        ([0.1, 0.2, 0.2, 0.2, 0.9], [0, 2, 2, 2, 9]),
        ([0.1, 0.9, 0.9], [0, 5, 5]),
        ([i / 20 for i in range(11)], list(range(10)) + [9]),
    ],
)
def test_decile_examples(spark, values, expected):
    assert _deciles(spark, values) == expected


def test_many_ranges_with_a_hot_value(spark):
    rnd = random.Random(7)
    values = [round(rnd.random(), 3) for _ in range(600)] + [0.5] * 300
    rnd.shuffle(values)
    assert _deciles(spark, values, ranges=16) == brute_deciles(values)


def test_weights_count_as_copies(spark):
    values = [0.1, 0.5, 0.5, 0.7, 0.9]
    weights = [1, 3, 1, 2, 1]
    expanded = [v for v, w in zip(values, weights) for _ in range(w)]
    want = dict(zip(expanded, brute_deciles(expanded)))
    assert _deciles(spark, values, weights=weights) == [want[v] for v in values]


def test_groups_ranked_on_their_own(spark):
    values = [0.1, 0.2, 0.3, 0.9, 0.8, 0.1]
    groups = [0, 0, 0, 1, 1, 1]
    want = brute_deciles(values[:3]) + brute_deciles(values[3:])
    assert _deciles(spark, values, by=groups, ranges=4) == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60), st.integers(2, 40))
def test_property_matches_definition(spark, ints, ranges):
    values = [v / 30 for v in ints]
    assert _deciles(spark, values, ranges=ranges) == brute_deciles(values)


def test_quantile_cuts_and_approximate_deciles(spark):
    rnd = random.Random(3)
    values = sorted(rnd.random() for _ in range(1000))
    df = spark.createDataFrame([(v,) for v in values], "positive_probability double")
    cuts = [r["cut"] for r in score_quantiles(df).orderBy("p").collect()]
    n = len(values)
    for k, c in enumerate(cuts, start=1):
        target = -(-k * n // 10)
        rank = values.index(c) + 1
        assert abs(rank - target) <= 1
    assert cuts == sorted(cuts)
    got = approximate_deciles(df).collect()
    exact = dict(zip(values, brute_deciles(values)))
    assert all(abs(r["prob_decile"] - exact[r["positive_probability"]]) <= 1 for r in got)
