import math

import pytest

from propensio.plans.monitoring import decile_lift, population_stability
from tests.test_ranking import brute_deciles


def test_population_stability_uses_reference_cut_points(spark):
    ref_values = [i / 20 for i in range(20)]
    cur_values = [0.99] * 5 + [0.01] * 5
    ref = spark.createDataFrame([(v,) for v in ref_values], "positive_probability double")
    cur = spark.createDataFrame([(v,) for v in cur_values], "positive_probability double")
    got = {r["prob_decile"]: r for r in population_stability(ref, cur).collect()}
    ref_deciles = brute_deciles(ref_values)
    thresholds = [min((v for v, d in zip(ref_values, ref_deciles) if d >= k), default=math.inf) for k in range(1, 10)]
    cur_deciles = [sum(t <= v for t in thresholds) for v in cur_values]
    for d, row in got.items():
        assert row["reference_share"] == pytest.approx(ref_deciles.count(d) / len(ref_values))
        assert row["current_share"] == pytest.approx(cur_deciles.count(d) / len(cur_values))
        a, b = max(row["reference_share"], 1e-6), max(row["current_share"], 1e-6)
        assert row["psi_term"] == pytest.approx((b - a) * math.log(b / a))


def test_decile_lift(spark):
    rows = [(0, False), (0, True), (9, True), (9, True), (5, False), (5, None), (4, None)]
    df = spark.createDataFrame(rows, "prob_decile long, engaged boolean")
    got = {r["prob_decile"]: r for r in decile_lift(df).collect()}
    assert got[9]["engagement_rate"] == 1.0 and got[9]["lift"] == pytest.approx(1.0 / 0.6)
    assert (got[5]["rows"], got[5]["known_rows"], got[5]["engagement_rate"]) == (2, 1, 0.0)
    assert got[4]["rows"] == 1 and got[4]["engagement_rate"] is None
