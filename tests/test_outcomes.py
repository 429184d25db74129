"""Replayed retrains, outcomes from later snapshots and curve areas of many days at once."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from propensio.operators import evaluate as ev
from propensio.operators.model import linear_model_from_pipeline
from propensio.operators.outcomes import ENGAGED, mature_outcomes
from propensio.plans.defaults import load
from propensio.plans.evaluation import backtest, calibrated
from propensio.plans.jobs import TrainingGuardError, fit_split, guarded_split

RUN = dt.date(2026, 10, 18)


def _weights(features):
    split, _ = guarded_split(features, RUN, 1.0, random_sample=False, split_keys=["user_uuid", "ds"])
    return linear_model_from_pipeline(fit_split(split, solver={"max_iter": 5}))


@pytest.mark.filterwarnings("ignore:the fit has not converged")
def test_a_replayed_model_is_blind_to_later_days(spark, sf0001):
    features = load(spark, sf0001, "user_features")
    later = F.col("ds") > F.lit(RUN - dt.timedelta(days=9))
    changed = features.withColumn("page_views_7d", F.when(later, F.lit(5)).otherwise(F.col("page_views_7d")))
    assert _weights(features) == _weights(changed.where(~later | (F.col("page_views") > 3)))


@pytest.mark.filterwarnings("ignore:the fit has not converged")
def test_backtest_has_a_row_per_run_date(spark, sf0001):
    features = load(spark, sf0001, "user_features").where(F.col("ds") != "2026-10-09")
    rows = backtest(features, ["2026-10-11", "2026-10-18"], solver={"max_iter": 5}).orderBy("run_date").collect()
    assert [r["evaluated_rows"] > 0 for r in rows] == [False, True]
    assert rows[0]["area_under_roc"] is None and rows[1]["area_under_roc"] > 0.5
    with pytest.raises(TrainingGuardError):
        backtest(features, ["2020-01-01"])


@pytest.mark.filterwarnings("error:the fit has not converged")
def test_replayed_fits_need_few_passes(spark, sf0001):
    rows = backtest(load(spark, sf0001, "user_features"), [RUN], solver={"max_iter": 30}).collect()
    assert rows[0]["area_under_roc"] > 0.5


def test_areas_by_group_equal_those_of_each_group(spark):
    rows = [(d, (i * 7 % 10) / 10, (i * d) % 3 == 0) for d in (1, 2, 3) for i in range(30)] + [(4, 0.5, True)]
    df = spark.createDataFrame(rows, "day int, score double, hit boolean")
    for row in ev.binary_metrics(df, "score", "hit", by=["day"]).collect():
        one = ev.binary_metrics(df.where(F.col("day") == row["day"]), "score", "hit").first()
        assert (row["area_under_roc"], row["area_under_pr"]) == (one["area_under_roc"], one["area_under_pr"])


def test_outcomes_tell_missing_days_from_days_without_views(spark):
    day = dt.date(2026, 10, 1)
    loads = [(0, 1, 9), (1, 1, 4), (1, 2, 5), (1, 2, None), (2, 1, 0), (3, 1, -1), (4, 1, 7), (4, 2, None), (8, 1, 100), (14, 1, 1)]
    rows = [("a", day + dt.timedelta(days=d), dt.datetime(2026, 11, at), v) for d, at, v in loads]
    rows += [(None, day, dt.datetime(2026, 11, 1), 1), ("A", day, dt.datetime(2026, 11, 1), 1)]
    df = spark.createDataFrame(rows + rows[:4], "user_uuid string, ds date, load_ts timestamp, page_views_1d long")
    got = {(r[0], (r[1] - day).days): (r[2], r[3]) for r in mature_outcomes(df, day + dt.timedelta(days=14)).collect()}
    assert got == {("a", 0): (2, 5), ("a", 1): (2, 100), ("a", 2): (1, 100), ("a", 3): (1, 100), ("a", 4): (1, 100), ("A", 0): (0, None)}


def _least_squares(points):
    """The non-decreasing fit at each distinct score, by pooling neighbours that are out of order."""
    pools = []
    for score in sorted({s for s, _ in points}):
        hits = [h for s, h in points if s == score]
        pools.append([sum(hits), len(hits), [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            hit, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + hit, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: hit / n for hit, n, scores in pools for s in scores}


def test_calibration_is_the_least_squares_rise(spark):
    r = random.Random(2)
    points = [(s := r.randrange(40) / 40, r.random() < 0.2 + s / 2) for _ in range(400)]
    known = spark.createDataFrame(points, f"positive_probability double, {ENGAGED} boolean")
    fit = _least_squares(points)
    scores = sorted(fit)
    asked = [*scores, -1.0, 2.0, (scores[3] + scores[4]) / 2]
    want = [fit[s] for s in scores] + [fit[scores[0]], fit[scores[-1]], (fit[scores[3]] + fit[scores[4]]) / 2]
    rows = calibrated(spark.createDataFrame([(s,) for s in asked], "positive_probability double"), known).collect()
    got = {r["positive_probability"]: r["calibrated_probability"] for r in rows}
    assert [got[s] for s in asked] == pytest.approx(want)
    with pytest.raises(ValueError, match="calibrate"):
        calibrated(known, known.limit(0))
