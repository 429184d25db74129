"""Periods of days, mail plans, score reasons and drifting inputs."""

import datetime as dt
import math
import random

import pytest

from propensio.operators import intervals
from propensio.operators.drift import input_drift
from propensio.operators.model import LinearModel, score_reasons
from propensio.plans import campaigns, daily
from propensio.plans.campaigns import mail_plan

START = dt.date(2026, 1, 1)


def _day(i):
    return START + dt.timedelta(days=i)


def test_periods_against_days_counted_one_by_one(spark):
    r = random.Random(5)
    periods = [(r.randrange(6), a := r.randrange(30), a + r.randrange(12)) for _ in range(40)]
    breaks = [(r.randrange(6), a := r.randrange(30), a + r.randrange(4)) for _ in range(12)]
    schema = "key int, start date, stop date"
    df, gaps = (
        intervals.clip(spark.createDataFrame([(k, _day(a), _day(b)) for k, a, b in rows], schema), _day(4), _day(26))
        for rows in (periods, breaks)
    )
    held = {(k, d) for k, a, b in periods for d in range(max(a, 4), min(b, 26))}
    held -= {(k, d) for k, a, b in breaks for d in range(a, b)}
    covered = intervals.covered(df, ["key"], without=gaps).cache()
    found = [(row["key"], (row["start"] - START).days, (row["stop"] - START).days) for row in covered.collect()]
    assert sorted((k, d) for k, a, b in found for d in range(a, b)) == sorted(held)
    assert not {(k, b) for k, _, b in found} & {(k, a) for k, a, _ in found}
    for row in intervals.daily_counts(covered, _day(5), _day(25)).collect():
        d = (row["ds"] - START).days
        today, before = ({k for k, at in held if at == x} for x in (d, d - 1))
        assert (row["held"], row["began"], row["ended"]) == (len(today), len(today - before), len(before - today))


def test_unscored_and_scored_users_make_up_the_audience(spark, sf001):
    unscored = {r["consumer_id"] for r in campaigns.unscored_audience(spark, sf001).collect()}
    scored = {r["user_uuid"] for r in daily.score_day_dedupe(spark, sf001).select("user_uuid").distinct().collect()}
    audience = {r["consumer_id"] for r in daily.eligible_audience(spark, sf001).collect()}
    assert unscored | scored == audience and not unscored & scored


@pytest.mark.parametrize("budget", [1.0, 2.2, 3.0, 7.0])
def test_mail_plan_keeps_the_budget_and_favours_the_likelier(spark, budget):
    r = random.Random(3)
    scores = [(f"u{u}", _day(d), min(9, max(0, u % 10 + r.randrange(-1, 2)))) for u in range(200) for d in range(r.randrange(1, 7))]
    users = spark.createDataFrame([(f"u{u}",) for u in range(250)] + [("u1",)], "consumer_id string")
    plan = mail_plan(users, spark.createDataFrame(scores, "user_uuid string, ds date, prob_decile long"), budget).collect()
    assert len(plan) == 250 and sum(p["weekly_mails"] for p in plan) <= budget * 250
    assert budget < 7 or sum(p["weekly_mails"] for p in plan if p["scored_days"]) == 7 * 200
    ranked = sorted((p["mean_decile"], p["weekly_mails"]) for p in plan if p["scored_days"])
    assert [m for _, m in ranked] == sorted(m for _, m in ranked)
    assert all(p["weekly_mails"] == 1 for p in plan if not p["scored_days"])


def test_mail_plan_refuses_less_than_the_fewest_mails(spark):
    scores = spark.createDataFrame([("a", START, 3)], "user_uuid string, ds date, prob_decile long")
    with pytest.raises(ValueError, match="budget"):
        mail_plan(scores.selectExpr("user_uuid as consumer_id"), scores, 0.5)


def test_reasons_rank_infinite_values_first_and_ties_by_input(spark):
    model = LinearModel(("a", "b", "c", "d"), (0.0,) * 4, (10.0,) * 4, (1.0, -1.0, 0.0, 2.0), 0.0)
    rows = spark.createDataFrame([(1, 0.0, 0.0, 5.0, 1.0), (2, 10.0, 10.0, 5.0, math.inf)], "id int, a double, b double, c double, d double")
    got = {(r["id"], r["reason_rank"]): (r["feature"], r["contribution"]) for r in score_reasons(rows, model, ["id"]).collect()}
    assert got == {
        (1, 1): ("a", -0.5), (1, 2): ("b", 0.5), (1, 3): ("d", 0.0), (2, 1): ("d", math.inf), (2, 2): ("a", 0.5), (2, 3): ("b", -0.5),
    }


def test_drift_needs_rows_on_both_sides(spark):
    some = spark.createDataFrame([(1.0,)], "x double")
    assert input_drift(some, some, ["x"]).first()["stability_index"] == 0
    for pair in ((some, some.limit(0)), (some.limit(0), some)):
        with pytest.raises(ValueError, match="rows to compare"):
            input_drift(*pair, ["x"])
