"""Choosing among candidate models, and rolling a version out to stored tables."""

import pytest
from pyspark.sql import functions as F

from propensio.operators import model as mdl
from propensio.operators.audience import eligible_audience
from propensio.plans import jobs
from propensio.plans.defaults import MODEL_VERSION, PREVIOUS_VERSION, RUN_DATE, load
from propensio.sources import models as store
from propensio.sources.tables import EmptyPartitionError, read_partitioned
from propensio.spec import COEFFICIENT_SCHEMA, SCORE_SCHEMA

DIMENSIONS = ("dim_user", "dim_subscriber_history", "dim_rested_sub_history")
FEW = {"max_iter": 3}


@pytest.mark.filterwarnings("ignore:the fit has not converged")
def test_the_best_candidate_is_published_and_scores(spark, sf0001, scratch):
    features = load(spark, sf0001, "user_features")
    forest = jobs.Candidate("forest", classifier=mdl.random_forest(trees=5, max_depth=4))
    same = [jobs.Candidate("first", solver=FEW), jobs.Candidate("second", solver=FEW)]
    for candidates in ([*same, forest], [forest]):
        rows = jobs.retrain_best(features, RUN_DATE, candidates, f"{scratch}/models", f"{scratch}/coefficients").collect()
        assert [r["candidate"] for r in rows] == [c.name for c in candidates]
        best = max(r["area_under_roc"] for r in rows)
        assert [r["published"] for r in rows].index(True) == [r["area_under_roc"] for r in rows].index(best)
        assert sum(r["published"] for r in rows) == 1 and len({r["test_rows"] for r in rows}) == 1
    scored = jobs.score_day_job(features, *(load(spark, sf0001, n) for n in DIMENSIONS), f"{scratch}/models", RUN_DATE, f"{scratch}/scores")
    assert scored.version == "v20261101_2" and scored.rows > 0


@pytest.mark.filterwarnings("error:the fit has not converged")
def test_candidates_need_few_passes(spark, sf0001, scratch):
    few = [jobs.Candidate("all", solver={"max_iter": 30}), jobs.Candidate("contacted", True, {"max_iter": 30})]
    rows = jobs.retrain_best(load(spark, sf0001, "user_features"), RUN_DATE, few, f"{scratch}/models", f"{scratch}/coefficients").collect()
    assert sum(r["published"] for r in rows) == 1


def test_unusable_rows_of_one_candidate_stop_the_run(spark, sf0001, scratch):
    features = load(spark, sf0001, "user_features").withColumn("sends_30d", F.lit(0))
    with pytest.raises(jobs.TrainingGuardError):
        jobs.retrain_best(features, RUN_DATE, [jobs.Candidate("all")], f"{scratch}/models", f"{scratch}/coefficients")
    assert store.current_version(spark, f"{scratch}/models") is None


def test_rollout_replaces_its_days_only(spark, sf0001, scratch):
    features, params = load(spark, sf0001, "user_features"), load(spark, sf0001, "model_params")
    audience = eligible_audience(*(load(spark, sf0001, n) for n in DIMENSIONS))
    old, new = (mdl.load_published_model(params, v) for v in (PREVIOUS_VERSION, MODEL_VERSION))
    targets = f"{scratch}/scores", f"{scratch}/coefficients"

    def stored():
        scores = read_partitioned(spark, targets[0], SCORE_SCHEMA).collect()
        return sorted(scores, key=str), read_partitioned(spark, targets[1], COEFFICIENT_SCHEMA).count()

    jobs.roll_out(features, audience, old, ["2026-10-31", "2026-11-01"], *targets)
    before, logged = stored()
    assert logged == 41
    with pytest.raises(EmptyPartitionError, match="2030-01-01"):
        jobs.roll_out(features, audience, new, ["2026-11-01", "2030-01-03"], *targets)
    assert stored() == (before, 41)
    jobs.roll_out(features, audience, new, ["2026-11-01"], *targets)
    after = stored()
    jobs.roll_out(features, audience, new, ["2026-11-01"], *targets)
    assert stored() == after and after[1] == 82
    kept = [[r for r in rows if str(r["ds"]) == "2026-10-29"] for rows in (before, after[0])]
    assert kept[0] == kept[1] and before != after[0]
