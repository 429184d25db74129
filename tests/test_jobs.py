import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensio.operators import model as mdl
from propensio.operators.audience import eligible_audience
from propensio.plans import daily, jobs, training
from propensio.sources import models as store
from propensio.sources.tables import EmptyPartitionError, read_partitioned
from propensio.spec import COEFFICIENT_SCHEMA, SCORE_SCHEMA

RUN = dt.date(2026, 11, 1)


def _inputs(spark, folder):
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("user_features", "dim_user", "dim_subscriber_history", "dim_rested_sub_history", "model_params")}
    audience = eligible_audience(t["dim_user"], t["dim_subscriber_history"], t["dim_rested_sub_history"])
    return t, audience, mdl.load_published_model(t["model_params"], "v20261010")


def test_rewrite_replaces_only_its_day(spark, sf0001, scratch):
    t, audience, model = _inputs(spark, sf0001)
    target = f"{scratch}/scores"
    jobs.score_and_write(t["user_features"], audience, model, RUN - dt.timedelta(days=1), target)
    jobs.score_and_write(t["user_features"], audience, model, RUN, target)
    before = read_partitioned(spark, target, SCORE_SCHEMA).groupBy("ds").count().collect()
    jobs.score_and_write(t["user_features"], audience, model, RUN, target)
    after = read_partitioned(spark, target, SCORE_SCHEMA).groupBy("ds").count().collect()
    assert sorted(before) == sorted(after) and len(after) == 2
    one_day = read_partitioned(spark, target, SCORE_SCHEMA).where(F.col("ds") == RUN - dt.timedelta(days=2))
    assert sorted(one_day.collect()) == sorted(daily.score_day_fixed_weights(spark, sf0001).collect())


def test_empty_day_is_rejected_and_nothing_written(spark, sf0001, scratch):
    t, audience, model = _inputs(spark, sf0001)
    with pytest.raises(EmptyPartitionError):
        jobs.score_and_write(t["user_features"], audience, model, dt.date(2030, 1, 1), f"{scratch}/scores")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/scores").count()


def test_backfill_resumes_to_the_same_table(spark, sf0001, scratch):
    t, audience, model = _inputs(spark, sf0001)
    args = (t["user_features"], audience, model, dt.date(2026, 10, 20), dt.date(2026, 11, 2), f"{scratch}/s", f"{scratch}/l")
    first = jobs.backfill_scores(*args[:4], dt.date(2026, 10, 23), *args[5:], days_per_batch=4)
    assert len(first.written) + len(first.empty) == 4
    rest = jobs.backfill_scores(*args, days_per_batch=4)
    assert sorted(rest.skipped) == sorted(first.written + first.empty)
    assert dt.date(2026, 11, 1) in rest.empty and dt.date(2026, 11, 2) in rest.empty
    got = read_partitioned(spark, f"{scratch}/s", SCORE_SCHEMA)
    full = jobs.backfill_scores(*args[:5], f"{scratch}/s2", f"{scratch}/l2", days_per_batch=14)
    assert not full.skipped
    want = read_partitioned(spark, f"{scratch}/s2", SCORE_SCHEMA)
    assert sorted(got.collect()) == sorted(want.collect())


def test_model_store_versions_and_failed_retrain(spark, sf0001, scratch):
    t, _, model = _inputs(spark, sf0001)
    root = f"{scratch}/models"
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, root)
    v1 = store.save_model(spark, model, root, dt.date(2026, 10, 10))
    one_class = t["user_features"].withColumn("next_7d_page_views", F.lit(0).cast("bigint"))
    with pytest.raises(jobs.TrainingGuardError):
        jobs.retrain(one_class, RUN, root, f"{scratch}/coefs", fraction=1.0)
    assert store.current_version(spark, root)[0] == v1
    retrained = jobs.retrain(t["user_features"], RUN, root, f"{scratch}/coefs", fraction=1.0)
    assert retrained.version == "v20261101" and store.current_version(spark, root)[0] == "v20261101"
    assert retrained.metrics["area_under_roc"] is not None and retrained.counts["fit_rows"] > 0
    assert store.save_model(spark, model, root, RUN) == "v20261101_2"
    jobs.write_coefficient_history(retrained.coefficients, f"{scratch}/coefs")
    coefs = read_partitioned(spark, f"{scratch}/coefs", COEFFICIENT_SCHEMA)
    assert coefs.count() == 41
    assert [r["feats"] for r in retrained.coefficients.collect()] == [r["feats"] for r in coefs.collect()]
    version, loaded = store.load_model(spark, root, v1)
    assert version == v1 and loaded == model


def test_retrain_beats_the_single_count_baseline(spark, sf001, scratch):
    features = spark.read.parquet(f"{sf001}/user_features.parquet")
    result = jobs.retrain(features, RUN, f"{scratch}/models", f"{scratch}/coefs", fraction=1.0)
    m = result.metrics
    assert m["area_under_roc"] >= m["baseline_area_under_roc"] - 0.01
    assert m["area_under_roc"] > 0.68
    assert result.coefficients.count() == 41


def test_retrain_then_score_equals_scoring_with_the_new_version(spark, sf0001, scratch):
    t, _, _ = _inputs(spark, sf0001)
    dims = (t["dim_user"], t["dim_subscriber_history"], t["dim_rested_sub_history"])
    retrained, scored = jobs.retrain_and_score(
        t["user_features"], *dims, RUN, f"{scratch}/m", f"{scratch}/c", f"{scratch}/s", fraction=1.0
    )
    assert retrained is not None and scored.version == retrained.version
    first = scored.scores.collect()
    again = jobs.score_day_job(t["user_features"], *dims, f"{scratch}/m", RUN, f"{scratch}/s2")
    assert again.version == retrained.version
    assert sorted(first, key=str) == sorted(again.scores.collect(), key=str)


def test_failed_coefficient_write_leaves_the_previous_version_current(spark, sf0001, scratch, monkeypatch):
    t, _, model = _inputs(spark, sf0001)
    root, fit = f"{scratch}/models", jobs.mdl.fit_logistic
    monkeypatch.setattr(jobs.mdl, "fit_logistic", lambda rows, spec: fit(rows, spec, max_iter=3))
    before = store.save_model(spark, model, root, dt.date(2026, 12, 1))

    def refuse(*_):
        raise OSError("no space")

    with monkeypatch.context() as m:
        m.setattr(jobs, "write_coefficients", refuse)
        features = t["user_features"]
        dims = [t[n] for n in ("dim_user", "dim_subscriber_history", "dim_rested_sub_history")]
        retrained, scored = jobs.retrain_and_score(features, *dims, RUN, root, f"{scratch}/c", f"{scratch}/s", fraction=1.0)
    assert retrained is None and isinstance(scored.retrain_error, OSError)
    assert scored.version == before == store.current_version(spark, root)[0]
    retrained, scored = jobs.retrain_and_score(features, *dims, RUN, root, f"{scratch}/c", f"{scratch}/s", fraction=1.0)
    assert scored.version == retrained.version != before and scored.retrain_error is None


def test_retrain_on_contacted_rows_with_a_small_solver_budget(spark, sf0001, scratch):
    features = spark.read.parquet(f"{sf0001}/user_features.parquet")
    args = (features, RUN, f"{scratch}/models", f"{scratch}/coefs", 1.0)
    with pytest.warns(UserWarning, match="not converged after 3"):
        everyone = jobs.retrain(*args, solver={"max_iter": 3})
    contacted = jobs.retrain(*args, solver={"max_iter": 3}, contacted_only=True)
    assert 0 < contacted.counts["train_rows"] < everyone.counts["train_rows"]


def test_retrain_with_another_classifier_publishes_it(spark, sf0001, scratch):
    features = spark.read.parquet(f"{sf0001}/user_features.parquet")
    root, forest = f"{scratch}/models", mdl.random_forest(trees=3, max_depth=3)
    retrained = jobs.retrain(features, RUN, root, f"{scratch}/coefs", 1.0, classifier=forest)
    version, model = store.load_model(spark, root)
    assert version == retrained.version and retrained.coefficients is None
    scored = mdl.predict(model, training.training_set(spark, sf0001), keep=["user_uuid"])
    assert scored.where("positive_probability between 0 and 1").count() == scored.count() > 0
