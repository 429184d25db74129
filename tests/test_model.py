import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensio.operators import model as mdl
from propensio.plans import modeling
from propensio.spec import DEFAULT_SPEC, FeatureSpec


def test_scaling_is_not_clipped_and_constant_gives_half(spark):
    spec = FeatureSpec(raw_features=("a", "b"), model_ratios=())
    train = spark.createDataFrame([(float(x), 3.0) for x in range(11)], "a double, b double")
    bounds = mdl.feature_min_max(train, spec)
    packed = bounds.agg(F.array_sort(F.collect_list(F.struct("feature_index", "train_min", "train_max"))).alias("_bounds"))
    new = spark.createDataFrame([(20.0, 9.0), (-5.0, 3.0)], "a double, b double").crossJoin(packed)
    got = [r[0] for r in new.select(mdl.scaled_array("_bounds", spec)).collect()]
    assert got == [[2.0, 0.5], [-0.5, 0.5]]


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    fit = modeling.fit_rows(spark, sf0001).persist()
    return fit, mdl.fit_logistic(fit)


def test_closed_form_equals_transform(spark, sf0001, fitted):
    fit, model = fitted
    linear = mdl.linear_model_from_pipeline(model)
    a = mdl.predict(model, fit, keep=["user_uuid", "ds"]).withColumn("i", F.monotonically_increasing_id())
    b = mdl.predict_fixed(fit, linear, keep=["user_uuid", "ds"]).withColumn("i", F.monotonically_increasing_id())
    pa = [r["positive_probability"] for r in a.orderBy("i").collect()]
    pb = [r["positive_probability"] for r in b.orderBy("i").collect()]
    assert len(pa) == len(pb) > 0
    assert np.allclose(pa, pb, rtol=1e-9, atol=1e-12)


def test_fit_meets_optimality_conditions(spark, fitted):
    fit, model = fitted
    linear = mdl.linear_model_from_pipeline(model)
    pdf = fit.select(*DEFAULT_SPEC.model_inputs, "next_7d_page_views").toPandas()
    X = pdf[list(DEFAULT_SPEC.model_inputs)].to_numpy(float)
    y = pdf["next_7d_page_views"].to_numpy(float)
    lo, hi = np.array(linear.train_min), np.array(linear.train_max)
    S = np.where(hi > lo, (X - lo) / np.where(hi > lo, hi - lo, 1.0), 0.5)
    sigma = S.std(0, ddof=1)
    w, b = np.array(linear.weights), linear.intercept
    p = 1 / (1 + np.exp(-(S @ w + b)))
    lam, alpha = 0.001, 0.7
    grad = S.T @ (p - y) / len(y) + lam * (1 - alpha) * sigma**2 * w
    viol = np.where(w != 0, np.abs(grad + lam * alpha * sigma * np.sign(w)), np.maximum(0, np.abs(grad) - lam * alpha * sigma))
    assert np.all(np.where(sigma == 0, 0, viol) < 1e-5)
    assert abs((p - y).mean()) < 1e-5
    assert np.all(w[sigma == 0] == 0)


def test_fit_needs_few_passes(fitted):
    fit, model = fitted
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        few = mdl.fit_logistic(fit, max_iter=30)
    assert np.allclose(few.weights, mdl.linear_model_from_pipeline(model).weights, atol=1e-6)


def test_a_fit_keeps_its_rows_as_small_matrices(spark):
    spec = FeatureSpec(raw_features=("a", "b"), model_ratios=())
    rows = spark.range(0, 2500, 1, 1).selectExpr("id AS a", "id * 0.5 AS b", f"id % 2 AS {spec.label}")
    blocks = [np.frombuffer(r["block"]).reshape(-1, 3) for r in mdl._fit_blocks(rows, spec).collect()]
    assert [len(b) for b in blocks] == [1000, 1000, 500]
    assert np.array_equal(np.concatenate(blocks), [[i, i / 2, i % 2] for i in range(2500)])


def test_fit_with_constant_inputs_and_without_penalty(spark):
    spec = FeatureSpec(raw_features=("a", "b"), model_ratios=())
    rows = [(float(a), 3.0, int(a % 3 == 0 or a > 6)) for a in range(10)]
    model = mdl.fit_logistic(spark.createDataFrame(rows, f"a double, b double, {spec.label} long"), spec, reg=0.0)
    p = [1 / (1 + np.exp(-(model.intercept + model.weights[0] * a / 9))) for a, _, _ in rows]
    assert model.weights[1] == 0.0
    assert abs(sum(p) - sum(y for *_, y in rows)) < 1e-6
    assert abs(sum(a * (q - y) for (a, _, y), q in zip(rows, p))) < 1e-5


@pytest.mark.parametrize("rows, cores, tasks", [(0, 12, 1), (15_000, 12, 2), (600_000, 12, 12), (6_000_000, 12, 12), (35_000_000, 12, 35)])
def test_a_fit_uses_every_core(rows, cores, tasks):
    assert mdl.fit_partitions(rows, cores) == tasks


def test_published_parameters_round_trip(spark, sf0001):
    params = spark.read.parquet(f"{sf0001}/model_params.parquet")
    linear = mdl.load_published_model(params, "v20261010")
    assert linear.features == DEFAULT_SPEC.model_inputs
    back = mdl.load_published_model(linear.to_params(spark), "v20261010")
    assert back == linear


def test_forest_holds_up_against_the_regression(spark, sf001):
    rows = {(r["model"], r["metric"]): r["value"] for r in modeling.compare_models(spark, sf001).collect()}
    assert len(rows) == 4 and all(0.0 <= v <= 1.0 for v in rows.values())
    assert rows[("random_forest", "area_under_roc")] >= rows[("logistic", "area_under_roc")] - 0.05
