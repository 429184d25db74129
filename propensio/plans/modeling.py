"""Ready-made model queries over a folder of tables: feature vectors, scaling state, fits and comparisons.

The fit rows are the 'train' side of the hashed split of the full training set for the default run
date, without rows holding a non-finite input. Fitting runs Spark ML's distributed solvers; only model
parameters (41 numbers per vector) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.operators import evaluate as ev
from propensio.operators import model as mdl
from propensio.operators import prepare as prep
from propensio.operators import sampling as smp
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import RUN_DATE, load
from propensio.plans.training import HASHED_SPLIT_CTE, TRAINING_SET_CTE
from propensio.plans.training_set import build_training_set, hashed_split
from propensio.spec import DEFAULT_SPEC, LABEL

FIT_KEEP = ["user_uuid", "ds", LABEL]


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return hashed_split(build_training_set(load(spark, folder, "user_features"), RUN_DATE, 1.0))


def fit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train-side rows with every model input finite."""
    train, _ = smp.split_sides(_split(spark, folder))
    return train.where(prep.all_inputs_finite())


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side rows with every model input finite."""
    _, test = smp.split_sides(_split(spark, folder))
    return test.where(prep.all_inputs_finite())


def fitted_logistic(spark: SparkSession, folder: str):
    return mdl.fit_logistic(fit_rows(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's 41 model inputs as one ordered array of doubles."""
    rows = build_training_set(load(spark, folder, "user_features"), RUN_DATE, 1.0)
    return rows.select("user_uuid", "ds", LABEL, mdl.features_array().alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT user_uuid, ds, next_7d_page_views, {sq.input_list()} AS features FROM training
"""

_FINITE_FIT_CTE = f"""{HASHED_SPLIT_CTE},
fit AS (
  SELECT * FROM splitted
  WHERE split = 'train' AND {" AND ".join(f"isfinite(CAST({sq.q(c)} AS DOUBLE))" for c in DEFAULT_SPEC.model_inputs)}
)"""


def feature_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per-input minimum and maximum over the fit rows: the scaling state of the model."""
    return mdl.feature_min_max(fit_rows(spark, folder))


FEATURE_MIN_MAX_SQL = f"WITH {_FINITE_FIT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS feature_index, '{c}' AS feature, "
    f"CAST(min({sq.q(c)}) AS DOUBLE) AS train_min, CAST(max({sq.q(c)}) AS DOUBLE) AS train_max FROM fit"
    for i, c in enumerate(DEFAULT_SPEC.model_inputs)
)


def scale_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of the hashed split scaled by the fit rows' bounds, without clipping."""
    split = _split(spark, folder)
    train = split.where((F.col("split") == "train") & prep.all_inputs_finite())
    return mdl.scale_min_max(train, split).select("user_uuid", "ds", "split", "scaled")


SCALE_MIN_MAX_SQL = f"""
WITH {_FINITE_FIT_CTE},
{"".join(f"b{i} AS (SELECT min(CAST({sq.q(c)} AS DOUBLE)) AS lo, max(CAST({sq.q(c)} AS DOUBLE)) AS hi FROM fit), " for i, c in enumerate(DEFAULT_SPEC.model_inputs))}
z AS (SELECT 1)
SELECT user_uuid, ds, split, [
  {", ".join(f"CASE WHEN (SELECT hi FROM b{i}) = (SELECT lo FROM b{i}) THEN 0.5 ELSE (CAST({sq.q(c)} AS DOUBLE) - (SELECT lo FROM b{i})) / ((SELECT hi FROM b{i}) - (SELECT lo FROM b{i})) END" for i, c in enumerate(DEFAULT_SPEC.model_inputs))}
] AS scaled
FROM splitted
"""


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Weights on the scaled inputs and the intercept of the elastic-net logistic regression."""
    model = mdl.linear_model_from_pipeline(fitted_logistic(spark, folder))
    return model.to_params(spark).select("feature_index", "feature", "weight", "intercept")


def fit_scaler_and_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted scaler and classifier in the published parameter layout, versioned by the run date."""
    version = f"v{RUN_DATE:%Y%m%d}"
    model = mdl.linear_model_from_pipeline(fitted_logistic(spark, folder), version, RUN_DATE)
    return model.to_params(spark)


def predict_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Contacted scoring-day rows scored with a freshly fitted model."""
    model = fitted_logistic(spark, folder)
    rows = prep.scoring_features(load(spark, folder, "user_features"), RUN_DATE)
    return mdl.predict(model, rows, keep=["user_uuid", "ds"])


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side rows scored by a seeded 100-tree random forest fitted on the fit rows."""
    forest = mdl.fit_random_forest(fit_rows(spark, folder))
    return mdl.predict(forest, test_rows(spark, folder), keep=FIT_KEEP).select(*FIT_KEEP, "positive_probability")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both holdout areas for the random forest next to those for the logistic regression."""
    fit = fit_rows(spark, folder)
    test = test_rows(spark, folder)
    models = {"logistic": mdl.fit_logistic(fit), "random_forest": mdl.fit_random_forest(fit)}
    scored = {name: mdl.predict(model, test, keep=[LABEL]) for name, model in models.items()}
    return ev.compare_models(scored, "positive_probability", LABEL)
