"""Ready-made runs of the storage-writing jobs over a folder of tables.

Each function takes ``(spark, folder)``, runs a job with the workload's defaults into a new location
under the cluster's shared work folder (``spark.checkpoint.dir``), and returns what the job wrote, read
back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from propensio.operators import model as mdl
from propensio.plans import sql_fragments as sq
from propensio.operators.audience import eligible_audience
from propensio.plans import jobs
from propensio.plans.daily import SCORE_DAY_FIXED_WEIGHTS_SQL
from propensio.plans.defaults import BRAND, MODEL_VERSION, PREVIOUS_VERSION, RUN_DATE, load
from propensio.plans.modeling import fit_rows
from propensio.sources import models as store
from propensio.sources.tables import fresh_location, read_partitioned, stabilize
from propensio.spec import COEFFICIENT_SCHEMA, SCORE_SCHEMA

BACKFILL_START = dt.date(2026, 9, 1)
BACKFILL_END = dt.date(2026, 10, 30)


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, folder, "dim_user"),
        load(spark, folder, "dim_subscriber_history"),
        load(spark, folder, "dim_rested_sub_history"),
    )


def _published(spark: SparkSession, folder: str, version: str = MODEL_VERSION) -> mdl.LinearModel:
    return mdl.load_published_model(load(spark, folder, "model_params"), version)


def retrain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain for the run date on a random 1% sample; returns the coefficient partition it wrote."""
    root = fresh_location(spark, "retrain")
    jobs.retrain(load(spark, folder, "user_features"), RUN_DATE, f"{root}/models", f"{root}/coefficients")
    return read_partitioned(spark, f"{root}/coefficients", COEFFICIENT_SCHEMA)


def score_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the scoring day with the newest complete model of a store holding the published version."""
    root = fresh_location(spark, "score")
    published = _published(spark, folder)
    store.save_model(spark, published, f"{root}/models", published.trained_on)
    result = jobs.score_day_job(
        load(spark, folder, "user_features"), *_dims(spark, folder), f"{root}/models", RUN_DATE, f"{root}/scores", BRAND
    )
    return result.scores


def daily_retrain_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain for the run date, then score the scoring day with the new version."""
    root = fresh_location(spark, "daily")
    _, scored = jobs.retrain_and_score(
        load(spark, folder, "user_features"),
        *_dims(spark, folder),
        RUN_DATE,
        f"{root}/models",
        f"{root}/coefficients",
        f"{root}/scores",
    )
    return scored.scores


def rerun_score_day(spark: SparkSession, folder: str) -> DataFrame:
    """Score 2026-10-29, then 2026-10-30 twice; the score table ends with each day once."""
    target = f"{fresh_location(spark, 'rerun')}/scores"
    features = load(spark, folder, "user_features")
    audience = eligible_audience(*_dims(spark, folder), BRAND)
    model = _published(spark, folder)
    for run in (RUN_DATE - dt.timedelta(days=1), RUN_DATE, RUN_DATE):
        jobs.score_and_write(features, audience, model, run, target)
    return read_partitioned(spark, target, SCORE_SCHEMA)


def backfill_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every snapshot day with the published model, per-day deciles, one partition per day."""
    root = fresh_location(spark, "backfill")
    features = load(spark, folder, "user_features")
    audience = eligible_audience(*_dims(spark, folder), BRAND)
    jobs.backfill_scores(
        features, audience, _published(spark, folder), BACKFILL_START, BACKFILL_END, f"{root}/scores", f"{root}/ledger"
    )
    return read_partitioned(spark, f"{root}/scores", SCORE_SCHEMA)


def publish_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save as a new dated version, then load the newest complete version back.

    Returns the loaded version's parameters in the published layout, with its version name.
    """
    root = f"{fresh_location(spark, 'publish')}/models"
    fitted = mdl.fit_logistic(fit_rows(spark, folder))
    store.save_model(spark, fitted, root, RUN_DATE)
    version, loaded = store.load_model(spark, root)
    return mdl.linear_model_from_pipeline(loaded, version, RUN_DATE).to_params(spark)


def retrain_best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Two logistic regressions and a random forest, judged on the same held-out mailed users; the best is published."""
    root = fresh_location(spark, "candidates")
    candidates = [
        jobs.Candidate("logistic"),
        jobs.Candidate("logistic_contacted", contacted_only=True),
        jobs.Candidate("random_forest", classifier=mdl.random_forest()),
    ]
    return jobs.retrain_best(load(spark, folder, "user_features"), RUN_DATE, candidates, f"{root}/models", f"{root}/coefficients")


def roll_out_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Three days scored with the previous version in a new catalog table, then two of them with the current one."""
    name = os.path.basename(fresh_location(spark, "rollout")).replace("-", "_")
    features, audience = load(spark, folder, "user_features"), stabilize(eligible_audience(*_dims(spark, folder), BRAND))
    runs = [RUN_DATE - dt.timedelta(days=i) for i in (2, 1, 0)]
    for version, dates in ((PREVIOUS_VERSION, runs), (MODEL_VERSION, runs[1:])):
        jobs.roll_out(features, audience, _published(spark, folder, version), dates, f"{name}_scores", f"{name}_coefficients")
    return read_partitioned(spark, f"{name}_scores", SCORE_SCHEMA)


def write_coefficient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Log two published versions' coefficients, rewrite the second, and read the history back."""
    target = f"{fresh_location(spark, 'coefficients')}/history"
    params = load(spark, folder, "model_params")
    for version in ("v20260912", MODEL_VERSION, MODEL_VERSION):
        jobs.write_coefficient_history(mdl.coefficient_rows(params, version).drop("feature_index"), target)
    return read_partitioned(spark, target, COEFFICIENT_SCHEMA)


WRITE_COEFFICIENT_HISTORY_SQL = """
SELECT DISTINCT feature AS feats, weight AS coef, abs(weight) AS abs_coef, trained_on AS retrain_date
FROM model_params WHERE model_version IN ('v20260912', 'v20261010')
"""



def _per_day_scores_sql(where: str, version: str = MODEL_VERSION) -> str:
    """Score-table rows of the days matching ``where``, each day ranked on its own."""
    return f"""
WITH {sq.prepared_rows(where)},
{sq.audience_rows()},
matched AS (SELECT p.* FROM prepared p JOIN audience a ON p.user_uuid = a.consumer_id),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM matched),
{sq.fixed_weight_scores("numbered", version)}
SELECT user_uuid, nine_block_segment, total_purchases_30d, total_gp_30d, next_7d_page_views,
  CASE WHEN positive_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, positive_probability,
  {sq.decile_of(partition="PARTITION BY ds")} AS prob_decile, ds
FROM scores
"""


SCORE_DAY_JOB_SQL = SCORE_DAY_FIXED_WEIGHTS_SQL
RERUN_SCORE_DAY_SQL = _per_day_scores_sql("sends_30d > 0 AND ds IN (DATE '2026-10-29', DATE '2026-10-30')")
BACKFILL_SCORES_SQL = _per_day_scores_sql("sends_30d > 0 AND ds BETWEEN DATE '2026-09-01' AND DATE '2026-10-30'")
ROLL_OUT_MODEL_TABLES_SQL = f"""
SELECT * FROM ({_per_day_scores_sql("sends_30d > 0 AND ds = DATE '2026-10-28'", PREVIOUS_VERSION)})
UNION ALL
SELECT * FROM ({_per_day_scores_sql("sends_30d > 0 AND ds IN (DATE '2026-10-29', DATE '2026-10-30')")})
"""
