"""How well models rank users whose outcome is known by now: past retrains replayed, and versions in production."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensio.operators import evaluate as ev
from propensio.operators import model as mdl
from propensio.operators import outcomes
from propensio.operators.audience import eligible_audience, restrict_to_audience
from propensio.operators.prepare import DateLike, as_date, scoring_features
from propensio.operators.ranking import assign_deciles
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import BRAND, MODEL_VERSION, RUN_DATE, load
from propensio.plans.jobs import fit_split, guarded_split
from propensio.sources.tables import stabilize, wide_plans
from propensio.spec import DEFAULT_SPEC, FeatureSpec

BACKTEST_RUN_DATES = (dt.date(2026, 10, 11), dt.date(2026, 10, 18), dt.date(2026, 10, 25))
PERFORMANCE_DAYS = (dt.date(2026, 9, 10), dt.date(2026, 10, 23))
LAST_LOADED_DAY = dt.date(2026, 10, 30)
BASELINE = "page_views_7d"


def backtest(
    features: DataFrame,
    run_dates: Sequence[DateLike],
    spec: FeatureSpec = DEFAULT_SPEC,
    baseline: str = BASELINE,
    fraction: float = 1.0,
    solver: dict[str, float] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """One row per run date: how a model trained on that date's window ranks the contacted users of the day it scores.

    Each model sees its own window only, which ends nine days before its run date. The split is by a hash of user
    and day, so later rows can't change which rows a model is fitted on. Nothing is stored: model versions and score
    tables stay as they are. A date without usable training rows is an error, a day without rows gives zeros and NULLs.
    ``baseline`` is an input whose own area shows what ranking by it alone would give. Up to ``parallelism`` models are
    fitted at a time, because a solver's many short passes leave most executors idle.
    """
    runs = [as_date(r) for r in run_dates]
    spark = features.sparkSession

    def replay(run: dt.date) -> DataFrame:
        split, _ = guarded_split(features, run, fraction, spec, random_sample=False, split_keys=["user_uuid", "ds"], train_only=True)
        model = fit_split(split, spec, solver)
        day = features.where(F.col("ds") == F.lit(run - dt.timedelta(days=2)))
        rows = outcomes.scoring_rows_with_outcomes(day, spec).where(F.col(outcomes.ENGAGED).isNotNull())
        return mdl.predict(model, rows, keep=["ds", outcomes.ENGAGED, baseline])

    with wide_plans(spark), ThreadPoolExecutor(parallelism) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(replay), runs))
        scored = stabilize(reduce(DataFrame.unionByName, parts))
    counts = scored.groupBy("ds").agg(
        F.count("*").alias("evaluated_rows"), F.count_if(outcomes.ENGAGED).alias("engaged_rows")
    )
    areas = ev.binary_metrics(scored, "positive_probability", outcomes.ENGAGED, by=["ds"])
    plain = ev.binary_metrics(scored, baseline, outcomes.ENGAGED, by=["ds"])
    plain = plain.select("ds", F.col("area_under_roc").alias("baseline_area_under_roc"))
    days = spark.createDataFrame([(r, r - dt.timedelta(days=2)) for r in runs], "run_date date, ds date")
    # every table has a row per run date
    for table in (counts, areas, plain):
        days = days.join(F.broadcast(table), "ds", "left")
    return days.na.fill(0, ["evaluated_rows", "engaged_rows"]).select(
        "run_date", F.col("ds").alias("scored_day"), "evaluated_rows", "engaged_rows",
        "area_under_roc", "area_under_pr", "baseline_area_under_roc",
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Three weekly retrains replayed, each judged on the day it would have scored."""
    return backtest(load(spark, folder, "user_features"), BACKTEST_RUN_DATES)


def production_performance(
    features: DataFrame, params: DataFrame, first: DateLike, last: DateLike, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per scored day from ``first`` to ``last``: how the version then in force ranked and calibrated its rows.

    The version of a day is the one trained last by the day's run date, two days later. All days are scored in one
    pass, each with its own version, and ranked in one job. ``unknown_outcomes`` counts the scored rows whose
    outcome is missing or implausible; the other figures leave them out. Days without rows or version give no row.
    """
    low, high = as_date(first), as_date(last)
    dates = [(low + dt.timedelta(days=i), low + dt.timedelta(days=i + 2)) for i in range((high - low).days + 1)]
    days = features.sparkSession.createDataFrame(dates, "ds date, run_date date")
    rows = outcomes.scoring_rows_with_outcomes(features.where(F.col("ds").between(F.lit(low), F.lit(high))), spec)
    in_force = mdl.parameters_in_force(params, days, spec)
    scored = stabilize(mdl.predict_in_force(rows, in_force, ["ds", outcomes.ENGAGED], spec))
    known = F.col(outcomes.ENGAGED).isNotNull()
    summary = scored.groupBy("ds", "model_version").agg(
        F.count("*").alias("scored_rows"),
        F.count_if(~known).alias("unknown_outcomes"),
        F.avg(F.col(outcomes.ENGAGED).cast("double")).alias("engagement_rate"),
        F.avg(F.when(known, F.col("positive_probability"))).alias("mean_probability"),
    )
    areas = ev.binary_metrics(scored.where(known), "positive_probability", outcomes.ENGAGED, by=["ds"])
    return summary.join(F.broadcast(areas), "ds", "left")


def production_performance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Past scoring days with known outcomes, each with the published version then in force."""
    features, params = load(spark, folder, "user_features"), load(spark, folder, "model_params")
    return production_performance(features, params, *PERFORMANCE_DAYS)


PRODUCTION_PERFORMANCE_BY_DAY_SQL = f"""
WITH params AS (
  SELECT DISTINCT model_version, trained_on, feature_index, train_min, train_max, weight, intercept FROM model_params
),
days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2026-09-10', DATE '2026-10-24', INTERVAL 1 DAY) t(d)),
in_force AS (
  SELECT d.ds, arg_max(p.model_version, (p.trained_on, p.model_version)) AS model_version
  FROM days d JOIN params p ON p.trained_on <= d.ds + 2 GROUP BY d.ds
),
raw AS (
  SELECT *, CASE WHEN next_7d_page_views >= 0 AND next_7d_page_views < 1000 THEN next_7d_page_views > 0 END AS engaged
  FROM user_features WHERE sends_30d > 0
),
filled AS (SELECT {sq.filled_columns()}, engaged FROM raw),
prepared AS (SELECT *, {sq.ratio_columns()} FROM filled),
numbered AS (
  SELECT p.ds, p.engaged, v.model_version, row_number() OVER () AS rid, {sq.input_list("p.")} AS x
  FROM prepared p JOIN in_force v ON p.ds = v.ds
),
terms AS (
  SELECT n.rid, any_value(n.ds) AS ds, any_value(n.model_version) AS model_version, any_value(n.engaged) AS engaged,
    any_value(p.intercept) + sum(CASE WHEN p.weight = 0 THEN 0.0 WHEN p.train_max = p.train_min THEN p.weight * 0.5
      ELSE p.weight * ((n.x[p.feature_index + 1] - p.train_min) / (p.train_max - p.train_min)) END) AS margin
  FROM numbered n JOIN params p ON n.model_version = p.model_version GROUP BY n.rid
),
scored AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS prob FROM terms),
points AS (
  SELECT ds, round(prob, 12) AS s, count(*) FILTER (WHERE engaged) AS pos, count(*) FILTER (WHERE NOT engaged) AS neg
  FROM scored WHERE engaged IS NOT NULL GROUP BY ALL
),
curve AS (
  SELECT ds, pos, neg, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM points
  WINDOW w AS (PARTITION BY ds ORDER BY s DESC)
),
areas AS (
  SELECT ds,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS roc,
    CASE WHEN sum(pos) > 0 THEN sum(pos * (tp / (tp + fp) + CASE WHEN tp + fp = pos + neg THEN tp / (tp + fp)
      ELSE (tp - pos) / (tp + fp - pos - neg) END) / 2) / sum(pos) END AS pr
  FROM curve GROUP BY ds
)
SELECT s.ds, s.model_version, count(*) AS scored_rows, count(*) FILTER (WHERE engaged IS NULL) AS unknown_outcomes,
  avg(CAST(engaged AS INT)) AS engagement_rate, avg(prob) FILTER (WHERE engaged IS NOT NULL) AS mean_probability,
  any_value(a.roc) AS area_under_roc, any_value(a.pr) AS area_under_pr
FROM scored s LEFT JOIN areas a ON s.ds = a.ds GROUP BY s.ds, s.model_version
"""


def mature_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's page views in the week after every day whose following week is loaded."""
    return outcomes.mature_outcomes(load(spark, folder, "user_features"), LAST_LOADED_DAY)


MATURE_OUTCOMES_SQL = """
WITH kept AS (
  SELECT user_uuid, ds, load_ts, page_views_1d FROM user_features
  WHERE user_uuid IS NOT NULL AND user_uuid <> '00000000-0000-0000-0000-000000000000'
),
newest AS (SELECT user_uuid, ds, max(load_ts) AS load_ts FROM kept GROUP BY ALL),
daily AS (
  SELECT k.user_uuid, k.ds, max(k.page_views_1d) AS views FROM kept k JOIN newest n USING (user_uuid, ds, load_ts) GROUP BY ALL
)
SELECT a.user_uuid, a.ds, count(b.views) AS observed_days, CAST(sum(b.views) AS BIGINT) AS next_7d_page_views
FROM daily a LEFT JOIN daily b ON a.user_uuid = b.user_uuid AND b.ds BETWEEN a.ds + 1 AND a.ds + 7 AND b.views >= 0
WHERE a.ds <= DATE '2026-10-23' GROUP BY a.user_uuid, a.ds
"""


def frequency_response(features: DataFrame, model: mdl.LinearModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per number of mails a week, how many users engaged, and how many of equally likely users usually do.

    Users who get more mails also tend to be likelier to engage. So each row is compared with the engaged share of its
    day and score decile: ``expected_engaged`` sums these shares, and ``response_ratio`` above 1 means more engagement than such users
    usually show. Deciles are taken over all of a day's rows; those without a known outcome then drop out. Repeated rows count.
    """
    rows = outcomes.scoring_rows_with_outcomes(features, spec)
    scored = stabilize(mdl.predict_fixed(rows, model, ["ds", outcomes.ENGAGED, spec.contact_column]))
    weekly = F.ceil(F.col(spec.contact_column) * 7 / 30).alias("weekly_mails")
    known = assign_deciles(scored, by=["ds"]).where(F.col(outcomes.ENGAGED).isNotNull())
    # a few rows per day from here on
    groups = known.groupBy("ds", "prob_decile", weekly).agg(F.count("*").alias("rows"), F.count_if(outcomes.ENGAGED).alias("engaged"))
    alike = Window.partitionBy("ds", "prob_decile")
    share = F.sum("engaged").over(alike) / F.sum("rows").over(alike)
    totals = groups.withColumn("expected", F.col("rows") * share).groupBy("weekly_mails").agg(
        F.sum("rows").alias("evaluated_rows"), F.sum("engaged").alias("engaged_rows"), F.sum("expected").alias("expected_engaged")
    )
    return totals.withColumn("response_ratio", F.try_divide("engaged_rows", "expected_engaged"))


def mail_frequency_response(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement by mails a week over the training window's days, against equally likely users."""
    first, last = RUN_DATE - dt.timedelta(days=39), RUN_DATE - dt.timedelta(days=9)
    features = load(spark, folder, "user_features").where(F.col("ds").between(F.lit(first), F.lit(last)))
    return frequency_response(features, mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION))


MAIL_FREQUENCY_RESPONSE_SQL = f"""
WITH raw AS (
  SELECT *, CASE WHEN next_7d_page_views >= 0 AND next_7d_page_views < 1000 THEN next_7d_page_views > 0 END AS engaged
  FROM user_features WHERE sends_30d > 0 AND ds BETWEEN DATE '2026-09-23' AND DATE '2026-10-23'
),
filled AS (SELECT {sq.filled_columns()}, engaged, sends_30d FROM raw),
prepared AS (SELECT *, {sq.ratio_columns()} FROM filled),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM prepared),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)},
ranked AS (SELECT ds, engaged, sends_30d, {sq.decile_of(partition="PARTITION BY ds")} AS d FROM scores),
expected AS (SELECT *, avg(CAST(engaged AS INT)) OVER (PARTITION BY ds, d) AS share FROM ranked WHERE engaged IS NOT NULL)
SELECT CAST((sends_30d * 7 + 29) // 30 AS BIGINT) AS weekly_mails, count(*) AS evaluated_rows,
  count(*) FILTER (WHERE engaged) AS engaged_rows, sum(share) AS expected_engaged,
  count(*) FILTER (WHERE engaged) / nullif(sum(share), 0) AS response_ratio
FROM expected GROUP BY 1
"""


def calibrated(scores: DataFrame, known: DataFrame, outcome: str = outcomes.ENGAGED) -> DataFrame:
    """``scores`` with ``calibrated_probability``: how often users with such a ``positive_probability`` engaged in ``known``.

    The correction is the non-decreasing function with the least squared error over ``known``, linear between its scores and constant
    beyond them (isotonic regression), so it never swaps two users. Without rows in ``known`` it is an error.
    """
    counts = known.groupBy("positive_probability", F.col(outcome).cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    counts = stabilize(counts)
    if counts.isEmpty():
        raise ValueError("no rows with known outcomes to calibrate by")
    curve = IsotonicRegression(featuresCol="positive_probability", labelCol="label", weightCol="weight", predictionCol="calibrated_probability")
    return curve.fit(counts).transform(scores)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring day's probabilities, corrected by a week of scores whose outcomes are known."""
    features = load(spark, folder, "user_features")
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    week = F.col("ds").between(F.lit(RUN_DATE - dt.timedelta(days=15)), F.lit(RUN_DATE - dt.timedelta(days=9)))
    past = outcomes.scoring_rows_with_outcomes(features.where(week)).where(F.col(outcomes.ENGAGED).isNotNull())
    dimensions = (load(spark, folder, name) for name in ("dim_user", "dim_subscriber_history", "dim_rested_sub_history"))
    today = mdl.predict_fixed(scoring_features(features, RUN_DATE), model, ["user_uuid", "ds"])
    today = restrict_to_audience(today, eligible_audience(*dimensions, BRAND), dedupe=True)
    known = mdl.predict_fixed(past, model, [outcomes.ENGAGED])
    return calibrated(today.select("user_uuid", "ds", "positive_probability"), known)
