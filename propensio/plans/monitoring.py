"""Model monitoring queries: realised engagement by decile, how coefficients moved between versions,
and how stable the scored population is from one day to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensio.operators import model as mdl
from propensio.operators import outcomes
from propensio.operators.audience import eligible_audience, restrict_to_audience
from propensio.operators.drift import input_drift
from propensio.operators.prepare import scoring_features
from propensio.operators.ranking import assign_deciles, decile_thresholds
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import BRAND, MODEL_VERSION, PREVIOUS_VERSION, RUN_DATE, load
from propensio.plans.scoring import score_day
from propensio.plans.training import TRAINING_SET_CTE
from propensio.plans.training_set import build_training_set
from propensio.sources.tables import stabilize
from propensio.spec import DEFAULT_SPEC

# A scoring day whose following week lies inside the snapshot range, so its outcomes are complete.
LIFT_RUN_DATE = dt.date(2026, 10, 25)
# Two consecutive scoring days: the day before the latest one, and the latest one.
STABILITY_RUN_DATES = (dt.date(2026, 10, 31), dt.date(2026, 11, 1))
SHARE_FLOOR = 1e-6


def decile_lift(scores: DataFrame) -> DataFrame:
    """Per decile: rows, rows that engaged in the next 7 days, their share, and lift over the whole day.

    ``engaged`` is null where the outcome is unknown. Such rows count in ``rows`` only, not in the shares.
    """
    per = scores.groupBy("prob_decile").agg(
        F.count(F.lit(1)).alias("rows"), F.count("engaged").alias("known_rows"), F.count_if("engaged").alias("engaged_rows")
    )
    day = Window.partitionBy()
    rate = F.try_divide("engaged_rows", "known_rows")
    overall = F.try_divide(F.sum("engaged_rows").over(day), F.sum("known_rows").over(day))
    return per.select(
        "prob_decile",
        "rows",
        "known_rows",
        "engaged_rows",
        rate.alias("engagement_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def decile_engagement_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Realised engagement per decile of a past scoring day, scored with the published model.

    The day is 2026-10-23 (run date 2026-10-25): its next seven days are loaded, so the outcome counts
    are complete and the deciles can be checked against what users actually did. All users of the day are ranked, also
    those whose outcome is missing or implausible.
    """
    audience = eligible_audience(
        load(spark, folder, "dim_user"), load(spark, folder, "dim_subscriber_history"),
        load(spark, folder, "dim_rested_sub_history"), BRAND,
    )
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    day = load(spark, folder, "user_features").where(F.col("ds") == F.lit(LIFT_RUN_DATE - dt.timedelta(days=2)))
    scored = mdl.predict_fixed(outcomes.scoring_rows_with_outcomes(day), model, ["user_uuid", outcomes.ENGAGED])
    return decile_lift(assign_deciles(stabilize(restrict_to_audience(scored, audience))))


DECILE_ENGAGEMENT_LIFT_SQL = f"""
WITH raw AS (
  SELECT *, CASE WHEN next_7d_page_views >= 0 AND next_7d_page_views < 1000 THEN next_7d_page_views > 0 END AS engaged
  FROM user_features WHERE ds = DATE '2026-10-23' AND sends_30d > 0
),
filled AS (SELECT {sq.filled_columns()}, engaged FROM raw),
prepared AS (SELECT *, {sq.ratio_columns()} FROM filled),
{sq.audience_rows()},
matched AS (SELECT p.* FROM prepared p JOIN audience a ON p.user_uuid = a.consumer_id),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM matched),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)},
ranked AS (SELECT engaged, {sq.decile_of()} AS prob_decile FROM scores),
per AS (
  SELECT prob_decile, count(*) AS rows, count(engaged) AS known_rows, count(*) FILTER (WHERE engaged) AS engaged_rows
  FROM ranked GROUP BY prob_decile
)
SELECT *, engaged_rows / nullif(known_rows, 0) AS engagement_rate,
  CASE WHEN sum(engaged_rows) OVER () > 0
       THEN (engaged_rows / nullif(known_rows, 0)) / (sum(engaged_rows) OVER () / sum(known_rows) OVER ()) END AS lift
FROM per
"""


def coefficient_changes(params: DataFrame, before: str, after: str) -> DataFrame:
    """Per model input, the weights of two versions side by side, their change and any sign flip."""
    a = mdl.coefficient_rows(params, before).select("feature_index", "feats", F.col("coef").alias("weight_before"))
    b = mdl.coefficient_rows(params, after).select("feature_index", F.col("feats").alias("feats_after"), F.col("coef").alias("weight_after"))
    change = F.col("weight_after") - F.col("weight_before")
    return a.join(b, "feature_index", "full").select(
        "feature_index",
        F.coalesce("feats", "feats_after").alias("feature"),
        "weight_before",
        "weight_after",
        change.alias("change"),
        F.abs(change).alias("abs_change"),
        (F.signum("weight_before") * F.signum("weight_after") < 0).alias("sign_flip"),
    )


def coefficient_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each input's weight moved from the previous published version to the current one."""
    return coefficient_changes(load(spark, folder, "model_params"), PREVIOUS_VERSION, MODEL_VERSION)


COEFFICIENT_DRIFT_SQL = f"""
WITH a AS (SELECT DISTINCT feature_index, feature, weight FROM model_params WHERE model_version = '{PREVIOUS_VERSION}'),
b AS (SELECT DISTINCT feature_index, weight FROM model_params WHERE model_version = '{MODEL_VERSION}')
SELECT a.feature_index, a.feature, a.weight AS weight_before, b.weight AS weight_after,
  b.weight - a.weight AS change, abs(b.weight - a.weight) AS abs_change,
  sign(a.weight) * sign(b.weight) < 0 AS sign_flip
FROM a FULL JOIN b ON a.feature_index = b.feature_index
"""


def population_stability(reference: DataFrame, current: DataFrame, col: str = "positive_probability") -> DataFrame:
    """Per decile of the reference rows: reference share, share of current rows under the same cut
    points, and the decile's term of the population stability index.

    The reference day's exact decile thresholds (nine numbers) are applied to the current day, so a
    shift in the scored population shows as shares moving away from the reference shares. Shares are
    floored at 1e-6 inside the logarithm; the index is the sum of the terms.
    """
    th = decile_thresholds(reference, col)
    decile = F.size(F.filter("_thresholds", lambda t: t <= F.col(col))).cast("bigint")
    # The thresholds are a single row of nine doubles.
    ref = reference.crossJoin(F.broadcast(th)).select(decile.alias("prob_decile"), F.lit(1).alias("r"), F.lit(0).alias("c"))
    cur = current.crossJoin(F.broadcast(th)).select(decile.alias("prob_decile"), F.lit(0).alias("r"), F.lit(1).alias("c"))
    counts = ref.unionByName(cur).groupBy("prob_decile").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    everything = Window.partitionBy()
    r_share = F.col("r") / F.sum("r").over(everything)
    c_share = F.col("c") / F.sum("c").over(everything)
    shares = counts.select("prob_decile", r_share.alias("reference_share"), c_share.alias("current_share"))
    floor = F.lit(SHARE_FLOOR)
    a, b = F.greatest(F.col("reference_share"), floor), F.greatest(F.col("current_share"), floor)
    return shares.withColumn("psi_term", (b - a) * F.log(b / a))


def score_population_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Stability of the scored population between the last two scoring days, with the published model."""
    features = load(spark, folder, "user_features")
    audience = eligible_audience(
        load(spark, folder, "dim_user"), load(spark, folder, "dim_subscriber_history"),
        load(spark, folder, "dim_rested_sub_history"), BRAND,
    )
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    before, after = (score_day(features, audience, model, run) for run in STABILITY_RUN_DATES)
    return population_stability(before, after)


def _scored_day_sql(day: str, name: str) -> str:
    return f"""{name}_filled AS (SELECT {sq.filled_columns()} FROM user_features WHERE ds = DATE '{day}' AND sends_30d > 0),
{name}_prepared AS (SELECT *, {sq.ratio_columns()} FROM {name}_filled),
{name}_numbered AS (
  SELECT p.*, row_number() OVER () AS rid, {sq.input_list("p.")} AS x
  FROM {name}_prepared p JOIN audience a ON p.user_uuid = a.consumer_id
),
{name}_terms AS (
  SELECT r.rid, any_value(pr.intercept) + sum(CASE WHEN pr.weight = 0 THEN 0.0
      WHEN pr.train_max = pr.train_min THEN pr.weight * 0.5
      ELSE pr.weight * ((r.x[pr.feature_index + 1] - pr.train_min) / (pr.train_max - pr.train_min)) END) AS m
  FROM {name}_numbered r CROSS JOIN params pr GROUP BY r.rid
),
{name} AS (SELECT 1.0 / (1.0 + exp(-m)) AS p FROM {name}_terms)"""


SCORE_POPULATION_STABILITY_SQL = f"""
WITH {sq.audience_rows()},
params AS (
  SELECT DISTINCT feature_index, train_min, train_max, weight, intercept FROM model_params
  WHERE model_version = '{MODEL_VERSION}'
),
{_scored_day_sql("2026-10-29", "ref")},
{_scored_day_sql("2026-10-30", "cur")},
ranked AS (SELECT p, {sq.decile_of("p")} AS d FROM ref),
cuts AS (SELECT d, min(p) AS lo FROM ranked GROUP BY d),
thresholds AS (
  SELECT k.k, coalesce((SELECT min(lo) FROM cuts WHERE d >= k.k), 'Infinity'::DOUBLE) AS t
  FROM range(1, 10) k(k)
),
ref_d AS (SELECT (SELECT count(*) FROM thresholds WHERE t <= p) AS d FROM ref),
cur_d AS (SELECT (SELECT count(*) FROM thresholds WHERE t <= p) AS d FROM cur),
counts AS (
  SELECT d, sum(r) AS r, sum(c) AS c FROM (
    SELECT d, 1 AS r, 0 AS c FROM ref_d UNION ALL SELECT d, 0, 1 FROM cur_d
  ) GROUP BY d
),
shares AS (
  SELECT CAST(d AS BIGINT) AS prob_decile, r / sum(r) OVER () AS reference_share, c / sum(c) OVER () AS current_share
  FROM counts
)
SELECT prob_decile, reference_share, current_share,
  (greatest(current_share, {SHARE_FLOOR}) - greatest(reference_share, {SHARE_FLOOR}))
    * ln(greatest(current_share, {SHARE_FLOOR}) / greatest(reference_share, {SHARE_FLOOR})) AS psi_term
FROM shares
"""


def input_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input of the rows now being scored has moved from the rows the model is trained on."""
    features = load(spark, folder, "user_features")
    reference, current = build_training_set(features, RUN_DATE), scoring_features(features, RUN_DATE)
    return input_drift(reference, current, DEFAULT_SPEC.model_inputs)


INPUT_DRIFT_REPORT_SQL = f"""
WITH {TRAINING_SET_CTE},
now_filled AS (SELECT {sq.filled_columns()} FROM user_features WHERE ds = DATE '2026-10-30' AND sends_30d > 0),
now_prepared AS (SELECT *, {sq.ratio_columns()} FROM now_filled),
names AS (SELECT unnest({list(DEFAULT_SPEC.model_inputs)}) AS feature, unnest(range({len(DEFAULT_SPEC.model_inputs)})) AS i),
ref AS (SELECT unnest(range({len(DEFAULT_SPEC.model_inputs)})) AS i, unnest({sq.input_list()}) AS v FROM training),
cur AS (SELECT unnest(range({len(DEFAULT_SPEC.model_inputs)})) AS i, unnest({sq.input_list()}) AS v FROM now_prepared),
ranked AS (
  SELECT i, v, CASE WHEN count(*) OVER (PARTITION BY i) = 1 THEN 0 ELSE
    least(9, (10 * (rank() OVER (PARTITION BY i ORDER BY v) - 1)) // (count(*) OVER (PARTITION BY i) - 1)) END AS d FROM ref
),
bins AS (SELECT i, d, max(v) AS hi, min(v) AS lo, count(*) AS n FROM ranked GROUP BY i, d),
ends AS (SELECT i, max(hi) AS hi, min(lo) AS lo, sum(n) AS n, count(*) AS bins, max(d) AS last FROM bins GROUP BY i),
placed AS (
  SELECT c.i, coalesce((SELECT min(d) FROM bins b WHERE b.i = c.i AND b.hi >= c.v), e.last) AS d, c.v < e.lo OR c.v > e.hi AS away
  FROM cur c JOIN ends e ON c.i = e.i
),
per AS (SELECT i, d, count(*) AS n FROM placed GROUP BY i, d),
totals AS (SELECT i, count(*) AS n, count(*) FILTER (WHERE away) AS away FROM placed GROUP BY i),
shares AS (
  SELECT b.i, greatest(b.n / e.n, 0.0001) AS p, greatest(coalesce(p.n, 0) / t.n, 0.0001) AS c
  FROM bins b JOIN ends e ON b.i = e.i JOIN totals t ON b.i = t.i LEFT JOIN per p ON b.i = p.i AND b.d = p.d
)
SELECT CAST(s.i AS INT) AS feature_index, any_value(names.feature) AS feature, any_value(e.bins) AS bins,
  sum((c - p) * ln(c / p)) AS stability_index, any_value(t.away) AS outside_rows
FROM shares s JOIN names ON s.i = names.i JOIN ends e ON s.i = e.i JOIN totals t ON s.i = t.i GROUP BY s.i
"""
