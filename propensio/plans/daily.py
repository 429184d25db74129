"""Ready-made daily queries over a folder of tables: the audience, the scoring day and its deciles.

Each function takes ``(spark, folder)``, reads the workload's tables from ``folder`` and returns a lazy
DataFrame with the workload's default parameters. Constants ending in ``_SQL`` state the same result in
plain SQL over the tables as views; the tests compare both on DuckDB.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.functions import bucket_by_cutpoints as bucket_column
from propensio.operators import audience as aud
from propensio.operators import model as mdl
from propensio.operators import prepare as prep
from propensio.operators import ranking
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import BRAND, MODEL_VERSION, RUN_DATE, load
from propensio.plans.scoring import score_days, score_prepared
from propensio.sources.tables import stabilize

SCORING_DAY = "DATE '2026-10-30'"


def _audience(spark: SparkSession, folder: str) -> DataFrame:
    return aud.eligible_audience(
        load(spark, folder, "dim_user"),
        load(spark, folder, "dim_subscriber_history"),
        load(spark, folder, "dim_rested_sub_history"),
        BRAND,
    )


def _published(spark: SparkSession, folder: str, version: str = MODEL_VERSION) -> mdl.LinearModel:
    return mdl.load_published_model(load(spark, folder, "model_params"), version)


def _scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    return prep.scoring_features(load(spark, folder, "user_features"), RUN_DATE)


# --- audience -----------------------------------------------------------------------------------------


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Current, active users of the default brand who have a uuid."""
    return aud.active_users(load(spark, folder, "dim_user"), BRAND)


ACTIVE_USERS_SQL = """
SELECT uuid AS consumer_id, CAST(true_user_key AS BIGINT) AS true_user_key FROM dim_user
WHERE status = 'active' AND current_ind = 1 AND user_brand_affiliation = 'test' AND uuid IS NOT NULL
"""


def current_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """User keys of open, active subscriptions."""
    return aud.current_subscribers(load(spark, folder, "dim_subscriber_history"))


CURRENT_SUBSCRIBERS_SQL = """
SELECT CAST(user_key AS BIGINT) AS user_key FROM dim_subscriber_history
WHERE status = 'active' AND valid_date_end_key = 99991231
"""


def current_rested(spark: SparkSession, folder: str) -> DataFrame:
    """User keys in an open rest period."""
    return aud.current_rested(load(spark, folder, "dim_rested_sub_history"))


CURRENT_RESTED_SQL = """
SELECT CAST(user_key AS BIGINT) AS user_key FROM dim_rested_sub_history
WHERE rested_ind = 1 AND valid_date_end = DATE '9999-12-31'
"""


def join_subscribed(spark: SparkSession, folder: str) -> DataFrame:
    """Active brand users paired with each open active subscription."""
    return aud.join_subscribed(active_users(spark, folder), current_subscribers(spark, folder))


JOIN_SUBSCRIBED_SQL = f"""
WITH {sq.audience_rows()}
SELECT u.consumer_id, CAST(u.true_user_key AS BIGINT) AS true_user_key
FROM users u JOIN subs s ON u.true_user_key = s.user_key
"""


def exclude_rested(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed pairs minus currently rested users."""
    return aud.exclude_rested(join_subscribed(spark, folder), current_rested(spark, folder))


EXCLUDE_RESTED_SQL = f"""
WITH {sq.audience_rows()}
SELECT u.consumer_id, CAST(u.true_user_key AS BIGINT) AS true_user_key
FROM users u JOIN subs s ON u.true_user_key = s.user_key
WHERE NOT EXISTS (SELECT 1 FROM rested r WHERE r.user_key = u.true_user_key)
"""


def eligible_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Who may be mailed: one consumer_id row per eligible (user, open subscription) pair."""
    return _audience(spark, folder)


ELIGIBLE_AUDIENCE_SQL = f"""
WITH {sq.audience_rows()}
SELECT consumer_id FROM audience
"""


def audience_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Users listed more than once in the audience, with how often."""
    return aud.audience_duplicates(_audience(spark, folder))


AUDIENCE_DUPLICATES_SQL = f"""
WITH {sq.audience_rows()}
SELECT consumer_id, CAST(count(*) AS BIGINT) AS copies FROM audience GROUP BY consumer_id HAVING count(*) > 1
"""


def audience_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each step from the dimensions to the rows that get scored.

    Each table is read once: the dimensions are reduced to rows per key, the scoring day to rows per user, and the
    sizes of the joins follow from products of these counts, so a hot user costs no more than any other.
    """
    n = F.count(F.lit(1))
    users = active_users(spark, folder).groupBy("consumer_id", "true_user_key").agg(n.alias("user_rows"))
    subscribers = current_subscribers(spark, folder).groupBy("user_key").agg(n.alias("subscriptions"))
    rested = current_rested(spark, folder).groupBy("user_key").agg(n.alias("rests"))
    day = scoring_day(spark, folder).groupBy(F.coalesce("user_uuid", F.lit("U")).alias("consumer_id"))
    day = stabilize(day.agg(n.alias("day_rows"), F.count_if(F.col("sends_30d") > 0).alias("contacted_rows")))
    subscribers, rested = stabilize(subscribers), stabilize(rested)

    pairs = F.col("user_rows") * F.coalesce("subscriptions", F.lit(0))
    keyed = users.join(subscribers.withColumnRenamed("user_key", "true_user_key"), "true_user_key", "left")
    keyed = keyed.join(rested.withColumnRenamed("user_key", "true_user_key"), "true_user_key", "left")
    per_user = stabilize(
        keyed.groupBy("consumer_id").agg(
            F.sum("user_rows").alias("user_rows"),
            F.sum(pairs).alias("pairs"),
            F.sum(F.when(F.col("rests").isNull(), pairs).otherwise(0)).alias("eligible"),
        )
    )
    matched = day.join(per_user.where("eligible > 0"), "consumer_id")
    steps = [
        ("active_users", per_user, F.sum("user_rows")),
        ("current_subscribers", subscribers, F.sum("subscriptions")),
        ("join_subscribed", per_user, F.sum("pairs")),
        ("current_rested", rested, F.sum("rests")),
        ("eligible_audience", per_user, F.sum("eligible")),
        ("eligible_audience_distinct", per_user, F.count_if(F.col("eligible") > 0)),
        ("scoring_day", day, F.sum("day_rows")),
        ("filter_contacted", day, F.sum("contacted_rows")),
        ("restrict_to_audience", matched, F.sum(F.col("contacted_rows") * F.col("eligible"))),
        ("restrict_to_audience_dedupe", matched, F.sum("contacted_rows")),
    ]
    counts = [
        rows.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("rows")).select(F.lit(name).alias("step"), "rows")
        for name, rows, total in steps
    ]
    return functools.reduce(DataFrame.unionByName, counts)


AUDIENCE_STEP_COUNTS_SQL = f"""
WITH {sq.audience_rows()},
day AS (SELECT * FROM user_features WHERE ds = {SCORING_DAY}),
contacted AS (SELECT * FROM day WHERE sends_30d > 0),
matched AS (SELECT c.user_uuid FROM contacted c JOIN audience a ON coalesce(c.user_uuid, 'U') = a.consumer_id),
semijoined AS (SELECT c.user_uuid FROM contacted c WHERE coalesce(c.user_uuid, 'U') IN (SELECT consumer_id FROM audience))
SELECT 'active_users' AS step, CAST(count(*) AS BIGINT) AS rows FROM users
UNION ALL SELECT 'current_subscribers', count(*) FROM subs
UNION ALL SELECT 'join_subscribed', count(*) FROM users u JOIN subs s ON u.true_user_key = s.user_key
UNION ALL SELECT 'current_rested', count(*) FROM rested
UNION ALL SELECT 'eligible_audience', count(*) FROM audience
UNION ALL SELECT 'eligible_audience_distinct', count(DISTINCT consumer_id) FROM audience
UNION ALL SELECT 'scoring_day', count(*) FROM day
UNION ALL SELECT 'filter_contacted', count(*) FROM contacted
UNION ALL SELECT 'restrict_to_audience', count(*) FROM matched
UNION ALL SELECT 'restrict_to_audience_dedupe', count(*) FROM semijoined
"""


# --- scoring-day rows ----------------------------------------------------------------------------------


def scoring_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the scoring day, unchanged."""
    return prep.scan_scoring_day(load(spark, folder, "user_features"), RUN_DATE)


SCORING_DAY_SQL = f"SELECT * FROM user_features WHERE ds = {SCORING_DAY}"


def filter_contacted(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring-day rows of users mailed in the last 30 days."""
    return prep.filter_contacted(scoring_day(spark, folder))


FILTER_CONTACTED_SQL = f"SELECT * FROM user_features WHERE ds = {SCORING_DAY} AND sends_30d > 0"


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring-day rows ready for a model: contacted, filled, projected, with ratios."""
    return _scoring_features(spark, folder)


SCORING_FEATURES_SQL = f"""
WITH {sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")}
SELECT * FROM prepared
"""


def restrict_to_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows of audience users, one copy per audience match."""
    return aud.restrict_to_audience(_scoring_features(spark, folder), _audience(spark, folder))


RESTRICT_TO_AUDIENCE_SQL = f"""
WITH {sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")},
{sq.audience_rows()}
SELECT p.* FROM prepared p JOIN audience a ON p.user_uuid = a.consumer_id
"""


def restrict_to_audience_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows of audience users, each stored row once."""
    return aud.restrict_to_audience(_scoring_features(spark, folder), _audience(spark, folder), dedupe=True)


RESTRICT_TO_AUDIENCE_DEDUPE_SQL = f"""
WITH {sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")},
{sq.audience_rows()}
SELECT p.* FROM prepared p WHERE p.user_uuid IN (SELECT consumer_id FROM audience)
"""


# --- scoring with a published model ----------------------------------------------------------------------

_SCORED_DAY_SQL = f"""{sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")},
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM prepared),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)}"""


def predict_fixed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Contacted scoring-day rows scored with a published model's bounds, weights and intercept."""
    model = _published(spark, folder)
    return mdl.predict_fixed(_scoring_features(spark, folder), model, keep=["user_uuid", "ds"])


PREDICT_FIXED_WEIGHTS_SQL = f"""
WITH {_SCORED_DAY_SQL}
SELECT user_uuid, ds, raw_margin, positive_probability,
  CASE WHEN positive_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM scores
"""


def _predicted_day(spark: SparkSession, folder: str) -> DataFrame:
    return predict_fixed_weights(spark, folder).select("user_uuid", "ds", "positive_probability")


def assign_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """All scored rows of the day ranked into ten probability buckets; 9 is the most likely to engage."""
    return ranking.assign_deciles(stabilize(_predicted_day(spark, folder)))


ASSIGN_DECILES_SQL = f"""
WITH {_SCORED_DAY_SQL}
SELECT user_uuid, ds, positive_probability, {sq.decile_of()} AS prob_decile FROM scores
"""


def assign_deciles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles for every snapshot day at once, each day ranked on its own."""
    model = _published(spark, folder)
    rows = prep.scoring_features_all_days(load(spark, folder, "user_features"))
    scored = stabilize(mdl.predict_fixed(rows, model, keep=["user_uuid", "ds"]))
    return ranking.assign_deciles(scored, by=["ds"]).select("user_uuid", "ds", "positive_probability", "prob_decile")


ASSIGN_DECILES_PER_DAY_SQL = f"""
WITH {sq.prepared_rows("sends_30d > 0")},
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM prepared),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)}
SELECT user_uuid, ds, positive_probability, {sq.decile_of(partition="PARTITION BY ds")} AS prob_decile FROM scores
"""


def decile_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Size and probability range of each decile of the scoring day."""
    return ranking.decile_cutpoints(assign_deciles(spark, folder))


DECILE_CUTPOINTS_SQL = f"""
WITH {_SCORED_DAY_SQL},
ranked AS (SELECT positive_probability, {sq.decile_of()} AS prob_decile FROM scores)
SELECT prob_decile, CAST(count(*) AS BIGINT) AS rows, min(positive_probability) AS min_probability,
  max(positive_probability) AS max_probability
FROM ranked GROUP BY prob_decile
"""


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten approximate cut points of the day's probabilities at rank error 1e-4."""
    return ranking.score_quantiles(_predicted_day(spark, folder))


def bucket_by_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each probability's bucket among the cuts 0.1, 0.2, ..., 1.0 (right-closed intervals)."""
    cuts = list(ranking.DEFAULT_PROBS)
    return _predicted_day(spark, folder).withColumn("bucket", bucket_column("positive_probability", cuts))


BUCKET_BY_CUTPOINTS_SQL = f"""
WITH {_SCORED_DAY_SQL}
SELECT user_uuid, ds, positive_probability,
  CAST(least(9, (SELECT count(*) FROM unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) t(c)
                 WHERE c < positive_probability)) AS BIGINT) AS bucket
FROM scores
"""


def approximate_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles from approximate quantile cut points, without one global ranking."""
    return ranking.approximate_deciles(stabilize(_predicted_day(spark, folder)))


def score_day_fixed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The daily score table with a published model: eligible contacted users, probability, decile."""
    return score_prepared(_scoring_features(spark, folder), _audience(spark, folder), _published(spark, folder))


_SCORED_AUDIENCE_SQL = f"""{sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")},
{sq.audience_rows()},
matched AS (SELECT p.* FROM prepared p JOIN audience a ON p.user_uuid = a.consumer_id),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM matched),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)}"""

SCORE_DAY_FIXED_WEIGHTS_SQL = f"""
WITH {_SCORED_AUDIENCE_SQL}
SELECT user_uuid, nine_block_segment, total_purchases_30d, total_gp_30d, next_7d_page_views,
  CASE WHEN positive_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, positive_probability,
  {sq.decile_of()} AS prob_decile, ds
FROM scores
"""


def score_day_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The daily score table with each stored scoring row once, however often its user is listed."""
    return score_prepared(
        _scoring_features(spark, folder), _audience(spark, folder), _published(spark, folder), dedupe=True
    )


SCORE_DAY_DEDUPE_SQL = f"""
WITH {sq.prepared_rows(f"ds = {SCORING_DAY} AND sends_30d > 0")},
{sq.audience_rows()},
matched AS (SELECT p.* FROM prepared p WHERE p.user_uuid IN (SELECT consumer_id FROM audience)),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM matched),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)}
SELECT user_uuid, nine_block_segment, total_purchases_30d, total_gp_30d, next_7d_page_views,
  CASE WHEN positive_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, positive_probability,
  {sq.decile_of()} AS prob_decile, ds
FROM scores
"""


def score_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot day scored with the published model and the current audience, deciles per day."""
    return score_days(load(spark, folder, "user_features"), _audience(spark, folder), _published(spark, folder))


SCORE_ALL_DAYS_SQL = f"""
WITH {sq.prepared_rows("sends_30d > 0")},
{sq.audience_rows()},
matched AS (SELECT p.* FROM prepared p JOIN audience a ON p.user_uuid = a.consumer_id),
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM matched),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)}
SELECT user_uuid, nine_block_segment, total_purchases_30d, total_gp_30d, next_7d_page_views,
  CASE WHEN positive_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, positive_probability,
  {sq.decile_of(partition="PARTITION BY ds")} AS prob_decile, ds
FROM scores
"""


# --- published coefficients ----------------------------------------------------------------------------


def coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature coefficient rows of the published model, as logged after a retrain."""
    return mdl.coefficient_rows(load(spark, folder, "model_params"), MODEL_VERSION).drop("feature_index")


COEFFICIENT_TABLE_SQL = f"""
SELECT DISTINCT feature AS feats, weight AS coef, abs(weight) AS abs_coef, trained_on AS retrain_date
FROM model_params WHERE model_version = '{MODEL_VERSION}'
"""


def rank_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The published model's features ordered by coefficient size."""
    return mdl.rank_coefficients(mdl.coefficient_rows(load(spark, folder, "model_params"), MODEL_VERSION))


RANK_COEFFICIENTS_SQL = f"""
WITH c AS (SELECT DISTINCT feature_index, feature, weight FROM model_params WHERE model_version = '{MODEL_VERSION}')
SELECT feature AS feats, weight AS coef, abs(weight) AS abs_coef,
  CAST(row_number() OVER (ORDER BY abs(weight) DESC, feature_index) AS BIGINT) AS rank
FROM c
"""
