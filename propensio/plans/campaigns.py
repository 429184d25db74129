"""What campaign owners ask: why users got their score, who got none, how the audience moves, how often to mail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.operators import audience as aud
from propensio.operators import model as mdl
from propensio.operators import prepare as prep
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import BRAND, MODEL_VERSION, RUN_DATE, load
from propensio.plans.scoring import score_days
from propensio.sources.tables import stabilize

HISTORY_DAYS = (dt.date(2026, 9, 1), dt.date(2026, 10, 30))
#: Mails a week that a user can get, and the mean over the audience that a plan may reach.
WEEKLY_MAILS: tuple[int, ...] = (1, 2, 3, 5, 7)
WEEKLY_BUDGET = 3.0
#: Deciles of this many days decide about a user.
PLAN_DAYS = 7


def _dimensions(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [load(spark, folder, name) for name in ("dim_user", "dim_subscriber_history", "dim_rested_sub_history")]


def audience_history(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the audience on each past day, and how many joined or left since the day before."""
    return aud.audience_history(*_dimensions(spark, folder), *HISTORY_DAYS, BRAND)


AUDIENCE_HISTORY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2026-08-31', DATE '2026-10-31', INTERVAL 1 DAY) t(d)),
subscribed AS (
  SELECT DISTINCT ds, user_key FROM days JOIN dim_subscriber_history ON status = 'active'
    AND valid_date_start_key <= CAST(strftime(ds, '%Y%m%d') AS INT) AND valid_date_end_key > CAST(strftime(ds, '%Y%m%d') AS INT)
),
rested AS (
  SELECT DISTINCT ds, user_key FROM days JOIN dim_rested_sub_history
    ON rested_ind = 1 AND valid_date_start <= ds AND ds < valid_date_end
),
members AS (
  SELECT DISTINCT d.ds, u.uuid FROM days d
  JOIN dim_user u ON u.status = 'active' AND u.user_brand_affiliation = 'test' AND u.uuid IS NOT NULL
    AND CAST(u.valid_from AS DATE) <= d.ds AND (u.valid_to IS NULL OR d.ds < CAST(u.valid_to AS DATE))
  JOIN subscribed s ON s.ds = d.ds AND s.user_key = u.true_user_key
  WHERE NOT EXISTS (SELECT 1 FROM rested r WHERE r.ds = d.ds AND r.user_key = u.true_user_key)
)
SELECT d.ds, (SELECT count(*) FROM members m WHERE m.ds = d.ds) AS audience,
  (SELECT count(*) FROM members m WHERE m.ds = d.ds AND (m.ds - 1, m.uuid) NOT IN (SELECT (ds, uuid) FROM members)) AS joined,
  (SELECT count(*) FROM members m WHERE m.ds = d.ds - 1 AND (m.ds + 1, m.uuid) NOT IN (SELECT (ds, uuid) FROM members)) AS left_audience
FROM days d WHERE d.ds >= DATE '2026-09-01'
"""


def unscored_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Users who may be mailed but got no score on the scoring day, each with the reason."""
    audience = aud.eligible_audience(*_dimensions(spark, folder), BRAND)
    return aud.unscored_audience(load(spark, folder, "user_features"), audience, RUN_DATE)


UNSCORED_AUDIENCE_SQL = f"""
WITH {sq.audience_rows()},
today AS (SELECT user_uuid, sends_30d FROM user_features WHERE ds = DATE '2026-10-30'),
missing AS (
  SELECT DISTINCT consumer_id FROM audience
  WHERE consumer_id NOT IN (SELECT coalesce(user_uuid, 'U') FROM today WHERE sends_30d > 0)
)
SELECT consumer_id,
  CASE WHEN consumer_id IN (SELECT user_uuid FROM today WHERE user_uuid IS NOT NULL) THEN 'not_contacted'
       WHEN lower(trim(consumer_id)) IN (SELECT lower(trim(user_uuid)) FROM today WHERE user_uuid IS NOT NULL) THEN 'id_mismatch'
       ELSE 'no_snapshot' END AS reason,
  (SELECT max(ds) FROM user_features f WHERE f.user_uuid = missing.consumer_id AND f.ds <= DATE '2026-10-30') AS last_seen
FROM missing
"""


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three model inputs that moved each scored user's score most, with the published model."""
    audience = aud.eligible_audience(*_dimensions(spark, folder), BRAND)
    rows = prep.scoring_features(load(spark, folder, "user_features"), RUN_DATE)
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    return mdl.score_reasons(aud.restrict_to_audience(rows, audience, dedupe=True), model, ["user_uuid", "ds"])


EXPLAIN_SCORES_SQL = f"""
WITH {sq.prepared_rows("ds = DATE '2026-10-30' AND sends_30d > 0")},
{sq.audience_rows()},
numbered AS (
  SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM prepared
  WHERE user_uuid IN (SELECT consumer_id FROM audience)
),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)},
named AS (SELECT DISTINCT feature_index, feature FROM model_params WHERE model_version = '{MODEL_VERSION}'),
scaled AS (
  SELECT s.rid, s.user_uuid, s.ds, s.positive_probability, p.feature_index, n.feature, p.weight,
    CASE WHEN p.train_max = p.train_min THEN 0.5 ELSE (s.x[p.feature_index + 1] - p.train_min) / (p.train_max - p.train_min) END AS v
  FROM scores s CROSS JOIN params p JOIN named n USING (feature_index) WHERE p.weight <> 0
),
moved AS (
  SELECT *, weight * (v - coalesce(avg(v) FILTER (WHERE isfinite(v)) OVER (PARTITION BY feature_index), 0.0)) AS contribution FROM scaled
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY rid ORDER BY round(abs(contribution), 12) DESC, feature_index) AS INT) AS reason_rank
  FROM moved
)
SELECT user_uuid, ds, positive_probability, reason_rank, feature, contribution FROM ranked WHERE reason_rank <= 3
"""


def mails_at(level: int, shift: int, tiers: Sequence[int]) -> int:
    """Mails a week for a level from 0 to 90 (ten times a mean decile) when all levels are moved up by ``shift``."""
    return tiers[min(len(tiers) - 1, max(0, (level + shift) * len(tiers) // 91))]


def within_budget(users: dict[int, int], budget: float, tiers: Sequence[int]) -> int:
    """The greatest shift at which ``users`` (number per level) get at most ``budget`` mails a week on average."""
    if budget < tiers[0]:
        raise ValueError(f"a budget of {budget} mails a week can't give every user {tiers[0]}")
    allowed = budget * sum(users.values())
    low, high = -91, 91
    while low < high:
        middle = (low + high + 1) // 2
        fits = sum(n * mails_at(level, middle, tiers) for level, n in users.items()) <= allowed
        low, high = (middle, high) if fits else (low, middle - 1)
    return low


def mail_plan(
    audience: DataFrame, scores: DataFrame, budget: float = WEEKLY_BUDGET, tiers: Sequence[int] = WEEKLY_MAILS
) -> DataFrame:
    """(consumer_id, scored_days, mean_decile, weekly_mails) for each distinct audience user.

    Users are ranked by the mean of their deciles over the days in ``scores``, the best one of each day. The scale from 0 to 9 is cut into
    equal steps, one per entry of ``tiers`` (ascending mails a week), and then moved up or down as a whole to
    the last position at which the mean over all users stays within ``budget``. So a user who is likelier to engage
    never gets fewer mails, and users alike get the same. A user without scores gets the fewest.
    Only the number of users at each of 91 levels reaches the driver.
    """
    best = scores.groupBy("user_uuid", "ds").agg(F.max("prob_decile").alias("decile"))
    recent = best.groupBy("user_uuid").agg(F.count("*").alias("scored_days"), F.avg("decile").alias("mean_decile"))
    users = audience.select("consumer_id").distinct()
    users = users.join(recent, users["consumer_id"] == recent["user_uuid"], "left").drop("user_uuid")
    users = stabilize(users.withColumn("level", F.floor(F.coalesce("mean_decile", F.lit(0.0)) * 10).cast("int")))
    scored = F.col("scored_days").isNotNull()
    counts = users.groupBy("level", scored.alias("scored")).count().collect()
    fewest = sum(r["count"] for r in counts if not r["scored"])
    known = {r["level"]: r["count"] for r in counts if r["scored"]}
    # what users without scores leave over goes to the others
    spare = budget + fewest * (budget - tiers[0]) / max(1, sum(known.values()))
    shift = within_budget(known, spare, tiers)
    steps = F.array(*[F.lit(mails_at(level, shift, tiers)) for level in range(91)])
    mails = F.when(scored, F.element_at(steps, F.col("level") + 1)).otherwise(F.lit(tiers[0]))
    return users.select(
        "consumer_id", F.coalesce("scored_days", F.lit(0)).alias("scored_days"), "mean_decile", mails.alias("weekly_mails")
    )


def plan_mail_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Mails a week for each user who may be mailed, from the deciles of the last seven scoring days."""
    audience = stabilize(aud.eligible_audience(*_dimensions(spark, folder), BRAND))
    last = RUN_DATE - dt.timedelta(days=2)
    days = F.col("ds").between(F.lit(last - dt.timedelta(days=PLAN_DAYS - 1)), F.lit(last))
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    scores = score_days(load(spark, folder, "user_features").where(days), audience, model, dedupe=True)
    return mail_plan(audience, scores)
