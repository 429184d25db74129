"""Who may be mailed: current brand users with an open subscription, minus users in a rest period.

All joins are equi-joins left to the planner: the dimensions grow with the user base, so nothing is
forced to broadcast; adaptive execution picks broadcast or sort-merge from the runtime sizes and splits
a skewed key (such as the placeholder uuid) across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.operators.intervals import clip, covered, daily_counts, intersect
from propensio.operators.prepare import DateLike, as_date
from propensio.sources.tables import stabilize

OPEN_END_KEY = 99991231
OPEN_END_DATE = "9999-12-31"


def active_users(users: DataFrame, brand: str = "test") -> DataFrame:
    """Current, active users of ``brand`` with a uuid; exact text comparisons."""
    return users.where(
        (F.col("status") == F.lit("active"))
        & (F.col("current_ind") == F.lit(1))
        & (F.col("user_brand_affiliation") == F.lit(brand))
        & F.col("uuid").isNotNull()
    ).select(F.col("uuid").alias("consumer_id"), F.col("true_user_key").cast("bigint").alias("true_user_key"))


def current_subscribers(history: DataFrame) -> DataFrame:
    """``user_key`` of every open, active subscription row (repeats and NULL keys kept)."""
    return history.where(
        (F.col("status") == F.lit("active")) & (F.col("valid_date_end_key") == F.lit(OPEN_END_KEY))
    ).select(F.col("user_key").cast("bigint").alias("user_key"))


def current_rested(history: DataFrame) -> DataFrame:
    """``user_key`` of every open rest period (repeats and NULL keys kept)."""
    return history.where(
        (F.col("rested_ind") == F.lit(1)) & (F.col("valid_date_end") == F.lit(OPEN_END_DATE).cast("date"))
    ).select(F.col("user_key").cast("bigint").alias("user_key"))


def join_subscribed(users: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per (user row, open subscription) pair on ``true_user_key = user_key``."""
    return users.join(subscribers, users["true_user_key"] == subscribers["user_key"], "inner").select(
        "consumer_id", "true_user_key"
    )


def exclude_rested(members: DataFrame, rested: DataFrame) -> DataFrame:
    """Drop members whose key is rested; a NULL rested key excludes nobody (unlike ``NOT IN``)."""
    return members.join(rested, members["true_user_key"] == rested["user_key"], "left_anti")


def eligible_audience(
    users: DataFrame, subscriptions: DataFrame, rested: DataFrame, brand: str = "test"
) -> DataFrame:
    """The audience: one ``consumer_id`` row per eligible (user row, open subscription) pair."""
    members = join_subscribed(active_users(users, brand), current_subscribers(subscriptions))
    return exclude_rested(members, current_rested(rested)).select("consumer_id")


def audience_copies(audience: DataFrame) -> DataFrame:
    """``consumer_id`` with its number of audience rows; pre-aggregated map-side before the shuffle."""
    return audience.groupBy("consumer_id").agg(F.count(F.lit(1)).alias("copies"))


def audience_duplicates(audience: DataFrame) -> DataFrame:
    """Users listed more than once in the audience, with how often."""
    return audience_copies(audience).where(F.col("copies") > 1)


def restrict_to_audience(df: DataFrame, audience: DataFrame, dedupe: bool = False) -> DataFrame:
    """Keep rows whose ``user_uuid`` is in the audience.

    Without ``dedupe`` a user listed k times yields k copies of each row, as the daily job does.
    Both sides go into the join as they are: an aggregate between shuffle and join would keep adaptive
    execution from splitting a hot user over several tasks.
    """
    how = "left_semi" if dedupe else "inner"
    return df.join(audience, df["user_uuid"] == audience["consumer_id"], how).select(df["*"])


def audience_periods(
    users: DataFrame, subscriptions: DataFrame, rested: DataFrame, first: DateLike, stop: DateLike, brand: str = "test"
) -> DataFrame:
    """(consumer_id, start, stop): the separate periods within [first, stop) in which each user could be mailed.

    That is while an active version of the user with that brand holds, and, for its key, an active subscription but no
    rest. Versions hold from their start to the day before their end, whatever is current today.
    """
    def day(column: str):
        return F.try_to_date(F.col(column).cast("string"), "yyyyMMdd")

    def utc_date(column: str):
        return F.to_date(F.to_utc_timestamp(column, F.current_timezone()))

    versions = users.where(
        (F.col("status") == "active") & (F.col("user_brand_affiliation") == brand) & F.col("uuid").isNotNull()
    ).select(
        F.col("uuid").alias("consumer_id"),
        F.col("true_user_key").cast("bigint").alias("user_key"),
        utc_date("valid_from").alias("start"),
        F.coalesce(utc_date("valid_to"), F.lit(as_date(stop))).alias("stop"),
    )
    key = F.col("user_key").cast("bigint").alias("user_key")
    subscribed = subscriptions.where((F.col("status") == "active") & F.col("user_key").isNotNull()).select(
        key, day("valid_date_start_key").alias("start"), day("valid_date_end_key").alias("stop")
    )
    resting = rested.where((F.col("rested_ind") == 1) & F.col("user_key").isNotNull()).select(
        key, F.col("valid_date_start").alias("start"), F.col("valid_date_end").alias("stop")
    )
    versions, subscribed, resting = (clip(x, first, stop) for x in (versions, subscribed, resting))
    mailable = covered(subscribed, ["user_key"], without=resting)
    return covered(intersect(versions, mailable, "user_key"), ["consumer_id"])


def audience_history(
    users: DataFrame, subscriptions: DataFrame, rested: DataFrame, first: DateLike, last: DateLike, brand: str = "test"
) -> DataFrame:
    """(ds, audience, joined, left_audience) for every day from ``first`` to ``last``, each user counted once a day."""
    low, high = as_date(first) - dt.timedelta(days=1), as_date(last) + dt.timedelta(days=1)
    periods = stabilize(audience_periods(users, subscriptions, rested, low, high, brand))
    counts = daily_counts(periods, first, last)
    return counts.select("ds", F.col("held").alias("audience"), F.col("began").alias("joined"), F.col("ended").alias("left_audience"))


def unscored_audience(features: DataFrame, audience: DataFrame, run_date: DateLike, contact_column: str = "sends_30d") -> DataFrame:
    """(consumer_id, reason, last_seen) of each audience user without a row to score on day ``run_date - 2``.

    ``not_contacted``: the day has rows with this id, but none of a user mailed lately. ``id_mismatch``: the day has an id
    that differs in letter case or outer spaces only. ``no_snapshot``: neither. ``last_seen`` is the latest day up to then
    with this id. The snapshots are reduced to one row per id first, so a very frequent id costs no more than another.
    """
    day = as_date(run_date) - dt.timedelta(days=2)
    today, known = F.col("ds") == F.lit(day), F.col("user_uuid").isNotNull()
    # scoring writes a missing id as "U"
    ids = features.where(F.col("ds") <= F.lit(day)).groupBy(F.coalesce("user_uuid", F.lit("U")).alias("consumer_id"))
    ids = stabilize(
        ids.agg(
            F.max(F.when(known, F.col("ds"))).alias("last_seen"),
            F.coalesce(F.bool_or(today & (F.col(contact_column) > 0)), F.lit(False)).alias("scored"),
        )
    )
    plain = F.lower(F.trim("consumer_id")).alias("_plain")
    alike = ids.where(F.col("last_seen") == F.lit(day)).select(plain, F.lit(True).alias("_alike")).distinct()
    missing = audience.distinct().join(ids, "consumer_id", "left").where(~F.coalesce("scored", F.lit(False)))
    reason = (
        F.when(F.col("last_seen") == F.lit(day), F.lit("not_contacted"))
        .when(F.col("_alike"), F.lit("id_mismatch"))
        .otherwise(F.lit("no_snapshot"))
    )
    return missing.withColumn("_plain", plain).join(alike, "_plain", "left").select("consumer_id", reason.alias("reason"), "last_seen")
