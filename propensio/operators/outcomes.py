"""What users did after a snapshot day: outcomes that are known, and outcomes derived from later snapshots."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensio.operators.prepare import DateLike, as_date, scoring_features_all_days
from propensio.spec import DEFAULT_SPEC, PLACEHOLDER_UUID, FeatureSpec

ENGAGED = "engaged"


def engaged(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Whether the user engaged, by the stored outcome: NULL where it is missing or out of the plausible range."""
    outcome, (low, high) = F.col(spec.label), spec.label_range
    return F.when((outcome >= low) & (outcome < high), outcome > 0)


def scoring_rows_with_outcomes(features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day's contacted rows, prepared for a model, with ``engaged`` as judged before missing values are filled.

    The number of mails sent stays, too.
    """
    marked = features.withColumn(ENGAGED, engaged(spec))
    return scoring_features_all_days(marked, replace(spec, projection=(*spec.projection, ENGAGED, spec.contact_column)))


def mature_outcomes(
    features: DataFrame, last_day: DateLike, days: int = 7, views: str = "page_views_1d", placeholder: str = PLACEHOLDER_UUID
) -> DataFrame:
    """(user_uuid, ds, observed_days, next_7d_page_views): views on the ``days`` days after each snapshot day.

    Each user and day counts once, by the load that came last (of equally late ones, the greatest value). A day
    without a row, or with missing or negative views, is unobserved, which is not the same as no views. Only days whose whole
    following period is loaded by ``last_day`` come out, and the day itself doesn't count. Users without an id are left out.

    Repeated loads are reduced before users are brought together, so a user has at most one row per day there.
    """
    last = as_date(last_day)
    rows = features.where((F.col("ds") <= F.lit(last)) & (F.col("user_uuid") != placeholder))
    latest = F.max(F.struct("load_ts", F.col(views).alias("views")))["views"]
    daily = rows.groupBy("user_uuid", "ds").agg(latest.alias("views"))
    daily = daily.select("user_uuid", "ds", F.when(F.col("views") >= 0, F.col("views")).alias("views"))
    after = Window.partitionBy("user_uuid").orderBy(F.unix_date("ds")).rangeBetween(1, days)
    return daily.select(
        "user_uuid",
        "ds",
        F.count("views").over(after).alias("observed_days"),
        F.sum("views").over(after).alias("next_7d_page_views"),
    ).where(F.col("ds") <= F.lit(last - dt.timedelta(days=days)))
