"""Row preparation shared by training and scoring: day windows, projection, fills, filters, ratios, label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions import is_finite, replace_infinite, safe_ratio
from propensio.spec import DEFAULT_SPEC, FeatureSpec

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def scan_training_window(
    df: DataFrame, run_date: DateLike, start_days: int = 39, end_days: int = 9
) -> DataFrame:
    """Rows with ``run_date - start_days <= ds <= run_date - end_days`` (31 days by default).

    The bounds are typed date literals on the bare ``ds`` column, so the predicate prunes partitions
    of a day-partitioned table and reaches the Parquet reader as a pushed filter.
    """
    run = as_date(run_date)
    lo, hi = run - dt.timedelta(days=start_days), run - dt.timedelta(days=end_days)
    return df.where(F.col("ds").between(F.lit(lo), F.lit(hi)))


def scan_scoring_day(df: DataFrame, run_date: DateLike, lag_days: int = 2) -> DataFrame:
    """Rows of the single scoring day ``run_date - lag_days``."""
    day = as_date(run_date) - dt.timedelta(days=lag_days)
    return df.where(F.col("ds") == F.lit(day))


def project_inputs(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep exactly the projection columns, in order; fail naming any that is missing."""
    present = set(df.columns)
    missing = [c for c in spec.projection if c not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in spec.projection])


def filter_contacted(df: DataFrame, col: str = "sends_30d", above: int = 0) -> DataFrame:
    """Keep rows whose stored ``col`` exceeds ``above``; NULL is dropped because it runs before any fill."""
    return df.where(F.col(col) > F.lit(above))


def fill_strings(df: DataFrame, value: str = "U") -> DataFrame:
    """NULL becomes ``value`` in every string column; empty or odd text stays as it is."""
    return df.fillna(value, subset=[f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])


def fill_numbers(df: DataFrame, value: int = 0) -> DataFrame:
    """NULL and NaN become ``value`` in every numeric column; infinities and negatives stay."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    subset = [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]
    return df.fillna(value, subset=subset)


def filter_label_range(df: DataFrame, col: str = "next_7d_page_views", lo: int = 0, hi: int = 1000) -> DataFrame:
    """Keep ``lo <= col < hi``."""
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def add_funnel_ratios(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the funnel ratios in one projection; a zero denominator gives 0.0."""
    return df.withColumns({name: safe_ratio(num, den) for name, num, den in spec.ratios})


def binarize_label(df: DataFrame, col: str = "next_7d_page_views", above: int = 0) -> DataFrame:
    """Replace ``col`` by 1 when it exceeds ``above``, else 0, as bigint."""
    return df.withColumn(col, F.when(F.col(col) > F.lit(above), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def replace_infinite_column(df: DataFrame, col: str = "predicted_cv", value: float = 0.0) -> DataFrame:
    """``user_uuid``, ``ds`` and ``col`` with plus or minus infinity replaced by ``value``."""
    return df.select("user_uuid", "ds", replace_infinite(col, value).alias(col))


def clean_rows(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Project the model columns, then fill strings and numbers: the cleaning both jobs share."""
    projected = project_inputs(df, spec)
    return fill_numbers(fill_strings(projected, spec.string_fill), spec.number_fill)


def all_inputs_finite(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True when every model input of the row is finite."""
    cond = F.lit(True)
    for c in spec.model_inputs:
        cond = cond & is_finite(c)
    return cond


def scoring_features(
    features: DataFrame, run_date: DateLike, spec: FeatureSpec = DEFAULT_SPEC, contacted_only: bool = True
) -> DataFrame:
    """Scoring-day rows ready for a model: contacted only, filled, projected, with the funnel ratios."""
    day = scan_scoring_day(features, run_date)
    if contacted_only:
        day = filter_contacted(day, spec.contact_column)
    return add_funnel_ratios(clean_rows(day, spec), spec)


def scoring_features_all_days(
    features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, contacted_only: bool = True
) -> DataFrame:
    """Every day's rows prepared exactly as ``scoring_features`` prepares one day."""
    rows = filter_contacted(features, spec.contact_column) if contacted_only else features
    return add_funnel_ratios(clean_rows(rows, spec), spec)
