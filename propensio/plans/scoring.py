"""Scoring plans: from prepared scoring-day rows and the audience to the nine-column score table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.operators.audience import restrict_to_audience
from propensio.operators.model import LinearModel, predict, predict_fixed
from propensio.operators.prepare import DateLike, scoring_features, scoring_features_all_days
from propensio.operators.ranking import assign_deciles
from propensio.sources.tables import stabilize
from propensio.spec import DEFAULT_SPEC, SCORE_SCHEMA, SEGMENT, FeatureSpec

Scorer = Callable[[DataFrame, Sequence[str]], DataFrame]

# Columns carried through scoring: the score table's inputs.
CARRIED: tuple[str, ...] = ("user_uuid", SEGMENT, "total_purchases_30d", "total_gp_30d", "next_7d_page_views", "ds")


def scorer_for(model: LinearModel | PipelineModel) -> Scorer:
    """A function adding ``positive_probability`` and ``prediction`` with either kind of model."""
    if isinstance(model, LinearModel):
        return lambda df, keep: predict_fixed(df, model, keep)
    return lambda df, keep: predict(model, df, keep)


def scored_members(
    rows: DataFrame,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    dedupe: bool = False,
) -> DataFrame:
    """Prepared rows of audience users with their scores.

    Without ``dedupe`` a user listed k times in the audience gives k copies of each row, with it one. A score needs its own
    row only, so rows are scored first and the join moves a few narrow columns instead of every model input.
    """
    return restrict_to_audience(scorer_for(model)(rows, CARRIED), audience, dedupe)


def project_scores(df: DataFrame) -> DataFrame:
    """The score table's nine columns, in order, with their declared types (``ds`` last, the partition)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORE_SCHEMA.fields])


def rank_scored(scored: DataFrame, by_day: bool = False) -> DataFrame:
    """The score table: the scored rows with their deciles, ranked over all rows or within each day.

    ``scored`` is read twice (thresholds, then rows); materialise it when it is expensive to recompute.
    """
    return project_scores(assign_deciles(scored, "positive_probability", by=["ds"] if by_day else []))


def score_prepared(
    rows: DataFrame,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    dedupe: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Score prepared rows of audience users and rank them into deciles (per day with ``by_day``).

    The narrow scored rows are materialised once, because ranking reads them several times: without
    that, the scan, the audience join and the model would run again for every read.
    """
    return rank_scored(stabilize(scored_members(rows, audience, model, dedupe)), by_day)


def score_day(
    features: DataFrame,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    run_date: DateLike,
    spec: FeatureSpec = DEFAULT_SPEC,
    dedupe: bool = False,
) -> DataFrame:
    """The score table for day ``run_date - 2``: eligible contacted users, probability, prediction, decile."""
    rows = scoring_features(features, run_date, spec)
    return score_prepared(rows, audience, model, dedupe=dedupe)


def score_days(
    features: DataFrame,
    audience: DataFrame,
    model: LinearModel | PipelineModel,
    spec: FeatureSpec = DEFAULT_SPEC,
    dedupe: bool = False,
) -> DataFrame:
    """Score every day present in ``features`` at once, each day ranked on its own."""
    rows = scoring_features_all_days(features, spec)
    return score_prepared(rows, audience, model, dedupe=dedupe, by_day=True)
