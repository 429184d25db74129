"""The batch jobs: retrain, score a day, retrain-then-score, backfill a range of days.

Every job takes its inputs as DataFrames and its locations as arguments; the session, run date and
paths are never read from the environment or the clock. A job either completes every step or raises,
writing nothing further: an empty scoring day, an unusable training set or a missing model stops it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.operators import evaluate as ev
from propensio.operators import model as mdl
from propensio.operators import prepare as prep
from propensio.operators import sampling as smp
from propensio.operators.audience import eligible_audience
from propensio.plans.scoring import rank_scored, scored_members
from propensio.plans.training_set import build_training_set
from propensio.sources import models as store
from propensio.sources.tables import (
    EmptyPartitionError,
    read_partitioned,
    stabilize,
    wide_plans,
    write_coefficients,
    write_partitions,
    write_scores,
)
from propensio.spec import DEFAULT_SPEC, SCORE_SCHEMA, FeatureSpec


class TrainingGuardError(ValueError):
    """The training rows cannot give a meaningful fit: no rows or a single class."""


@dataclass
class RetrainResult:
    version: str
    metrics: dict[str, float | None]
    counts: dict[str, int]
    coefficients: DataFrame | None


@dataclass
class ScoreResult:
    version: str | None
    day: dt.date
    rows: int
    scores: DataFrame
    retrain_error: Exception | None = None


@dataclass
class BackfillResult:
    written: list[dt.date] = field(default_factory=list)
    empty: list[dt.date] = field(default_factory=list)
    skipped: list[dt.date] = field(default_factory=list)


def guarded_split(
    features: DataFrame,
    run_date: prep.DateLike,
    fraction: float = 0.01,
    spec: FeatureSpec = DEFAULT_SPEC,
    random_sample: bool = True,
    split_keys: list[str] | None = None,
    seed: int = 2019,
    contacted_only: bool = False,
    train_only: bool = False,
) -> tuple[DataFrame, Row]:
    """The training set for ``run_date``, split, materialised and checked: unusable rows raise before anything is fitted.

    Returns the rows, with ``_finite`` telling which have finite inputs, and the guard's counts. With ``train_only``, no test rows are kept.
    """
    rows = build_training_set(features, prep.as_date(run_date), fraction, spec, contacted_only, random_sample)
    split = smp.split_train_test(rows, seed=seed, keys=split_keys)
    if train_only:
        split = split.where(F.col("split") == "train")
    split = stabilize(split.withColumn("_finite", prep.all_inputs_finite(spec)))
    guard = smp.training_guard(split.where(F.col("split") == "train"), F.col("_finite"), spec.label).first()
    if not guard["ok"]:
        raise TrainingGuardError(
            f"training rows unusable: {guard['fit_rows']} fit rows, "
            f"{guard['positives']} positives, {guard['negatives']} negatives"
        )
    return split, guard


def fit_split(
    split: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, solver: dict[str, float] | None = None, classifier: Estimator | None = None
) -> PipelineModel | mdl.LinearModel:
    """Fit on the train side's finite rows: the logistic regression with ``solver`` settings, or else ``classifier``."""
    fit = split.where((F.col("split") == "train") & F.col("_finite")).drop("split", "_finite")
    if classifier is None:
        return mdl.fit_logistic(fit, spec, **(solver or {}))
    return mdl.fit_pipeline(fit, classifier, spec)


def publish(
    spark: SparkSession, model: PipelineModel | mdl.LinearModel, run_date: dt.date, model_root: str, coefficient_target: str
) -> tuple[str, DataFrame | None]:
    """Save a fitted model as a new version and log a linear model's coefficients; returns both.

    The version is registered last, so that a run that fails before leaves the previous version current.
    """
    saved, coefs = store.save_files(spark, model, model_root, run_date), None
    if mdl.is_linear(model):
        coefs = mdl.coefficient_table(mdl.linear_model_from_pipeline(model), spark, run_date)
        write_coefficients(coefs, coefficient_target)
    store.register(spark, model_root, saved)
    return saved.version, coefs


@dataclass(frozen=True)
class Candidate:
    """A way to train: the logistic regression with ``solver`` settings, or else ``classifier``, on all or contacted users."""

    name: str
    contacted_only: bool = False
    solver: dict[str, float] | None = None
    classifier: Estimator | None = None


def retrain_best(
    features: DataFrame,
    run_date: prep.DateLike,
    candidates: Sequence[Candidate],
    model_root: str,
    coefficient_target: str,
    fraction: float = 1.0,
    spec: FeatureSpec = DEFAULT_SPEC,
    parallelism: int = 4,
) -> DataFrame:
    """Fit every candidate for ``run_date``, judge all on the same held-out contacted users, and publish the best.

    The best has the greatest area under the ROC curve; of equal ones, the first in the list. One row per
    candidate: ``candidate``, ``test_rows``, ``positives``, both areas, and ``published``. Unusable training rows of any candidate
    stop the run before the first fit. The split is by a hash of user and day, so no candidate has seen a test row. Up to ``parallelism``
    candidates are fitted at a time.
    """
    run, spark = prep.as_date(run_date), features.sparkSession
    kinds = {True, *(c.contacted_only for c in candidates)}
    with wide_plans(spark):
        splits = {k: guarded_split(features, run, fraction, spec, False, ["user_uuid", "ds"], contacted_only=k)[0] for k in kinds}
        fit = inheritable_thread_target(spark)(lambda c: fit_split(splits[c.contacted_only], spec, c.solver, c.classifier))
        with ThreadPoolExecutor(parallelism) as pool:
            models = list(pool.map(fit, candidates))
        test = splits[True].where((F.col("split") == "test") & F.col("_finite"))
        scored = [mdl.predict(m, test, keep=[spec.label]).withColumn("candidate", F.lit(c.name)) for c, m in zip(candidates, models)]
        scored = stabilize(reduce(DataFrame.unionByName, scored))
    counts = scored.groupBy("candidate").agg(F.count("*").alias("test_rows"), F.count_if(F.col(spec.label) == 1).alias("positives"))
    areas = {r["candidate"]: r for r in ev.binary_metrics(scored, "positive_probability", spec.label, by=["candidate"]).join(counts, "candidate").collect()}
    if not areas:
        raise TrainingGuardError("no held-out contacted users to judge candidates by")
    roc = [areas[c.name]["area_under_roc"] or 0.0 for c in candidates]
    best = roc.index(max(roc))
    publish(spark, models[best], run, model_root, coefficient_target)
    rows = [
        (c.name, areas[c.name]["test_rows"], areas[c.name]["positives"], areas[c.name]["area_under_roc"], areas[c.name]["area_under_pr"], i == best)
        for i, c in enumerate(candidates)
    ]
    schema = "candidate string, test_rows long, positives long, area_under_roc double, area_under_pr double, published boolean"
    return spark.createDataFrame(rows, schema)


def roll_out(
    features: DataFrame,
    audience: DataFrame,
    model: mdl.LinearModel,
    run_dates: Sequence[prep.DateLike],
    score_target: str,
    coefficient_target: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> None:
    """Bring a model version to the stored tables: rescore the days of ``run_dates`` and log its coefficients.

    Only these days and the version's training date are replaced, so a repeated rollout gives the same tables. If any of the days has no
    rows to score, nothing is written. Targets are paths or names of catalog tables.
    """
    days = [prep.as_date(r) - dt.timedelta(days=2) for r in run_dates]
    rows = prep.scoring_features_all_days(features.where(F.col("ds").isin(*days)), spec)
    scored = stabilize(scored_members(rows, audience, model))
    empty = set(days) - {r["ds"] for r in scored.select("ds").distinct().collect()}
    if empty:
        raise EmptyPartitionError(f"no rows to score on {', '.join(map(str, sorted(empty)))}")
    write_scores(rank_scored(scored, by_day=True), score_target)
    write_coefficients(mdl.coefficient_table(model, features.sparkSession), coefficient_target)


def retrain(
    features: DataFrame,
    run_date: prep.DateLike,
    model_root: str,
    coefficient_target: str,
    fraction: float = 0.01,
    spec: FeatureSpec = DEFAULT_SPEC,
    random_sample: bool = True,
    split_keys: list[str] | None = None,
    seed: int = 2019,
    baseline: str = "page_views_7d",
    contacted_only: bool = False,
    solver: dict[str, float] | None = None,
    classifier: Estimator | None = None,
) -> RetrainResult:
    """Retrain for ``run_date``: training set, guard, fit, holdout metrics, new version, coefficient log.

    The split is 70/30 by row with ``seed`` (``split_keys`` splits by a hash of those keys instead).
    Besides the model's two holdout areas, the ROC area of the single input ``baseline`` on the same
    test rows is reported, so a model that does no better than one raw count is easy to spot.
    ``contacted_only`` trains on contacted users alone, as scoring does. ``solver`` overrides settings of
    ``model.fit_logistic``: ``max_iter``, ``reg``, ``l1_ratio`` and ``tol``. A ``classifier``, such as
    ``model.random_forest()``, takes the place of the logistic regression; only linear models log coefficients.
    The split rows are materialised once, cutting lineage, because the guard, the fit and the
    evaluation all read them; they are a sample of the window, so this stays small.
    """
    run = prep.as_date(run_date)
    spark = features.sparkSession
    split, guard = guarded_split(features, run, fraction, spec, random_sample, split_keys, seed, contacted_only)
    model = fit_split(split, spec, solver, classifier)
    test = split.where((F.col("split") == "test") & F.col("_finite"))
    scored = mdl.predict(model, test, keep=[spec.label, baseline])
    m = ev.binary_metrics(scored, "positive_probability", spec.label).first()
    base = ev.binary_metrics(scored, baseline, spec.label).first()
    metrics = {
        "area_under_roc": m["area_under_roc"],
        "area_under_pr": m["area_under_pr"],
        "baseline_area_under_roc": base["area_under_roc"],
    }
    counts = {
        "train_rows": int(guard["rows"]),
        "nonfinite_rows": int(guard["nonfinite_rows"]),
        "fit_rows": int(guard["fit_rows"]),
        "test_rows": int(test.count()),
    }
    version, coefs = publish(spark, model, run, model_root, coefficient_target)
    return RetrainResult(version, metrics, counts, coefs)


def score_and_write(
    features: DataFrame,
    audience: DataFrame,
    model: mdl.LinearModel | PipelineModel,
    run_date: prep.DateLike,
    target: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    dedupe: bool = False,
    files: int | None = None,
) -> int:
    """Score day ``run_date - 2`` and replace that day's partition of the score table; returns the rows.

    The scored rows are materialised once: the decile
    thresholds and the written rows both read them. An empty day raises and writes nothing.
    """
    rows = prep.scoring_features(features, run_date, spec)
    scored = stabilize(scored_members(rows, audience, model, dedupe))
    total = scored.count()
    if total == 0:
        raise EmptyPartitionError(f"no rows to score for run date {run_date}")
    write_partitions(rank_scored(scored), target, "ds", files=files, schema=SCORE_SCHEMA, reject_empty=False)
    return total


def score_day_job(
    features: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
    rested: DataFrame,
    model_root: str,
    run_date: prep.DateLike,
    target: str,
    brand: str = "test",
    version: str | None = None,
    dedupe: bool = False,
    files: int | None = None,
) -> ScoreResult:
    """Daily scoring with the newest complete model (or ``version``); replaces partition ``run_date - 2``."""
    spark = features.sparkSession
    loaded, model = store.load_model(spark, model_root, version)
    audience = eligible_audience(users, subscriptions, rested, brand)
    n = score_and_write(features, audience, model, run_date, target, dedupe=dedupe, files=files)
    day = prep.as_date(run_date) - dt.timedelta(days=2)
    out = read_partitioned(spark, target, SCORE_SCHEMA).where(F.col("ds") == F.lit(day))
    return ScoreResult(loaded, day, n, out)


def retrain_and_score(
    features: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
    rested: DataFrame,
    run_date: prep.DateLike,
    model_root: str,
    coefficient_target: str,
    score_target: str,
    fraction: float = 0.01,
    brand: str = "test",
) -> tuple[RetrainResult | None, ScoreResult]:
    """Retrain for ``run_date``, then score with the new version.

    After a failed retrain, whatever the cause, scoring uses the newest complete version, and
    ``retrain_error`` of the second result holds the error for the caller to report.
    """
    error = None
    try:
        retrained = retrain(features, run_date, model_root, coefficient_target, fraction)
    except Exception as failure:
        retrained, error = None, failure
    version = retrained.version if retrained else None
    scored = score_day_job(features, users, subscriptions, rested, model_root, run_date, score_target, brand, version)
    scored.retrain_error = error
    return retrained, scored


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
    ]
)


def _ledger_days(spark, ledger: str, model: str) -> set[dt.date]:
    """Days whose scores are of ``model``: it made the latest entry."""
    try:
        entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        latest = entries.groupBy("ds").agg(F.max_by("model", "recorded_at").alias("model"))
        return {r["ds"] for r in latest.where(F.col("model") == model).collect()}
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return set()


def backfill_scores(
    features: DataFrame,
    audience: DataFrame,
    model: mdl.LinearModel | PipelineModel,
    start: prep.DateLike,
    end: prep.DateLike,
    target: str,
    ledger: str,
    days_per_batch: int = 14,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> BackfillResult:
    """Score every day from ``start`` to ``end`` with one model, each day ranked on its own.

    Days are scored in batches of ``days_per_batch`` in one job each (per-day deciles), written with
    dynamic partition overwrite, then recorded in the ``ledger`` table. A rerun skips recorded days and
    redoes a day that was written but not recorded, so a stopped run resumes to the same table. Days
    without rows are recorded as empty and not written. The ledger names the model, so another model scores all days anew.
    """
    spark = features.sparkSession
    lo, hi = prep.as_date(start), prep.as_date(end)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    name = (model.version or model.digest()) if isinstance(model, mdl.LinearModel) else model.uid
    done = _ledger_days(spark, ledger, name)
    result = BackfillResult(skipped=[d for d in days if d in done])
    todo = [d for d in days if d not in done]
    batches = [todo[i : i + days_per_batch] for i in range(0, len(todo), days_per_batch)]
    for batch in batches:
        rows = prep.scoring_features_all_days(features.where(F.col("ds").isin(*batch)), spec)
        scored = stabilize(scored_members(rows, audience, model))
        per_day = {r["ds"]: r["count"] for r in scored.groupBy("ds").count().collect()}
        if per_day:
            write_partitions(rank_scored(scored, by_day=True), target, "ds", schema=SCORE_SCHEMA, reject_empty=False)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(d, "written" if d in per_day else "empty", per_day.get(d, 0), now, name) for d in batch]
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)
        result.written += [d for d in batch if d in per_day]
        result.empty += [d for d in batch if d not in per_day]
    return result


def write_coefficient_history(coefficients: DataFrame, target: str) -> None:
    """Replace the ``retrain_date`` partitions present in ``coefficients``; other dates stay."""
    write_coefficients(coefficients, target)
