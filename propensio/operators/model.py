"""The propensity model: feature vector, min-max scaling, elastic-net logistic regression, scoring.

Fits sum what they need of the rows across executors; only weights, scaler bounds, trees and such sums
ever reach the driver. A model can also be given as a
published parameter table (bounds, weights, intercept), in which case scoring is a single projection of
built-in column expressions with the parameters inlined as literals.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensio.functions import positive_probability, sigmoid
from propensio.sources.tables import stabilize
from propensio.spec import COEFFICIENT_SCHEMA, DEFAULT_SPEC, MODEL_PARAMS_SCHEMA, FeatureSpec

FEATURES = "features"
SCALED = "scaled_features"


@dataclass(frozen=True)
class LinearModel:
    """A scaled logistic model in plain numbers: per-input bounds and weights, plus the intercept."""

    features: tuple[str, ...]
    train_min: tuple[float, ...]
    train_max: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    version: str | None = None
    trained_on: dt.date | None = None

    def scaled(self, i: int, x: Column) -> Column:
        lo, hi = self.train_min[i], self.train_max[i]
        if hi == lo:
            return F.lit(0.5)
        return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)

    def margin(self) -> Column:
        """``intercept + sum(weight_i * scaled_i)``, skipping zero weights (so 0 * infinity never occurs)."""
        expr = F.lit(float(self.intercept))
        for i, name in enumerate(self.features):
            w = self.weights[i]
            if w != 0.0:
                expr = expr + F.lit(float(w)) * self.scaled(i, F.col(f"`{name}`"))
        return expr

    def digest(self) -> str:
        """A name for the parameters that is the same in every process."""
        return hashlib.sha256(repr((self.features, self.train_min, self.train_max, self.weights, self.intercept)).encode()).hexdigest()[:16]

    def to_params(self, spark: SparkSession) -> DataFrame:
        """The model in the published parameter layout, one row per input."""
        rows = [
            (self.version, self.trained_on, i, name, self.train_min[i], self.train_max[i], self.weights[i], self.intercept)
            for i, name in enumerate(self.features)
        ]
        return spark.createDataFrame(rows, MODEL_PARAMS_SCHEMA)


def load_published_model(params: DataFrame, version: str, spec: FeatureSpec = DEFAULT_SPEC) -> LinearModel:
    """Read one version of the parameter table (41 rows) into a ``LinearModel``; check its layout."""
    rows = (
        params.where(F.col("model_version") == F.lit(version))
        .select("feature_index", "feature", "train_min", "train_max", "weight", "intercept", "trained_on")
        .dropDuplicates(["feature_index"])
        .orderBy("feature_index")
        .collect()
    )
    if not rows:
        raise ValueError(f"model version {version!r} not found")
    names = tuple(r["feature"] for r in rows)
    if names != spec.model_inputs:
        raise ValueError(f"model version {version!r} does not have the expected {len(spec.model_inputs)} inputs in order")
    return LinearModel(
        features=names,
        train_min=tuple(float(r["train_min"]) for r in rows),
        train_max=tuple(float(r["train_max"]) for r in rows),
        weights=tuple(float(r["weight"]) for r in rows),
        intercept=float(rows[0]["intercept"]),
        version=version,
        trained_on=rows[0]["trained_on"],
    )


def is_linear(model: PipelineModel | LinearModel) -> bool:
    return isinstance(model, LinearModel) or isinstance(model.stages[-1], LogisticRegressionModel)


def linear_model_from_pipeline(
    model: PipelineModel | LinearModel, version: str | None = None, trained_on: dt.date | None = None
) -> LinearModel:
    """A linear model in plain numbers, read from a fitted assembler, scaler and logistic regression if it isn't yet."""
    if isinstance(model, LinearModel):
        return replace(model, version=version or model.version, trained_on=trained_on or model.trained_on)
    assembler, scaler, classifier = model.stages[0], model.stages[1], model.stages[-1]
    return LinearModel(
        features=tuple(assembler.getInputCols()),
        train_min=tuple(float(x) for x in scaler.originalMin.toArray()),
        train_max=tuple(float(x) for x in scaler.originalMax.toArray()),
        weights=tuple(float(x) for x in classifier.coefficients.toArray()),
        intercept=float(classifier.intercept),
        version=version,
        trained_on=trained_on,
    )


def predict_fixed(df: DataFrame, model: LinearModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``raw_margin``, ``positive_probability`` and ``prediction`` (1.0 when the probability exceeds 0.5)."""
    cols = list(keep) if keep is not None else df.columns
    scored = df.select(*[F.col(f"`{c}`") for c in cols], model.margin().alias("raw_margin"))
    prob = sigmoid("raw_margin")
    return scored.withColumn("positive_probability", prob).withColumn(
        "prediction", F.when(F.col("positive_probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def parameters_in_force(params: DataFrame, days: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """For each row of ``days`` (``ds``, ``run_date``), the version trained last by then, with its parameters.

    ``trained_on`` decides, then the greater ``model_version``; days before the first version are left out.
    ``parameters`` is an array of one struct per model input. A version without all inputs in order is an error.
    """
    one = F.struct("feature_index", "feature", "train_min", "train_max", "weight")
    versions = params.groupBy("model_version").agg(
        F.max("trained_on").alias("trained_on"),
        F.first("intercept").alias("intercept"),
        F.array_sort(F.collect_set(one)).alias("parameters"),
    )
    expected = F.array(*[F.lit(name) for name in spec.model_inputs])
    in_order = F.transform("parameters", lambda p: p["feature"]) == expected
    latest = F.max_by(F.struct("model_version", "intercept", "parameters"), F.struct("trained_on", "model_version"))
    # both sides are a row per day and a row per retrain
    found = days.join(F.broadcast(versions), F.col("trained_on") <= F.col("run_date")).groupBy("ds").agg(latest.alias("_v"))
    return found.select("ds", "_v.*").withColumn(
        "parameters", F.when(in_order, F.col("parameters")).otherwise(F.raise_error(F.lit("a model version lacks inputs")))
    )


def predict_in_force(df: DataFrame, in_force: DataFrame, keep: Sequence[str], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Score each row with the version in force on its day (see ``parameters_in_force``); other days' rows go.

    Adds ``model_version`` and ``positive_probability``. The parameters are columns, not literals, so any number
    of versions takes part in one pass over the rows.
    """
    # a row of 41 parameters per day
    rows = df.join(F.broadcast(in_force), "ds")
    margin = F.col("intercept")
    for i, name in enumerate(spec.model_inputs):
        p = F.col("parameters")[i]
        span = p["train_max"] - p["train_min"]
        scaled = F.when(span == 0, F.lit(0.5)).otherwise((F.col(f"`{name}`").cast("double") - p["train_min"]) / span)
        margin = margin + F.when(p["weight"] == 0, F.lit(0.0)).otherwise(p["weight"] * scaled)
    return rows.select(*keep, "model_version", sigmoid(margin).alias("positive_probability"))


def assemble_features(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, out: str = FEATURES) -> DataFrame:
    """Pack the model inputs, in order, into one vector column; a NULL input is an error."""
    return VectorAssembler(inputCols=list(spec.model_inputs), outputCol=out, handleInvalid="error").transform(df)


def features_array(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """The model inputs of a row as an array of doubles, in vector order."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in spec.model_inputs])


def feature_min_max(fit_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-input minimum and maximum over ``fit_rows``: one aggregation, 41 output rows."""
    aggs = []
    for c in spec.model_inputs:
        aggs += [F.min(F.col(f"`{c}`").cast("double")), F.max(F.col(f"`{c}`").cast("double"))]
    structs = [
        F.struct(
            F.lit(i).alias("feature_index"),
            F.lit(c).alias("feature"),
            aggs[2 * i].alias("train_min"),
            aggs[2 * i + 1].alias("train_max"),
        )
        for i, c in enumerate(spec.model_inputs)
    ]
    bounds = fit_rows.agg(F.array(*structs).alias("_b"))
    return bounds.select(F.explode("_b").alias("_r")).select(
        F.col("_r.feature_index").cast("int").alias("feature_index"),
        F.col("_r.feature").alias("feature"),
        F.col("_r.train_min").alias("train_min"),
        F.col("_r.train_max").alias("train_max"),
    )


def scaled_array(bounds_col: str = "_bounds", spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Scaled inputs as an array: ``(x - min) / (max - min)``, or 0.5 for a constant input; not clipped.

    ``bounds_col`` holds an array of (train_min, train_max) structs in input order, attached to every row.
    """
    scaled = []
    for i, c in enumerate(spec.model_inputs):
        b = F.col(bounds_col)[i]
        x = F.col(f"`{c}`").cast("double")
        scaled.append(
            F.when(b["train_max"] == b["train_min"], F.lit(0.5)).otherwise(
                (x - b["train_min"]) / (b["train_max"] - b["train_min"])
            )
        )
    return F.array(*scaled)


def scale_min_max(train: DataFrame, df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, out: str = "scaled") -> DataFrame:
    """Add ``out``: ``df``'s model inputs scaled by the minimum and maximum over ``train`` only.

    The bounds are one aggregation over ``train`` (41 pairs), attached to ``df`` as a one-row
    broadcast; new values outside the training range are not clipped, a constant input gives 0.5.
    """
    bounds = feature_min_max(train, spec)
    packed = bounds.agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "train_min", "train_max"))).alias("_bounds")
    )
    # A single row holding one (index, min, max) struct per model input.
    return df.crossJoin(F.broadcast(packed)).withColumn(out, scaled_array("_bounds", spec)).drop("_bounds")


def random_forest(trees: int = 100, max_depth: int = 9, seed: int = 2019, label: str = "next_7d_page_views") -> RandomForestClassifier:
    """Random forest on the same scaled vector, seeded.

    Each row's place in every tree is kept between levels. The forest is the same as without, but no tree is walked anew for each level.
    """
    return RandomForestClassifier(featuresCol=SCALED, labelCol=label, numTrees=trees, maxDepth=max_depth, seed=seed, cacheNodeIds=True)


def fit_partitions(rows: int, cores: int) -> int:
    """How many tasks read ``rows`` in each pass of a fit: one per core if each gets 10,000 rows or more, and at most a million rows each.

    More tasks than cores cost a forest its speed, as each sends the counts of all open nodes.
    """
    return max(1, min(cores, math.ceil(rows / 10_000)), math.ceil(rows / 1_000_000))


def _fit_input(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Model inputs and label, spread evenly and materialised, since every pass of a fit reads them.

    Each task has rows of similar size one after another. They mostly fall into the same nodes of a tree, whose
    counts then stay in the processor's cache.
    """
    rows = train.select(*[f"`{c}`" for c in spec.model_inputs], F.col(f"`{spec.label}`").cast("double").alias(spec.label))
    target = fit_partitions(rows.count(), train.sparkSession.sparkContext.defaultParallelism)
    if target != rows.rdd.getNumPartitions():
        rows = rows.repartition(target)
    return stabilize(rows.sortWithinPartitions(reduce(Column.__add__, [F.log1p(F.abs(f"`{c}`")) for c in spec.model_inputs])))


def fit_pipeline(train: DataFrame, classifier, spec: FeatureSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit assembler, min-max scaler and classifier as one unit on the training rows."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(spec.model_inputs), outputCol=FEATURES, handleInvalid="error"),
            MinMaxScaler(inputCol=FEATURES, outputCol=SCALED),
            classifier,
        ]
    )
    return pipeline.fit(_fit_input(train, spec))


def _fit_blocks(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Model inputs and label, materialised as the bytes of one matrix per thousand rows.

    Every pass of a fit reads them, and then copies memory where it would convert each value. Matrices are small, since Spark keeps
    a hundred records of a checkpoint in memory while it reads or writes them.
    """
    rows = train.select(*[f"`{c}`" for c in (*spec.model_inputs, spec.label)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            if np.isnan(values).any():
                raise ValueError("a model input or label is missing or NaN")
            blocks = [values[i : i + 1000].tobytes() for i in range(0, len(values), 1000)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.binary())})

    return stabilize(rows.mapInArrow(pack, "block binary").coalesce(4 * train.sparkSession.sparkContext.defaultParallelism))


def _over_blocks(
    blocks: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray], combine: Callable[..., np.ndarray] = np.add
) -> np.ndarray:
    """``terms`` of each matrix of ``width`` columns, combined within each task and then, in the same order every time, over the tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in (b for batch in batches for b in batch.column(0)):
            found = terms(np.frombuffer(block.as_buffer()).reshape(-1, width))
            total = found if total is None else combine(total, found)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"terms": pa.array([total], pa.list_(pa.float64()))})

    return reduce(combine, [np.array(r["terms"]) for r in blocks.mapInArrow(partial, "terms array<double>").collect()])


def _loss_terms(
    blocks: DataFrame, varies: np.ndarray, mean: np.ndarray, std: np.ndarray, theta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-loss of ``theta`` summed over all rows, with its gradient and Hessian, for the inputs that vary. The last weight is the intercept."""
    size = len(theta)

    def terms(values: np.ndarray) -> np.ndarray:
        x, y = np.ones((len(values), size)), values[:, -1]
        x[:, :-1] = (values[:, :-1][:, varies] - mean) / std
        margin = x @ theta
        p = 1.0 / (1.0 + np.exp(-np.clip(margin, -700, 700)))
        loss = (np.logaddexp(0.0, margin) - y * margin).sum()
        return np.concatenate([[loss], x.T @ (p - y), (x.T @ (x * (p * (1.0 - p))[:, None])).ravel()])

    # a number per pair of inputs from each task
    sums = _over_blocks(blocks, len(varies) + 1, terms)
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)


def _penalised_step(theta: np.ndarray, grad: np.ndarray, hess: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> tuple[np.ndarray, float]:
    """The step to the minimum of the loss's quadratic model plus the penalty, and how much it gains.

    Coordinate descent finds which weights are zero and the signs of the others; with these given, the minimum is a linear system.
    """
    new, slope = theta.copy(), grad.copy()
    for _ in range(1000):
        largest = 0.0
        for j in range(len(theta)):
            curve = max(hess[j, j], 1e-12)
            pull = curve * new[j] - slope[j]
            value = np.sign(pull) * max(abs(pull) - l1[j], 0.0) / (curve + l2[j])
            if value != new[j]:
                slope += hess[:, j] * (value - new[j])
                largest = max(largest, abs(value - new[j]))
                new[j] = value
        if largest < 1e-10:
            break
        free = (new != 0) | (l1 == 0)
        system = hess[np.ix_(free, free)] + np.diag(l2[free])
        exact = np.zeros(len(theta))
        exact[free] = np.linalg.lstsq(system, (hess @ theta - grad - l1 * np.sign(new))[free])[0]
        if np.all((np.sign(exact) == np.sign(new)) | (l1 == 0)):
            new, slope = exact, grad + hess @ (exact - theta)
    step = new - theta
    change = grad @ step + step @ hess @ step / 2 + l1 @ (abs(new) - abs(theta)) + l2 @ (new**2 - theta**2) / 2
    return step, -change


def fit_logistic(
    train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, max_iter: int = 1000, reg: float = 0.001, l1_ratio: float = 0.7, tol: float = 1e-9
) -> LinearModel:
    """Fit the default model: min-max scaler plus binomial elastic-net logistic regression with an intercept.

    The objective is the mean log-loss plus ``reg * (l1_ratio * |w*sigma|_1 + (1 - l1_ratio)/2 * |w*sigma|^2)``
    with ``sigma`` the inputs' standard deviations. Inputs with long tails make it badly conditioned, so that solvers which use
    gradients alone need over a thousand passes over the rows. Newton's method needs about ten: each pass sums the gradient and the
    second derivatives where the rows are, and only these sums, a number per pair of inputs, reach the driver. A step that
    raises the objective is halved. It ends when a step gains less than ``tol`` of the objective. Warns if
    ``max_iter`` passes were not enough, as the weights may then be off the minimiser.
    """
    blocks, width = _fit_blocks(train, spec), len(spec.model_inputs) + 1
    bounds = _over_blocks(blocks, width, lambda v: np.concatenate([v.min(axis=0), -v.max(axis=0)]), np.minimum)
    low, high = bounds[: width - 1], -bounds[width:-1]

    def moments(values: np.ndarray) -> np.ndarray:
        above = values[:, :-1] - low
        return np.concatenate([[len(above)], above.sum(axis=0), (above**2).sum(axis=0)])

    count, sums, squares = np.split(_over_blocks(blocks, width, moments), [1, width])
    mean, std = low + sums / count, np.sqrt(np.maximum(squares - sums**2 / count, 0.0) / max(count[0] - 1, 1))
    varies = (high > low) & (std > 0)
    # the intercept comes last and is free of the penalty
    l1, l2 = (np.append(np.full(varies.sum(), reg * share), 0.0) for share in (l1_ratio, 1.0 - l1_ratio))
    theta = np.zeros(len(l1))
    start, step, least = theta, theta, math.inf
    for _ in range(max_iter):
        loss, grad, hess = (t / count[0] for t in _loss_terms(blocks, varies, mean[varies], std[varies], theta))
        value = loss + l1 @ abs(theta) + l2 @ theta**2 / 2
        if value > least:
            step = step / 2
            theta = start + step
            continue
        start, least = theta, value
        step, gain = _penalised_step(theta, grad, hess, l1, l2)
        theta = start + step
        if gain <= tol * value:
            break
    else:
        warnings.warn(f"the fit has not converged after {max_iter} iterations", stacklevel=2)
    weights, span = np.zeros(len(varies)), np.where(varies, high - low, 1.0)
    weights[varies] = theta[:-1] * (span / np.where(varies, std, 1.0))[varies]
    intercept = theta[-1] - weights @ ((mean - low) / span)
    return LinearModel(spec.model_inputs, tuple(low.tolist()), tuple(high.tolist()), tuple(weights.tolist()), float(intercept))


def fit_random_forest(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, **kwargs) -> PipelineModel:
    """Fit the alternative model: scaler plus random forest."""
    return fit_pipeline(train, random_forest(label=spec.label, **kwargs), spec)


def predict(model: PipelineModel | LinearModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply a fitted model; add ``positive_probability`` and ``prediction`` and drop the vectors.

    Logistic models score through their closed form, which skips inputs of zero weight: multiplied out, an
    infinite value of such an input would make the probability NaN.
    """
    cols = list(keep) if keep is not None else df.columns
    if is_linear(model):
        return predict_fixed(df, linear_model_from_pipeline(model), cols).drop("raw_margin")
    out = model.transform(df)
    return out.select(
        *[F.col(f"`{c}`") for c in cols],
        positive_probability("probability").alias("positive_probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def score_reasons(df: DataFrame, model: LinearModel, keep: Sequence[str], reasons: int = 3) -> DataFrame:
    """For each row, the ``reasons`` inputs that moved its score most, with their signed contributions.

    An input contributes its weight times the distance of its scaled value from that value's mean over ``df``, infinite
    values left out of the mean. Inputs of zero weight take no part. Ties go to the earlier input, and an infinite
    value comes first. Adds ``positive_probability``, ``reason_rank`` from 1, ``feature`` and ``contribution``. The
    reasons are picked inside the row, so the only shuffle is the one of the means.
    """
    used = [i for i, w in enumerate(model.weights) if w != 0.0]
    if not used:
        raise ValueError("every weight of the model is zero, so nothing moves its scores")
    scaled = F.array(*[model.scaled(i, F.col(f"`{model.features[i]}`")) for i in used])
    rows = stabilize(df.select(*keep, sigmoid(model.margin()).alias("positive_probability"), scaled.alias("_scaled")))
    values = [F.col("_scaled")[k] for k in range(len(used))]
    means = rows.agg(F.array(*[F.coalesce(F.avg(F.when(F.abs(v) < float("inf"), v)), F.lit(0.0)) for v in values]).alias("_means"))

    def reason(k: int) -> Column:
        moved = F.lit(model.weights[used[k]]) * (values[k] - F.col("_means")[k])
        name = F.lit(model.features[used[k]])
        return F.struct((-F.abs(moved)).alias("size"), F.lit(k).alias("at"), name.alias("feature"), moved.alias("contribution"))

    greatest = F.slice(F.array_sort(F.array(*[reason(k) for k in range(len(used))])), 1, reasons)
    # one row of a mean per input
    ranked = rows.crossJoin(F.broadcast(means)).select(*keep, "positive_probability", F.posexplode(greatest).alias("at", "reason"))
    return ranked.select(
        *keep, "positive_probability", (F.col("at") + 1).alias("reason_rank"), "reason.feature", "reason.contribution"
    )


def coefficient_table(model: LinearModel, spark: SparkSession, run_date: dt.date | None = None) -> DataFrame:
    """One row per input: ``feats``, ``coef`` (weight on the scaled input), ``abs_coef``, ``retrain_date``."""
    when = run_date or model.trained_on
    rows = [(name, float(w), abs(float(w)), when) for name, w in zip(model.features, model.weights)]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def coefficient_rows(params: DataFrame, version: str) -> DataFrame:
    """The coefficient log of one published version, straight from the parameter table."""
    return (
        params.where(F.col("model_version") == F.lit(version))
        .dropDuplicates(["feature_index"])
        .select(
            F.col("feature").alias("feats"),
            F.col("weight").alias("coef"),
            F.abs("weight").alias("abs_coef"),
            F.col("trained_on").alias("retrain_date"),
            "feature_index",
        )
    )


def rank_coefficients(coefs: DataFrame) -> DataFrame:
    """Rank features by descending ``abs_coef``, ties broken by input position (a 41-row window)."""
    w = Window.orderBy(F.desc("abs_coef"), F.asc("feature_index"))
    return coefs.select("feats", "coef", "abs_coef", F.row_number().over(w).cast("bigint").alias("rank"))
