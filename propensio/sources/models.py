"""A versioned model store: each retrain saves a new dated version and marks it complete last.

Layout under ``root``:

- ``<version>/``: the saved ``PipelineModel`` (assembler, scaler, classifier);
- ``registry/``: a small Parquet table with one row per *completed* version.

A version becomes visible only when its registry row is appended, after the model files are fully
written. A retrain that fails before that point leaves the previous version current, and every earlier
version stays loadable. Reruns on the same day get a sequence suffix instead of overwriting.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.operators.model import LinearModel, load_published_model

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_on", T.DateType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)

PIPELINE = "pipeline"
PARAMETERS = "parameters"

Model = PipelineModel | LinearModel


def _registry_path(root: str) -> str:
    return f"{root.rstrip('/')}/registry"


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """Completed versions, newest last; empty when nothing was published yet."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(_registry_path(root))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], REGISTRY_SCHEMA)


class SavedModel(NamedTuple):
    """A version whose files are written."""

    version: str
    trained_on: dt.date
    path: str
    kind: str


def _next_version(spark: SparkSession, root: str, run_date: dt.date) -> str:
    base = f"v{run_date:%Y%m%d}"
    taken = {r["model_version"] for r in list_versions(spark, root).select("model_version").collect()}
    if base not in taken:
        return base
    n = 2
    while f"{base}_{n}" in taken:
        n += 1
    return f"{base}_{n}"


def save_model(spark: SparkSession, model: Model, root: str, run_date: dt.date) -> str:
    """Save ``model`` as a new version named by ``run_date``, register it, and return the version."""
    saved = save_files(spark, model, root, run_date)
    register(spark, root, saved)
    return saved.version


def save_files(spark: SparkSession, model: Model, root: str, run_date: dt.date) -> SavedModel:
    """Save ``model`` under the next version named by ``run_date``; it isn't current until ``register``.

    A fitted ``PipelineModel`` is saved with Spark ML's writer; a ``LinearModel`` (for example published
    parameters brought into the store) is saved as its 41-row parameter table.
    """
    version = _next_version(spark, root, run_date)
    path = f"{root.rstrip('/')}/{version}"
    if isinstance(model, LinearModel):
        named = LinearModel(model.features, model.train_min, model.train_max, model.weights, model.intercept, version, run_date)
        named.to_params(spark).coalesce(1).write.mode("overwrite").parquet(path)
        kind = PARAMETERS
    else:
        model.write().overwrite().save(path)
        kind = PIPELINE
    return SavedModel(version, run_date, path, kind)


def register(spark: SparkSession, root: str, saved: SavedModel) -> None:
    """Mark a saved version complete: from here on it can be current."""
    row = [(*saved, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(_registry_path(root))


def current_version(spark: SparkSession, root: str) -> tuple[str, str, str] | None:
    """(version, path, kind) of the newest completed version, or None."""
    rows = (
        list_versions(spark, root)
        .orderBy(F.desc("trained_on"), F.desc("completed_at"), F.desc("model_version"))
        .limit(1)
        .collect()
    )
    return (rows[0]["model_version"], rows[0]["path"], rows[0]["kind"]) if rows else None


def load_model(spark: SparkSession, root: str, version: str | None = None) -> tuple[str, Model]:
    """Load the newest completed version, or the named one; returns (version, model)."""
    if version is None:
        found = current_version(spark, root)
        if found is None:
            raise FileNotFoundError(f"no completed model version under {root}")
        version, path, kind = found
    else:
        rows = list_versions(spark, root).where(F.col("model_version") == version).collect()
        if not rows:
            raise FileNotFoundError(f"model version {version} is not complete under {root}")
        path, kind = rows[0]["path"], rows[0]["kind"]
    if kind == PARAMETERS:
        return version, load_published_model(spark.read.parquet(path), version)
    return version, PipelineModel.load(path)
