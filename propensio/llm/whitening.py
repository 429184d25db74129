"""Principal components and whitened coordinates of embeddings, from whole-number vectors.

Executors reduce the vectors to a covariance matrix, whose size depends on their length only. Its leading
eigenvectors come from contour integration (see ``eigen``), and a second pass projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.eigen import leading_eigenpairs
from propensio.llm.storage import stored
from propensio.llm.vectors import matrix, whole_vectors

LONG = 1 << 63


def _summed(df: DataFrame, per_batch, kind: str) -> np.ndarray:
    """Sum over all rows of the array that ``per_batch`` makes of a matrix of vectors, added up in tasks, then by place."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = per_batch(matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    rows = df.mapInArrow(parts, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).orderBy("place")
    return np.array([r["part"] for r in rows.collect()], np.int64 if kind == "long" else float)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error): a row per vector and leading component.

    Entries become whole numbers first (times 256, rounded down). The fit is over the distinct vectors, ``n`` of them, so
    copies weigh nothing, however many there are. ``whitened`` is the centred vector's coordinate along the component
    over its standard deviation, and ``explained`` the component's share of the total variance. ``deviation`` is the exact sum of
    squares of n times the vector less the sum of all; it is null where it doesn't fit a long. ``identity_error`` is the
    largest difference between the covariance of the whitened coordinates, taken over the fit vectors, and the identity.

    Rows without a usable vector give none (see ``whole_vectors``), repeated keys give rows each. Components
    without variance are left out, so fewer vectors or equal ones give fewer components, and an empty table gives no rows.
    """
    rows = whole_vectors(df.select(F.col(key).alias("key"), F.col(vector).alias("x")), "x")
    fit = stored(rows.select("x").distinct(), "fit-vectors")
    n = fit.count()
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return df.sparkSession.createDataFrame([], schema)
    sums = _summed(fit, lambda x: x.sum(0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        """n times each vector less the sum of all, exact; Python's own integers where longs could overflow."""
        far = int(np.abs(x).max(initial=0)) * n + int(np.abs(sums).max())
        return x * n - sums if far < LONG else x.astype(object) * n - sums.astype(object)

    def outer(x: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
        c = centred(x).astype(float) / n
        c = c if directions is None else c @ directions
        return c.T @ c

    size = len(sums)
    covariance = _summed(fit, outer, "double").reshape(size, size) / n
    values, vectors = leading_eigenpairs(covariance, components)
    held = values > np.finfo(float).eps * size * max(np.trace(covariance), np.finfo(float).tiny)
    values, vectors = values[held], vectors[:, held]
    if not len(values):
        return df.sparkSession.createDataFrame([], schema)
    directions, explained = vectors / np.sqrt(values), values / np.trace(covariance)
    whitened_covariance = _summed(fit, lambda x: outer(x, directions), "double").reshape(len(values), -1) / n
    error = float(np.abs(whitened_covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            c = centred(matrix(batch.column(1)))
            exact = c.dtype != object and float(np.abs(c).max()) ** 2 * size < LONG / 2
            squares = (c * c).sum(1) if exact else [s if s < LONG else None for s in (c.astype(object) ** 2).sum(1)]
            deviation = pa.array(squares, pa.int64())
            again = pa.array(np.repeat(np.arange(len(c)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(again),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(c))),
                    pa.array(np.full(len(c) * k, n)),
                    deviation.take(again),
                    pa.array((c.astype(float) / n @ directions).ravel()),
                    pa.array(np.tile(explained, len(c))),
                    pa.array(np.full(len(c) * k, error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
