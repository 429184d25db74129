import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensio.llm.eigen import counts_above, leading_eigenpairs, tridiagonal
from propensio.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 2, 1], [1e6, 3, 2, 1, 0, 0], [7, 7, 7, 7, 7, 1], [2, 2, 2, 2, 2, 2], [3], [5, 0, 0, 0, 0]])
def test_leading_eigenpairs(values):
    turned = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))[0]
    a = turned @ np.diag(np.array(values, float)) @ turned.T
    found, vectors = leading_eigenpairs(a, 4)
    scale = max(values)
    assert np.allclose(found, values[:4], rtol=0, atol=1e-13 * scale)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-9 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-8)


def test_inertia_counts():
    b = np.random.default_rng(1).standard_normal((12, 12))
    a = b + b.T
    shifts = np.linspace(-10, 10, 41)
    assert counts_above(*tridiagonal(a), shifts).tolist() == [(np.linalg.eigvalsh(a) > s).sum() for s in shifts]


def test_whitened_vectors_of_an_odd_table(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in row] for row in r.standard_normal((60, 6)) * [3, 2, 1, 1, 0.5, 0.1]]
    vectors += vectors[:3] * 20 + [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA).withColumns({c: F.lit("x") for c in ("n", "x", "key", "component")})
    rows = whiten(df.repartition(4)).collect()
    usable = np.floor(256 * np.array(vectors[:120], np.float32).astype(float))
    fit = np.unique(usable, axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (usable - fit.mean(0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((120, 4))
    for row in rows:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == 60 and row["identity_error"] < 1e-9
        assert row["deviation"] == ((60 * usable[row["vec_id"]] - fit.sum(0)) ** 2).sum()
        assert row["explained"] == pytest.approx(values[::-1][row["component"] - 1] / values.sum())
    assert len(rows) == 480 and np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(np.abs((got * want).sum(0)), (want * want).sum(0))


def test_no_variance_and_huge_entries(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).count() == 0
    rows = whiten(spark.createDataFrame([(1, [1e12, 2.0]), (2, [0.0, 2.0]), (3, [0.0, 1.0])], SCHEMA)).collect()
    assert {r["component"] for r in rows} >= {1} and all(r["deviation"] is None for r in rows)
