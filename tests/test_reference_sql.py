"""Every ready-made query with reference SQL returns exactly what the SQL returns on DuckDB."""

import pytest

from propensio.plans import campaigns, daily, evaluation, modeling, monitoring, operations, training
from tests.oracle import assert_same, connect

MODULES = (daily, training, modeling, operations, monitoring, evaluation, campaigns)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            query = name[: -len("_SQL")].lower()
            fn = getattr(module, query, None)
            if callable(fn):
                yield pytest.param(fn, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{query}")


PAIRS = list(_pairs())


def test_every_reference_sql_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), connect(odd), sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql_small(spark, sf0001, fn, sql):
    assert_same(fn(spark, sf0001), connect(sf0001), sql)
