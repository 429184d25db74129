import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.operators.model import LinearModel
from propensio.plans.scoring import score_prepared
from propensio.spec import DEFAULT_SPEC, SCORE_COLUMNS, user_features_schema
from tests.test_ranking import brute_deciles

DAY = dt.date(2026, 10, 30)


def _rows(spark, users_and_views):
    """Prepared scoring rows made up for the test: every input 0 except page_views_7d."""
    types = {f.name: f.dataType for f in user_features_schema().fields}
    fields = [T.StructField(c, types[c]) for c in DEFAULT_SPEC.projection]
    fields += [T.StructField(c, T.DoubleType()) for c in DEFAULT_SPEC.ratio_names]
    schema = T.StructType(fields)
    data = []
    for user, views in users_and_views:
        row = {f.name: (0.0 if isinstance(f.dataType, T.DoubleType) else 0) for f in fields}
        row.update({"user_uuid": user, "ds": DAY, "nine_block_segment": "V1-E1", "page_views_7d": views})
        data.append(tuple(row[f.name] for f in fields))
    return spark.createDataFrame(data, schema)


def _model():
    n = len(DEFAULT_SPEC.model_inputs)
    weights = [0.0] * n
    weights[DEFAULT_SPEC.model_inputs.index("page_views_7d")] = 1.0
    return LinearModel(DEFAULT_SPEC.model_inputs, (0.0,) * n, (10.0,) * n, tuple(weights), 0.5)


def test_duplicated_audience_users_count_in_the_ranking(spark):
    rows = _rows(spark, [("a", 1), ("b", 2), ("c", 3), ("d", 9)])
    audience = spark.createDataFrame([("a",), ("b",), ("b",), ("b",), ("c",), ("d",), ("x",)], "consumer_id string")
    out = score_prepared(rows, audience, _model())
    assert out.columns == list(SCORE_COLUMNS)
    got = sorted((r["user_uuid"], r["prob_decile"]) for r in out.collect())
    probs = {"a": 1, "b": 2, "c": 3, "d": 9}
    expanded = ["a", "b", "b", "b", "c", "d"]
    want = sorted(zip(expanded, brute_deciles([probs[u] for u in expanded])))
    assert got == want


def test_dedupe_scores_each_row_once(spark):
    rows = _rows(spark, [("a", 1), ("b", 2), ("c", 3)])
    audience = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "consumer_id string")
    out = score_prepared(rows, audience, _model(), dedupe=True)
    got = sorted((r["user_uuid"], r["prob_decile"]) for r in out.collect())
    assert got == [("a", 0), ("b", 5), ("c", 9)]
    assert out.where(F.col("prediction") == 1.0).count() == 3
