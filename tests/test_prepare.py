import datetime as dt
import math

import pytest

from propensio.operators import prepare as prep
from propensio.spec import DEFAULT_SPEC, user_features_schema

RUN = dt.date(2026, 11, 1)


def _rows(spark, values):
    """Snapshot rows built for the test: every column NULL except those given per row."""
    schema = user_features_schema()
    rows = []
    for v in values:
        row = {f.name: None for f in schema.fields}
        row.update({"ds": RUN - dt.timedelta(days=2), "load_ts": dt.datetime(2026, 10, 31)})
        row.update(v)
        rows.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_training_window_edges(spark):
    days = [RUN - dt.timedelta(days=d) for d in (40, 39, 9, 8)]
    df = _rows(spark, [{"ds": d} for d in days])
    got = sorted(r["ds"] for r in prep.scan_training_window(df, RUN).collect())
    assert got == [RUN - dt.timedelta(days=39), RUN - dt.timedelta(days=9)]


def test_filter_contacted_drops_null_and_zero(spark):
    df = _rows(spark, [{"sends_30d": None}, {"sends_30d": 0}, {"sends_30d": 1}, {"sends_30d": -1}])
    assert [r["sends_30d"] for r in prep.filter_contacted(df).collect()] == [1]


def test_fills_and_label_range(spark):
    labels = [None, -1, 0, 1, 999, 1000]
    df = _rows(spark, [{"next_7d_page_views": v, "user_uuid": "a"} for v in labels])
    cleaned = prep.clean_rows(df)
    kept = prep.binarize_label(prep.filter_label_range(cleaned))
    assert sorted(r["next_7d_page_views"] for r in kept.collect()) == [0, 0, 1, 1]


def test_fill_keeps_empty_text_and_infinity(spark):
    df = _rows(
        spark,
        [{"user_uuid": None, "nine_block_segment": "", "opens_30d": None, "nob_30d": float("nan"), "predicted_cv": float("inf")}],
    )
    r = prep.clean_rows(df).first()
    assert r["user_uuid"] == "U" and r["nine_block_segment"] == ""
    assert r["opens_30d"] == 0 and r["nob_30d"] == 0.0 and math.isinf(r["predicted_cv"])


def test_project_inputs_names_missing_column(spark):
    df = _rows(spark, [{}]).drop("page_views_7d")
    with pytest.raises(ValueError, match="page_views_7d"):
        prep.project_inputs(df)


def test_projection_order():
    p = DEFAULT_SPEC.projection
    assert len(p) == 44 and p[:3] == ("user_uuid", "ds", "nine_block_segment")
    assert p[p.index("search_page_views") + 1 : p.index("search_page_views") + 3] == ("next_7d_page_views", "next_7d_opens")
    assert len(DEFAULT_SPEC.model_inputs) == 41 and DEFAULT_SPEC.model_inputs[-2:] == ("page_view_ctr_7d", "deal_view_ctr_7d")


def test_ratios_not_capped(spark):
    df = _rows(spark, [{"deal_views_7d": 3, "page_views_7d": 2, "bb_clicks_7d": 0, "cart_chkout_7d": 1}])
    r = prep.add_funnel_ratios(prep.clean_rows(df)).first()
    assert r["page_view_ctr_7d"] == 1.5 and r["deal_view_ctr_7d"] == 0.0 and r["bbctr_7d"] == 0.0


def test_scoring_day_filter_is_pushed_to_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/user_features.parquet")
    plan = prep.scoring_features(df, RUN)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ds" in plan.split("PushedFilters")[1][:200]
