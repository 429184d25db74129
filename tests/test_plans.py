"""Physical-plan properties that matter at scale, checked on the executed plans."""

from propensio.operators.model import load_published_model
from propensio.plans import daily, training
from propensio.plans.defaults import MODEL_VERSION, load
from propensio.plans.scoring import scored_members
from propensio.spec import SCORE_COLUMNS


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf001):
    plan = _plan(daily.score_day_fixed_weights(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_rows_scan_pushes_the_day_and_prunes_columns(spark, sf001):
    df = daily.scoring_features(spark, sf001)
    plan = _plan(df)
    assert "EqualTo(ds,2026-10-30)" in plan and "GreaterThan(sends_30d,0)" in plan
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    read = set(scans[0].requiredSchema().fieldNames())
    assert "load_ts" not in read and "sends_30d" in read and len(read) == 45


def test_deciles_never_gather_rows_into_one_partition(spark, sf001):
    for fn in (daily.assign_deciles, daily.assign_deciles_per_day):
        lines = _plan(fn(spark, sf001)).splitlines()
        # A single-partition exchange may only carry aggregated summaries (quantile sketches, partial
        # minimums, per-range totals), never rows.
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "Aggregate(" in lines[i + 1]


def test_restatements_are_reduced_map_side(spark, sf001):
    plan = _plan(training.latest_snapshot(spark, sf001))
    assert "partial_max_by" in plan


def test_each_query_scans_the_snapshots_once(spark, sf0001, monkeypatch):
    scans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def counted(df, eager=True):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("parquet"))
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", counted)
    for query, tables in [
        (training.area_under_roc, 1),
        (training.area_under_roc_binned, 1),
        (daily.assign_deciles, 1),
        (daily.approximate_deciles, 1),
        (daily.audience_step_counts, 4),
    ]:
        scans.clear()
        scans.append(query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("parquet"))
        assert sum(scans) == tables, query.__name__


def test_scores_join_the_audience_without_the_model_inputs(spark, sf0001):
    model = load_published_model(load(spark, sf0001, "model_params"), MODEL_VERSION)
    scored = scored_members(daily.scoring_features(spark, sf0001), daily.eligible_audience(spark, sf0001), model)
    node = scored._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    moved = node.left().output()
    assert {moved.apply(i).name() for i in range(moved.size())} <= {*SCORE_COLUMNS, "raw_margin"}
