import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from propensio.operators.audience import eligible_audience
from propensio.operators.model import load_published_model
from propensio.operators.prepare import scoring_features_all_days
from propensio.plans.scoring import rank_scored, scored_members
from propensio.sources.tables import read_partitioned
from propensio.spec import SCORE_SCHEMA
from propensio.streaming import snapshots


def test_late_rows_and_a_batch_that_failed_halfway(spark, sf0001, scratch, monkeypatch):
    tables = ("user_features", "dim_user", "dim_subscriber_history", "dim_rested_sub_history", "model_params")
    features, *dims, params = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in tables)
    features = features.where("ds >= '2026-10-28'")
    audience, model = eligible_audience(*dims), load_published_model(params, "v20261010")
    rescore, asked = snapshots.rescore_days, []

    def run(handle):
        monkeypatch.setattr(snapshots, "rescore_days", handle)
        places = [f"{scratch}/{n}" for n in ("landing", "features", "scores", "checkpoint")]
        snapshots.score_arriving_stream(spark, *places, audience, model).awaitTermination()

    def counted(spark, table, days, *rest):
        asked.append(sorted(days))
        rescore(spark, table, days, *rest)

    def refuse(*_):
        raise OSError("lost between the two writes")

    late = F.crc32(F.col("user_uuid").cast("binary")) % 3 == 0
    days = sorted(r.ds for r in features.select("ds").distinct().collect())
    features.where(~F.coalesce(late, F.lit(False))).repartition(5).write.parquet(f"{scratch}/landing")
    with pytest.raises(StreamingQueryException):
        run(refuse)
    run(counted)
    assert asked == [days]
    features.where(late).repartition(4).write.mode("append").parquet(f"{scratch}/landing")
    run(counted)
    assert len(asked) == 2

    scored = rank_scored(scored_members(scoring_features_all_days(features), audience, model), by_day=True)
    want = scored.select(SCORE_SCHEMA.names).collect()
    assert sorted(read_partitioned(spark, f"{scratch}/scores", SCORE_SCHEMA).collect(), key=str) == sorted(want, key=str)
