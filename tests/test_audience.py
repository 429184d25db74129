import datetime as dt

from propensio.operators import audience as aud

USERS = "uuid string, true_user_key long, status string, current_ind int, user_brand_affiliation string"
SUBS = "user_key long, status string, valid_date_end_key int"
RESTED = "user_key long, rested_ind int, valid_date_end date"
OPEN = dt.date(9999, 12, 31)


def test_two_open_subscriptions_give_two_rows(spark):
    users = spark.createDataFrame([("a", 1, "active", 1, "test"), ("b", 2, "active", 1, "test")], USERS)
    subs = spark.createDataFrame([(1, "active", 99991231), (1, "active", 99991231), (2, "active", 20231231)], SUBS)
    rested = spark.createDataFrame([(None, 1, OPEN)], RESTED)
    audience = aud.eligible_audience(users, subs, rested)
    assert sorted(r[0] for r in audience.collect()) == ["a", "a"]
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "user_uuid string, x double")
    assert rows.count() == 3
    assert aud.restrict_to_audience(rows, audience).count() == 4
    assert aud.restrict_to_audience(rows, audience, dedupe=True).count() == 2


def test_rested_and_exact_text(spark):
    users = spark.createDataFrame(
        [("a", 1, "active", 1, "test"), ("b", 2, "Active", 1, "test"), ("c", 3, "active", 1, "test "), ("d", 4, "active", 1, "test")],
        USERS,
    )
    subs = spark.createDataFrame([(k, "active", 99991231) for k in (1, 2, 3, 4)], SUBS)
    rested = spark.createDataFrame([(4, 1, OPEN), (1, 1, dt.date(2023, 12, 31)), (1, 0, OPEN)], RESTED)
    assert sorted(r[0] for r in aud.eligible_audience(users, subs, rested).collect()) == ["a"]


def test_hot_user_holding_a_third_of_rows(spark):
    # Scoring rows made up for the test: one user holds a third of them.
    rows = [("hot", float(i)) for i in range(300)] + [(f"u{i}", float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "user_uuid string, x double").repartition(8)
    audience = spark.createDataFrame([("hot",), ("hot",)] + [(f"u{i}",) for i in range(0, 600, 2)], "consumer_id string")
    out = aud.restrict_to_audience(df, audience)
    assert out.where("user_uuid = 'hot'").count() == 600
    assert out.where("user_uuid != 'hot'").count() == 300
    assert aud.restrict_to_audience(df, audience, dedupe=True).count() == 600
