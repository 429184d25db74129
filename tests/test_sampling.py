import math

from pyspark.sql import functions as F

from propensio.operators import sampling as smp
from propensio.plans import training


def test_random_sample_size_within_bound(spark, sf001):
    window = training.training_window(spark, sf001)
    n = window.count()
    k = smp.sample_rows(window, 0.01).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_hashed_sample_is_repeatable_and_keeps_copies_together(spark, odd):
    window = training.training_window(spark, odd)
    a = training.sample_rows_hashed(spark, odd)
    b = training.sample_rows_hashed(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = a.select("user_uuid", "ds").distinct()
    copies = window.join(kept, [window.user_uuid.eqNullSafe(kept.user_uuid), window.ds == kept.ds], "left_semi")
    assert copies.count() == a.count()


def test_random_split_covers_every_row_once(spark, sf001):
    split = training.split_train_test(spark, sf001).persist()
    n = split.count()
    k = split.where(F.col("split") == "test").count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert split.where(~F.col("split").isin("train", "test")).count() == 0


def test_split_by_user_keeps_users_on_one_side(spark, sf001):
    split = training.split_by_user(spark, sf001)
    sides = split.groupBy("user_uuid").agg(F.countDistinct("split").alias("sides"))
    assert sides.where(F.col("sides") > 1).count() == 0


def test_split_counts_sum_to_training_rows(spark, sf001):
    counts = {r["split"]: r["rows"] for r in training.split_counts(spark, sf001).collect()}
    assert set(counts) == {"train", "test"}
    assert sum(counts.values()) == training.training_set(spark, sf001).count()
