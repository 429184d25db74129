"""A lasting test of mail frequencies: scored users join balanced random groups and stay in them."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensio.operators import model as mdl
from propensio.operators.audience import eligible_audience
from propensio.plans.defaults import BRAND, MODEL_VERSION, RUN_DATE, load
from propensio.plans.scoring import score_day
from propensio.sources.tables import EmptyPartitionError, fresh_location, read_or_empty, stabilize, write_partitions
from propensio.spec import PLACEHOLDER_UUID

MEMBER_SCHEMA = "user_uuid string, joined_on date, prob_decile long, test_group int"
#: Newcomers that one task puts in order.
PIECE_ROWS = 100_000


def _turns(users: DataFrame, total: int, name: str) -> DataFrame:
    """``users`` with ``turn``, from 0 without gaps in each decile, in an order drawn by hashes of the test's name and the user."""
    draw = F.xxhash64(F.lit(name), "user_uuid")
    drawn = users.withColumn("_draw", draw).withColumn("_piece", F.pmod("_draw", F.lit(total // PIECE_ROWS + 1)))
    before = Window.partitionBy("prob_decile").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = drawn.groupBy("prob_decile", "_piece").count()
    offsets = sizes.select("prob_decile", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("prob_decile", "_piece").orderBy("_draw", "user_uuid"))
    placed = drawn.withColumn("_place", place).join(offsets, ["prob_decile", "_piece"])
    return placed.select(*users.columns, (F.col("_offset") + F.col("_place") - 1).alias("turn"))


def assign_groups(newcomers: DataFrame, members: DataFrame, groups: int, name: str) -> DataFrame:
    """``newcomers`` (user_uuid, joined_on, prob_decile) with a ``test_group`` from 0 to ``groups`` - 1.

    Among all users of a decile, ``members`` included, the sizes of any two groups differ by at most one: newcomers take turns, and
    the smaller groups come first. Which user has which turn is a matter of hashes alone, so groups tell nothing about
    behaviour, and the same input gives the same groups. Only the sizes of the groups reach the driver.
    """
    counts = {r["prob_decile"]: r["count"] for r in newcomers.groupBy("prob_decile").count().collect()}
    sizes = {(r["prob_decile"], r["test_group"]): r["count"] for r in members.groupBy("prob_decile", "test_group").count().collect()}
    for decile in {d for d, _ in sizes}:
        held = [sizes.get((decile, g), 0) for g in range(groups)]
        if any(g >= groups for d, g in sizes if d == decile) or max(held) - min(held) > 1:
            raise ValueError(f"the test {name} was not begun with {groups} groups")
    orders = [
        (d, sorted(range(groups), key=lambda g: (sizes.get((d, g), 0), zlib.crc32(f"{name} {d} {counts[d]} {g}".encode()))))
        for d in counts
    ]
    order = newcomers.sparkSession.createDataFrame(orders, "prob_decile long, _order array<int>")
    turns = _turns(newcomers, sum(counts.values()), name).join(F.broadcast(order), "prob_decile")
    group = F.get("_order", F.pmod("turn", F.lit(groups)).cast("int"))
    return turns.select("user_uuid", "joined_on", "prob_decile", group.alias("test_group"))


def join_test(scores: DataFrame, target: str, groups: int = 3, name: str = "mail frequency") -> int:
    """Let the users of one scoring day join the test stored at ``target``; returns how many joined.

    ``scores`` holds the day's score table. A user joins once, with the greatest decile of its rows, and keeps group, decile and day from
    then on, also when later days lack it. So a day that is run again adds nobody. Rows without a user, or with the
    placeholder for one, are passed over. An empty day raises and changes nothing. ``name`` draws the order: tests with different names are independent.
    """
    days = [r["ds"] for r in scores.select("ds").distinct().limit(2).collect()]
    if not days:
        raise EmptyPartitionError("no scored rows, so nobody can join the test")
    if len(days) > 1:
        raise ValueError("users join one scoring day at a time")
    known = F.col("user_uuid") != F.lit(PLACEHOLDER_UUID)
    users = scores.where(known).groupBy("user_uuid").agg(F.lit(days[0]).alias("joined_on"), F.max("prob_decile").cast("long").alias("prob_decile"))
    members = read_or_empty(scores.sparkSession, target, MEMBER_SCHEMA)
    newcomers = stabilize(users.join(members, "user_uuid", "left_anti"))
    joined = newcomers.count()
    if joined:
        placed = assign_groups(newcomers, members, groups, name)
        # late users of a day that was run before are stored with those who joined then
        today = members.where(F.col("joined_on") == F.lit(days[0])).select(placed.columns)
        write_partitions(stabilize(today.unionByName(placed)), target, "joined_on")
    return joined


def assign_frequency_test(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone in the test after two scoring days in a row, in three groups."""
    target = fresh_location(spark, "frequency-test")
    dimensions = (load(spark, folder, n) for n in ("dim_user", "dim_subscriber_history", "dim_rested_sub_history"))
    audience = stabilize(eligible_audience(*dimensions, BRAND))
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    for run_date in (RUN_DATE - dt.timedelta(days=1), RUN_DATE):
        join_test(score_day(load(spark, folder, "user_features"), audience, model, run_date, dedupe=True), target)
    return read_or_empty(spark, target, MEMBER_SCHEMA).select("user_uuid", "joined_on", "prob_decile", "test_group")
