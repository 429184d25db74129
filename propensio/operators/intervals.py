"""Periods of whole days, per key: union, difference and intersection by a sweep over starts and ends.

A period is a row with ``start`` (its first day) and ``stop`` (the day after its last). Cost follows the number of
periods, never keys times days: only days on which something changes become rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensio.operators.prepare import DateLike, as_date


def clip(periods: DataFrame, first: DateLike, stop: DateLike) -> DataFrame:
    """The part of each period in [first, stop); periods outside it, or empty ones, go. A NULL start or stop is no period."""
    low, high = F.lit(as_date(first)), F.lit(as_date(stop))
    whole = periods.where(F.col("start").isNotNull() & F.col("stop").isNotNull())
    cut = whole.withColumns({"start": F.greatest("start", low), "stop": F.least("stop", high)})
    return cut.where(F.col("start") < F.col("stop"))


def covered(periods: DataFrame, keys: Sequence[str], without: DataFrame | None = None) -> DataFrame:
    """Per key, the separate periods covered by any of ``periods`` and by none of ``without``.

    Changes are added up per key and day before the sweep, so a key with very many equal periods costs a few rows.
    """
    def changes(rows: DataFrame, own: int, other: int) -> DataFrame:
        ends = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("_by")), F.struct(F.col("stop").alias("day"), F.lit(-1).alias("_by")))
        opened = rows.select(*keys, F.inline(ends))
        return opened.select(*keys, "day", (F.col("_by") * own).alias("_in"), (F.col("_by") * other).alias("_out"))

    steps = changes(periods, 1, 0)
    if without is not None:
        steps = steps.unionByName(changes(without.select(*keys, "start", "stop"), 0, 1))
    steps = steps.groupBy(*keys, "day").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    key = Window.partitionBy(*keys).orderBy("day")
    so_far = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (F.sum("_in").over(so_far) > 0) & (F.sum("_out").over(so_far) == 0)
    states = steps.select(*keys, "day", held.alias("_held"))
    # only days on which the state changes, so neighbouring periods are merged
    turns = states.withColumn("_was", F.lag("_held", 1, False).over(key)).where(F.col("_held") != F.col("_was"))
    return turns.select(*keys, F.col("day").alias("start"), F.lead("day").over(key).alias("stop"), "_held").where("_held").drop("_held")


def intersect(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The common part of each pair of periods with equal ``key``; columns of both sides stay."""
    other = b.withColumnsRenamed({"start": "_start", "stop": "_stop"})
    both = a.join(other, key).withColumns({"start": F.greatest("start", "_start"), "stop": F.least("stop", "_stop")})
    return both.where(F.col("start") < F.col("stop")).drop("_start", "_stop")


def daily_counts(periods: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """(ds, held, began, ended) for every day from ``first`` to ``last``, from separate periods cut to [first - 1, last + 1).

    ``held`` is how many periods hold on the day, ``began`` and ``ended`` how many of them do not hold the day before, and
    how many held the day before but no more.
    """
    low, high = as_date(first), as_date(last)
    before = F.date_sub(F.lit(low), 1)
    began = periods.groupBy(F.col("start").alias("ds")).agg(F.count("*").alias("began"))
    ended = periods.groupBy(F.col("stop").alias("ds")).agg(F.count("*").alias("ended"))
    session = periods.sparkSession
    days = session.range(1).select(F.explode(F.sequence(before, F.lit(high))).alias("ds"))
    # three tables of one row per day
    daily = days.join(began, "ds", "left").join(ended, "ds", "left").na.fill(0)
    so_far = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("ds", F.sum(F.col("began") - F.col("ended")).over(so_far).alias("held"), "began", "ended").where(F.col("ds") >= F.lit(low))
