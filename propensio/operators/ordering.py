"""Running totals over a global value order, computed without moving all rows to one task.

Spark runs a window with no partition key (``Window.orderBy(x)``) as a single-partition exchange. For
ranks, deciles and curve areas we only need, for each distinct value, the sum of some counts over all
values strictly before it. This module gets that in two levels:

1. Cut the value axis into ``ranges`` contiguous pieces at approximate quantiles of the distinct values,
   so each piece holds about the same number of distinct values and ties never straddle a cut.
2. Sum the counts per piece (a table of at most ``ranges`` rows per group) and take a running total over
   that small table: the offset of each piece.
3. Inside each piece, a window partitioned by the piece gives the running total; adding the offset gives
   the global one.

Input rows must already be distinct per (group, value): collapse ties with ``groupBy`` first, which also
pre-aggregates map-side so that a value held by a third of all rows becomes a single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 512
DEFAULT_ACCURACY = 10000
DEFAULT_VALUES_PER_RANGE = 200_000


def count_below(edges: Column, key: Column, max_edges: int) -> Column:
    """Number of elements of the ascending array ``edges`` strictly below ``key``, by binary search.

    About log2(max_edges) steps per row instead of one comparison per edge.
    """
    steps = max(1, math.ceil(math.log2(max_edges + 1)))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = F.element_at(edges, mid + 1) < key
        moved = F.when(go_right, F.struct((mid + 1).alias("lo"), hi.alias("hi"))).otherwise(
            F.struct(lo.alias("lo"), mid.alias("hi"))
        )
        return F.when(lo < hi, moved).otherwise(acc)

    start = F.struct(F.lit(0).alias("lo"), F.size(edges).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def prefix_sums(
    values: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
    accuracy: int = DEFAULT_ACCURACY,
    values_per_range: int = DEFAULT_VALUES_PER_RANGE,
) -> DataFrame:
    """Add ``before_<c>`` for each ``c`` in ``sum_cols``: the sum of ``c`` over values strictly earlier,
    and ``total_<c>``: its sum over the whole group.

    Earlier means smaller (or larger when ``descending``) within the same ``by`` group. Groups must be
    few (days, not users): per-group tables of at most ``ranges`` rows are broadcast. A group is cut
    into at most ``ranges`` pieces, and into fewer when it has fewer than ``values_per_range`` distinct
    values per piece, so small groups are not split into many tiny windows.
    """
    by = list(by)
    key = -F.col(order_col) if descending else F.col(order_col)
    v = values.withColumn("_key", key.cast("double"))

    probs = [i / ranges for i in range(1, ranges)]
    edges = v.groupBy(*by).agg(
        F.percentile_approx("_key", probs, accuracy).alias("_edges"), F.count(F.lit(1)).alias("_values")
    )
    # A group needs about one piece per ``values_per_range`` distinct values: keep every step-th edge.
    pieces = F.least(F.lit(ranges), F.greatest(F.lit(1), F.ceil(F.col("_values") / F.lit(values_per_range))))
    step = F.ceil(F.lit(ranges) / pieces).cast("int")
    kept = F.filter("_edges", lambda e, i: (i + 1) % step == 0)
    edges = edges.select(*by, kept.alias("_edges"))
    # One row of at most ``ranges`` doubles per group. Joined on a few group keys (days), a shuffle join
    # would put each whole group in one task, so the small table is broadcast.
    v = v.crossJoin(F.broadcast(edges)) if not by else v.join(F.broadcast(edges), by)
    v = v.withColumn("_range", count_below(F.col("_edges"), F.col("_key"), ranges - 1)).drop("_edges")

    totals = v.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_rt_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    totals = totals.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_rt_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_rt_{c}").over(w_all).alias(f"total_{c}") for c in sum_cols],
    )

    w_in = Window.partitionBy(*by, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    v = v.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_in_{c}") for c in sum_cols])
    # At most ``ranges`` rows per group.
    v = v.join(F.broadcast(totals), [*by, "_range"])
    out = v.select(
        *values.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"before_{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )
    return out
