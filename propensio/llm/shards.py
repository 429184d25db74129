"""Contiguous shards of nearly equal bytes: the smallest capacity that fits, found by binary search.

Groups of equal texts are atomic and lie in the order of a 63-bit hash. The search needs running sums only near
the cuts, so it starts from the sums of a few thousand ranges of that order and refines those a cut may fall into,
until only single groups are left there. What reaches the driver is bounded, however many groups there are.

The shard that needs the whole capacity, such as one text with very many copies, says nothing about the others. So it
is settled, and the search is repeated over what lies before and after it, with the shards that are left.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensio.llm.storage import stored

#: Bytes that each row costs beside its text.
ROW_BYTES = 8
ORDER_BITS = 63
#: Bits of the order told apart by the first pass, and by each later one.
FIRST_BITS, NEXT_BITS = 12, 6
#: Ranges of several groups hold at most one part in so many of a usual shard, so that cuts can lie where they should.
GRAIN = 16
#: Rows of a shard that are numbered together.
NUMBERED_ROWS = 20_000


class Range(NamedTuple):
    """Part of the order: where it starts, its bytes, how many groups it holds, and its width as a power of two."""

    start: int
    size: int
    groups: int
    bits: int


def _ends_of_runs(ranges: list[Range], ends: list[int], capacity: int, shards: int, divisible: bool) -> list[int]:
    """Byte offsets where greedily filled runs end; ``divisible``: ranges of several groups can be cut anywhere."""
    out, full = [], 0
    for _ in range(shards):
        i = bisect_right(ends, full + capacity)
        cut_inside = divisible and i < len(ends) and ranges[i].groups > 1
        full = full + capacity if cut_inside else max(full, ends[i - 1] if i else 0)
        out.append(full)
    return out


def _least_capacity(ranges: list[Range], ends: list[int], shards: int, divisible: bool) -> int:
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        fits = _ends_of_runs(ranges, ends, middle, shards, divisible)[-1] >= ends[-1]
        low, high = (low, middle) if fits else (middle + 1, high)
    return low


def _open_ranges(ranges: list[Range], shards: int) -> list[int]:
    """Indexes of ranges of several groups that a cut may fall into when runs are filled to the least capacity."""
    ends = list(accumulate(r.size for r in ranges))
    low, high = (_least_capacity(ranges, ends, shards, d) for d in (True, False))
    first = _ends_of_runs(ranges, ends, low, shards, False)
    last = _ends_of_runs(ranges, ends, high, shards, True)
    found = set()
    for a, b in zip(first, last):
        i = bisect_right(ends, a)
        while i < len(ends) and ends[i] - ranges[i].size < b:
            if ranges[i].groups > 1:
                found.add(i)
            i += 1
    return sorted(found)


def _even_runs(ranges: list[Range], shards: int) -> list[tuple[int, int]]:
    """Runs of whole ranges (first index, index after the last), the largest as small as possible, then the next."""
    ends = [0, *accumulate(r.size for r in ranges)]
    parts, settled, capacity = [(0, len(ranges))], [], ends[-1]

    def filled(capacity: int) -> list[tuple[int, int]] | None:
        """Greedily filled runs of the parts that aren't settled; None if they are too many."""
        runs = []
        for at, stop in parts:
            while at < stop:
                after = min(stop, bisect_right(ends, ends[at] + capacity) - 1)
                if after == at or len(runs) + len(settled) == shards:
                    return None
                runs.append((at, after))
                at = after
        return runs

    while parts:
        capacity = bisect_left(range(capacity), True, key=lambda c: filled(c) is not None)
        # a single range has no other way to lie, so it goes first
        first, after = min((r for r in filled(capacity) if ends[r[1]] - ends[r[0]] == capacity), key=lambda r: r[1] - r[0])
        settled.append((first, after))
        around = [x for a, b in parts for x in ([(a, first), (after, b)] if a <= first < b else [(a, b)])]
        parts = [(a, b) for a, b in around if a < b]
    return sorted(settled)


def _coarse_ranges(ranges: list[Range], runs: list[tuple[int, int]]) -> list[int]:
    """Indexes of ranges of several groups that are large beside the usual run, runs of one group left aside."""
    usual = [sum(r.size for r in ranges[a:b]) for a, b in runs if b - a > 1 or ranges[a].groups > 1]
    return [i for i, r in enumerate(ranges) if r.groups > 1 and r.size * GRAIN * len(usual) > sum(usual)]


def _sums(groups: DataFrame, bits: int, within: list[Range] | None = None) -> list[Range]:
    """Sums over the parts of the order that are 2**bits wide, all or those inside the given ranges of equal width."""
    if within is not None:
        wide = within[0].bits
        # the ranges that cuts may fall into: thousands at most, however many groups there are
        parts = groups.sparkSession.createDataFrame([(r.start >> wide,) for r in within], "range long")
        groups = groups.join(F.broadcast(parts), F.shiftright("place", wide) == F.col("range"), "left_semi")
    rows = groups.groupBy(F.shiftright("place", bits).alias("part"))
    return [Range(r.part << bits, int(r.size), r.n, bits) for r in rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Places at which shards 1, 2, ... start, for ``groups`` of (place, size), each place once."""
    ranges = sorted(_sums(groups, ORDER_BITS - FIRST_BITS))
    if not ranges:
        return []
    while True:
        still = _open_ranges(ranges, shards)
        if not still:
            runs = _even_runs(ranges, shards)
            still = _coarse_ranges(ranges, runs)
            if not still:
                return [ranges[first].start for first, _ in runs[1:]]
        finer = []
        for bits in {ranges[i].bits for i in still}:
            within = [ranges[i] for i in still if ranges[i].bits == bits]
            finer += _sums(groups, max(0, bits - NEXT_BITS), within)
        split = set(still)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in split] + finer)


def _shard_of(place: Column, starts: list[int]) -> Column:
    return sum(((place >= s).cast("int") for s in starts), F.lit(0))


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row, no shard larger than it must be.

    ``size`` is the text's UTF-8 bytes plus 8 and ``text_crc32`` its unsigned CRC-32; null texts count as empty.
    Rows of equal text stay together, so one text with very many copies fills a shard of its own. Among all
    contiguous cuts of the order the largest shard is as small as possible, and what lies
    before and after a large group is spread over the other shards as evenly as its place in the order allows.
    ``slot`` numbers the rows of a shard from 0 without gaps. Fewer groups than shards leave shards empty; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    place = F.xxhash64(text).bitwiseAND((1 << ORDER_BITS) - 1)
    size = F.octet_length(text).cast("long") + ROW_BYTES
    rows = stored(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), place.alias("place")), "sizes")
    groups = stored(rows.groupBy("place").agg(F.sum("size").alias("size")), "groups")
    placed = rows.withColumn("shard", _shard_of(F.col("place"), shard_starts(groups, shards)))
    parts = math.ceil(rows.count() / shards / NUMBERED_ROWS) or 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "place"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "place"))
    return (
        placed.withColumn("number", number)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).cast("long").alias("slot"))
    )
