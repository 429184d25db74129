import random
import zlib
from collections import defaultdict

import pytest

from propensio.llm import shards
from tests.llm.rows import AWKWARD, documents, prose


def least_capacity(sizes, n):
    """Smallest capacity over all contiguous cuts, by trying capacities one after the other."""
    capacity = max([1, *sizes])
    while True:
        runs, full = 1, 0
        for s in sizes:
            runs, full = (runs, full + s) if full + s <= capacity else (runs + 1, s)
        if runs <= n:
            return capacity
        capacity += 1


@pytest.mark.parametrize("n", [1, 5, 24])
def test_largest_shard_is_as_small_as_possible(spark, n, monkeypatch):
    monkeypatch.setattr(shards, "FIRST_BITS", 4)
    monkeypatch.setattr(shards, "NEXT_BITS", 2)
    monkeypatch.setattr(shards, "NUMBERED_ROWS", 7)
    texts = AWKWARD + [prose(s, random.Random(s).randint(1, 60)) for s in range(150)] + ["copy of one text"] * 40
    rows = shards.balanced_shards(documents(spark, texts, clashing=True), n).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by, held = defaultdict(list), defaultdict(set)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        by[r.shard].append(r)
        held[body].add(r.shard)
    assert all(len(s) == 1 for s in held.values()) and set(by) <= set(range(n))
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())
    order = documents(spark, texts).selectExpr("doc_id", f"xxhash64(coalesce(cast(text as binary), cast('' as binary))) & {(1 << 63) - 1} p").collect()
    sizes = defaultdict(int)
    for r in order:
        sizes[r.p] += len((texts[r.doc_id] or "").encode()) + 8
    assert max(sum(r.size for r in x) for x in by.values()) == least_capacity([sizes[p] for p in sorted(sizes)], n)


def test_large_group_leaves_the_rest_even(spark):
    texts = [prose(s, 40) for s in range(3000)]
    copies = sum(len(t) + 8 for t in texts) // 2 // 1008
    rows = shards.balanced_shards(documents(spark, texts + ["x" * 1000] * copies), 24)
    sizes = sorted(r["sum(size)"] for r in rows.groupBy("shard").sum("size").collect())
    assert len(sizes) == 24 and sizes[-1] == copies * 1008
    assert sizes[-2] < 1.15 * sizes[0]


def test_few_groups_fill_all_shards(spark):
    rows = shards.balanced_shards(documents(spark, [f"{i:04}" for i in range(30)]), 24)
    assert sorted(r["count"] for r in rows.groupBy("shard").count().collect()) == [1] * 18 + [2] * 6


def test_empty(spark):
    assert shards.balanced_shards(documents(spark, [])).count() == 0


def test_several_large_groups_among_many_small_ones(spark):
    """Cuts may fall into thousands of ranges here."""
    small = spark.range(60_000).selectExpr("xxhash64(id) & 9223372036854775807 as place", "1000L as size")
    large = spark.range(5).selectExpr("xxhash64(id, 'large') & 9223372036854775807 as place", "1340000L as size")
    groups = small.union(large).cache()
    starts = shards.shard_starts(groups, 24)
    sizes = groups.groupBy(shards._shard_of(groups["place"], starts)).sum("size").collect()
    assert len(sizes) == 24 and max(s[1] for s in sizes) < 1.02 * 66_700_000 / 24
