import random
from itertools import combinations

import xxhash

from propensio.llm import simhash
from propensio.llm.components import connected_components
from tests.llm.rows import AWKWARD, documents, prose


def expected(texts, shingle=3):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        out.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    return out


def groups(prints, radius):
    root = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    base = prose(5, 400).split(" ")
    edited = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in range(0, 400, 10)]
    texts = AWKWARD + edited + [prose(s, 30) for s in range(40)]
    rows = simhash.near_duplicate_groups(documents(spark, texts, clashing=True)).collect()
    prints = expected(texts)
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups(prints, 2)))
    kept = simhash.keep_one_per_group(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups(prints, 2)))


def test_masks_cover_every_pair_of_positions():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for positions in combinations(range(0, 64, 3), radius):
            assert any(not any(m >> p & 1 for p in positions) for m in masks)


def test_links_connect_what_is_near(spark):
    r = random.Random(3)
    values = {0, -1}
    for _ in range(60):
        v = r.getrandbits(64)
        values |= {v, v ^ 1 << r.randrange(64), v ^ 1 << r.randrange(64) ^ 1 << r.randrange(64)}
    signed = [v - (1 << 64) if v >> 63 else v for v in (x % (1 << 64) for x in values)]
    near = {frozenset(p) for p in combinations(signed, 2) if (p[0] ^ p[1]).bit_count() <= 2 or ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 2}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {frozenset((x.a, x.b)) for x in simhash.near_links(table).collect()}
    assert found <= near and len(found) > 50
    one = {frozenset((x.a, x.b)) for x in simhash.near_links(table, 1).collect()}
    assert all(((min(p) ^ max(p)) & (1 << 64) - 1).bit_count() == 1 for p in one)


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (41, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {41: 41, 200: 41}


def test_empty(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
