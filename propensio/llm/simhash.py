"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints at most ``radius`` bits apart are found with certainty: every bit position gets a non-zero
vector of ``radius + 1`` bits, and table ``v`` keeps the positions whose vector has an odd product with ``v``.
Up to ``radius`` differing positions always have a common orthogonal ``v``, so both fingerprints agree on all
that table ``v`` keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.components import connected_components
from propensio.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row; null texts count as empty."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are all outside at least one of them."""
    vectors = (1 << radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if (i % vectors + 1 & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> BITS - 1 else mask)
    return masks


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``radius`` (1 or 2) bits apart.

    Fingerprints that share a bucket of a table are compared through the values between them: each emits
    itself and every value one free bit away. Two fingerprints meet in such a value exactly if they are
    at most two bits apart, and at most 65 can meet in one, so no bucket is ever expanded into pairs.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("kept")) for m in masks])
    rows = distinct.select("fingerprint", F.inline(tables))
    shared = rows.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = rows.join(shared, ["mask", "kept"], "left_semi")
    bit = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    free = F.filter(bit, lambda b: F.col("mask").bitwiseAND(b) == 0)
    between = F.concat(F.array("fingerprint"), F.transform(free, lambda b: F.col("fingerprint").bitwiseXOR(b)))
    balls = (
        met.select("fingerprint", F.explode(between).alias("value"))
        .groupBy("value")
        .agg(F.collect_set("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    links = balls.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b")
    if radius == 1:
        links = links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) == 1)
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most ``radius`` bits apart.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest doc_id reachable over
    links, the document's own included. Texts without words, null ones too, have fingerprint zero and are
    linked like any other. Equal fingerprints are reduced to one row before the search, so large groups of
    copies cost no more than single documents. Repeated rows give repeated rows. No row is dropped.
    """
    own = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(members, "fingerprint")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(least, "component").select("fingerprint", "component_id")
    named = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    # written first, so that the join shuffles both sides itself and can split a very frequent fingerprint
    return own.join(stored(named, "fingerprint-groups"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents with the smallest doc_id of their near-duplicate group, all columns unchanged."""
    groups = near_duplicate_groups(docs, shingle, radius)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
