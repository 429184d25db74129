"""Remove byte strings that occur twice in a corpus, by suffix arrays over the places that can hold one.

Every window of ``length`` bytes has an anchor: the k-gram in it with the smallest hash, the first of equals. Equal
windows have equal anchors at the same place, so the windows of an anchor, a stretch of the text, need comparing
with stretches of equal anchors only. Stretches that are equal as a whole are settled by counting. The others are
dealt into shards by anchor. Those that agree with another on too little around their anchor drop out, and each
shard sorts the suffixes of the rest: windows that share their prefix with a neighbour in the order occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.spans import span_hashes
from propensio.llm.storage import stored
from propensio.llm.suffix_array import permuted_common_prefixes, suffix_array

#: Places told apart within a block of a text; longer texts are searched block by block.
PLACE_BITS = 22
#: Bytes sorted in one suffix array, up to the end of an anchor's stretches. Sorting takes about 140 times as much memory.
SHARD_BYTES = 1 << 20
#: Kinds of place that an anchor can have in a window, from its end to its start.
SIDES = 5
#: Anchors with more different stretches than this don't go to one shard: their windows are counted by hash.
ANCHOR_STRETCHES = 4_000
#: Ends each stretch in a shard, and never occurs in UTF-8.
CLOSING = b"\xff"


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(first, n, at, anchor, content): windows first to first + n - 1 of a text have the same anchor, ``at`` bytes after first.

    ``anchor`` and ``content`` are hashes of the anchor and of all bytes of these windows.
    """
    gram, out = max(1, length // 6), []
    for at in range(0, max(0, len(text) - length + 1), 1 << PLACE_BITS):
        plain = np.frombuffer(text[at : at + (1 << PLACE_BITS) + length - 1], np.uint8)
        places = np.arange(len(plain) - gram + 1)
        hashes = span_hashes(plain, places, places + gram)
        # with the place in the lowest bits, the smallest value is the first of equal k-grams
        least = hashes >> np.uint64(PLACE_BITS + 1) << np.uint64(PLACE_BITS + 1) | places.astype(np.uint64)
        span, known = length - gram + 1, 1
        while known < span:
            step = min(known, span - known)
            least, known = np.minimum(least[:-step], least[step:]), known + step
        anchors = (least & np.uint64((2 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        n = np.diff(first, append=len(anchors))
        out.append((first + at, n, anchors[first] - first, hashes[anchors[first]], span_hashes(plain, first, first + n + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 5


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[::2], edges[1::2]


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows occur at another place of these texts, by one suffix array."""
    joined = np.frombuffer(CLOSING.join(texts) + CLOSING, np.uint8)
    order = suffix_array(joined)
    shared = permuted_common_prefixes(joined, order, length + 1)
    # beyond a text's end lies a closing byte, so windows must end before it
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    left = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(joined))
    equal = (shared[order] >= length) & (left[order] >= length)
    twice = np.zeros(len(joined), bool)
    twice[order[equal]] = True
    twice[order[np.flatnonzero(equal) - 1]] = True
    return [twice[a : a + len(t) - length + 1] for a, t in zip(starts, texts)]


def may_share_window(texts: list[bytes], anchors: list[int], length: int) -> list[bool]:
    """Which of these stretches can have a window in common with another, given where in each its anchor starts.

    Equal windows have the anchor at the same place. Wherever that is, they agree on one of a few spans around the anchor
    that are nearly as long as a window. So a stretch goes if no other has any of its spans.
    """
    gram = max(1, length // 6)
    step = -(-(length - gram + 1) // SIDES)
    holders: dict[bytes, int] = {}
    spans = []
    for i, (text, at) in enumerate(zip(texts, anchors)):
        own = []
        for before in range(0, SIDES * step, step):
            after = max(0, length - gram - before - step + 1)
            if at >= before and at + gram + after <= len(text):
                span = text[at - before : at + gram + after] + bytes([before // step])
                own.append(span)
                holders[span] = i if holders.setdefault(span, i) == i else -1
        spans.append(own)
    return [any(holders[span] == -1 for span in own) for own in spans]


def _found(anchor: int, content: int, marked: np.ndarray) -> list[tuple]:
    return [(anchor, content, a, b) for a, b in zip(*(x.tolist() for x in runs(marked)))]


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, spans): runs of window starts, from first to last, whose ``length`` bytes also start elsewhere."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(t or b"", length) for t in batch["text"]]
            first, n, at, anchor, content = (np.concatenate([x[i].view(np.int64) for x in found]) for i in range(5))
            ids = batch["doc_id"].repeat([len(x[0]) for x in found]).to_numpy()
            yield pd.DataFrame({"doc_id": ids, "first": first, "n": n, "at": at, "anchor": anchor, "content": content})

    every = stored(texts.mapInPandas(cut, f"doc_id {kind}, first long, n long, at int, anchor long, content long"), "stretches")
    # written first, so that Spark can split a frequent anchor in the joins
    common = stored(every.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor"), "common-anchors")
    every = stored(every.join(common, "anchor", "left_semi"), "shared-anchors")
    place = F.struct("doc_id", "first", "n", "at")
    distinct = every.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    distinct = stored(distinct, "distinct-stretches")
    several = stored(distinct.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1"), "compared-anchors")
    compared = distinct.join(several, "anchor").select("anchor", "content", "different", "place.*")
    wanted = compared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "different", "first", "n", "at")).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (w["anchor"], w["content"], w["different"], w["at"], text[w["first"] : w["first"] + w["n"] + length - 1])
                for text, some in zip(batch["text"], batch["wanted"])
                for w in some
            ]
            yield pd.DataFrame(rows, columns=["anchor", "content", "different", "at", "bytes"])

    def sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, own, size = [], [], 0

        def settled() -> pd.DataFrame:
            rows = [x for key, marked in zip(keys, repeated_windows(own, length)) for x in _found(*key, marked)] if own else []
            return pd.DataFrame(rows, columns=["anchor", "content", "from", "to"])

        pieces = (row for batch in batches for row in zip(batch["anchor"], batch["content"], batch["at"], batch["bytes"]))
        for anchor, group in groupby(pieces, key=itemgetter(0)):
            _, contents, places, texts = zip(*group)
            held = [(c, t) for c, t, shared in zip(contents, texts, may_share_window(texts, places, length)) if shared]
            keys += [(anchor, c) for c, _ in held]
            own += [t for _, t in held]
            size += sum(len(t) for _, t in held)
            if size >= SHARD_BYTES:
                yield settled()
                keys, own, size = [], [], 0
        yield settled()

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, content, text in zip(batch["anchor"], batch["content"], batch["bytes"]):
                at = np.arange(len(text) - length + 1)
                hashes = span_hashes(np.frombuffer(text, np.uint8), at, at + length).view(np.int64)
                yield pd.DataFrame({"anchor": anchor, "content": content, "from": at, "to": at + 1, "window": hashes})

    pieces = stored(
        texts.join(wanted, "doc_id").select("text", "wanted").mapInPandas(fetch, "anchor long, content long, different long, at int, bytes binary"),
        "stretch-bytes",
    )
    marks = "anchor long, content long, from long, to long"
    few = pieces.where(F.col("different") <= ANCHOR_STRETCHES).select("anchor", "content", "at", "bytes")
    sorted_marks = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort_shards, marks)
    many = pieces.where(F.col("different") > ANCHOR_STRETCHES).mapInPandas(hash_windows, f"{marks}, window long")
    twice = many.groupBy("window").agg(F.count("*").alias("places")).where("places > 1")
    counted = many.join(twice, "window", "left_semi").select("anchor", "content", "from", "to")
    copied = distinct.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("from"), F.col("place.n").alias("to"))
    found = every.join(copied.union(sorted_marks).union(counted), ["anchor", "content"])
    span = F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to") - 1).alias("last"))
    return found.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every text without its repeated bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts at any other place of the corpus, the
    same document and overlaps included; all copies go, judged on the texts as they come in. ``n_spans`` counts the
    maximal runs removed and ``kept`` holds the bytes that stay. Null texts count as empty, and texts shorter
    than ``length`` stay whole. doc_id must not repeat.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                text, gone = text or b"", np.zeros(len(text or b"") + 1, np.int64)
                if spans is not None:
                    np.add.at(gone, [s["first"] for s in spans], 1)
                    np.add.at(gone, [s["last"] + length for s in spans], -1)
                removed = np.cumsum(gone)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
                rows.append((doc_id, len(text), int(removed.sum()), len(runs(removed)[0]), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(repeated_spans(docs, length), "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(remove, schema)
