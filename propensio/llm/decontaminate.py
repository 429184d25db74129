"""Find benchmark passages in documents by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` consecutive word k-grams the one with the smallest hash is a fingerprint. Two
texts that share ``WINDOW`` words therefore share a fingerprint, and only there are whole windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.spans import letters_table, span_hashes, word_spans
from propensio.llm.storage import stored

WINDOW = 10
GRAM = 5
#: The fingerprints of the benchmark are summed up in this many bits, whatever its size.
FILTER_BITS = 1 << 22

_LETTERS = letters_table(digits=True)


class Words:
    """The words of a text, in lower case, with a 64-bit hash of each."""

    def __init__(self, text: bytes | None):
        self.plain = (text or b"").translate(_LETTERS)
        letters = np.frombuffer(self.plain, np.uint8)
        self.starts, self.ends = word_spans(letters)
        self.hashes = span_hashes(letters, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def grams(self, n: int) -> np.ndarray:
        """Hash of every run of ``n`` words."""
        size = max(0, len(self) - n + 1)
        total = np.full(size, n, np.uint64)
        for i in range(n):
            total = (total + self.hashes[i : i + size]) * np.uint64(0xBF58476D1CE4E5B9)
            total ^= total >> np.uint64(31)
        return total

    def winnowed(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the k-grams that are the smallest of any window they lie in."""
        grams, span = self.grams(GRAM), WINDOW - GRAM + 1
        if len(grams) < span:
            return np.zeros(0, np.int64), grams[:0]
        least = np.lib.stride_tricks.sliding_window_view(grams, span).min(1)
        padded = np.concatenate((np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)))
        at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, span).max(1) == grams)
        return at, grams[at]

    def text(self, start: int, n: int) -> str:
        return b" ".join(self.plain[self.starts[start] : self.ends[start + n - 1]].split()).decode("utf-8", "replace")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, n, slots): each item's windows, and on its first one the slots of its fingerprints."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = Words(text)
                n = min(WINDOW, len(words))
                found = words.winnowed()[1] if n == WINDOW else words.grams(n) if n else []
                slots = sorted(set(_slots(found).tolist())) if n else []
                rows += [(item, words.text(i, n), n, [] if i else slots) for i in range(len(words) - n + 1 if n else 0)]
            yield pd.DataFrame(rows, columns=["item_id", "window", "n", "slots"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        of, f"item_id {kind}, window string, n int, slots array<long>"
    )


def _covered(spans: list) -> int:
    total = end = 0
    for start, n in sorted((s, x["n"]) for x in spans for s in x["starts"]):
        total += max(0, start + n - max(end, start))
        end = max(end, start + n)
    return total


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    Words are runs of letters a-z, digits and non-ASCII characters after lower-casing A-Z. A window is ten
    consecutive words of an item; an item of one to nine words is one window. A document word inside any
    occurrence of a window is hit; ``n_items`` counts the items with such windows and ``items_sha256`` is the
    SHA-256 of their ids, sorted as strings and joined by commas. Null and empty texts have no words; items
    without an id count for ``n_hit`` only. Documents are searched in one pass against a bit filter of fixed
    size, so only windows that hold a fingerprint of the benchmark are ever shuffled.
    """
    spark = docs.sparkSession
    items = stored(_item_windows(benchmark), "benchmark-windows")
    lengths = sorted(r.n for r in items.where(F.col("n") < WINDOW).select("n").distinct().collect())
    known = np.zeros(FILTER_BITS, bool)
    known[[r.slot for r in items.select(F.explode("slots").alias("slot")).distinct().collect()]] = True
    packed = spark.sparkContext.broadcast(np.packbits(known).tobytes())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(np.frombuffer(packed.value, np.uint8)).view(bool)
        for batch in batches:
            sizes, hits = [], []
            for text in batch["text"]:
                words, found = Words(text), {}
                at, hashes = words.winnowed()
                at = at[known[_slots(hashes)]]
                starts = np.unique(at[:, None] - np.arange(WINDOW - GRAM + 1))
                near = [(WINDOW, starts[(starts >= 0) & (starts <= len(words) - WINDOW)])]
                near += [(n, np.flatnonzero(known[_slots(words.grams(n))])) for n in lengths]
                for n, starts in near:
                    for i in starts.tolist():
                        found.setdefault((words.text(i, n), n), []).append(i)
                sizes.append(len(words))
                hits.append([{"window": w, "n": n, "starts": s} for (w, n), s in found.items()])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "hits": hits})

    kind = docs.schema["doc_id"].dataType.simpleString()
    searched = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
            search, f"doc_id {kind}, n_words long, hits array<struct<window:string,n:int,starts:array<int>>>"
        ),
        "searched",
    )
    hits = searched.select("doc_id", F.inline("hits"))
    covered = F.udf(_covered, "long")
    words = (
        hits.join(items.select("window", "n").distinct(), ["window", "n"], "left_semi")
        .groupBy("doc_id")
        .agg(covered(F.collect_set(F.struct("starts", "n"))).alias("n_hit"))
    )
    found = (
        hits.select("doc_id", "window", "n")
        .join(items.select("item_id", "window", "n").distinct(), ["window", "n"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        searched.select("doc_id", "n_words")
        .join(words, "doc_id", "left")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", F.coalesce("items", none)), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns unchanged."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
