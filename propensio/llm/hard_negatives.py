"""Hard negatives for anchors: rows of another label that score just below a positive, found by shared sorted lists.

Anchors are clustered by direction. The angle between a candidate and a cluster's centre, less the widest angle of
the cluster's anchors, bounds the candidate's score with every one of them. So each block of candidates is sorted by that bound once per cluster,
and each anchor walks the shared list until no later candidate can enter its results. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensio.llm.storage import stored
from propensio.llm.vectors import matrix, packed, whole_vectors

#: Anchors that the cluster centres are fitted on at most; every anchor is assigned to one.
FIT_ANCHORS, CLUSTERS, ROUNDS = 10_000, 16, 8
#: Anchors handled together, and candidates that an anchor first looks at; later steps are twice as long each.
ANCHORS_TOGETHER, FIRST_STEP, LONGEST_STEP = 4_096, 256, 4_096


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(float).tiny)


def cluster_centres(x: np.ndarray, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """Unit vectors that the directions of ``x`` gather around, by spherical k-means."""
    units = _directions(x)
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


class Best:
    """The ``k`` highest scores so far, and their ids, for each query; equal scores go by smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores, self.ids = np.full((queries, k), -np.inf), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched, place = np.unique(query, return_inverse=True)
        k = self.scores.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(touched)), k), place])
        score = np.concatenate([self.scores[touched].ravel(), score])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -score, place))
        starts = np.searchsorted(place[order], np.arange(len(touched)))
        first = order[starts[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = score[first], ids[first]


def walk(
    best: Best, anchors: np.ndarray, rows: np.ndarray, labels: np.ndarray, ids: np.ndarray, highest: np.ndarray | None,
    share: tuple[int, int], x: np.ndarray, x_labels: np.ndarray, x_ids: np.ndarray, centre: np.ndarray,
) -> None:
    """Add to ``best`` what the anchors of one cluster find among candidates ``x``.

    ``rows`` are the anchors' places in ``best``. With ``highest``, a row of positive scores per anchor, each of them is a query for
    candidates of other labels between ``share`` of it and itself; without, each anchor looks for others of its own label.
    """
    lengths, own = np.linalg.norm(x, axis=1), np.linalg.norm(anchors, axis=1)
    def angle(v: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(v @ centre / np.maximum(length, np.finfo(float).tiny), -1, 1))

    bound = lengths * np.cos(np.maximum(0, angle(x, lengths) - angle(anchors, own).max()))
    # a little more than the bound, for rounding
    bound = bound + 1e-9 * lengths + 1e-9
    order = np.argsort(-bound, kind="stable")
    bound, x, x_labels, x_ids = bound[order], x[order], x_labels[order], x_ids[order]
    bands = 1 if highest is None else highest.shape[1]
    part, whole = share
    at, step, walking = 0, FIRST_STEP, np.arange(len(anchors))
    while at < len(x) and len(walking):
        piece = slice(at, at + step)
        scores = anchors[walking] @ x[piece].T
        alike = labels[walking, None] == x_labels[piece]
        allowed = alike & (ids[walking, None] != x_ids[piece]) if highest is None else ~alike
        needed = np.full(len(walking), np.inf)
        for band in range(bands):
            query = rows[walking] * bands + band
            good = allowed & (scores >= best.scores[query, -1][:, None])
            floor = best.scores[query, -1]
            if highest is not None:
                top = highest[walking, band]
                good &= (scores <= top[:, None]) & (whole * scores >= part * top[:, None])
                # a missing or negative positive has no candidates at all
                floor = np.where(top >= 0, np.maximum(floor, part * top / whole), np.inf)
            a, c = np.nonzero(good)
            if len(a):
                best.add(query[a], scores[a, c], x_ids[piece][c])
                floor = np.maximum(floor, best.scores[query, -1])
            needed = np.minimum(needed, floor)
        at, step = at + step, min(2 * step, LONGEST_STEP)
        if at < len(x):
            walking = walking[own[walking] * bound[at] >= needed]


def _search(items: DataFrame, anchors: DataFrame, centres: np.ndarray, k: int, share: tuple[int, int]) -> DataFrame:
    """(anchor, band, score, id, place): the best ``k`` candidates of each query, over all blocks."""
    banded, size = "highest" in anchors.columns, centres.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, tuple[np.ndarray, int, Best]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, cluster = (np.frombuffer(row[c], np.int64) for c in ("anchor", "anchor_label", "cluster"))
                vectors = np.frombuffer(row["anchor_x"], np.int64).reshape(-1, size).astype(float)
                highest = np.frombuffer(row["highest"]).reshape(len(ids), -1) if banded else None
                bands = highest.shape[1] if banded else 1
                _, _, best = found.setdefault(row["anchor"], (ids, bands, Best(len(ids) * bands, k)))
                x = np.frombuffer(row["x"], np.int64).reshape(-1, size).astype(float)
                x_labels, x_ids = np.frombuffer(row["label"], np.int64), np.frombuffer(row["id"], np.int64)
                for c in np.unique(cluster):
                    own = np.flatnonzero(cluster == c)
                    walk(best, vectors[own], own, labels[own], ids[own], highest[own] if banded else None, share, x, x_labels, x_ids, centres[c])
        for ids, bands, best in found.values():
            query, place = np.nonzero(best.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (ids[query // bands], query % bands, best.scores[query, place].astype(np.int64), best.ids[query, place])],
                ["anchor", "band", "score", "id"],
            )

    # a stated set of queries against all rows, in blocks: Spark broadcasts the anchors if they are small
    pairs = items.crossJoin(anchors)
    ranked = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    found = pairs.mapInArrow(find, "anchor long, band long, score long, id long")
    return found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k)


def hard_negatives(
    df: DataFrame, is_anchor: str, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where ``is_anchor`` is true.

    Scores are inner products of the vectors as whole numbers (entries times 256, rounded down); they must stay below 2**53 over
    ``share[1]``. An anchor's positives are the ``positives`` highest-scoring other rows of its label. For each of them come the ``negatives``
    highest-scoring rows of other labels that score no more than the positive, and at least ``share`` of it. Ties go to the smaller key.
    Keys are longs and must not repeat among anchors. Rows without label or usable vector (see ``whole_vectors``) take no part.
    An anchor without positives, or a positive without such rows, gives none; nor does an empty table.
    """
    usable = df.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = stored(whole_vectors(rows, "x"), "whole-vectors")
    chosen = rows.where("anchor").select("id", "label", "x")
    sample = chosen.select("id", "x").orderBy(F.xxhash64("id"), "id").limit(FIT_ANCHORS).collect()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sample:
        return df.sparkSession.createDataFrame([], schema)
    centres = cluster_centres(np.array([r["x"] for r in sample], float))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = np.argmax(matrix(batch.column(2)).astype(float) @ centres.T, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster)], ["anchor", "anchor_label", "anchor_x", "cluster"])

    anchors = stored(chosen.mapInArrow(assign, "anchor long, anchor_label long, anchor_x array<long>, cluster long"), "anchors")
    together = -(-anchors.count() // ANCHORS_TOGETHER)
    items = stored(packed(rows.select("id", "label", "x")), "candidate-blocks")
    alike = _search(items, stored(packed(anchors.coalesce(together)), "anchor-blocks"), centres, positives, share)
    alike = stored(alike, "positives")

    scores = F.map_from_entries(F.collect_list(F.struct("place", "score")))
    tops = alike.groupBy("anchor").agg(scores.alias("_scores"))
    highest = F.array(*[F.coalesce(F.try_element_at("_scores", F.lit(i + 1)).cast("double"), F.lit(-1.0)) for i in range(positives)])
    banded = anchors.join(tops, "anchor").select("anchor", "anchor_label", "anchor_x", "cluster", highest.alias("highest"))
    banded = stored(packed(stored(banded, "anchors-with-positives").coalesce(together)), "anchor-blocks")
    found = _search(items, banded, centres, negatives, share).select(
        "anchor", (F.col("band") + 1).alias("positive"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    alike = alike.select("anchor", F.col("place").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(alike, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
