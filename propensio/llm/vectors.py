"""Whole-number vectors from embeddings, and blocks of them that tasks handle as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """``df`` with each entry of ``vector`` times ``scale``, rounded down, as a long.

    Rows go whose vector is null or has null or non-finite entries. Vectors must be equally long to be compared, so of
    several lengths only the commonest stays (the greater of equally common ones); empty vectors go too.
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    sound = df.where(F.coalesce(~bad, F.lit(False)) & (F.size(vector) > 0))
    lengths = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        sound = sound.where(F.size(vector) == lengths["length"])
    return sound.withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of numbers as an array, or one of equally long lists as the rows of a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def packed(df: DataFrame) -> DataFrame:
    """One row per Arrow batch of ``df``, each column of it as the bytes of one array of doubles or longs."""
    names = df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([matrix(c).tobytes()], pa.binary()) for c in batch.columns], names)

    return df.mapInArrow(pack, ", ".join(f"`{n}` binary" for n in names))
