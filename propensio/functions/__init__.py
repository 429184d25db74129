"""Column expressions: built-in Spark functions only, so every row stays in the JVM and in generated code."""

from propensio.functions.scalars import (
    bucket_by_cutpoints,
    is_finite,
    positive_probability,
    replace_infinite,
    safe_ratio,
    sigmoid,
    unit_hash,
)

__all__ = [
    "bucket_by_cutpoints",
    "is_finite",
    "positive_probability",
    "replace_infinite",
    "safe_ratio",
    "sigmoid",
    "unit_hash",
]
