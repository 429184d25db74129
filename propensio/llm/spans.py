"""Words of many texts as places in one array of bytes, hashed without a Python object for each."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time. Powers are kept for so many places only, however long the texts are.
BLOCK = 1 << 16

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    """The first ``BLOCK`` powers of ``base`` modulo 2**64."""
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(BLOCK - 1, base, np.uint64))))


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def letters_table(digits: bool) -> bytes:
    """Translation that lower-cases A-Z and blanks all but letters, non-ASCII bytes and, if wanted, digits."""
    keep = lambda c: 97 <= c <= 122 or c > 127 or digits and 48 <= c <= 57
    return bytes(c + 32 if 65 <= c <= 90 else c if keep(c) else 32 for c in range(256))


def word_spans(plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that aren't blanks."""
    edges = np.flatnonzero(np.diff(plain != 32, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    sums = np.zeros(len(plain) + 1, np.uint64)
    for at in range(0, len(plain), BLOCK):
        part = plain[at : at + BLOCK]
        own = np.cumsum(_VALUES[part] * _UP[: len(part)], out=sums[at + 1 : at + 1 + len(part)])
        if at:
            own *= np.uint64(pow(_BASE, at, 1 << 64))
            own += sums[at]
    blocks = np.array([pow(_INVERSE, at, 1 << 64) for at in range(0, len(plain) + 1, BLOCK)], np.uint64)
    own = (sums[ends] - sums[starts]) * _DOWN[starts & BLOCK - 1] * blocks[starts // BLOCK]
    return (own ^ own >> np.uint64(29)) * np.uint64(_BASE)
