"""Suffix arrays by induced sorting, with whole buckets moved at a time.

Positions are classified by whether their suffix is smaller or larger than the next one. The leftmost smaller
suffixes of each run are sorted by the names of the substrings between them, recursively: ties are broken by names
of twice as many substrings. The order of all others is induced from theirs in two linear scans.
"""

from __future__ import annotations

import numpy as np

def _smaller(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that follows; the closing symbol's counts as smaller."""
    rises = np.ones(len(s), bool)
    rises[:-1] = s[:-1] < s[1:]
    decided = np.ones(len(s), bool)
    decided[:-1] = s[:-1] != s[1:]
    # an equal neighbour leaves the decision to the next place where symbols differ
    places = np.where(decided, np.arange(len(s)), len(s))
    return rises[np.minimum.accumulate(places[::-1])[::-1]]


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the leftmost smaller ones in the order given."""
    counts = np.bincount(s)
    ends = np.cumsum(counts)
    starts, symbols = ends - counts, np.flatnonzero(counts)
    order = np.full(len(s), -1, np.int64)
    seeds = seeds[np.argsort(s[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(s[seeds], minlength=len(counts)))
    heads, tails = starts.copy(), ends.copy()

    def deal(found: np.ndarray, upward: bool) -> None:
        before = found - 1
        before = before[(before >= 0) & (smaller[before] != upward)]
        if not len(before):
            return
        symbol = s[before]
        sort = np.argsort(symbol, kind="stable")
        before, symbol = before[sort], symbol[sort]
        edges = np.flatnonzero(np.diff(symbol, prepend=-1))
        sizes = np.diff(np.append(edges, len(symbol)))
        place = np.arange(len(symbol)) - np.repeat(edges, sizes)
        if upward:
            order[heads[symbol] + place] = before
            heads[symbol[edges]] += sizes
        else:
            order[tails[symbol] - 1 - place] = before
            tails[symbol[edges]] -= sizes

    for c in symbols.tolist():
        at = starts[c]
        while at < heads[c]:
            at, batch = heads[c], order[at : heads[c]]
            deal(batch, True)
        deal(seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]], True)
    order[0] = len(s) - 1
    for c in symbols[::-1].tolist():
        at = ends[c]
        while at > tails[c]:
            at, batch = tails[c], order[tails[c] : at][::-1]
            deal(batch, False)
        deal(order[starts[c] : heads[c]][::-1], False)
    return order


def _names(s: np.ndarray, left: np.ndarray, sorted_left: np.ndarray) -> np.ndarray:
    """Names of the substrings between leftmost smaller positions, by place; equal substrings share one."""
    stops = np.full(len(s), len(s) - 1)
    stops[left[:-1]] = left[1:]
    a, b = sorted_left[:-1], sorted_left[1:]
    same = stops[a] - a == stops[b] - b
    open_pairs, depth = np.flatnonzero(same), 0
    while len(open_pairs):
        x, y = a[open_pairs] + depth, b[open_pairs] + depth
        equal = s[x] == s[y]
        same[open_pairs[~equal]] = False
        open_pairs = open_pairs[equal & (x < stops[a[open_pairs]])]
        depth += 1
    names = np.zeros(len(s), np.int64)
    names[sorted_left] = np.concatenate(([0], np.cumsum(~same)))
    return names[left]


def _ranked(names: np.ndarray, span: int, tied: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes of a string, given ranks by their first ``span`` symbols and the places of ties."""
    if not len(tied):
        return names
    following = np.where(tied + span < len(names), names[np.minimum(tied + span, len(names) - 1)] + 1, 0)
    sort = np.lexsort((following, names[tied]))
    own, after = names[tied][sort], following[sort]
    group = np.diff(own, prepend=-1) != 0
    fresh = group | (np.diff(after, prepend=-1) != 0)
    # a rank is the number of smaller suffixes, so telling apart the members of one class moves no other
    place = np.arange(len(own))
    first = np.maximum.accumulate(np.where(group, place, 0))
    rank = own + np.maximum.accumulate(np.where(fresh, place, 0)) - first
    names = names.copy()
    names[tied[sort]] = rank
    alone = fresh & np.append(fresh[1:], True)
    return _ranked(names, 2 * span, tied[sort][~alone])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of bytes, in lexicographic order."""
    s = np.append(text.astype(np.int64) + 1, 0)
    smaller = _smaller(s)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(left) > 1:
        is_left = np.zeros(len(s), bool)
        is_left[left] = True
        first = _induce(s, smaller, left)
        names = _names(s, left, first[is_left[first]])
        counts = np.bincount(names)
        ranks = (np.cumsum(counts) - counts)[names]
        left = left[np.argsort(_ranked(ranks, 1, np.flatnonzero(counts[names] > 1)))]
    return _induce(s, smaller, left)[1:]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the bytes its suffix shares with the one before it in the order, up to ``most``."""
    shared = np.zeros(len(text), np.int64)
    padded = np.append(text, np.zeros(most + 8, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + most, 8), (1, 1)).copy().view(np.uint64).ravel()
    a, b = order[1:], order[:-1]
    for depth in range(0, most, 8):
        differ = words[a + depth] ^ words[b + depth]
        # the lowest bit set lies in the first byte that differs
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        shared[a] = depth + np.where(differ, np.frexp(np.maximum(lowest, 1))[1] - 1 >> 3, 8)
        a, b = a[differ == 0], b[differ == 0]
    return np.minimum(np.minimum(shared, most), np.append(0, len(text) - np.maximum(order[1:], order[:-1]))[np.argsort(order)] if len(order) else 0)
