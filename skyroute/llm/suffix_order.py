"""Suffix order of a text, as far as a set number of bytes."""

from __future__ import annotations

import numpy as np

from skyroute.llm.texts import prefix_hashes


def _class_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the slot where each key's run begins."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Each position's rank by its next ``length`` (8 or more) bytes; equal where they are equal.

    Sorts by 8 bytes first, then by twice as many in every round, where the bytes that follow
    are known by their own ranks.  Positions that are alone in their rank are settled.
    """
    n = len(text)
    ahead = np.r_[text, np.zeros(7, np.uint8)].astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | ahead[k:n + k]
    order = np.argsort(keys)
    rank = np.zeros(n + length, np.int64)  # beyond the end: before all others
    rank[order] = _class_starts(keys[order]) + 1
    done = 8
    while done < length:
        step = min(done, length - done)
        ranks = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = ranks[1:] == ranks[:-1]
        tied[:-1] |= tied[1:]
        slots = np.flatnonzero(tied)
        at = order[slots]
        keys = ranks[slots] * (n + 1) + rank[at + step]
        by_key = np.argsort(keys)
        order[slots] = at[by_key]
        renewed = slots[_class_starts(keys[by_key])] + 1
        rank[at[by_key]] = renewed
        done += step
    return rank[:n]


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the slot of the nearest smaller one before it, or -1.

    A slot points at one before it, with none smaller in between.  While that one is not smaller
    itself, the slot goes on to where that one points.
    """
    before = np.arange(-1, len(values) - 1)
    left = np.flatnonzero(before >= 0)
    while len(left):
        left = left[values[before[left]] > values[left]]
        before[left] = before[before[left]]
        left = left[before[left] >= 0]
    return before


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many of the next bytes are equal from ``a`` and ``b`` on, up to ``length``."""
    hashed = prefix_hashes(text)
    same = np.zeros(len(a), np.int64)
    step = 1 << length.bit_length() - 1
    while step:
        size = same + step
        fits = np.flatnonzero((size <= length) & (np.maximum(a, b) + size <= len(text)))
        equal = fits[hashed(a[fits] + same[fits], step) == hashed(b[fits] + same[fits], step)]
        same[equal] += step
        step >>= 1
    return same


def longest_factors(text: np.ndarray, starts: np.ndarray, length: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes from each of ``starts`` on also begin at an earlier start; and at a later one.

    ``starts`` rise.  In suffix order, the earlier start that shares most with a position is the
    nearest one before or after it, so only these two are compared; likewise for later starts.
    Counts end at ``length``, and those below ``least`` are given as 0, which saves comparing them.
    """
    best = np.zeros((2, len(starts)), np.int64)
    if len(starts):
        ranks = suffix_ranks(text, length)[starts]
        order = np.argsort(ranks, kind="stable")
        for longest, place in zip(best, (order, -order), strict=True):
            for slots in (slice(None), slice(None, None, -1)):
                near = _nearest_smaller(place[slots])
                found = np.flatnonzero(near >= 0)
                own, other = order[slots][found], order[slots][near[found]]
                same = ranks[own] == ranks[other]
                longest[own[same]] = length
                if least < length:
                    own, other = own[~same], other[~same]
                    shared = _common(text, starts[own], starts[other], length)
                    longest[own] = np.maximum(longest[own], np.where(shared < least, 0, shared))
    return best[0], best[1]
