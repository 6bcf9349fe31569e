"""Finds passages of benchmark items inside training documents, and removes them.

Every item is cut into windows of consecutive words.  The windows' hashes go to all
executors; each document's own windows are looked up there, and a hit counts only once its
words equal the item's words.  Benchmarks are read in slices of a set size, each a broadcast
with Python workers of its own.  A few slices are looked up in one pass over the documents; then
the result is written and their broadcasts are released before the next ones are sent, so what
an executor holds stays bounded however large the benchmark is.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from skyroute.llm.texts import Words, buffer, byte_class, map_texts, quoted, split_words

#: Letters and digits of ASCII and everything outside ASCII; the rest separates words.
WORD_BYTES = byte_class(frozenset(range(0x80)) - frozenset(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
WINDOW = 10
#: Bytes of benchmark text in one broadcast.
SLICE_BYTES = 16 << 20
#: Broadcasts held at the same time.
SLICES_AT_ONCE = 4
_STEP = np.uint64(0xA0761D6478BD642F)
_FILTER_BITS = 22

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("run_starts", ArrayType(LongType(), False)),
    StructField("run_ends", ArrayType(LongType(), False)),
    StructField("items", ArrayType(StringType(), False)),
    StructField("cleaned", StringType()),
])


class _Windows:
    """The windows of some items as sorted hashes, each with the place of its words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.items = [item for item, _ in items]
        self.words = split_words(pa.array([text for _, text in items], pa.large_string()), WORD_BYTES)
        word_hashes, item = self.words.hashes(), self.words.text
        sizes = np.minimum(np.diff(self.words.first), size)
        self.known = {}
        for n in np.unique(sizes[sizes > 0]).tolist():
            h = _window_hashes(word_hashes, n)
            at = np.flatnonzero((item[:len(h)] == item[n - 1:]) & (sizes[item[:len(h)]] == n))
            at = at[np.lexsort((item[at], h[at]))]
            first = np.ones(len(at), bool)  # of windows that an item repeats
            first[1:] = (h[at[1:]] != h[at[:-1]]) | (item[at[1:]] != item[at[:-1]])
            at = at[first]
            may_hit = np.zeros(1 << _FILTER_BITS, bool)
            may_hit[h[at] >> np.uint64(64 - _FILTER_BITS)] = True
            self.known[n] = h[at], at, may_hit

    def hits(self, words: Words) -> list[tuple[int, int, set[str | None]]]:
        """(first word, number of words, items) of every window that an item has too."""
        found = []
        word_hashes = words.hashes()
        for n, (known, places, may_hit) in self.known.items():
            h = _window_hashes(word_hashes, n)
            at = np.flatnonzero(may_hit[h >> np.uint64(64 - _FILTER_BITS)])
            at = at[words.text[at] == words.text[at + n - 1]]
            lo, hi = (np.searchsorted(known, h[at], side) for side in ("left", "right"))
            same = hi > lo
            for i, a, b in zip(at[same].tolist(), lo[same].tolist(), hi[same].tolist(), strict=True):
                read = words.joined(i, n)
                if owners := {self.items[self.words.text[p]] for p in places[a:b] if self.words.joined(p, n) == read}:
                    found.append((i, n, owners))
        return found


def _window_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    count = max(0, len(word_hashes) - n + 1)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = h * _STEP + word_hashes[k:k + count]
    return h


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    into: str = "contamination",
    carry: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with a struct of what each document shares with the benchmark.

    The struct holds ``n_words``; ``run_starts`` and ``run_ends``, the word positions of
    maximal runs that lie inside matching windows; ``items``, the ids of the items found,
    sorted as strings; and ``cleaned``, the text without those runs (null if nothing was
    found).  An item of fewer than ``window`` words is one window; null texts and texts
    without words match nothing.  An item whose id is null marks words but is not listed.
    Repeated items and repeated documents are each judged as they stand.
    """
    items = benchmark.select(F.col(quoted(item)).cast("string"), F.col(quoted(item_text)).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    of_slice = F.pmod(F.xxhash64("text"), F.lit(slices))
    context, held = docs.sparkSession.sparkContext, []
    for k in range(slices):
        if len(held) == SLICES_AT_ONCE:
            docs = docs.checkpoint()
            while held:
                held.pop().destroy()
        part = [tuple(row) for row in items.where(of_slice == k).toLocalIterator()]
        shared = context.broadcast(_Windows(part, window))
        held.append(shared)
        last = k == slices - 1
        docs = map_texts(
            docs, text, into, FOUND, lambda texts, *earlier, w=shared: _found(texts, w.value, *earlier),
            carry if last or carry is None else [*dict.fromkeys([*carry, text])], (into,) * (k > 0),
        )
    return docs


def _found(texts: pa.LargeStringArray, windows: _Windows, earlier: pa.StructArray | None = None) -> list[pa.Array]:
    """What the texts share with these windows, joined with what was found ``earlier``."""
    words = split_words(texts, WORD_BYTES)
    hits = windows.hits(words)
    depth = np.zeros(len(words.start) + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    for k, before in enumerate(earlier.to_pylist() if earlier is not None else []):
        if before["run_starts"]:
            np.add.at(depth, int(words.first[k]) + np.array(before["run_starts"]), 1)
            np.add.at(depth, int(words.first[k]) + np.array(before["run_ends"]), -1)
            items[k].update(before["items"])
    for i, n, owners in hits:
        depth[i] += 1
        depth[i + n] -= 1
        items[int(words.text[i])].update(x for x in owners if x is not None)
    covered = np.cumsum(depth[:-1]) > 0
    same_text = np.r_[False, words.text[1:] == words.text[:-1]] if len(covered) else covered
    starts = np.flatnonzero(covered & ~(np.r_[False, covered[:-1]] & same_text))
    ends = np.flatnonzero(covered & ~(np.r_[covered[1:], False] & np.r_[same_text[1:], False])) + 1
    per_text = np.bincount(words.text[starts], minlength=len(texts)) if len(starts) else np.zeros(len(texts), int)
    lists = np.r_[0, np.cumsum(per_text)].astype(np.int32)
    first = words.first[:-1][words.text[starts]] if len(starts) else starts
    data, at = buffer(texts)
    cleaned: list[str | None] = [None] * len(texts)
    for k in np.flatnonzero(per_text):
        kept, here = [], int(at[k])
        for a, b in zip(starts[lists[k]:lists[k + 1]], ends[lists[k]:lists[k + 1]], strict=True):
            kept.append(data[here:words.start[a]].tobytes())
            here = int(words.end[b - 1])
        cleaned[k] = b"".join([*kept, data[here:at[k + 1]].tobytes()]).decode()
    return [
        pa.array(np.diff(words.first), pa.int64()),
        pa.ListArray.from_arrays(pa.array(lists), pa.array(starts - first, pa.int64())),
        pa.ListArray.from_arrays(pa.array(lists), pa.array(ends - first, pa.int64())),
        pa.array([sorted(items[k]) if k in items else [] for k in range(len(texts))], pa.list_(pa.string())),
        pa.array(cleaned, pa.string()),
    ]
