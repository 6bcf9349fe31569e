"""Helpers for operators that read a text column as bytes inside Arrow batches.

A batch of texts is one UTF-8 buffer with offsets, so words, their hashes and windows over
them are array operations on that buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text handed to a kernel at once; a longer text is handed over alone and whole.
CHUNK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

ASCII_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(texts: pa.LargeStringArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; every row falls in exactly one."""
    ends = offsets(texts)[1:]
    lo = 0
    while lo < len(texts):
        start = ends[lo - 1] if lo else offsets(texts)[0]
        hi = max(lo + 1, int(np.searchsorted(ends, start + size, "right")))
        yield lo, hi
        lo = hi


def offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Byte offsets of the texts in their data buffer, one more than there are texts."""
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)


def buffer(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text begins and the last ends."""
    at = offsets(texts)
    data = texts.buffers()[2]
    n = int(at[-1] - at[0])
    return (np.frombuffer(data, np.uint8, n, int(at[0])) if n else np.zeros(0, np.uint8)), at - at[0]


def map_texts(
    docs: DataFrame,
    text: str,
    into: str,
    result: StructType,
    kernel: Callable[..., list[pa.Array]],
    carry: list[str] | None = None,
    given: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with a struct column ``into`` that ``kernel`` computes from whole texts.

    ``kernel`` gets about ``CHUNK_BYTES`` of texts (null texts as empty ones) and returns one
    array per field of ``result``.  ``carry`` names the columns to keep (default: all); a
    column already called ``into`` gives way to the result.  The columns named in ``given``
    are handed to ``kernel`` after the texts.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() != into.lower()]
    names = [c for c in kept if c != text] + [text] * (text in kept)
    others = [c for c in kept if c != text]
    source = docs.select(*[F.col(quoted(c)) for c in [*others, text, *given]])
    schema = StructType([*(docs.schema[c] for c in names), StructField(into, result)])
    fields = result.fieldNames()

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(len(others)), "").cast(pa.large_string())
            for lo, hi in text_slices(texts):
                more = [batch.column(len(others) + 1 + k).slice(lo, hi - lo) for k in range(len(given))]
                made = pa.StructArray.from_arrays(kernel(texts.slice(lo, hi - lo), *more), fields)
                columns = [c.slice(lo, hi - lo) for c in batch.columns[:len(names)]]
                yield pa.RecordBatch.from_arrays([*columns, made], [*names, into])

    out = source.mapInArrow(run, schema)
    return out.select(*[F.col(quoted(c)) for c in [*kept, into]])


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(p: int) -> np.ndarray:
        out = np.full(n, p, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_MULTIPLIER), powers(pow(_MULTIPLIER, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes the bytes of ``data`` from given starts on, of given sizes."""
    n = len(data) + 1
    power, inverse = _powers(1 << max(21, n.bit_length()))
    total = np.zeros(n, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n - 1], out=total[1:])
    return lambda start, size: mixed((total[start + size] - total[start]) * inverse[start])


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    lowered: np.ndarray  #: the texts' bytes with A-Z lower-cased
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    text: np.ndarray  #: which text each word belongs to
    first: np.ndarray  #: index of the first word of each text, then the number of words

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return prefix_hashes(self.lowered)(self.start, self.end - self.start)

    def joined(self, i: int, n: int) -> bytes:
        """Words ``i`` to ``i + n - 1``, separated by single spaces."""
        return b" ".join(self.lowered[a:b].tobytes() for a, b in zip(self.start[i:i + n], self.end[i:i + n], strict=True))


def byte_class(separators: frozenset[int]) -> np.ndarray:
    """True for every byte that may stand in a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def split_words(texts: pa.LargeStringArray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text; no word crosses from one text to the next."""
    data, at = buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    crossing = edges[inside[edges] & inside[edges + 1]]
    begins[crossing] = True
    ends[crossing] = True
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, at)
    return Words(
        LOWER[data], start, np.flatnonzero(ends),
        np.repeat(np.arange(len(texts)), np.diff(first)), first,
    )


def hashed_excerpt(key: str, text: str, size: int) -> Column:
    """``size`` characters of a text (all, if fewer), from a place that its key decides."""
    spare = F.greatest(F.length(F.col(quoted(text))) - size, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.col(quoted(key)), F.lit("start")), spare) + 1).cast("int")
    return F.substring(F.col(quoted(text)), start, F.lit(size))


def hashed_sample(rows: DataFrame, key: str, size: int, by: str | None = None) -> DataFrame:
    """About ``size`` rows (for each value of ``by``, if given), chosen by a hash of ``key``.

    The same rows are chosen in any order and on any number of machines.  At most twice
    ``size`` rows (times the values of ``by``) are returned, whatever the table holds.
    """
    group = F.lit(0) if by is None else F.col(quoted(by))
    counts = {r[0]: r[1] for r in rows.groupBy(group.cast("string").alias("g")).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for g, n in counts.items() for x in (g, size / n)])[group.cast("string")]
    chance = F.pmod(F.xxhash64(F.col(quoted(key)), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(chance < share).limit(2 * size * len(counts))
