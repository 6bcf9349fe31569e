"""Groups spelling variants: each word, the words one edit away, and the form it likely stands for.

If two words differ by one edit, the first half or the last half of either is whole in the
other.  So every word is placed under both halves, and words that could be near meet in one
shard.  A shard lays its words end to end between delimiters and indexes that text in both
directions.  A search matches the known half exactly as an interval of suffix ranks, then
extends it across the other half, letting one code point be inserted, deleted or replaced.

An edit in a run of equal letters counts at the last place it could stand, so each pair is found
exactly once.  Where too many words share a half, the other half is halved again, and so on
until its words fit a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.suffix_order import suffix_ranks
from skyroute.llm.texts import buffer, quoted, text_slices

#: Words placed in one shard, about; a shard with four times as many is split.
SHARD_WORDS = 60_000
#: Text bytes whose words are counted at once.
_AT_ONCE = 2 << 20
#: Words searched for at once.
_ASKS = 2048
#: Up to this many suffixes, the letters before an interval are read off one by one.
_NARROW = 48
_LEAD = 0xC3  #: first UTF-8 byte of U+00C0 to U+00FF
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[_LEAD] = _LEAD


def _long_words(texts: pa.LargeStringArray, least: int) -> pa.LargeBinaryArray:
    """All words of at least ``least`` letters, one byte a letter (Latin-1), A-Z lower-cased."""
    data, at = buffer(texts)
    codes = np.zeros(len(data) + len(texts) + 1, np.uint8)  # a gap before, between and after texts
    place = np.arange(1, len(data) + 1) + np.repeat(np.arange(len(texts)), np.diff(at))
    codes[place] = _LETTERS[data]
    lead = codes == _LEAD
    second = lead[place - 1]
    codes[place[second]] = data[second] + 0x40
    codes = codes[~lead]
    edges = np.flatnonzero(np.diff(codes > 0))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    long = end - begin >= least
    begin, end = begin[long], end[long]
    change = np.zeros(len(codes) + 1, np.int8)
    change[begin] += 1
    change[end] -= 1
    offsets = np.r_[0, np.cumsum(end - begin)]
    letters = codes[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])


def count_words(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of at least ``least`` letters, as Latin-1 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "").cast(pa.large_string())
            for lo, hi in text_slices(texts, _AT_ONCE):
                counts = pc.value_counts(_long_words(texts.slice(lo, hi - lo), least))
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()), counts.field(1)], ["word", "n"])

    return docs.select(F.col(quoted(text))).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIntervals:
    """Intervals of suffix ranks of a text, extended to the left one symbol at a time."""

    def __init__(self, text: np.ndarray, length: int):
        """``length`` bytes from any position on must differ from those of all others."""
        self.size = len(text)
        self.position = np.argsort(suffix_ranks(text, length))
        self.before = text[self.position - 1]
        by_symbol = np.argsort(self.before, kind="stable")
        self._keys = self.before[by_symbol].astype(np.int64) * self.size + by_symbol
        self.symbols = np.unique(text[text > 0])

    def extended(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = symbol.astype(np.int64) * self.size
        return np.searchsorted(self._keys, first + lo), np.searchsorted(self._keys, first + hi)

    def letters_before(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may stand before it."""
        size = hi - lo
        wide, narrow = np.flatnonzero(size > _NARROW), np.flatnonzero(size <= _NARROW)
        size = size[narrow]
        slot = np.arange(size.sum()) + np.repeat(lo[narrow] - np.cumsum(size) + size, size)
        read = np.unique(np.repeat(narrow, size) << 8 | self.before[slot])
        read = read[read & 255 > 0]
        return np.r_[np.repeat(wide, len(self.symbols)), read >> 8], np.r_[np.tile(self.symbols, len(wide)), read & 255]


def _search(index: SuffixIntervals, text: np.ndarray, begin: np.ndarray, end: np.ndarray, asks: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an ask and a word of ``text`` that differs from the ask's word by one edit.

    Word ``k`` stands at ``text[begin[k]:end[k]]`` between zeros.  ``asks`` are words; the edit
    must stand at one of the positions ``first`` to ``last`` of ``text``.  ``step`` is the
    direction of reading: -1 from the end of a word, 1 from its beginning; ``index`` is that of
    the text, or of the reversed text for reading from the beginning.
    """
    ask = np.arange(len(asks))
    at = (begin if step > 0 else end - 1)[asks]
    lo, hi = index.extended(np.zeros(len(asks), np.uint8), np.zeros(len(asks), np.int64), np.full(len(asks), index.size))
    edited = []
    while len(ask):
        gap = at if step > 0 else at + 1  # an added letter comes before this position
        may_add = (gap >= first[ask]) & (gap <= last[ask])
        may_change = (at >= first[ask]) & (at <= last[ask]) & (text[at] > 0)
        here = np.flatnonzero(may_add | may_change)
        of, letter = index.letters_before(lo[here], hi[here])
        of = here[of]
        new_lo, new_hi = index.extended(letter, lo[of], hi[of])
        for allowed, moved in ((may_add[of] & (letter != text[gap[of]]), 0), (may_change[of] & (letter != text[at[of]]), step)):
            edited.append((ask[of[allowed]], new_lo[allowed], new_hi[allowed], at[of[allowed]] + moved))
        after = text[np.minimum(at + 1, len(text) - 1)]
        dropped = may_change & (text[at] != after) & ((text[at - 1] > 0) | (after > 0))  # never a word's only letter
        edited.append((ask[dropped], lo[dropped], hi[dropped], at[dropped] + step))
        lo, hi = index.extended(text[at], lo, hi)
        at = at + step
        ahead = (at <= last[ask]) if step > 0 else (at + 1 >= first[ask])
        ask, lo, hi, at = ask[ahead], lo[ahead], hi[ahead], at[ahead]
    ask, lo, hi, at = (np.concatenate(x) for x in zip(*edited, strict=True))
    found = []
    while len(ask):
        symbol = text[at]
        lo, hi = index.extended(symbol, lo, hi)
        some = hi > lo
        whole = some & (symbol == 0)
        found.append((ask[whole], index.position[lo[whole]]))
        some &= symbol > 0
        ask, lo, hi, at = ask[some], lo[some], hi[some], at[some] + step
    ask, place = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (ask, ask)
    return ask, np.searchsorted(end, index.size - 1 - place) if step > 0 else np.searchsorted(begin, place + 1)


def _near_words(placed: pa.Table) -> pa.Table:
    """Per word asked: how many near words the shard holds, and the most frequent of them."""
    out = []
    from_end = pc.greater_equal(placed["right"], placed["left"])
    for step, rows in ((-1, placed.filter(from_end)), (1, placed.filter(pc.invert(from_end)))):
        asked = pc.equal(rows["whole"], pc.binary_length(rows["word"]))
        if not pc.any(asked).as_py():
            continue
        words = rows.select(["word", "n"]).group_by("word").aggregate([("n", "max")]).sort_by("word")
        names, n = words["word"].combine_chunks(), words["n_max"].to_numpy()
        size = pc.binary_length(names).to_numpy()
        begin = np.cumsum(size + 1) - size
        text = np.frombuffer(b"\0" + b"\0".join(names.to_pylist()) + b"\0", np.uint8)
        rows = rows.filter(asked)
        asks = pc.index_in(rows["word"], names).to_numpy().astype(np.int64)
        left, right = rows["left"].to_numpy(), rows["right"].to_numpy()
        last = begin[asks] + size[asks] - right - (right > 0)
        first = begin[asks] + left
        index = SuffixIntervals(text[::-step], 2 * int(size.max()) + 4)
        found = []
        for lo in range(0, len(asks), _ASKS):
            part = slice(lo, lo + _ASKS)
            ask, near = _search(index, text, begin, begin + size, asks[part], first[part], last[part], step)
            found.append((ask + lo, near))
        ask, near = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((near, -n[near], ask))  # words are sorted, so ties go to the smaller
        best = np.full(len(asks), -1)
        best[ask[order][::-1]] = near[order][::-1]
        none = best < 0
        out.append(pa.table({
            "word": rows["word"].combine_chunks(), "n": rows["n"].combine_chunks(),
            "n_near": np.bincount(ask, minlength=len(asks)).astype(np.int64),
            "near": names.take(pa.array(best, mask=none)), "near_n": pa.array(n[best], mask=none),
        }))
    return pa.concat_tables(out) if out else pa.table({k: pa.array([], t) for k, t in zip(("word", "n", "n_near", "near", "near_n"), (pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)})


def _placed(words: DataFrame) -> DataFrame:
    """Words by shard: each under its halves, and under those a word one letter off would have."""
    size = F.length("word")

    def halves(whole: Column) -> list[Column]:
        half = F.floor(whole / 2).cast("int")
        return [F.struct(whole.alias("whole"), a.alias("left"), b.alias("right")) for a, b in ((half, F.lit(0)), (F.lit(0), whole - half))]

    rows = words.select("word", "n", F.inline(F.array(*[h for off in (-1, 0, 1) for h in halves(size + off)])))
    shards = -(-rows.count() // SHARD_WORDS) or 1
    known = [F.substring("word", F.lit(1), F.col("left")), F.substring("word", size - F.col("right") + 1, F.col("right"))]
    shard = F.pmod(F.xxhash64("whole", "left", "right", *known), F.lit(shards)).alias("shard")
    free = F.col("whole") - F.col("left") - F.col("right")
    while True:
        rows = rows.select("word", "n", "whole", "left", "right", shard)
        fill = rows.groupBy("shard").agg(F.count("*").alias("n"), F.max(free).alias("free"))
        full = [r.shard for r in fill.where((F.col("n") > 4 * SHARD_WORDS) & (F.col("free") > 1)).collect()]
        if not full:
            return rows
        half = F.floor(free / 2).cast("int")
        parts = F.array(
            F.struct((F.col("left") + half).alias("left"), F.col("right").alias("right")),
            F.struct(F.col("left").alias("left"), (F.col("right") + free - half).alias("right")))
        split = F.when(F.col("shard").isin(full) & (free > 1), parts).otherwise(F.array(F.struct("left", "right")))
        rows = rows.select("word", "n", "whole", F.inline(split))


def group_variants(docs: DataFrame, text: str = "text", least: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """The words of whole texts, each with the more frequent spelling it is likely a variant of.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased, of at least
    ``least`` letters and ``occurrences`` occurrences overall.  Two words are near if they
    differ by one inserted, deleted or replaced letter.  Returns one row per ``word`` with its
    ``form`` (the near word with most occurrences, ties to the smaller word, if it has at least
    ``ratio`` times as many; else null), ``root`` (the end of the chain of forms, the word itself
    if it has none), ``n`` occurrences, ``n_near`` near words and the form's ``form_n``.

    Null and empty texts have no words, repeated rows count as often as they stand there, and a
    table without words gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = count_words(docs, text, least).where(F.col("n") >= occurrences).checkpoint()
    found = _placed(words).groupBy("shard").applyInArrow(
        _near_words, "word binary, n long, n_near long, near binary, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    near = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = near.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()

    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    hops, most = 1, (forms.agg(F.max("n")).first()[0] or 0) // max(occurrences, 1)
    while ratio ** (hops + 1) <= most:  # each pass doubles the hops that are followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        hops *= 2

    texts = [F.decode(c, "ISO-8859-1").alias(name) for name, c in (("word", F.col("word")), ("form", F.col("form")), ("root", F.coalesce("root", "word")))]
    return forms.join(roots, "word", "left").select(*texts, "n", "n_near", "form_n")
