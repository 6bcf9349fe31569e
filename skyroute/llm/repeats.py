"""Removes long passages that occur more than once, by suffix order and previous factors.

No machine sees the whole corpus, so passages that could be equal must first meet.  Every
window of ``length`` bytes is named by the least hash of the shorter strings inside it, which
equal windows share.  Neighbouring windows mostly have the same name; such a run is one slice
of text, and slices of one name go to one shard.  Names that occur once are dropped before any
text moves, and of equal slices only the first sends its text.  In each shard, the slices are
laid end to end and sorted by suffix.  From the nearest smaller positions before and after it in that
order follows how long a passage from each position on occurred earlier, and likewise later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.packing import packed, packed_rising, unpacked, unpacked_rising
from skyroute.llm.suffix_order import longest_factors
from skyroute.llm.texts import CHUNK_BYTES, buffer, mixed, prefix_hashes, quoted, text_slices

LENGTH = 200
#: Text bytes in a block, and text bytes of the corpus for each shard.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
#: Different slices that one name may have before it counts as crowded.
CROWD = 500
_CROWDED = (1 << 32) - 1  #: in place of a number of ranges: look the windows up one by one
_BLOCK = "block long, keys array<{}>, sizes binary, text binary, starts binary, windows binary, which binary, names binary, slices binary, copies binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _twice(hashes: np.ndarray, names: np.ndarray, width: int) -> np.ndarray:
    """Names that two strings have which lie so close that one run of windows can hold both."""
    edge = np.full(width - 1, ~np.uint64(0))
    naming = np.flatnonzero(hashes == ~_least(np.r_[edge, ~names, edge], width))
    near = (np.diff(naming) <= width) & (np.diff(hashes[naming]) == 0)
    return np.unique(hashes[naming[1:][near]])


def _runs(texts: pa.LargeStringArray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, name and slice hash of each run of windows of one name; and
    whether a run may hold a window twice."""
    data, at = buffer(texts)
    inner = max(8, length // 4)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    hashed, width = prefix_hashes(data), length - inner + 1
    strings = hashed(np.arange(len(data) - inner + 1), inner)
    names = _least(strings, width)
    whole = np.zeros(len(names) + 1, np.int32)
    fits = np.diff(at) >= length
    np.add.at(whole, at[:-1][fits], 1)
    np.add.at(whole, at[1:][fits] - length + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    begins = np.ones(len(names), bool)
    begins[1:] = (names[1:] != names[:-1]) | ~inside[:-1]
    begins[at[:-1][at[:-1] < len(names)]] = True
    starts = np.flatnonzero(begins & inside)
    ends = np.flatnonzero(inside & np.r_[begins[1:] | ~inside[1:], True])
    windows = ends - starts + 1
    # the least hashes are all small: mixed again, they spread over the shards
    return starts, windows, mixed(names[starts]), hashed(starts, windows + length - 1), np.isin(names[starts], _twice(strings, names, width))


def _pack(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            for lo, hi in text_slices(texts, BLOCK_BYTES):
                part = texts.slice(lo, hi - lo)
                found, offset = [], 0
                for a, b in text_slices(part):
                    starts, *others = _runs(part.slice(a, b - a), length)
                    found.append((starts + offset, *others))
                    offset += len(buffer(part.slice(a, b - a))[0])
                starts, windows, names, slices, twice = (np.concatenate(x) for x in zip(*found, strict=True))
                distinct, first, which, copies = np.unique(slices, return_index=True, return_inverse=True, return_counts=True)
                by_name = np.argsort(names[first], kind="stable")
                place = np.empty(len(by_name), np.uint32)
                place[by_name] = np.arange(len(by_name))
                data, at = buffer(part)
                values = (
                    packed(np.diff(at)), zstandard.compress(data.tobytes(), 3), packed(np.diff(starts, prepend=0).astype(np.uint32)), packed(windows.astype(np.uint32)),
                    packed(place[which]), packed_rising(names[first][by_name]), packed(distinct[by_name]), packed((2 * copies + twice[first])[by_name].astype(np.uint32)),
                )
                keys = pa.ListArray.from_arrays([0, hi - lo], batch.column(0).slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), keys, *(pa.array([v], pa.binary()) for v in values)],
                    ["block", "keys", "sizes", "text", "starts", "windows", "which", "names", "slices", "copies"])
                block += 1

    return run


def _by_shard(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct slices, cut by their names' shards; ``base`` counts those before."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, slices, copies = unpacked_rising(row["names"]), unpacked(row["slices"], np.uint64), unpacked(row["copies"], np.uint32)
                cuts = [*np.searchsorted(names, edges).tolist(), len(names)]
                parts = [(s, False, row["block"], a, packed_rising(names[a:b]), packed(slices[a:b]), packed(copies[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                columns = list(zip(*parts, strict=True)) or [[]] * 7
                types = (pa.int32(), pa.bool_(), pa.int64(), pa.int64(), *[pa.binary()] * 3)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "crowd", "block", "base", "names", "slices", "copies"])

    return run


def _joined(asked: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's requests in corpus order: where each row begins, the distinct slices' first
    place and total copies, each entry's distinct slice, the slices whose text matters, and
    those of crowded names."""
    asked = asked.sort_by("block")
    names = [unpacked_rising(x) for x in asked["names"].to_pylist()]
    begin = np.r_[0, np.cumsum([len(x) for x in names])]
    names = np.concatenate(names)
    slices = np.concatenate([unpacked(x, np.uint64) for x in asked["slices"].to_pylist()])
    copies = np.concatenate([unpacked(x, np.uint32) for x in asked["copies"].to_pylist()])
    _, first, which = np.unique(slices, return_index=True, return_inverse=True)
    total = np.bincount(which, copies >> 1)
    _, name = np.unique(names[first], return_inverse=True)
    crowded = np.bincount(name)[name] > CROWD
    repeated = (np.bincount(name, total + (copies & 1)[first])[name] > 1) & ~crowded
    return asked, begin, first, total, which, repeated, crowded


def _wanted(asked: pa.Table) -> pa.Table:
    """For each block, the slices whose text the shard needs, by their place in the block; and
    separately all its slices of crowded names."""
    asked, begin, first, _, which, repeated, crowded = _joined(asked)
    base, out = asked["base"].to_numpy(), []
    for crowd, at in ((False, np.sort(first[repeated])), (True, np.flatnonzero(crowded[which]))):
        cuts = np.searchsorted(at, begin)
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            out.append((asked["shard"][k].as_py(), asked["block"][k].as_py(), crowd, packed((at[cuts[k]:cuts[k + 1]] - begin[k] + base[k]).astype(np.uint32))))
    columns = list(zip(*out, strict=True)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.bool_(), pa.binary()), strict=True)], ["shard", "block", "crowd", "places"])


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``starts`` on."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _window_hashes(data: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of the given runs, in order."""
    out, lo = [np.zeros(0, np.uint64)], 0
    sizes = windows + length - 1
    ends = np.cumsum(sizes)
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + CHUNK_BYTES, "right")))
        text = np.concatenate([data[a:a + n] for a, n in zip(starts[lo:hi], sizes[lo:hi], strict=True)])
        out.append(prefix_hashes(text)(_each(np.cumsum(sizes[lo:hi]) - sizes[lo:hi], windows[lo:hi]), length))
        lo = hi
    return np.concatenate(out)


def _sent(length: int, shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The texts that shards want; of crowded slices, the windows' hashes and counts by shard."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)

    def run(blocks: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if wanted.num_rows:
            (row,) = blocks.to_pylist()
            data, starts, windows, which = _block_runs(row)
            _, first = np.unique(which, return_index=True)
            plain = wanted.filter(pc.invert(wanted["crowd"]))
            for shard, places in zip(plain["shard"].to_pylist(), plain["places"].to_pylist(), strict=True):
                runs = first[unpacked(places, np.uint32)]
                texts = zstandard.compress(b"".join(data[a:a + n + length - 1].tobytes() for a, n in zip(starts[runs], windows[runs], strict=True)), 1)
                out.append((shard, False, row["block"], texts, packed(windows[runs].astype(np.uint32)), packed(runs.astype(np.uint32))))
            crowd = wanted.filter(wanted["crowd"])["places"].to_pylist()
            if crowd:
                runs = np.isin(which, np.concatenate([unpacked(x, np.uint32) for x in crowd]))
                distinct, counts = np.unique(_window_hashes(data, starts[runs], windows[runs], length), return_counts=True)
                cuts = [*np.searchsorted(distinct, edges).tolist(), len(distinct)]
                out += [(s, True, row["block"], packed_rising(distinct[a:b]), packed(counts[a:b].astype(np.uint32)), b"") for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        columns = list(zip(*out, strict=True)) or [[]] * 6
        types = (pa.int32(), pa.bool_(), pa.int64(), *[pa.binary()] * 3)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "crowd", "block", "texts", "windows", "runs"])

    return run


def _block_runs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's text; each run's start, number of windows and distinct slice."""
    return (
        np.frombuffer(zstandard.decompress(row["text"]), np.uint8), np.cumsum(unpacked(row["starts"], np.uint32), dtype=np.int64),
        unpacked(row["windows"], np.uint32).astype(np.int64), unpacked(row["which"], np.uint32),
    )


def _counted(sent: pa.Table, keep_first: bool) -> pa.Table:
    """For every window hash of a shard: 0 to keep it, 1 to remove it, 2 to keep the block's first."""
    sent = sent.sort_by("block")
    hashes = [unpacked_rising(x) for x in sent["texts"].to_pylist()]
    counts = np.concatenate([unpacked(x, np.uint32) for x in sent["windows"].to_pylist()])
    _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    gone = (np.bincount(which, counts) > 1)[which].astype(np.uint8)
    if keep_first:
        gone[first] *= 2
    cuts = np.r_[0, np.cumsum([len(x) for x in hashes])]
    empty = pa.array([b""] * sent.num_rows, pa.binary())
    marks = pa.array([packed(gone[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
    return pa.table({"shard": sent["shard"], "crowd": sent["crowd"], "block": sent["block"], "ranges": marks, "lows": empty, "highs": empty})


def _found(length: int, keep_first: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For every slice of a shard, the ranges of its windows that are to go."""
    def run(asked: pa.Table, sent: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return _counted(sent, keep_first)
        asked, begin, first, total, which, repeated, crowded = _joined(asked)
        sent = sent.sort_by("block")
        text = np.frombuffer(b"".join(zstandard.decompress(x) for x in sent["texts"].to_pylist()), np.uint8)
        by_place = np.argsort(first)
        by_place = by_place[repeated[by_place]]  # distinct slices in the order of the texts
        runs, windows = ([unpacked(x, np.uint32).astype(np.int64) for x in sent[c].to_pylist()] for c in ("runs", "windows"))
        block = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
        runs, windows = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (runs, windows))
        slice_at = np.cumsum(windows + length - 1) - (windows + length - 1)
        corpus = np.lexsort((runs, block))
        by_place, windows, slice_at = by_place[corpus], windows[corpus], slice_at[corpus]
        window_at = np.cumsum(windows) - windows
        within = _each(np.zeros_like(windows), windows)
        earlier, later = longest_factors(text, _each(slice_at, windows), length, length)
        gone = earlier == length
        if not keep_first:
            gone |= (later == length) | np.repeat(total[by_place] > 1, windows)
        begins, ends = gone & (within == 0), gone & np.r_[within[1:] == 0, True][:len(gone)]
        begins[1:] |= gone[1:] & ~gone[:-1]
        ends[:-1] |= gone[:-1] & ~gone[1:]
        owner = np.searchsorted(window_at, np.flatnonzero(begins), "right") - 1
        ranges = np.searchsorted(owner, np.arange(len(windows) + 1))
        a, b = within[begins], within[ends] + 1
        place = np.full(len(first), -1)
        place[by_place] = np.arange(len(by_place))
        out = []
        for row in range(asked.num_rows):
            entry = np.arange(begin[row], begin[row + 1])
            k = place[which[entry]]
            copy = keep_first & (first[which[entry]] != entry)  # the first copy lies in an earlier block
            n = np.where(k < 0, 0, np.where(copy, 1, ranges[k + 1] - ranges[k]))
            pick = _each(np.where(k < 0, 0, ranges[k]), n)
            full = np.repeat(copy, n)
            lows, highs = (np.where(full, other, x[np.minimum(pick, len(x) - 1)] if len(x) else other) for x, other in ((a, 0), (b, np.repeat(windows[k] if len(windows) else k, n))))
            n = np.where(crowded[which[entry]], _CROWDED, n)
            out.append((packed(n.astype(np.uint32)), packed(lows.astype(np.uint32)), packed(highs.astype(np.uint32))))
        return pa.table({"shard": asked["shard"], "crowd": asked["crowd"], "block": asked["block"], **{c: pa.array([o[i] for o in out], pa.binary()) for i, c in enumerate(("ranges", "lows", "highs"))}})

    return run


def _cut(length: int, keep_first: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        (row,) = blocks.to_pylist()
        data, starts, windows, which = _block_runs(row)
        sizes = unpacked(row["sizes"], np.int64)
        found = found.sort_by("shard")
        crowd, found = found.filter(found["crowd"]), found.filter(pc.invert(found["crowd"]))
        n, lows, highs = (np.concatenate([np.zeros(0, np.int64), *[unpacked(x, np.uint32).astype(np.int64) for x in found[c].to_pylist()]]) for c in ("ranges", "lows", "highs"))
        depth = np.zeros(len(data) + 1, np.int32)
        if len(which):
            counted = n == _CROWDED
            n[counted] = 0
            counted = counted[which]
            again = np.zeros(len(which), bool)
            if keep_first:  # later copies within the block go whole
                again = ~counted
                again[np.unique(which, return_index=True)[1]] = False
            runs = np.where(again, 0, n[which])
            at = _each((np.cumsum(n) - n)[which], runs)
            lone = np.zeros(0, np.int64)
            if counted.any():
                _, first, same = np.unique(_window_hashes(data, starts[counted], windows[counted], length), return_index=True, return_inverse=True)
                marks = np.concatenate([unpacked(x, np.uint8) for x in crowd["ranges"].to_pylist()])
                gone = marks[same] > 0
                gone[first[marks == 2]] = False
                lone = _each(starts[counted], windows[counted])[gone]
            np.add.at(depth, np.r_[np.repeat(starts, runs) + lows[at], starts[again], lone], 1)
            np.add.at(depth, np.r_[np.repeat(starts, runs) + highs[at] - 1, (starts + windows)[again] - 1, lone] + length, -1)
        gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
        ends = np.cumsum(sizes)
        begins = ends - sizes
        fresh = np.zeros(len(data) + 1, bool)
        fresh[begins] = True
        spans = np.flatnonzero(gone & (fresh[:-1] | ~np.r_[False, gone[:-1]]))
        per_text = np.searchsorted(spans, ends) - np.searchsorted(spans, begins)
        removed = np.r_[0, np.cumsum(gone, dtype=np.int32)]
        kept = [data[a:b][~gone[a:b]].tobytes() if k else data[a:b].tobytes() for a, b, k in zip(begins, ends, per_text, strict=True)]
        return pa.table({
            "key": blocks["keys"].combine_chunks().flatten(), "n_bytes": pa.array(sizes), "n_removed": pa.array((removed[ends] - removed[begins]).astype(np.int64)),
            "n_spans": pa.array(per_text.astype(np.int64)), "kept": pa.array(kept, pa.binary()),
        })

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Cuts from each text the passages of ``length`` bytes or more that occur elsewhere.

    ``keep_first`` keeps the first occurrence in the order of the input; otherwise every
    occurrence goes.  Passages are strings of UTF-8 bytes, may overlap, may lie in the same
    text, never cross from one text to the next, and are judged on the texts as given.
    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal stretches removed) and
    ``kept``, the other bytes.  Null texts are empty.  Rows that repeat a key are separate
    texts.  Slices are told apart by 64-bit hashes, windows within them by their bytes.
    """
    kind = docs.schema[key].dataType.simpleString()
    blocks = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text")).mapInArrow(_pack(length), _BLOCK.format(kind)).checkpoint()
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-2 * size // SHARD_BYTES) or 1
    asked = blocks.select("block", "names", "slices", "copies").mapInArrow(_by_shard(shards), "shard int, crowd boolean, block long, base long, names binary, slices binary, copies binary")
    texts = blocks.select("block", "keys", "sizes", "text", "starts", "windows", "which").groupBy("block")
    wanted = asked.groupBy("crowd", "shard").applyInArrow(_wanted, "shard int, block long, crowd boolean, places binary")
    sent = texts.cogroup(wanted.groupBy("block")).applyInArrow(_sent(length, shards), "shard int, crowd boolean, block long, texts binary, windows binary, runs binary")
    found = asked.groupBy("crowd", "shard").cogroup(sent.groupBy("crowd", "shard")).applyInArrow(_found(length, keep_first), "shard int, crowd boolean, block long, ranges binary, lows binary, highs binary")
    result = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.cogroup(found.groupBy("block")).applyInArrow(_cut(length, keep_first), result).withColumnRenamed("key", key)
