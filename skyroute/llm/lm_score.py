"""Scores texts with a word-pair language model, run as a weighted backoff automaton.

The model is counted over all training documents and grows with them, so no machine holds it
whole.  Documents are packed into blocks of a set size.  Each block asks for the corpus counts
of just the words and word pairs it contains, by shards of their hashes, and builds from the
answers the part of the automaton that its own texts can reach.  A block sends to a bounded
number of ranges of hashes; where the corpus needs more shards than that, the requests of many
blocks for one range are first merged, and each merged request is split further.

A state is the last word read.  It has an arc for every word that followed it in training,
with the smoothed probability of the pair, and a failure arc to the start state, which knows
every word.  One pass over a text carries the state and adds up the log-probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.packing import packed, packed_rising, unpacked, unpacked_rising
from skyroute.llm.texts import ASCII_SPACE, byte_class, mixed, quoted, split_words, text_slices

WORD_BYTES = byte_class(ASCII_SPACE)
#: Text bytes in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Words and pairs asked of one shard, about.
SHARD_GRAMS = 3_000_000
#: Ranges of hashes that one block sends to, at most.  A request then still holds over a kilobyte.
FAN_OUT = 8192
#: How many observations the single-word probabilities are worth after a known word.
PRIOR = 4.0
#: Hashes that stand for the end of a text and for what comes before its first word.
_END, _BEFORE = (np.uint64(x) for x in (0x8F1BBCDCBFA53E0B, 0x2545F4914F6CDD1D))
_PAIR = np.uint64(0xA24BAED4963EE407)


def _block(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as ``_BEFORE``, its words' hashes and ``_END``; and the length of each."""
    parts, sizes = [], []
    for lo, hi in text_slices(texts):
        words = split_words(texts.slice(lo, hi - lo), WORD_BYTES)
        size = np.diff(words.first) + 2
        last = np.cumsum(size) - 1
        out = np.empty(int(size.sum()), np.uint64)
        inner = np.ones(len(out), bool)
        inner[last], inner[last - size + 1] = False, False
        out[inner], out[last], out[last - size + 1] = words.hashes(), _END, _BEFORE
        parts.append(out)
        sizes.append(size)
    return np.concatenate(parts), np.concatenate(sizes)


def _grams(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and of all pairs within a text, in order."""
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes) - sizes] = False
    return tokens, mixed(tokens[:-1] * _PAIR + tokens[1:])[inside[1:]]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = pc.fill_null(batch.column(2), "").cast(pa.large_string())
        for lo, hi in text_slices(texts, BLOCK_BYTES):
            tokens, sizes = _block(texts.slice(lo, hi - lo))
            vocabulary, ids = np.unique(tokens, return_inverse=True)
            lists = [pa.ListArray.from_arrays([0, hi - lo], batch.column(k).slice(lo, hi - lo)) for k in (0, 1)]
            values = (packed_rising(vocabulary), packed(ids.astype(np.uint32)), packed(sizes.astype(np.uint32)))
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, *(pa.array([v], pa.binary()) for v in values)], ["block", "keys", "learn", "vocabulary", "ids", "sizes"])
            block += 1


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    vocabulary = unpacked_rising(row["vocabulary"])
    ids = unpacked(row["ids"], np.uint32)
    return vocabulary, ids, vocabulary[ids], unpacked(row["sizes"], np.uint32).astype(np.int64)


_ASKED = {"shard": pa.int32(), "pairs": pa.int32(), "block": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()}
_ASKED_SQL = "shard int, pairs int, block long, hashes binary, counts binary"
_ANSWERED_SQL = "shard int, pairs int, block long, totals binary, known long, seen long"


def _split(distinct: np.ndarray, counts: np.ndarray, pairs: int, block: int, first: int, n: int, ranges: int) -> list[tuple]:
    """Requests for rising hashes by range: ``n`` ranges from ``first`` on, out of ``ranges``."""
    edges = np.array([(s << 64) // ranges for s in range(first, first + n)], np.uint64)
    cuts = [*np.searchsorted(distinct, edges).tolist(), len(distinct)]
    return [(s, pairs, block, packed_rising(distinct[a:b]), packed(counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False), first) if b > a]


def _asked_columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [[]] * len(_ASKED), _ASKED.values(), strict=True)]


def _requests(ranges: int):
    """Per block, the distinct words and pairs with their counts in training texts, by range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, tokens, sizes = _tokens(row)
                out = []
                for pairs, grams in enumerate(_grams(tokens, sizes)):
                    learned = np.repeat(np.array(row["learn"], bool), sizes - pairs)
                    distinct, at = np.unique(grams, return_inverse=True)
                    out += _split(distinct, np.bincount(at, learned, len(distinct)).astype(np.uint64), pairs, row["block"], 0, ranges, ranges)
                yield pa.RecordBatch.from_arrays(_asked_columns(out), list(_ASKED))

    return run


def _together(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of some requests, where each asked one is among them, and the ends of the requests."""
    hashes = [unpacked_rising(x) for x in asked["hashes"].to_pylist()]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return distinct, at, np.cumsum([len(h) for h in hashes])


def _summed(asked: pa.Table, at: np.ndarray) -> np.ndarray:
    return np.bincount(at, np.concatenate([unpacked(x, np.uint64) for x in asked["counts"].to_pylist()])).astype(np.uint64)


def _merged(fan: int, ranges: int):
    """The requests of a group of blocks for one range as one request, split into ``fan`` of ``ranges``."""
    def run(asked: pa.Table) -> pa.Table:
        distinct, at, _ = _together(asked)
        shard, pairs, group = (asked[c][0].as_py() for c in ("shard", "pairs", "group"))
        return pa.table(_asked_columns(_split(distinct, _summed(asked, at), pairs, group, shard * fan, fan, ranges)), list(_ASKED))

    return run


def _answered(asked: pa.Table, totals: np.ndarray, ends: np.ndarray, known: int, seen: int) -> pa.Table:
    """Each request's part of ``totals``; ``known`` and ``seen`` stand in one row, so that they can be summed."""
    rest = [0] * (asked.num_rows - 1)
    return pa.table({
        "shard": asked["shard"], "pairs": asked["pairs"], "block": asked["block"],
        "totals": pa.array([packed(totals[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary()),
        "known": pa.array([known, *rest], pa.int64()), "seen": pa.array([seen, *rest], pa.int64()),
    })


def _answers(asked: pa.Table) -> pa.Table:
    """Corpus counts for each request of a shard, in the order asked; and how many words it knows and saw."""
    distinct, at, ends = _together(asked)
    totals = _summed(asked, at)
    words = 0 if asked["pairs"][0].as_py() else distinct != _BEFORE
    return _answered(asked, totals[at], ends, int(((totals > 0) & words).sum()), int((totals * words).sum()))


def _handed_back(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """The answers to a merged request, for each of the requests that it was merged from."""
    _, at, ends = _together(asked)
    totals = np.concatenate([unpacked(x, np.uint64) for x in answers.sort_by("shard")["totals"].to_pylist()])
    return _answered(asked, totals[at], ends, pc.sum(answers["known"]).as_py(), pc.sum(answers["seen"]).as_py())


def _spread(shards: int) -> tuple[int, int]:
    """In how many steps requests reach their shards, and into how many ranges each step splits them."""
    steps = 1
    while FAN_OUT ** steps < shards:
        steps += 1
    fan = int(shards ** (1 / steps))
    while fan ** steps < shards:
        fan += 1
    return steps, fan


def requests(blocks: DataFrame, shards: int) -> list[DataFrame]:
    """What blocks ask for, step by step; the last step's requests are by shard.

    In each step a sender splits what it asks into at most ``FAN_OUT`` ranges, and there are about
    as many senders as blocks, so the number of requests grows in proportion to the corpus.
    """
    steps, fan = _spread(shards)
    asked = [blocks.mapInArrow(_requests(fan), _ASKED_SQL)]
    senders = blocks.count() if steps > 1 else 0
    for step in range(1, steps):
        senders = -(-senders // fan) or 1
        asked[-1] = asked[-1].withColumn("group", F.pmod(F.xxhash64("block"), F.lit(senders)))
        asked.append(asked[-1].groupBy("shard", "pairs", "group").applyInArrow(_merged(fan, fan ** (step + 1)), _ASKED_SQL))
    return asked


def _corpus_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block, the corpus counts of its distinct words and pairs, in ranges of their hashes."""
    _, fan = _spread(shards)
    *merged, last = requests(blocks, shards)
    answers = last.groupBy("shard", "pairs").applyInArrow(_answers, _ANSWERED_SQL)
    for asked in reversed(merged):
        back = answers.withColumn("range", F.floor(F.col("shard") / fan).cast("int")).groupBy("range", "pairs", "block")
        answers = asked.groupBy("shard", "pairs", "group").cogroup(back).applyInArrow(_handed_back, _ANSWERED_SQL)
    return answers


def _automaton_scores(ids: np.ndarray, sizes: np.ndarray, count: np.ndarray, single: np.ndarray, first: np.ndarray, pair_count: np.ndarray, size: int) -> list[float]:
    """log10 probability of each text.

    ``ids`` are the block's words; ``count`` and ``single`` their corpus counts and log10
    probabilities; ``first`` is where each distinct pair of known count first ends in ``ids``.
    """
    start = size
    before, after = ids[first - 1].astype(np.int64), ids[first].astype(np.int64)
    seen = pair_count > 0
    smoothed = (pair_count + PRIOR * 10 ** single[after]) / (count[before] + PRIOR)
    arcs = dict(zip((before[seen] * size + after[seen]).tolist(), np.log10(smoothed[seen]).tolist(), strict=True))
    failure = np.log10(PRIOR / (count + PRIOR)).tolist()
    state_after = np.where(count > 0, np.arange(size), start).tolist()
    alone = single.tolist()
    scores, at = [], 0
    for n in sizes.tolist():
        text = ids[at:at + n].tolist()
        at += n
        state, total = state_after[text[0]], 0.0
        for word in text[1:]:
            arc = arcs.get(state * size + word)
            if arc is None:
                if state != start:
                    total += failure[state]
                arc = alone[word]
            total += arc
            state = state_after[word]
        scores.append(total)
    return scores


def _scored(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    (row,) = blocks.to_pylist()
    vocabulary, ids, tokens, sizes = _tokens(row)
    answers = answers.sort_by("shard")
    seen, known = (answers[c][0].as_py() for c in ("all_seen", "all_known"))
    totals = [np.concatenate([unpacked(x, np.uint64) for x in answers.filter(pc.equal(answers["pairs"], k))["totals"].to_pylist()]).astype(np.float64) for k in (0, 1)]
    count = totals[0]
    single = np.log10((count + 1) / (seen + known + 1))
    ends = np.ones(len(ids), bool)
    ends[np.cumsum(sizes) - sizes] = False
    _, first = np.unique(_grams(tokens, sizes)[1], return_index=True)
    scores = _automaton_scores(ids, sizes, count, single, np.flatnonzero(ends)[first], totals[1], len(vocabulary))
    text = np.repeat(np.arange(len(sizes)), sizes)[ends]
    words = ids[ends]
    n = len(sizes)
    return pa.table({
        "key": blocks["keys"].combine_chunks().flatten(), "n_tokens": pa.array(sizes - 1, pa.int64()),
        "n_known": pa.array(np.bincount(text, count[words] > 0, n).astype(np.int64)), "train_tokens": pa.array([seen] * n, pa.int64()),
        "base_score": pa.array(np.bincount(text, single[words], n)), "score": pa.array(scores, pa.float64()),
    })


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of whole texts under a model of the documents that ``learn`` selects.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased, then one end per
    text.  Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` from single words with one added to each count, and
    ``score`` from the automaton.  A null text is an empty one: just an end.  Rows are scored
    as they come, repeated keys too.  Without training texts every token is unknown.  Words are
    told apart by 64-bit hashes.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(quoted(key)).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(quoted(text)).alias("text"))
    blocks = rows.mapInArrow(_pack, f"block long, keys array<{kind}>, learn array<boolean>, vocabulary binary, ids binary, sizes binary").checkpoint()
    grams = blocks.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    shards = -(-grams // SHARD_GRAMS) or 1
    answers = _corpus_counts(blocks, shards).checkpoint()
    whole = answers.agg(F.sum("known").alias("all_known"), F.sum("seen").alias("all_seen"))
    told = answers.select("shard", "pairs", "block", "totals").crossJoin(whole)
    result = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_scored, result).withColumnRenamed("key", key)
