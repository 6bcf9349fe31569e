"""Scores the quality of texts with a sparse ensemble of rules over their statistics.

Small boosted trees over a bounded sample of labelled texts propose rules: every path from a root
is a conjunction of bounds on statistics, such as few distinct words and many capitals.  A
logistic regression with an absolute-value penalty then weighs all rules at once and leaves most at
zero.  What remains becomes one Spark column expression, so scoring runs inside Spark's
own operators over statistics that are computed once for each text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyroute.llm.texts import ASCII_SPACE, buffer, byte_class, hashed_sample, map_texts, quoted, split_words

#: Labelled texts that a model is learned from, at most twice as many.
SAMPLE_DOCS = 20_000
TREES = 30
DEPTH = 3
PENALTY = 1e-3
_BINS = 64
_STEPS = 600
_RATE = 0.5
_LEAST = 10  #: texts on either side of a split
_WORD_BYTES = byte_class(ASCII_SPACE)


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array([any(a <= b <= z for a, z in ranges) for b in range(256)])


_KINDS = {
    "capitals": _table((65, 90)), "digits": _table((48, 57)), "spaces": _table((9, 13), (32, 32)), "lines": _table((10, 10)),
    "stops": _table((44, 44), (46, 46)), "marks": _table((33, 43), (45, 45), (47, 47), (58, 64), (91, 96), (123, 126)),
    "others": _table((0, 8), (14, 31), (127, 255)),
}
STATISTICS = ["length", *_KINDS, "word_length", "short_words", "capital_words", "marked_words", "distinct_words", "repeated_words", "commonest_word"]
_RESULT = StructType([StructField(name, DoubleType()) for name in STATISTICS])


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][at])


def _statistics(texts: pa.LargeStringArray) -> list[pa.Array]:
    data, at = buffer(texts)
    n_bytes = np.diff(at)
    out = [np.log1p(n_bytes), *(_per_text(kind[data], at) / np.maximum(n_bytes, 1) for kind in _KINDS.values())]
    words = split_words(texts, _WORD_BYTES)
    first, size, hashes = words.first, words.end - words.start, words.hashes()
    n_words = np.maximum(np.diff(first), 1)
    marked = np.r_[0, np.cumsum(_KINDS["marks"][data], dtype=np.int64)]
    for flags in (size, size == 1, _KINDS["capitals"][data[words.end - 1]], marked[words.end] > marked[words.start]):
        out.append(_per_text(flags, first) / n_words)
    order = np.lexsort((hashes, words.text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    commonest = np.zeros(len(texts), np.int64)
    runs = np.flatnonzero(new)
    np.maximum.at(commonest, words.text[order][runs], np.diff(np.r_[runs, len(order)]))
    out += [_per_text(new, first) / n_words, _per_text(repeated, first) / n_words, commonest / n_words]
    return [pa.array(x, pa.float64()) for x in out]


def text_statistics(docs: DataFrame, text: str = "text", into: str = "statistics", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of statistics of each whole text: its size and shares of its bytes and words.

    A null or empty text has zero for every statistic.
    """
    return map_texts(docs, text, into, _RESULT, _statistics, carry)


@dataclass(frozen=True)
class Rule:
    """Holds for texts whose statistics lie within all ``bounds``: (name, above, up to)."""

    bounds: tuple[tuple[str, float, float], ...]

    def holds(self, statistics: np.ndarray) -> np.ndarray:
        columns = [(statistics[:, STATISTICS.index(name)], low, high) for name, low, high in self.bounds]
        return np.logical_and.reduce([(x > low) & (x <= high) for x, low, high in columns])

    def column(self, statistics: Column) -> Column:
        out = F.lit(True)
        for name, low, high in self.bounds:
            out = out & (statistics[name] > low) if low > -np.inf else out
            out = out & (statistics[name] <= high) if high < np.inf else out
        return out


@dataclass
class RuleModel:
    base: float = 0.0  #: log-odds of a text for which no rule holds
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self, statistics: Column) -> Column:
        """Probability of label 1, from a struct column of statistics."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _split(binned: np.ndarray, pull: np.ndarray, rows: np.ndarray) -> tuple[int, int] | None:
    """The statistic and bin that best part the rows by how they are still misjudged."""
    best, place = 1e-9, None
    for s in range(binned.shape[1]):
        at = binned[rows, s]
        n, total = (np.cumsum(np.bincount(at, w, _BINS)) for w in (None, pull[rows]))
        below, above = n[:-1], n[-1] - n[:-1]
        gain = total[:-1] ** 2 / np.maximum(below, 1) + (total[-1] - total[:-1]) ** 2 / np.maximum(above, 1) - total[-1] ** 2 / n[-1]
        gain[np.minimum(below, above) < _LEAST] = 0
        if gain.max() > best:
            best, place = gain.max(), (s, int(gain.argmax()))
    return place


def _tree_paths(statistics: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Every path from the root of each boosted tree, without repeats."""
    edges = np.quantile(statistics, np.arange(1, _BINS) / _BINS, axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, s], statistics[:, s]) for s in range(statistics.shape[1])], 1)
    rng = np.random.default_rng(1)
    odds = np.zeros(len(labels))
    rules: dict[Rule, None] = {}
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        pull = labels - chance
        grown = [({}, np.arange(len(labels)))]
        drawn = rng.random(len(labels)) < 0.5
        for _ in range(DEPTH):
            parts = []
            for bounds, rows in grown:
                place = _split(binned, pull, rows[drawn[rows]]) if drawn[rows].any() else None
                if place is None:
                    parts.append((bounds, rows))
                    continue
                s, b = place
                low, high = bounds.get(s, (-np.inf, np.inf))
                cut = float(edges[b, s])
                below = binned[rows, s] <= b
                parts += [({**bounds, s: (low, cut)}, rows[below]), ({**bounds, s: (cut, high)}, rows[~below])]
            grown = parts
            rules.update((Rule(tuple((STATISTICS[s], *b) for s, b in sorted(bounds.items()))), None) for bounds, _ in grown if bounds)
        for _, rows in grown:
            odds[rows] += _RATE * pull[rows].sum() / ((chance[rows] * (1 - chance[rows])).sum() + 1)
    return list(rules)


def _lasso(holds: np.ndarray, labels: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Base and weights of a logistic regression whose weights cost ``penalty`` by absolute value."""
    spread = np.maximum(holds.std(0), 0.02)
    mean = holds.mean(0)
    x = ((holds - mean) / spread).astype(np.float32)
    base, weights = 0.0, np.zeros(x.shape[1], np.float32)
    ahead, pace = np.r_[base, weights].astype(np.float32), 1.0
    step = 4 / (1 + np.linalg.norm(x.T @ x / len(x), 2))
    last = ahead
    for _ in range(_STEPS):
        error = 1 / (1 + np.exp(-np.clip(ahead[0] + x @ ahead[1:], -30, 30))) - labels
        new = ahead - step * np.r_[error.mean(), x.T @ error.astype(np.float32) / len(x)]
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = (new + (pace - 1) / faster * (new - last)).astype(np.float32)
        last, pace = new, faster
    weights = last[1:] / spread
    return float(last[0] - weights @ mean), weights


def train(labelled: DataFrame, key: str = "doc_id", statistics: str = "statistics", label: str = "quality", penalty: float = PENALTY) -> RuleModel:
    """A model of the 0 and 1 in ``label``, learned from the statistics of at most ``2 * SAMPLE_DOCS`` texts.

    Rows without a label or statistics are left out.  With no rows every score is a half; if all have the
    same label, every score leans towards it.
    """
    known = labelled.where(F.col(quoted(label)).isNotNull() & F.col(quoted(statistics)).isNotNull())
    rows = hashed_sample(known, key, SAMPLE_DOCS).select(F.col(quoted(label)).cast("double"), F.col(quoted(statistics))).collect()
    rows = np.array(sorted((r[0], *r[1]) for r in rows)).reshape(-1, 1 + len(STATISTICS))
    labels, values = rows[:, 0], rows[:, 1:]
    ones = labels.sum()
    if ones in (0, len(labels)):
        return RuleModel(float(np.log((ones + 1) / (len(labels) - ones + 1))))
    rules = _tree_paths(values, labels)
    if not rules:
        return RuleModel(float(np.log(ones / (len(labels) - ones))))
    base, weights = _lasso(np.stack([r.holds(values) for r in rules], 1).astype(np.float32), labels, penalty)
    return RuleModel(base, {r: float(w) for r, w in zip(rules, weights, strict=True) if w})
