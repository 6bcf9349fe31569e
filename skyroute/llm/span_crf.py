"""A semi-Markov conditional random field over the tokens of a short stretch of text.

A labelling cuts the stretch into entities of at most ``MAX_TOKENS`` tokens and single tokens
outside any entity.  Its score sums the scores of its entities, each from features of the
whole candidate, such as its shape or its check digit, which no single token shows.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

MAX_TOKENS = 20
MAX_CHARS = 200
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|[^\w\s]|_|\w")
_OTHERS = re.compile(f"(?:{_TOKEN.pattern}){{0,{MAX_TOKENS - 1}}}")
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_MORE = re.compile(r"[.%+-]?\w")
_ADDRESS = re.compile(r"[\w.%+-]+\s*@\s*[\w-]+(?:\.[\w-]+)+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def reach(text: str, start: int, end: int, low: int, high: int) -> tuple[int, int]:
    """How far entities between ``low`` and ``high`` extend that hold the token from ``start`` to ``end``."""
    before = _OTHERS.match(text[max(low, end - MAX_CHARS):start][::-1])
    after = _OTHERS.match(text, end, max(end, min(high, start + MAX_CHARS)))
    return start - before.end(), after.end()


@lru_cache(maxsize=50_000)
def span_features(span: str) -> tuple[str, ...]:
    """What a candidate looks like as a whole; none for one that cannot be an entity."""
    numbers = _DIGITS.findall(span)
    digits = "".join(numbers)
    if span[0].isspace() or span[-1].isspace() or not (span[-1].isalnum()) or len(digits) < 4 and "@" not in span:
        return ()
    shape = _LETTERS.sub("a", _DIGITS.sub("9", span))
    features = [
        f"shape {shape[:40]}", f"digits {min(len(digits), 20)}", f"numbers {min(len(numbers), 8)}",
        f"longest {min(max(map(len, numbers), default=0), 20)}", f"letters {'a' in shape}", f"at {span.count('@')}", f"starts {shape[0]}",
    ]
    if 14 <= len(digits) <= 19:
        features.append(f"check digit {luhn(digits)}")
    if "@" in span:
        features.append(f"address {bool(_ADDRESS.fullmatch(span))}")
    if len(numbers) == 4:
        features.append(f"octets {max(map(int, (n[:9] for n in numbers))) < 256}")
    return tuple(features)


def _sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log1p(math.exp(min(a, b) - top)) if top > -math.inf else top


@dataclass
class SpanCrf:
    """Weights by (kind, feature); an entity of a kind also pays that kind's ``bias``."""

    kinds: tuple[str, ...]
    weights: dict[tuple[str, str], float] = field(default_factory=lambda: defaultdict(float))

    def _score(self, kind: str, features: tuple[str, ...]) -> float:
        return self.weights.get((kind, "bias"), 0.0) + sum(self.weights.get((kind, f), 0.0) for f in features)

    @staticmethod
    def candidates(text: str) -> tuple[list[int], dict[int, list[tuple[int, tuple[str, ...]]]]]:
        """Token ends, and for each the (start token, features) of entities that end there."""
        cuts, signs = [0], [0]  # an at-sign counts as four digits: either makes an entity possible
        for m in _TOKEN.finditer(text):
            cuts.append(m.end())
            signs.append(signs[-1] + (4 if m[0] == "@" else len(m[0]) if "0" <= m[0][0] <= "9" else 0))
        inside = [at > 0 and (text[at - 1].isalnum() or text[at - 1] in "._%+-") for at in cuts]
        found = defaultdict(list)
        for j in range(1, len(cuts)):
            if text[cuts[j] - 1].isalnum():
                goes_on = bool(_MORE.match(text, cuts[j]))
                for i in range(max(0, j - MAX_TOKENS), j):
                    if signs[j] - signs[i] >= 4 and cuts[j] - cuts[i] <= MAX_CHARS and (features := span_features(text[cuts[i]:cuts[j]])):
                        found[j].append((i, (*features, f"cut off {inside[i]} {goes_on}")))
        return cuts, found

    def best(self, text: str) -> list[tuple[int, int, str]]:
        """The entities (start, end, kind) of the labelling with the highest score."""
        cuts, found = self.candidates(text)
        score, back = [0.0] * len(cuts), [None] * len(cuts)
        for j in range(1, len(cuts)):
            score[j] = score[j - 1]
            for i, features in found.get(j, ()):
                for kind in self.kinds:
                    s = score[i] + self._score(kind, features)
                    if s > score[j]:
                        score[j], back[j] = s, (i, kind)
        spans, j = [], len(cuts) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                spans.append((cuts[i], cuts[j], kind))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, str]]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Raises the likelihood of the examples' entities, by stochastic gradient steps."""
        ids: dict[str, int] = {"bias": 0}
        prepared = []
        for text, gold in examples:
            cuts, found = self.candidates(text)
            entities = [(i, j, f) for j, starts in found.items() for i, f in starts]
            if entities:
                rows = [[0, *(ids.setdefault(name, len(ids)) for name in f)] for _, _, f in entities]
                sizes = np.array([len(row) for row in rows])
                true = np.array([[(cuts[i], cuts[j], kind) in gold for i, j, _ in entities] for kind in self.kinds], float)
                prepared.append((len(cuts), [(i, j) for i, j, _ in entities], np.concatenate(rows), sizes, true))
        weights = np.array([[self.weights.get((kind, name), 0.0) for name in ids] for kind in self.kinds])
        for turn in range(rounds):
            step = rate / (1 + turn / 3)
            for n, entities, names, sizes, true in prepared:
                used = weights[:, names]
                scores = np.add.reduceat(used, np.cumsum(sizes) - sizes, axis=1)
                ending, starting = defaultdict(list), defaultdict(list)
                for (i, j), s in zip(entities, np.logaddexp.reduce(scores, axis=0).tolist(), strict=True):
                    ending[j].append((i, s))
                    starting[i].append((j, s))
                ahead, behind = [0.0] * n, [0.0] * n
                for j in range(1, n):
                    ahead[j] = ahead[j - 1]
                    for i, s in ending.get(j, ()):
                        ahead[j] = _sum(ahead[j], ahead[i] + s)
                for i in range(n - 2, -1, -1):
                    behind[i] = behind[i + 1]
                    for j, s in starting.get(i, ()):
                        behind[i] = _sum(behind[i], behind[j] + s)
                rest = np.array([ahead[i] + behind[j] for i, j in entities]) - ahead[-1]
                wrong = np.repeat(true - np.exp(np.minimum(0.0, scores + rest)), sizes, axis=1)
                change = np.where(np.abs(wrong) > 1e-3, step * (wrong - decay * used), 0.0)
                for row, by in zip(weights, change, strict=True):
                    np.add.at(row, names, by)
        for kind, row in zip(self.kinds, weights.tolist(), strict=True):
            self.weights.update({(kind, name): row[k] for name, k in ids.items() if row[k]})
