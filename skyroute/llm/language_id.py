"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads every byte of a text, in segments of a set length, and gives each position a
probability for each language.  A document's probabilities are the mean over its positions.
Training uses a bounded sample of labelled documents; labelling covers whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skyroute.llm.byte_gru import ByteGru
from skyroute.llm.texts import buffer, hashed_excerpt, hashed_sample, map_texts, quoted

UNKNOWN = "und"
SEGMENT = 48
UNITS = 8
#: Documents sampled for training per language, and the characters read from each.
SAMPLE_DOCS = 500
SAMPLE_CHARS = 1000
STEPS = 600
_AT_ONCE = 2048
_RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteGru


def _segments(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by segment, padded with spaces; the filled part of each; segments per text."""
    data, at = buffer(texts)
    sizes = np.diff(at)
    counts = -(-sizes // SEGMENT)
    first = np.r_[0, np.cumsum(counts)]
    padded = np.full(first[-1] * SEGMENT, 0x20, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * SEGMENT - at[:-1], sizes)] = data
    left = np.repeat(sizes, counts) - (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * SEGMENT
    return padded.reshape(-1, SEGMENT), np.minimum(left, SEGMENT), counts


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages named in ``lang``, learned from a bounded sample of documents.

    Rows with a null language or without a letter are left out.  Each sampled document gives
    ``SAMPLE_CHARS`` characters from a place that its key decides.
    """
    known = labelled.where(F.col(quoted(lang)).isNotNull())
    excerpt = hashed_excerpt(key, text, SAMPLE_CHARS)
    rows = hashed_sample(known, key, SAMPLE_DOCS, lang).select(F.col(quoted(lang)).alias("lang"), excerpt.alias("text")).where(r"text RLIKE '\\p{L}'").distinct().collect()
    rows = sorted(map(tuple, rows))
    languages = sorted({name for name, _ in rows})
    network = ByteGru(len(languages), UNITS)
    if rows:
        codes, _, counts = _segments(pa.array([t for _, t in rows], pa.large_string()))
        labels = np.repeat([languages.index(name) for name, _ in rows], counts)
        network.fit(np.ascontiguousarray(codes.T), labels, STEPS)
    return LanguageModel(languages, network)


def _pooled(texts: pa.LargeStringArray, model: LanguageModel) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    codes, filled, counts = _segments(texts)
    sums = np.zeros((len(codes), len(model.languages)))
    place = np.arange(SEGMENT)[:, None, None]
    for lo in range(0, len(codes), _AT_ONCE):
        part = slice(lo, lo + _AT_ONCE)
        p = model.network.probabilities(np.ascontiguousarray(codes[part].T))
        short = filled[part] < SEGMENT
        p[:, :, short] *= place < filled[part][short]
        sums[part] = p.sum(0).T
    sums = np.r_[np.zeros((1, sums.shape[1])), np.cumsum(sums, 0)]
    last = np.cumsum(counts)
    return (sums[last] - sums[last - counts]) / np.maximum(np.diff(buffer(texts)[1]), 1)[:, None]


def has_letter(text: str = "text") -> Column:
    """Whether a text holds a letter of any script; false for a null text."""
    return F.coalesce(F.col(quoted(text)).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of the likeliest ``lang`` and its ``score`` from 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0, as is every text if the
    model knows no language.
    """
    def kernel(texts: pa.LargeStringArray) -> list[pa.Array]:
        if not model.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        p = _pooled(texts, model)
        best = p.argmax(1)
        return [pa.array([model.languages[k] for k in best], pa.string()), pa.array(np.clip(p.max(1), 0, 1))]

    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() != into.lower()]
    named = map_texts(docs, text, into, _RESULT, kernel, list(dict.fromkeys([*kept, text])))
    result = F.when(has_letter(text), F.col(quoted(into))).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    return named.withColumn(into, result).select(*[F.col(quoted(c)) for c in [*kept, into]])
