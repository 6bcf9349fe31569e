"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

The 64 bits of a fingerprint form a ring of segments.  If two fingerprints differ in at most
d bits, then from some segment on, every chain of 1, 2, 3, ... consecutive segments differs
in no more than its share of d.  The chains whose share is below one bit must be equal, which
gives the join keys; the longer ones prune the pairs before all bits are compared.

Fingerprints are compared as distinct values, so exact copies never meet.  Where many
fingerprints share a key, as in a large group of near copies, their pairs would grow with the
square of the group.  There, fingerprints meet at the values halfway between them instead:
all that meet in one are within the distance of each other, and all within it meet somewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyroute.llm.components import connected_components
from skyroute.llm.texts import ASCII_SPACE, byte_class, map_texts, quoted, split_words, unused_name

WORD_BYTES = byte_class(ASCII_SPACE)
SHINGLE = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 16
#: Keys with more fingerprints than this link them through the values between them.
PAIRED = 32
_BITS = 64 // SEGMENTS


def _bit_counts(hashes: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """How many of the hashes have each bit, lowest first, by ``step`` hashes at a time."""
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), step):
        counts += np.unpackbits(hashes[lo:lo + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return counts


def _fingerprints(texts: pa.LargeStringArray, shingle: int) -> list[pa.Array]:
    words = split_words(texts, WORD_BYTES)
    inside = np.zeros(len(words.lowered) + 1, bool)
    depth = np.zeros(len(inside), np.int8)
    np.add.at(depth, words.start, 1)
    np.add.at(depth, words.end, -1)
    inside[:] = np.cumsum(depth) > 0
    before = words.start[words.start > 0] - 1
    inside[before] = True
    kept = inside[:-1]
    spaced = np.where(WORD_BYTES[words.lowered], words.lowered, np.uint8(0x20))[kept].tobytes()
    moved = np.r_[0, np.cumsum(kept)]
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.r_[0, np.cumsum(shingles)]
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], shingles)
    to = np.minimum(at + shingle, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(spaced[a:b], SEED) for a, b in zip(moved[words.start[at]].tolist(), moved[words.end[to]].tolist(), strict=True)],
        np.uint64,
    )
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    out = np.zeros(len(texts), np.uint64)
    for k in np.flatnonzero(shingles):
        out[k] = weights[2 * _bit_counts(hashes[first[k]:first[k + 1]]) > shingles[k]].sum(dtype=np.uint64)
    return [pa.array(out.view(np.int64))]


def fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, into: str = "simhash", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``into.bits``, the SimHash of each whole text over its word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; a null text or one without words has no bit set.
    """
    result = StructType([StructField("bits", LongType())])
    return map_texts(docs, text, into, result, lambda texts: _fingerprints(texts, shingle), carry)


def _budgets(max_bits: int) -> list[tuple[int, int]]:
    """(bits in the chain, differing bits allowed) for the longest chain of each budget."""
    return [(_BITS * max(n for n in range(1, SEGMENTS + 1) if n * max_bits // SEGMENTS == d), d) for d in range(max_bits + 1)]


def _mask(bits: int) -> Column:
    return F.lit(-1 if bits == 64 else (1 << bits) - 1).cast("long")


def _turned(bits: Column, segment: Column) -> Column:
    """The ring of bits, read from ``segment`` on."""
    by = (segment * _BITS).cast("int")
    return _shift("shiftrightunsigned", bits, by).bitwiseOR(_shift("shiftleft", bits, F.lit(64) - by))


def _shift(name: str, bits: Column, by: Column) -> Column:
    return F.call_function(name, bits, by)


def _halfway(bits: Column, max_bits: int) -> Column:
    """The values at which fingerprints up to ``max_bits`` apart meet, and none further apart."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda j: _shift("shiftleft", F.lit(1).cast("long"), j))
    near = F.array(bits)
    if max_bits // 2 == 1:
        near = F.concat(near, F.transform(flips, lambda f: bits.bitwiseXOR(f)))
    if max_bits % 2 == 0:
        return F.transform(near, lambda v: F.struct(F.lit(0).cast("long").alias("blank"), v.alias("value")))
    return F.array_distinct(F.flatten(F.transform(flips, lambda f: F.transform(near, lambda v: F.struct(f.alias("blank"), v.bitwiseAND(F.bitwise_not(f)).alias("value"))))))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``bits`` at most ``max_bits`` apart.

    Every pair within the distance is linked directly or through others that are within it.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    (equal, _), *chains = _budgets(max_bits)
    turned = prints.select("bits", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))
    keyed = turned.select("bits", "segment", _turned(F.col("bits"), F.col("segment")).bitwiseAND(_mask(equal)).alias("chain"))
    shared = keyed.groupBy("segment", "chain").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keyed.join(shared, ["segment", "chain"]).checkpoint()
    few = met.where(F.col("n") <= PAIRED).drop("n")
    other = few.withColumnRenamed("bits", "other")
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    pairs = few.join(other, ["segment", "chain"]).where("bits < other")
    for length, budget in chains:
        pairs = pairs.where(F.bit_count(_turned(differ, F.col("segment")).bitwiseAND(_mask(length))) <= budget)
    pairs = pairs.select(F.col("bits").alias("a"), F.col("other").alias("b"))
    many = met.where(F.col("n") > PAIRED).select("bits").distinct()
    halfway = many.select("bits", F.explode(_halfway(F.col("bits"), max_bits)).alias("at"))
    hubs = halfway.groupBy("at").agg(F.min("bits").alias("least"), F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    return pairs.union(hubs.select("least", F.explode("all"))).where("a <> b").distinct()


def _grouped(printed: DataFrame, by: str, max_bits: int) -> DataFrame:
    """Each of the distinct ``bits`` with its ``least`` value of ``by`` and the ``root`` of its component."""
    prints = printed.groupBy("bits").agg(F.min(by).alias("least"))
    roots = connected_components(linked_fingerprints(prints.select("bits"), max_bits))
    return prints.join(roots, prints["bits"] == roots["node"], "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document's key with its ``fingerprint`` and the ``component_id`` it belongs to.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits; a
    component is all that links reach, named by its smallest key.  Texts without words share
    the fingerprint zero and are linked like any other.  Rows that repeat a key stay separate
    rows.  The result has these three columns only, so other input columns cannot clash.
    """
    printed = fingerprint(docs, text, shingle, "simhash", [key]).select(F.col(quoted(key)).alias("doc_id"), F.col("simhash.bits").alias("bits")).checkpoint()
    grouped = _grouped(printed, "doc_id", max_bits)
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = grouped.join(named, "root").select("bits", "component_id")
    return printed.join(labels, "bits").select(
        F.col("doc_id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest key.

    Texts alone decide what is a duplicate: different texts stay, also under one key or none.
    Rows without a key come last in their group, and of rows with the same key, the hash of
    the text decides.
    """
    digest = unused_name(docs, "digest")
    content = F.md5(F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary"))
    marked = docs.withColumn(digest, F.concat(content, F.hex(F.xxhash64(F.col(quoted(key))))))
    row = F.struct(F.col(quoted(key)).isNull().alias("unnamed"), F.col(quoted(key)).alias("key"), F.col(digest).alias("digest"))
    printed = fingerprint(marked, text, shingle, unused_name(marked, "simhash"), [key, digest])
    printed = printed.select(row.alias("row"), F.col(printed.columns[-1])["bits"].alias("bits")).checkpoint()
    first = _grouped(printed, "row", max_bits).groupBy("root").agg(F.min("least").alias("row"))
    return marked.join(first.select(F.col("row.digest").alias(digest)), digest, "left_semi").dropDuplicates([digest]).select(*[F.col(quoted(c)) for c in docs.columns])
