"""Mixes the sources of a corpus to target weights by Poisson replication.

A source that should make up the share w of the mixture but makes up the share s of the
corpus is repeated w / s times on average.  Each document gets a whole number of copies: its
id, hashed with a seed, is a uniform number, and the inverse of the Poisson distribution with
that mean turns the number into a count.  Counts need no shared state, so a rerun or a
recomputed task gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.texts import quoted, unused_name

#: Larger means are drawn as the sum of this much mean at a time, each with its own number.
MEAN_STEP = 8.0
#: Beyond this many events a Poisson distribution of mean 8 has less than 1e-18 left.
_EVENTS = 48


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    top = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return top.cast("double") / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def longer(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_EVENTS)), start, longer, lambda state: state["below"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None, source: str, total: float) -> DataFrame:
    """Mean copies of a document by source: ``source``, ``docs``, ``rate``.

    Without ``weights`` (columns ``source``, ``weight``) every source gets the same weight.
    Weights are shares of the sources that have documents and are scaled to sum to one; a
    source that is not listed gets none, and if no listed source has documents or weight, all
    rates are zero.  ``total`` is the size of the mixture over the corpus.
    """
    counted = docs.groupBy(F.col(quoted(source)).alias("source")).agg(F.count(F.lit(1)).alias("docs"))
    if weights is None:
        weighted = counted.withColumn("weight", F.lit(1.0))
    else:
        w = weights.groupBy(F.col("source").alias("name")).agg(F.sum("weight").alias("weight"))
        weighted = counted.join(w, counted["source"].eqNullSafe(w["name"]), "left").select("source", "docs", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = weighted.agg(F.sum("docs").alias("all_docs"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(sums).select(
        "source", "docs",
        (F.lit(total) * F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0)) * F.col("all_docs") / F.col("docs")).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    key: str = "doc_id",
    source: str = "source",
    total: float = 1.0,
    seed: int = 17,
    copy: str = "copy",
) -> DataFrame:
    """Copies of ``docs`` in random order, each source at its target share of documents.

    Adds the column ``copy``, counted from 1 within each document; an input column of that
    name gives way.  Documents drawn zero times are absent, which is how a source above its
    share is thinned.  Sources are names of data sets, of which there are few: their rates go to
    every task, so a source that holds most of the corpus stays spread out.  A null source is a source of its own; weights that fit no source give an empty mixture; rows that repeat a key get the
    same count each; an empty corpus gives an empty mixture.
    """
    columns = [c for c in docs.columns if c.lower() != copy.lower()]
    docs = docs.select(*map(quoted, columns))
    name, steps, below = (unused_name(docs, c) for c in ("rate_source", "rate_steps", "rate_below"))
    part = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_STEP))
    rates = repetition_rates(docs, weights, source, total).select(
        F.col("source").alias(name), part.cast("int").alias(steps), _distribution(F.col("rate") / part).alias(below))

    def drawn(step: Column) -> Column:
        u = uniform(seed, F.col(quoted(key)), step)
        return F.size(F.filter(F.col(below), lambda p: p <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col(steps)), F.lit(0), lambda n, step: n + drawn(step))
    copies = (
        docs.join(F.broadcast(rates), F.col(quoted(source)).eqNullSafe(F.col(name)))
        .withColumn(steps, count)
        .where(F.col(steps) > 0)
        .select(*map(quoted, columns), F.explode(F.sequence(F.lit(1), F.col(steps))).alias(copy))
    )
    # the other columns keep rows that repeat a key, such as a null one, from meeting in one task
    hashable = [c for c, kind in docs.dtypes if c != key and "map<" not in kind and "variant" not in kind]
    place = F.xxhash64(F.lit(seed + 1), F.col(copy), *map(F.col, map(quoted, [key, *hashable])))
    return copies.repartition(place).sortWithinPartitions(place)
