"""Exact top-k search by inner product, one term at a time.

Candidates are cut into blocks.  Within a block every term (vector position) has a postings
list of the rows where it is not zero.  A query adds its weight times each posting of its own
terms into a dense array of scores, one per row of the block, and only the block's k best
leave it.  Every query meets every block, so nothing is approximated; queries are cut into
blocks as well, so a task holds one block of each whatever the size of the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Non-zero weights in a block, on average.
BLOCK_WEIGHTS = 1 << 20
SCORED = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if any component is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _best_in_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if candidates.num_rows and queries.num_rows:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        weights = candidates["weights"].combine_chunks()
        sizes = np.diff(weights.offsets.to_numpy())
        row = np.repeat(np.arange(len(ids)), sizes)
        term = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        value = weights.flatten().to_numpy()
        by_term = np.flatnonzero(value)
        by_term = by_term[np.argsort(term[by_term], kind="stable")]
        row, value = row[by_term], value[by_term]
        begin = np.searchsorted(term[by_term], np.arange(sizes.max(initial=0) + 1))
        for query, query_weights in zip(queries["id"].to_pylist(), queries["weights"], strict=True):
            scores = np.zeros(len(ids), np.int64)
            query_weights = np.array(query_weights.as_py()[:len(begin) - 1], np.int64)
            for t in np.flatnonzero(query_weights):
                postings = slice(begin[t], begin[t + 1])
                scores[row[postings]] += query_weights[t] * value[postings]
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                least = np.partition(scores[others], len(others) - k)[len(others) - k]
                above = others[scores[others] > least]
                others = np.r_[above, others[scores[others] == least][:k - len(above)]]
            found["query_id"].append(np.full(len(others), query))
            found["vec_id"].append(ids[others])
            found["score"].append(scores[others])
    return pa.table({n: np.concatenate(v) if v else np.zeros(0, np.int64) for n, v in found.items()})


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, block_weights: int = BLOCK_WEIGHTS) -> DataFrame:
    """The ``k`` best other rows for each row that ``is_query`` selects, by inner product.

    ``vectors`` has ``id`` (long) and ``weights`` (array of long; a missing end counts as
    zeros).  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores
    rank by smaller id, and a query has fewer rows only if there are fewer other vectors.
    Rows with a null id or null weights take no part.  Of rows that repeat an id, the one with
    the smallest weights counts.  Products and sums are 64-bit integers.
    """
    rows = (
        vectors.select(F.col("id").cast("long"), F.col("weights").cast("array<bigint>"), is_query.alias("asks"))
        .where("id IS NOT NULL AND weights IS NOT NULL").groupBy("id").agg(F.min("weights").alias("weights"), F.max("asks").alias("asks")).checkpoint()
    )
    total, asked = rows.agg(F.sum(F.size("weights")), F.sum(F.when(F.col("asks"), F.size("weights")))).first()
    blocks, query_blocks = (-(-(n or 0) // block_weights) or 1 for n in (total, asked))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("id", "weights", block(blocks).alias("c"), every(query_blocks).alias("q"))
    queries = rows.where("asks").select("id", "weights", every(blocks).alias("c"), block(query_blocks).alias("q"))
    best = candidates.groupBy("c", "q").cogroup(queries.groupBy("c", "q")).applyInArrow(lambda a, b: _best_in_block(a, b, k), SCORED)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
