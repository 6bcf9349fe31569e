"""A mean kept as a mergeable (count, total) state, and its SQL-callable form ``aggMean``.

The state of a set of rows is ``(state_count, state_total)``: the number of rows and the
sum of their values, both doubles, starting from (0, 0).  Two states merge by adding
component by component, and the mean is ``state_total / state_count``.  Because merging
is associative and commutative, the result does not depend on how the input is split:
it is never a mean of means.

The three phases are plain DataFrame aggregates:

* ``partial_states`` - one state per key and input split (``spark_partition_id()``),
  computed inside each map task before anything is shuffled;
* ``merge_states``   - states of the same key added together;
* ``finish_states``  - the mean from the merged state.

``register_agg_mean`` makes the merge step callable by name from SQL text: ``aggMean``
takes the two state columns and returns the mean of the merged state.  It is an Arrow
grouped aggregate, so it runs in a Python worker, but it only ever sees per-split states
(a bounded number of rows per key), never the rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGG_MEAN = "aggMean"
# Input splits are folded into this many state slots per key before the states reach
# Python, so the by-name aggregate sees a bounded number of rows per group however many
# partitions the input has.
STATE_SLOTS = 16


def partial_states(df: DataFrame, keys: Sequence[str], value: str, nulls: str = "skip") -> DataFrame:
    """Per-key states of each input split: ``*keys, split, state_count, state_total``.

    ``nulls="skip"`` leaves rows with a null value out; ``nulls="zero"`` counts them as
    rows adding 0.0.
    """
    x = F.col(value).cast("double")
    if nulls == "skip":
        df = df.where(F.col(value).isNotNull())
    elif nulls == "zero":
        x = F.coalesce(x, F.lit(0.0))
    else:
        raise ValueError(f"unknown null policy {nulls!r}")
    return (
        df.select(*keys, F.spark_partition_id().alias("split"), x.alias("_x"))
        .groupBy(*keys, "split")
        .agg(
            F.count(F.lit(1)).cast("double").alias("state_count"),
            F.coalesce(F.sum("_x"), F.lit(0.0)).alias("state_total"),
        )
    )


def merge_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the states of each key: ``*keys, state_count, state_total``."""
    return states.groupBy(*keys).agg(
        F.sum("state_count").alias("state_count"),
        F.sum("state_total").alias("state_total"),
    )


def finish_states(states: DataFrame, alias: str = "mean_count") -> DataFrame:
    """Append the mean of each merged state; an empty state (count 0) gives NaN."""
    return states.withColumn(alias, F.col("state_total") / F.col("state_count"))


def mean_states(df: DataFrame, keys: Sequence[str], value: str, nulls: str = "skip") -> DataFrame:
    """Merged state and mean per key: ``*keys, state_count, state_total, mean_count``."""
    return finish_states(merge_states(partial_states(df, keys, value, nulls), keys))


def register_agg_mean(spark: SparkSession, name: str = AGG_MEAN) -> None:
    """Register ``name(state_count, state_total)``: the mean of the merged states.

    Call it in a grouped query over the output of ``partial_states`` (or of any query that
    computes the two state columns), for example::

        SELECT dest, aggMean(state_count, state_total) AS mean_count
        FROM partial_states GROUP BY dest
    """

    # Defined here so that it is shipped to Python workers by value and needs no import
    # of this package on the executors.
    def merge_and_finish(state_count: pa.Array, state_total: pa.Array) -> float:
        count = pc.sum(state_count).as_py() or 0.0
        total = pc.sum(state_total).as_py() or 0.0
        return total / count if count else float("nan")

    spark.udf.register(name, F.arrow_udf(merge_and_finish, "double"))


def grouped_mean_sql(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "mean_count",
    slots: int = STATE_SLOTS,
) -> DataFrame:
    """Mean of ``value`` per key computed by SQL text that calls ``aggMean`` by name.

    Rows with a null value are dropped first (the filter reaches the scan).  The inner
    query builds one state per key and slot of input splits with native, partially
    aggregated ``count`` and ``sum``; the outer grouped query merges at most ``slots``
    states per key through ``aggMean``.
    """
    register_agg_mean(spark)
    key_list = ", ".join(f"`{k}`" for k in keys)
    return spark.sql(
        f"""
        SELECT {key_list}, {AGG_MEAN}(state_count, state_total) AS `{alias}`
        FROM (
            SELECT {key_list}, split,
                   CAST(count(1) AS DOUBLE) AS state_count,
                   sum(CAST(`{value}` AS DOUBLE)) AS state_total
            FROM (
                SELECT *, pmod(spark_partition_id(), {int(slots)}) AS split
                FROM (SELECT * FROM {{lines}} WHERE `{value}` IS NOT NULL)
            )
            GROUP BY {key_list}, split
        )
        GROUP BY {key_list}
        """,
        lines=df,
    )
