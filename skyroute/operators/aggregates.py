"""Grouped aggregates over route tables: sums, distinct counts, means and percentiles.

All aggregates here are Spark's native, mergeable ones, so every plan is a partial
aggregate inside each map task, a shuffle of one small state per key and task, and a
final merge.  A hot key (one country holds about a tenth of all rows) therefore never
gathers its rows in one place; only its per-task states meet.

Null handling follows SQL: a null key is a group of its own, ``sum`` skips nulls and is
null for a group with no non-null value, and a 64-bit overflow raises (ANSI mode) rather
than wrapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of ``column``, as one ``bigint`` row.

    Planned as a grouped de-duplication on the value (partial per task) followed by a
    global count, so only distinct values are shuffled.
    """
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def group_sum(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Sum of ``value`` per key, written as an aliased SQL aggregate expression."""
    return df.groupBy(*keys).agg(F.expr(f"sum(`{value}`) AS `{alias}`"))


def group_mean(
    df: DataFrame, keys: Sequence[str], value: str, alias: str, nulls: str = "skip"
) -> DataFrame:
    """Arithmetic mean of ``value`` per key as a double.

    ``nulls="skip"`` is SQL ``avg``: null values neither add nor count, and a group with
    no value gives null.  ``nulls="zero"`` counts a null as a row adding 0.0, the
    behaviour of an unguarded (count, total) accumulator; a group of only nulls gives 0.0.
    """
    x = F.col(value).cast("double")
    if nulls == "skip":
        return df.groupBy(*keys).agg(F.avg(x).alias(alias))
    if nulls == "zero":
        return df.groupBy(*keys).agg(F.avg(F.coalesce(x, F.lit(0.0))).alias(alias))
    raise ValueError(f"unknown null policy {nulls!r}")


def sum_and_mean(
    df: DataFrame, keys: Sequence[str], value: str, total_alias: str, mean_alias: str
) -> DataFrame:
    """Total and mean of ``value`` per key in one pass (the rows with a null value dropped)."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(value).alias(total_alias),
            (F.sum(F.col(value).cast("double")) / F.count(F.lit(1))).alias(mean_alias),
        )
    )


def approx_distinct(columns: Sequence[str], rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null tuples of ``columns``.

    Rows with a null in any of the columns are skipped.  ``rsd=0.01`` keeps the error
    well inside 5 % (five standard deviations) with a sketch of a few kilobytes per task,
    and the estimate ignores how often a tuple repeats.
    """
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    key = F.xxhash64(*[F.col(c) for c in columns])
    return F.approx_count_distinct(F.when(present, key), rsd)


def approx_percentiles(
    value: str, percentages: Sequence[float], accuracy: int = 1000
) -> Column:
    """Approximate percentiles of ``value`` as an array, one per percentage.

    Spark's Greenwald-Khanna sketch merges across tasks; the returned values are taken
    from the data and their rank is within ``rows / accuracy`` of the exact rank.  The
    default (0.1 % of the rows) keeps a tenfold margin inside a 1 % rank tolerance while
    the sketch per group stays small, which matters when there are many groups.
    """
    return F.percentile_approx(F.col(value), list(percentages), accuracy)


def inbound_outbound(
    df: DataFrame, origin: str, dest: str, value: str, name_alias: str = "country_name"
) -> DataFrame:
    """Outbound, inbound and net sums of ``value`` per name, reading each row from both ends.

    Each row is turned into its two ends with ``inline`` (no join, one scan) and a single
    grouped aggregate adds them; a domestic row adds to both sides.  Null names are
    dropped after the split, so a row with one null end still counts at the other.
    """
    ends = df.select(
        F.inline(
            F.array(
                F.struct(
                    F.col(origin).alias(name_alias),
                    F.col(value).alias("_out"),
                    F.lit(None).cast("bigint").alias("_in"),
                ),
                F.struct(
                    F.col(dest).alias(name_alias),
                    F.lit(None).cast("bigint").alias("_out"),
                    F.col(value).alias("_in"),
                ),
            )
        )
    ).where(F.col(name_alias).isNotNull())
    totals = ends.groupBy(name_alias).agg(
        F.coalesce(F.sum("_out"), F.lit(0)).alias("outbound"),
        F.coalesce(F.sum("_in"), F.lit(0)).alias("inbound"),
    )
    return totals.withColumn("net", F.col("outbound") - F.col("inbound"))


def sorted_values_per_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """All values of each key as one ascending list (nulls first), plus the row count.

    Values are first reduced to ``(key, value, multiplicity)`` with a partial aggregate,
    so the shuffle carries one row per distinct value per task instead of every row; the
    list is rebuilt from the multiplicities after the shuffle.  The output row of a hot
    key still holds all of that key's values, as the result requires.
    """
    hist = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    per_key = hist.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_h"),
        F.sum("_n").alias("rows"),
    )
    values = F.flatten(F.transform(F.col("_h"), lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return per_key.select(key, values.alias(alias), "rows")
