"""Keyed rows and explicit partition placement.

Rows are keyed by a column and placed in partitions chosen by an id expression.  The
JVM-compatible string hash (``skyroute.functions.java_hash``) reads a key character by
character, so each distinct key is hashed once and rows look theirs up.  A row is moved with
``DataFrame.repartitionById``, which sends it to exactly the partition its id names;
``repartition(n, col)`` would hash the id again and put it elsewhere.

Once rows are placed, a grouped aggregate whose keys include the id column needs no
further exchange: Spark knows the data is already clustered by the id.  Placement itself
is one full shuffle; only later ones are saved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.functions.java_hash import java_string_hash, partition_id_of_hash
from skyroute.workspace import materialize, run_dir

PARTITION_ID = "partition_id"


def key_by(df: DataFrame, key: str, key_alias: str = "key", value_alias: str = "value") -> DataFrame:
    """``(key, value)`` pairs: the key column and a struct of the whole row, key included."""
    return df.select(
        F.col(key).alias(key_alias),
        F.struct(*[F.col(c) for c in df.columns]).alias(value_alias),
    )


_HASH = "_java_hash"


def with_java_hash(df: DataFrame, key: str) -> DataFrame:
    """Add ``_java_hash``, the Java hash of ``key`` (null for a null key).

    The hashes of the distinct keys are written to the shared job folder first.  Their size is
    then known, so Spark sends a small table to every task and joins a large one by key.
    """
    hashed = df.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct().withColumn(_HASH, java_string_hash("_key"))
    hashed = materialize(hashed, f"{run_dir(df.sparkSession, 'key_hashes')}/keys")
    return df.join(hashed, df[key] == hashed["_key"], "left").select(*df.columns, _HASH)


def with_java_partition_id(df: DataFrame, key: str, num_partitions: int, alias: str = PARTITION_ID) -> DataFrame:
    """Prepend the Java-hash partition id of ``key`` (null keys go to 0)."""
    return with_java_hash(df, key).select(partition_id_of_hash(F.col(_HASH), num_partitions).alias(alias), *df.columns)


def place_by_id(df: DataFrame, num_partitions: int, id_col: str = PARTITION_ID) -> DataFrame:
    """Move every row to the physical partition named by ``id_col`` (an int in [0, n))."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return df.repartitionById(num_partitions, F.col(id_col).cast("int"))


def place_by_java_hash(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Add the Java-hash id of ``key`` and place every row in that partition."""
    return place_by_id(with_java_partition_id(df, key, num_partitions), num_partitions)


def place_in_files(ids: DataFrame, num_partitions: int, id_col: str = PARTITION_ID) -> DataFrame:
    """Place whole rows by ``id_col``, each partition read from files of its own.

    A placed partition is read by one task, however large it is.  Columnar files are several times
    smaller than rows in a shuffle, and many tasks write a large partition.  Partition ``i`` of the
    result holds the rows with id ``i``; an id without rows has an empty one.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    path = f"{run_dir(ids.sparkSession, 'placed')}/rows"
    ids.hint("rebalance", id_col).write.partitionBy(id_col).parquet(path)
    rows = ids.sparkSession.read.schema(ids.schema).parquet(path).select(*ids.columns)
    parts = [rows.where(F.col(id_col) == i).coalesce(1) for i in range(num_partitions)]
    # Spark merges a union of single partitions into one.  The last part, which has no files and so
    # no partition, keeps them apart.
    return reduce(DataFrame.union, [*parts, rows.where(F.col(id_col) == num_partitions)])


def hot_key_rule(
    key: Column, hot: Column, num_partitions: int, spread: Column
) -> Column:
    """Partition id rule that gives the ``hot`` key partition 0 to itself.

    All other keys, null included, are spread over ids 1 to n-1 by ``spread`` (an integer
    expression of the key, such as its Java hash); a null key goes to id 1.
    """
    if num_partitions < 2:
        raise ValueError("a rule with a dedicated partition needs at least 2 partitions")
    rest = F.lit(1) + F.coalesce(F.pmod(spread, F.lit(num_partitions - 1)), F.lit(0))
    return F.when(key.isNotNull() & hot.isNotNull() & (key == hot), F.lit(0)).otherwise(rest).cast("int")


def most_frequent(df: DataFrame, key: str) -> Column:
    """Scalar subquery: the non-null ``key`` value with the most rows (ties: smallest value).

    Counting is a partial aggregate; only one row per distinct key reaches the final
    ordering, and the single winning value is planned as a scalar subquery.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(1).select(key).scalar()


def place_by_rule_hot_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Give the most frequent key a partition of its own and spread the others by Java hash."""
    hot = most_frequent(df, key)
    rule = hot_key_rule(F.col(key), hot, num_partitions, F.col(_HASH))
    ids = with_java_hash(df, key).select(rule.alias(PARTITION_ID), *df.columns)
    return place_in_files(ids, num_partitions)


def reduce_placed(placed: DataFrame, key: str, aggs: Sequence[Column], id_col: str = PARTITION_ID) -> DataFrame:
    """Aggregate per key on placed rows; grouping on (id, key) reuses the placement."""
    return placed.groupBy(id_col, key).agg(*aggs)


def partition_sizes(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Rows and distinct non-null keys per Java-hash partition id, one row per id 0..n-1.

    Rows are counted per key first (a partial aggregate), then each distinct key is hashed
    once; no row is moved.  Ids that receive nothing are listed with zeros.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ids = per_key.select(
        partition_id_of_hash(java_string_hash(F.col(key)), num_partitions).alias(PARTITION_ID), key, "_n"
    )
    per_id = ids.groupBy(PARTITION_ID).agg(F.sum("_n").alias("rows"), F.count(F.col(key)).alias("origins"))
    all_ids = df.sparkSession.range(num_partitions).select(F.col("id").cast("int").alias(PARTITION_ID))
    return all_ids.join(per_id, PARTITION_ID, "left").select(
        PARTITION_ID,
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("origins"), F.lit(0)).cast("bigint").alias("origins"),
    )
