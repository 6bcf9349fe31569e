"""Keying and placement jobs: Java-hash partition ids, exact placement, placed reductions.

Placement by origin exists so that later per-origin work needs no second shuffle: rows
of one origin sit in one partition (and, written out, in one folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute import tables
from skyroute.functions.java_hash import java_partition_id, java_string_hash
from skyroute.operators import commits, partitioning
from skyroute.operators.partitioning import PARTITION_ID
from skyroute.sources import csv_lines
from skyroute.workspace import run_dir

ORIGIN = "ORIGIN_COUNTRY_NAME"
NUM_PARTITIONS = 10

# DuckDB expression for the signed Java string hash of ORIGIN_COUNTRY_NAME.  It works on
# code points, so it equals the JVM hash for names inside the Basic Multilingual Plane.
JAVA_HASH_OF_ORIGIN_SQL = """
((list_reduce(
    list_transform(range(1, length(ORIGIN_COUNTRY_NAME) + 1),
                   lambda i: unicode(ORIGIN_COUNTRY_NAME[i])::BIGINT),
    lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)
  + 2147483648) % 4294967296 - 2147483648)
"""


def origin_partition_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Java hash and partition id (of 10) for every distinct origin, null included."""
    origins = tables.route_counts(spark, input_dir).select(ORIGIN).distinct()
    return origins.select(
        ORIGIN,
        java_string_hash(F.col(ORIGIN)).alias("java_hash"),
        java_partition_id(F.col(ORIGIN), NUM_PARTITIONS).alias(PARTITION_ID),
    )


def place_rows_by_origin(spark: SparkSession, input_dir: str, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """Every line moved to partition ``pmod(java_hash(origin), n)``; ``n`` partitions."""
    rc = tables.route_counts(spark, input_dir)
    return partitioning.place_in_files(partitioning.with_java_partition_id(rc, ORIGIN, num_partitions), num_partitions)


def origin_partition_sizes(spark: SparkSession, input_dir: str, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """Rows and distinct origins per Java-hash partition id, every id listed."""
    rc = tables.route_counts(spark, input_dir)
    return partitioning.partition_sizes(rc, ORIGIN, num_partitions)


def partition_by_rule_hot_origin(spark: SparkSession, input_dir: str, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """The most frequent origin gets partition 0 alone; other origins spread over 1 to n-1."""
    rc = tables.route_counts(spark, input_dir)
    return partitioning.place_by_rule_hot_key(rc, ORIGIN, num_partitions)


def reduce_by_key_placed(spark: SparkSession, input_dir: str, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """Sum and rows per origin on rows already placed by origin hash (no second exchange).

    Every row of an origin is in one of ``num_partitions`` tasks, so the partition count
    bounds the parallelism of both the placement and the reduction; large inputs should
    use many more partitions than the default ten.
    """
    placed = partitioning.place_by_java_hash(tables.route_counts(spark, input_dir), ORIGIN, num_partitions)
    return partitioning.reduce_placed(
        placed,
        ORIGIN,
        [F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("rows")],
    )


def csv_origin_partition_take(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """CSV records keyed by origin, placed in ten partitions by origin hash, first ``n``.

    Every kept record is placed; the returned rows are those with the smallest ids, taken
    with a bounded top-k over the placed partitions.
    """
    lines = tables.read_table(spark, input_dir, "summary_csv_lines")
    records = csv_lines.csv_records(lines, "lenient").where(F.col("DEST_COUNTRY_NAME").isNotNull())
    keyed = records.select(F.col(ORIGIN).alias("key"), "DEST_COUNTRY_NAME", ORIGIN, "count")
    placed = partitioning.place_by_java_hash(keyed, "key", NUM_PARTITIONS)
    return placed.orderBy(PARTITION_ID).limit(n)


def write_placed_by_origin(df: DataFrame, path: str, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """Write ``df`` with one ``partition_id=<id>`` sub-folder per id, as the new content of ``path``.

    The rows go to a folder of their own under ``path``, and a commit then makes it the
    current one; ``read_placed_by_origin`` reads that one only.  Rows are rebalanced by id, so
    a large id is written by several tasks and small ones share a task, whatever the size of
    the table.  Returns the rows and count total written per id, read back from the folder.
    """
    ids = partitioning.with_java_partition_id(df, ORIGIN, num_partitions)
    number, _ = commits.latest(df.sparkSession, path)
    layout = f"layout={uuid.uuid4().hex}"
    ids.hint("rebalance", PARTITION_ID).write.partitionBy(PARTITION_ID).parquet(f"{path.rstrip('/')}/{layout}")
    commits.commit(df.sparkSession, path, number + 1, {"layout": layout})
    return read_placed_by_origin(df.sparkSession, path, ids.schema).groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("total_count")
    )


def read_placed_by_origin(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows last written to ``path``, with their ``partition_id``."""
    _, state = commits.latest(spark, path)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{state['layout']}")


def write_origin_partitioned_folders(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Write the report lines laid out by origin partition id; report what was written.

    A rerun with the same ``target`` (default: a new folder) replaces what readers see there.
    """
    rc = tables.route_counts(spark, input_dir)
    return write_placed_by_origin(rc, target or f"{run_dir(spark, 'origin_partitioned')}/routes")
