"""Incremental ingest of landed summary files with Structured Streaming.

Landed files (one row per text line, all lines of a file in one landed file) are read as
a file stream with the declared landing schema.  Each line is classified with the same
native expressions as the batch ingest (``skyroute.plans.ingest``), so the final table
equals the batch result: valid records under ``kind=routes`` and malformed lines under
``kind=quarantine``, partitioned by year.  One query with one Spark file sink writes both;
the sink's commit log makes every file count exactly once across stops and restarts, and
progress lives in the checkpoint folder, so a restarted query resumes after the last
committed batch without reading a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyroute.plans.ingest import LANDED_STORED_SCHEMA, classify_csv_lines, classify_json_lines
from skyroute.tables import LANDED_LINES_SCHEMA


def read_landed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of landed lines from the Parquet files arriving in ``landing_dir``.

    Files are taken in arrival (modification time) order; ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ingest_stream(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    classify: Callable[[DataFrame], DataFrame],
    name: str,
) -> None:
    """Process every landed file not yet committed to ``target``, then stop."""
    rows = classify(lines).select(*[f.name for f in LANDED_STORED_SCHEMA.fields])
    query = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kind", "year")
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


def ingest_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest landed CSV summary files that arrived since the last run."""
    lines = read_landed_stream(spark, landing_dir, max_files_per_trigger)
    ingest_stream(lines, target, checkpoint, classify_csv_lines, "csv_ingest")


def ingest_json_stream(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest landed JSON Lines summary files that arrived since the last run."""
    lines = read_landed_stream(spark, landing_dir, max_files_per_trigger)
    ingest_stream(lines, target, checkpoint, classify_json_lines, "json_ingest")
