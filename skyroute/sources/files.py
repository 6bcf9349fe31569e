"""Readers and writers for summary data stored as files: CSV, JSON Lines, text, Parquet, ORC.

Every reader takes a declared schema and infers nothing.  These are the calls a job uses
when the summaries sit in a file system as delivered; the ``*_lines`` modules parse the
same formats when the lines have already been landed into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.sources import text_parts
from skyroute.tables import SUMMARY_SCHEMA


def read_csv_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType = SUMMARY_SCHEMA,
    header: bool = False,
) -> DataFrame:
    """All CSV files of ``paths`` (files, folders or globs) as one table.

    With ``header=False`` header lines are read as data, as Spark binds columns by
    position; with ``header=True`` each file's first line is consumed.  Quoted fields may
    hold commas; duplicate rows are kept.
    """
    return spark.read.schema(schema).option("header", header).option("escape", '"').csv(paths)


def read_csv_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files as landed lines ``file_name, line``, for the strict line parser.

    Reading the raw text keeps each record whole, so a malformed record can be nulled as
    a unit whatever columns a query later projects (see ``csv_lines.record_columns``).
    Line numbers are not known to the text reader and are left out.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_json_lines_files(
    spark: SparkSession, paths: str | list[str], schema: T.StructType = SUMMARY_SCHEMA
) -> DataFrame:
    """JSON Lines files, binding members to ``schema`` fields by name in any order."""
    return spark.read.schema(schema).json(paths)


def read_text_part_dir(spark: SparkSession, path: str) -> DataFrame:
    """Header-less, unquoted part files of an export folder, by the rules of landed text lines.

    Files starting with ``_`` or ``.`` (commit markers) are skipped by Spark's file listing.  A
    line that does not give exactly three fields is null in every column: no split is guessed.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return text_parts.with_text_record(lines).select(*text_parts.record_columns())


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).orc(path)


def write_orc(df: DataFrame, path: str) -> None:
    """Write ``df`` as ORC to a new ``path`` (never into existing data)."""
    df.write.mode("errorifexists").orc(path)
