"""Jobs that read summary files as they were delivered, by path or path pattern.

Files are read as text and go through the same parsers as landed lines, so a file gives the
same records either way.  Files whose name starts with ``_`` or ``.`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.sources import csv_lines, json_lines, text_parts


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` (the whole path) and ``line`` of every line of the files under ``path``."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def _year(path: Column) -> Column:
    return F.coalesce(csv_lines.year_from_file_name(path), text_parts.year_from_dir_name(path))


def delivered_yearly_totals(spark: SparkSession, csv: str | None = None, json: str | None = None, text: str | None = None) -> DataFrame:
    """Files, valid lines and flights per format and year: ``source, year, files, rows, SumCounting``.

    ``csv``, ``json`` and ``text`` are the paths (files, folders or patterns) of each format;
    a format without a path is left out.
    """
    parsed = []
    if csv:
        p = csv_lines.with_csv_record(delivered_lines(spark, csv))
        parsed.append((p, "csv", F.col("csv_class") == csv_lines.CLASS_VALID, F.col("csv_count")))
    if json:
        p = json_lines.with_json_record(delivered_lines(spark, json))
        parsed.append((p, "json", F.col("json_valid"), F.col("json_count")))
    if text:
        p = text_parts.with_text_record(delivered_lines(spark, text))
        parsed.append((p, "text", F.col("text_valid"), F.col("text_count")))
    if not parsed:
        raise ValueError("give the path of at least one format")
    totals = None
    for lines, source, valid, count in parsed:
        per_file = lines.groupBy("file_name").agg(F.count_if(valid).alias("rows"), F.sum(F.when(valid, count)).alias("flights"))
        per_year = per_file.groupBy(_year(F.col("file_name")).alias("year")).agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("flights").alias("SumCounting"))
        per_year = per_year.select(F.lit(source).alias("source"), "year", "files", "rows", "SumCounting")
        totals = per_year if totals is None else totals.union(per_year)
    return totals
