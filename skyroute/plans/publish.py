"""Turns delivered CSV and JSON Lines files into clean yearly summary files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.functions.names import name_match_key
from skyroute.plans.delivered import delivered_lines
from skyroute.plans.exports import SUMMARY_CSV_OPTIONS
from skyroute.sources import csv_lines, json_lines
from skyroute.tables import SUMMARY_SCHEMA
from skyroute.workspace import materialize

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"
_CLEAN = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("rows", T.LongType()), T.StructField("source", T.StringType()), T.StructField("year", T.IntegerType())])


def _gathered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered lines in few parts of even size.

    Deliveries are many small files.  Read as they lie, a task would get a few of them and write a file
    as small, which every later step would open again.
    """
    return delivered_lines(spark, path).hint("rebalance", F.col("file_name"))


def _data_lines(spark: SparkSession, csv: str | None, json: str | None) -> DataFrame:
    """Every data line of the files, with its fields if it is valid; headers and blank lines are none."""
    parsed = []
    if csv:
        lines = csv_lines.with_csv_record(_gathered_lines(spark, csv))
        data = lines.where(F.col("csv_class").isin(csv_lines.CLASS_VALID, csv_lines.CLASS_MALFORMED))
        parsed.append(("csv", data.withColumn("valid", F.col("csv_class") == csv_lines.CLASS_VALID), csv_lines.record_columns("null_malformed")))
    if json:
        lines = json_lines.with_json_record(_gathered_lines(spark, json)).where("NOT json_blank")
        parsed.append(("json", lines.withColumn("valid", F.col("json_valid")), json_lines.record_columns()))
    if not parsed:
        raise ValueError("give the path of at least one format")
    year = csv_lines.year_from_file_name(F.col("file_name")).alias("year")
    return reduce(DataFrame.union, [d.select(F.lit(source).alias("source"), year, "file_name", "line", "valid", *fields) for source, d, fields in parsed])


def listed_spellings(names: DataFrame, countries: DataFrame) -> DataFrame:
    """For each distinct ``name`` that stands for exactly one country of the list: ``name, country_name``.

    Case, white space at the ends and repeated, and the composition of accents make no difference.
    """
    listed = countries.select("country_name", name_match_key("country_name").alias("key"))
    only = listed.groupBy("key").agg(F.min("country_name").alias("country_name"), F.count(F.lit(1)).alias("n")).where("n = 1")
    return names.where("name IS NOT NULL").distinct().withColumn("key", name_match_key("name")).join(only, "key").select("name", "country_name")


def publish_clean_summaries(spark: SparkSession, countries: DataFrame, target: str, csv: str | None = None, json: str | None = None) -> DataFrame:
    """Write clean summaries of the delivered files at the paths or patterns ``csv`` and ``json``.

    Valid lines whose two names are both on the country list are totalled per source, year and
    route, in the list's spelling.  Under ``target``, a new folder, ``summaries`` gets one headed CSV file per
    source and year, and ``quarantine`` every data line that was not accepted, with the path of its
    file.  Returns ``source, year``, the two names, ``count`` (null if no line had one) and
    ``rows``, the lines accepted.
    """
    target = target.rstrip("/")
    lines = materialize(_data_lines(spark, csv, json), f"{target}/lines")
    names = lines.where("valid").select(F.explode(F.array(DEST, ORIGIN)).alias("name"))
    spelled = materialize(listed_spellings(names, countries), f"{target}/spellings")
    for column, name in ((DEST, "dest"), (ORIGIN, "origin")):
        lines = lines.join(spelled.select(F.col("name").alias(column), F.col("country_name").alias(name)), column, "left")
    accepted = F.col("valid") & F.col("dest").isNotNull() & F.col("origin").isNotNull()
    lines.where(~accepted).select("source", "file_name", "line").write.partitionBy("source").parquet(f"{target}/quarantine")
    clean = lines.where(accepted).groupBy("source", "year", F.col("dest").alias(DEST), F.col("origin").alias(ORIGIN)).agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("rows"))
    clean = materialize(clean.select(*_CLEAN.fieldNames()), f"{target}/totals")
    clean.drop("rows").repartition("source", "year").sortWithinPartitions("source", "year", DEST, ORIGIN).write.options(
        **SUMMARY_CSV_OPTIONS).partitionBy("source", "year").csv(f"{target}/summaries")
    return clean.select("source", "year", DEST, ORIGIN, "count", "rows")
