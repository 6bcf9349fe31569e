"""Declared schemas of the route tables and a reader that applies them.

Nothing here infers a schema: every table is read with the types declared below, so a
file whose physical types drift fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The three-column flight summary record every feed delivers.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("DEST_COUNTRY_NAME", T.StringType()),
        T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# Typed report lines: one row per line of one delivery of one report.
ROUTE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("DEST_COUNTRY_NAME", T.StringType()),
        T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

# Landed CSV and JSON Lines summary files, one row per text line.
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Exported header-less text directories, one row per text line.
EXPORTED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("dir_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Reference list of canonical country names.
COUNTRIES_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Typed route table produced by the ingest jobs.
INGESTED_ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("DEST_COUNTRY_NAME", T.StringType()),
        T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

SCHEMAS = {
    "route_counts": ROUTE_COUNTS_SCHEMA,
    "summary_csv_lines": LANDED_LINES_SCHEMA,
    "summary_json_lines": LANDED_LINES_SCHEMA,
    "summary_text_lines": EXPORTED_LINES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
}

ROUTE_COLUMNS = [f.name for f in ROUTE_COUNTS_SCHEMA.fields]


def table_path(input_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``input_dir``."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``input_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def route_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "route_counts")


def countries(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "countries")
