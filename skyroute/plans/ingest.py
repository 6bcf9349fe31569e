"""Batch ingest of landed summary files into a typed route table with a quarantine.

One pass over the landed lines classifies every non-blank, non-header line as a valid
record or a malformed line, and one write stores both in a table partitioned by ``kind``
(``routes`` or ``quarantine``) and ``year``:

* ``kind=routes``: typed records (file, line number, year from the file or folder name,
  destination, origin, count);
* ``kind=quarantine``: malformed lines with their file, line number and text.

Every such line lands in exactly one of the two, and because both are one write they are
committed together: an interrupted ingest leaves neither half behind.  The lines are read
and parsed once.

A load writes its records and the list of its files to folders of its own and then commits
both at once (``skyroute.operators.commits``), so a load that is lost half-way leaves the
table as it was.  Reruns are idempotent per file: the lines of files that a committed load
lists are left out.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute import tables
from skyroute.operators import commits
from skyroute.sources import csv_lines, json_lines, text_parts
from skyroute.workspace import run_dir

ROUTES = "routes"
QUARANTINE = "quarantine"

_ROUTE_FIELDS = [
    T.StructField("DEST_COUNTRY_NAME", T.StringType()),
    T.StructField("ORIGIN_COUNTRY_NAME", T.StringType()),
    T.StructField("count", T.LongType()),
]
_STORED_TAIL = [
    *_ROUTE_FIELDS,
    T.StructField("line", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()),
]

LANDED_KEY = ("file_name",)
EXPORTED_KEY = ("dir_name", "file_name")

# What the ingest tables hold on disk (partition columns last).
LANDED_STORED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()), *_STORED_TAIL]
)
EXPORTED_STORED_SCHEMA = T.StructType(
    [
        T.StructField("dir_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *_STORED_TAIL,
    ]
)

# What readers of the typed table and of the quarantine see.
LANDED_TYPED_SCHEMA = tables.INGESTED_ROUTES_SCHEMA
LANDED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
EXPORTED_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("dir_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        *_ROUTE_FIELDS,
    ]
)
EXPORTED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("dir_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def _stored(key: Sequence[str], valid: Column, fields: list[Column], year: Column) -> list[Column]:
    """Columns of one classified line in stored order."""
    return [
        *key,
        "line_no",
        *fields,
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, F.lit(ROUTES)).otherwise(F.lit(QUARANTINE)).alias("kind"),
        year.alias("year"),
    ]


def classify_csv_lines(lines: DataFrame) -> DataFrame:
    """Valid records and malformed lines of landed CSV files (blank and header lines dropped)."""
    parsed = csv_lines.with_csv_record(lines).where(
        F.col("csv_class").isin(csv_lines.CLASS_VALID, csv_lines.CLASS_MALFORMED)
    )
    valid = F.col("csv_class") == csv_lines.CLASS_VALID
    year = csv_lines.year_from_file_name(F.col("file_name"))
    return parsed.select(*_stored(LANDED_KEY, valid, csv_lines.record_columns("null_malformed"), year))


def classify_json_lines(lines: DataFrame) -> DataFrame:
    """Valid records and malformed lines of landed JSON Lines files (blank lines dropped)."""
    parsed = json_lines.with_json_record(lines).where(~F.col("json_blank"))
    year = csv_lines.year_from_file_name(F.col("file_name"))
    return parsed.select(*_stored(LANDED_KEY, F.col("json_valid"), json_lines.record_columns(), year))


def classify_text_lines(lines: DataFrame) -> DataFrame:
    """Valid records and ambiguous lines of exported part files (marker files dropped)."""
    parsed = text_parts.with_text_record(text_parts.data_files_only(lines))
    year = text_parts.year_from_dir_name(F.col("dir_name"))
    return parsed.select(*_stored(EXPORTED_KEY, F.col("text_valid"), text_parts.record_columns(), year))


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    classify: Callable[[DataFrame], DataFrame],
    stored_schema: T.StructType,
    file_key: Sequence[str],
) -> None:
    """Add the classified lines of files not yet in ``target`` in one commit.

    Raises ``CommitConflict``, with the table unchanged, if another load commits meanwhile.
    """
    number, state = commits.latest(spark, target)
    loads, root = state.get("loads", []), target.rstrip("/")
    rows, files = classify(lines), lines.select(*file_key).distinct()
    if loads:
        loaded = spark.read.schema(files.schema).parquet(*[f"{root}/files/{load}" for load in loads])
        rows, files = (df.join(loaded, list(file_key), "left_anti") for df in (rows, files))
        if files.isEmpty():
            return
    load = uuid.uuid4().hex
    rows.select(*[f.name for f in stored_schema.fields]).hint("rebalance", "kind", "year").write.partitionBy(
        "kind", "year"
    ).parquet(f"{root}/records/load={load}")
    files.write.parquet(f"{root}/files/{load}")
    commits.commit(spark, target, number + 1, {"loads": [*loads, load]})


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Ingest landed CSV summary lines (see ``skyroute.sources.csv_lines``)."""
    ingest_lines(spark, lines, target, classify_csv_lines, LANDED_STORED_SCHEMA, LANDED_KEY)


def ingest_json_lines(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Ingest landed JSON Lines summary lines (see ``skyroute.sources.json_lines``)."""
    ingest_lines(spark, lines, target, classify_json_lines, LANDED_STORED_SCHEMA, LANDED_KEY)


def ingest_text_lines(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Ingest exported text-directory lines (see ``skyroute.sources.text_parts``)."""
    ingest_lines(spark, lines, target, classify_text_lines, EXPORTED_STORED_SCHEMA, EXPORTED_KEY)


def _read_kind(spark: SparkSession, target: str, stored: T.StructType, kind: str, out: T.StructType) -> DataFrame:
    # The kind filter prunes the other partition.
    number, state = commits.latest(spark, target)
    if number:
        root = f"{target.rstrip('/')}/records"
        with_load = T.StructType([*stored.fields[:-2], T.StructField("load", T.StringType()), *stored.fields[-2:]])
        table = spark.read.schema(with_load).option("basePath", root).parquet(*[f"{root}/load={load}" for load in state["loads"]])
    else:  # written by a stream, whose sink keeps its own record in the table's folder
        table = spark.read.schema(stored).parquet(target)
    return table.where(F.col("kind") == kind).select(*[f.name for f in out.fields])


def read_ingested(spark: SparkSession, target: str, exported: bool = False) -> DataFrame:
    """The typed route records of an ingest table, columns in declared order."""
    if exported:
        return _read_kind(spark, target, EXPORTED_STORED_SCHEMA, ROUTES, EXPORTED_TYPED_SCHEMA)
    return _read_kind(spark, target, LANDED_STORED_SCHEMA, ROUTES, LANDED_TYPED_SCHEMA)


def read_quarantine(spark: SparkSession, target: str, exported: bool = False) -> DataFrame:
    """The quarantined lines of an ingest table: file key, line number and text."""
    if exported:
        return _read_kind(spark, target, EXPORTED_STORED_SCHEMA, QUARANTINE, EXPORTED_QUARANTINE_SCHEMA)
    return _read_kind(spark, target, LANDED_STORED_SCHEMA, QUARANTINE, LANDED_QUARANTINE_SCHEMA)


def _run(spark: SparkSession, input_dir: str, table: str, target: str | None, ingest, exported: bool = False) -> DataFrame:
    target = target or f"{run_dir(spark, table)}/ingested"
    ingest(spark, tables.read_table(spark, input_dir, table), target)
    return read_ingested(spark, target, exported)


def ingest_csv_summaries(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Load the landed CSV summaries into the table at ``target`` (default: a new one); return its typed records."""
    return _run(spark, input_dir, "summary_csv_lines", target, ingest_csv_lines)


def ingest_json_summaries(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Load the landed JSON Lines summaries into the table at ``target`` (default: a new one); return its typed records."""
    return _run(spark, input_dir, "summary_json_lines", target, ingest_json_lines)


def ingest_text_part_files(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Load the exported text directories into the table at ``target`` (default: a new one); return its typed records."""
    return _run(spark, input_dir, "summary_text_lines", target, ingest_text_lines, exported=True)
