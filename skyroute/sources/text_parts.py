"""Parse exported header-less text directories (one row per text line).

Export directories hold ``part-*`` data files and a ``_committed_<tid>`` marker.  Data
lines are ``destination,origin,count`` with no header and no quoting, so a name that
contains commas splits into extra fields and cannot be told apart reliably.  Such lines
are treated as malformed: no split is guessed.

* files whose name starts with ``_`` or ``.`` (markers, hidden files) are ignored;
* a line splits at every comma; quote characters are ordinary text; empty fields are null;
* a line is valid when it has exactly three fields and the third is empty or an
  optionally signed 64-bit integer without spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.sources.csv_lines import parse_count


def data_files_only(lines: DataFrame) -> DataFrame:
    """Drop lines of marker and hidden files (names starting with ``_`` or ``.``)."""
    return lines.where(~(F.col("file_name").startswith("_") | F.col("file_name").startswith(".")))


def year_from_dir_name(dir_name: Column) -> Column:
    """The four digits after ``year=`` in an export directory name, as ``int``."""
    digits = F.regexp_extract(dir_name, "year=([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def with_text_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text_fields`` (array<string>), ``text_count`` and ``text_valid``."""
    fields = F.transform(
        F.split(F.col(line_col), ",", -1),
        lambda f: F.when(f != "", f),
    )
    parsed = lines.withColumn("text_fields", fields)
    f3 = F.try_element_at(F.col("text_fields"), F.lit(3))
    parsed = parsed.withColumn("text_count", parse_count(f3))
    return parsed.withColumn(
        "text_valid",
        (F.size("text_fields") == 3) & (f3.isNull() | F.col("text_count").isNotNull()),
    )


def record_columns() -> list[Column]:
    """The three typed fields; null in every column when the line is not valid."""
    ok = F.col("text_valid")
    return [
        F.when(ok, F.try_element_at(F.col("text_fields"), F.lit(1))).alias("DEST_COUNTRY_NAME"),
        F.when(ok, F.try_element_at(F.col("text_fields"), F.lit(2))).alias("ORIGIN_COUNTRY_NAME"),
        F.when(ok, F.col("text_count")).alias("count"),
    ]


def text_records(lines: DataFrame) -> DataFrame:
    """One row per line of every data file; ambiguous lines are null in every field."""
    parsed = with_text_record(data_files_only(lines))
    return parsed.select("dir_name", "file_name", "line_no", *record_columns())


def valid_text_records(lines: DataFrame) -> DataFrame:
    """Valid data lines with ``dir_name, file_name, line_no, year`` and the typed fields."""
    parsed = with_text_record(data_files_only(lines))
    return parsed.where(F.col("text_valid")).select(
        "dir_name",
        "file_name",
        "line_no",
        year_from_dir_name(F.col("dir_name")).alias("year"),
        *record_columns(),
    )
