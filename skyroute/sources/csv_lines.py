"""Parse landed CSV summary lines into typed route records with native expressions.

A landed file arrives as one row per text line (``file_name, line_no, line``).  Each
line is parsed inside the JVM with regular expressions, so parsing scales with the
number of lines and never starts a Python worker.

Record rules:

* a leading byte-order mark (U+FEFF) and one trailing carriage return are dropped;
* fields are split at commas outside double quotes; a field that starts with a quote is
  quoted, its enclosing quotes are removed and a doubled quote inside stands for one;
* quoting is *intact* when every quoted field is closed right before a comma or the end
  of the line (an unquoted field may not start with a quote);
* empty fields, quoted empty fields included, are null;
* the count (field 3) is a count only when it is an optionally signed 64-bit integer
  written without spaces; ``12.0``, `` 12``, ``n/a`` and overflowing numbers are not.

Line classes, in order: *blank* (nothing left after dropping the byte-order mark and
carriage return), *header* (fields exactly ``DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME,
count``), *valid* (intact quoting, exactly three fields, third empty or a count) and
*malformed* (everything else).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_FIELDS = ("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count")

# One CSV field: a quoted field with doubled inner quotes, an unquoted field that does not
# start with a quote, or nothing.  The repetitions are possessive: they never give characters
# back, so the longest field or line needs no deeper call stack than the shortest.
_FIELD = '"(?:[^"]++|"")*+"|[^,"][^,]*+|'
# Applied to the line with a comma prepended, so every field is preceded by a comma and
# no match is empty.
_TOKEN = ",(" + _FIELD + ")"
_INTACT = "^(?:,(?:" + _FIELD + "))++\\z"
_INTEGER = "^[+-]?[0-9]+\\z"

CLASS_BLANK = "blank"
CLASS_HEADER = "header"
CLASS_VALID = "valid"
CLASS_MALFORMED = "malformed"


def strip_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\\r\\z", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV record as ``array<string>``: unquoted, empty fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_TOKEN), 1)
    return F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )


def quoting_intact(text: Column) -> Column:
    """True when every quoted field is closed right before a comma or the line's end."""
    return F.concat(F.lit(","), text).rlike(_INTACT)


def parse_count(field: Column) -> Column:
    """A field as ``bigint`` when it is an optionally signed 64-bit integer, else null."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def year_from_file_name(file_name: Column) -> Column:
    """The four digits before ``-summary`` in a landed file name, as ``int``."""
    digits = F.regexp_extract(file_name, "([0-9]{4})-summary", 1)
    return F.when(digits != "", digits.cast("int"))


def with_csv_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed record of ``line_col`` as columns.

    Added columns: ``csv_blank`` (bool), ``csv_intact`` (bool), ``csv_fields``
    (array<string>), ``csv_count`` (bigint parsed from field 3, null unless a count) and
    ``csv_class`` (one of blank, header, valid, malformed).
    """
    record = F.transform(
        F.array(strip_line(F.col(line_col))),
        lambda text: F.struct(
            (text == "").alias("csv_blank"), quoting_intact(text).alias("csv_intact"), split_fields(text).alias("csv_fields")
        ),
    )
    # Filters on the parsed record stay above a generator, so no line is split twice.
    parsed = lines.select("*", F.inline(record))
    f3 = F.try_element_at(F.col("csv_fields"), F.lit(3))
    parsed = parsed.withColumn("csv_count", parse_count(f3))
    is_header = F.col("csv_intact") & (
        F.col("csv_fields") == F.array(*[F.lit(h) for h in HEADER_FIELDS])
    )
    is_valid = (
        F.col("csv_intact")
        & (F.size("csv_fields") == 3)
        & (f3.isNull() | F.col("csv_count").isNotNull())
    )
    return parsed.withColumn(
        "csv_class",
        F.when(F.col("csv_blank"), F.lit(CLASS_BLANK))
        .when(is_header, F.lit(CLASS_HEADER))
        .when(is_valid, F.lit(CLASS_VALID))
        .otherwise(F.lit(CLASS_MALFORMED)),
    )


def record_columns(policy: str) -> list[Column]:
    """``DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count`` of a parsed record.

    ``policy`` decides what a record that does not fit becomes:

    * ``"lenient"``: fields 1 to 3 as parsed, missing ones null, extra ones ignored, the
      count null unless it is an integer; only broken quoting nulls the whole record.
      Header lines come through as data.
    * ``"null_malformed"``: any record that is not exactly three fields with intact
      quoting and a count or empty third field is null in every column, whatever columns
      are used later.  Header lines are malformed records.
    """
    fields = F.col("csv_fields")
    ok = F.col("csv_intact") if policy == "lenient" else F.col("csv_class") == CLASS_VALID
    if policy not in ("lenient", "null_malformed"):
        raise ValueError(f"unknown policy {policy!r}")
    return [
        F.when(ok, F.try_element_at(fields, F.lit(1))).alias("DEST_COUNTRY_NAME"),
        F.when(ok, F.try_element_at(fields, F.lit(2))).alias("ORIGIN_COUNTRY_NAME"),
        F.when(ok, F.col("csv_count")).alias("count"),
    ]


def csv_records(lines: DataFrame, policy: str = "lenient", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank line: ``*keep, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count``."""
    parsed = with_csv_record(lines)
    return parsed.where(~F.col("csv_blank")).select(*keep, *record_columns(policy))


def valid_csv_records(lines: DataFrame) -> DataFrame:
    """Valid records only, with ``file_name, line_no, year`` and the three typed fields."""
    parsed = with_csv_record(lines)
    return parsed.where(F.col("csv_class") == CLASS_VALID).select(
        "file_name",
        "line_no",
        year_from_file_name(F.col("file_name")).alias("year"),
        *record_columns("null_malformed"),
    )


def csv_records_after_header(lines: DataFrame) -> DataFrame:
    """Records of every file with its first non-blank line consumed as the header.

    The header line is dropped whatever it holds, so a file without a header loses its
    first data line; columns bind by position.  The first non-blank line is line 1 except
    in files that start with blank lines; only those files are listed (from a per-file
    aggregate) and joined back.
    """
    non_blank = lines.where(strip_line(F.col("line")) != "")
    late_start = (
        non_blank.groupBy("file_name")
        .agg(F.min("line_no").alias("_first_line"))
        .where(F.col("_first_line") != 1)
    )
    parsed = with_csv_record(lines).where(~F.col("csv_blank"))
    return (
        parsed.join(late_start, "file_name", "left")
        .where(F.col("line_no") != F.coalesce(F.col("_first_line"), F.lit(1)))
        .select("file_name", "line_no", *record_columns("lenient"))
    )
