"""Jobs over the landed summary files: typed scans, CSV-derived reports, validation.

The landed tables hold one row per text line of each delivered file.  The parsers in
``skyroute.sources`` turn them into typed records inside the JVM; every job here is a
scan, a per-line parse and at most one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.functions.powers import register_power_functions
from skyroute.operators import aggregates, mean_state, validation
from skyroute.operators.transforms import expand_powers
from skyroute.sources import csv_lines, json_lines, text_parts

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"


def _csv(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables.read_table(spark, input_dir, "summary_csv_lines")


def _json(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables.read_table(spark, input_dir, "summary_json_lines")


def _text(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables.read_table(spark, input_dir, "summary_text_lines")


# --- typed scans -----------------------------------------------------------------------


def scan_csv_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every non-blank CSV line as a record under the declared schema, headers as data."""
    return csv_lines.csv_records(_csv(spark, input_dir), "lenient", keep=("file_name", "line_no"))


def scan_csv_malformed_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every non-blank CSV line; a record that does not fit the schema is all null."""
    return csv_lines.csv_records(_csv(spark, input_dir), "null_malformed", keep=("file_name", "line_no"))


def scan_csv_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """CSV records with each file's first non-blank line consumed as its header."""
    return csv_lines.csv_records_after_header(_csv(spark, input_dir))


def scan_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every non-blank JSON line, members bound by name; misfits are all null."""
    return json_lines.json_records(_json(spark, input_dir))


def scan_text_part_dir(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line of the exported part files; ambiguous lines are all null."""
    return text_parts.text_records(_text(spark, input_dir))


# --- reports over CSV records read with header lines kept as data ------------------------


def csv_destination_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total flights per destination over all CSV records (header lines form a group)."""
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return aggregates.group_sum(records, [DEST], "count", "SumCounting")


def csv_distinct_destinations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact number of distinct destination values of the CSV records, header text included."""
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return aggregates.distinct_count(records, DEST, "distinct_destinations")


def csv_count_cubes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube of every non-null CSV count through ``powerFunction`` called from SQL text."""
    register_power_functions(spark)
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return spark.sql(
        "SELECT `count`, powerFunction(`count`, 3) AS countToPower3 "
        "FROM {records} WHERE `count` IS NOT NULL",
        records=records,
    )


def csv_power_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """``[1, c, c^2]`` of every non-null CSV count through ``powerListFunction`` in SQL."""
    register_power_functions(spark)
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return spark.sql(
        "SELECT `count`, powerListFunction(`count`) AS countPowerList "
        "FROM {records} WHERE `count` IS NOT NULL",
        records=records,
    )


def csv_power_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three rows per CSV record with a count: destination, origin and each power."""
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return expand_powers(records, [DEST, ORIGIN], "count", "countPower")


def csv_destination_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean count per CSV destination through ``aggMean`` called from SQL text."""
    records = csv_lines.csv_records(_csv(spark, input_dir), "lenient")
    return mean_state.grouped_mean_sql(spark, records, [DEST], "count")


def csv_file_validation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per landed CSV file: header, blank, valid and malformed line counts."""
    return validation.csv_file_report(_csv(spark, input_dir))


# --- all landings together ----------------------------------------------------------------


def valid_landed_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid records of the CSV, JSON and text landings with their ``source`` format.

    CSV header records and blank lines are skipped; text marker files are ignored.
    """
    parts = [
        csv_lines.valid_csv_records(_csv(spark, input_dir)).select(
            F.lit("csv").alias("source"), DEST, ORIGIN, "count"
        ),
        json_lines.valid_json_records(_json(spark, input_dir)).select(
            F.lit("json").alias("source"), DEST, ORIGIN, "count"
        ),
        text_parts.valid_text_records(_text(spark, input_dir)).select(
            F.lit("text").alias("source"), DEST, ORIGIN, "count"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def all_sources_destination_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total flights and valid rows per (source format, destination)."""
    records = valid_landed_records(spark, input_dir)
    return records.groupBy("source", DEST).agg(
        F.sum("count").alias("SumCounting"), F.count(F.lit(1)).alias("rows")
    )


def feed_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Line classes per delivery feed of the CSV and JSON landings.

    The feed is the folder after the format in the landed path
    (``landing/<format>/<feed>/...``).  For each (source, feed): files delivered, lines,
    blank, header, valid and malformed lines - one scan and one aggregate per landing, so
    a feed that starts sending bad files stands out before its data is loaded.
    """
    feed = F.regexp_extract(F.col("file_name"), "^[^/]*/[^/]*/([^/]+)/", 1)
    csv = csv_lines.with_csv_record(_csv(spark, input_dir)).select(
        F.lit("csv").alias("source"), feed.alias("feed"), "file_name", F.col("csv_class").alias("cls")
    )
    parsed_json = json_lines.with_json_record(_json(spark, input_dir))
    json_cls = (
        F.when(F.col("json_blank"), F.lit(csv_lines.CLASS_BLANK))
        .when(F.col("json_valid"), F.lit(csv_lines.CLASS_VALID))
        .otherwise(F.lit(csv_lines.CLASS_MALFORMED))
    )
    js = parsed_json.select(F.lit("json").alias("source"), feed.alias("feed"), "file_name", json_cls.alias("cls"))

    def n(name: str):
        return F.sum(F.when(F.col("cls") == name, 1).otherwise(0)).cast("bigint")

    return csv.unionByName(js).groupBy("source", "feed").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        n(csv_lines.CLASS_BLANK).alias("blank_lines"),
        n(csv_lines.CLASS_HEADER).alias("header_lines"),
        n(csv_lines.CLASS_VALID).alias("valid_lines"),
        n(csv_lines.CLASS_MALFORMED).alias("malformed_lines"),
    )


# --- DuckDB SQL stating the results of the landed-line jobs ----------------------------
# Each constant reads the landed tables by name.  The CSV rules are stated once, as the
# relation below, and shared by the constants that follow.

_CSV_RECORDS_SQL = r"""
csv_src AS (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM summary_csv_lines
), csv_parsed AS (
    SELECT *, text = '' AS blank,
           regexp_full_match(',' || text, '(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))+') AS intact,
           list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
               lambda f: CASE WHEN f = '' THEN NULL
                              WHEN starts_with(f, '"') THEN nullif(replace(f[2:-2], '""', '"'), '')
                              ELSE f END) AS fields
    FROM csv_src
), csv_records AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS cnt,
           intact AND len(fields) = 3 AND fields = ['DEST_COUNTRY_NAME', 'ORIGIN_COUNTRY_NAME', 'count'] AS is_header
    FROM csv_parsed
), csv_lenient AS (
    SELECT file_name, line_no,
           CASE WHEN intact THEN fields[1] END AS DEST_COUNTRY_NAME,
           CASE WHEN intact THEN fields[2] END AS ORIGIN_COUNTRY_NAME,
           CASE WHEN intact THEN cnt END AS "count"
    FROM csv_records WHERE NOT blank
), csv_classes AS (
    SELECT *,
           CASE WHEN regexp_replace(line, '\r$', '') = '' THEN 'blank'
                WHEN blank THEN 'malformed'
                WHEN is_header THEN 'header'
                WHEN intact AND len(fields) = 3 AND (fields[3] IS NULL OR cnt IS NOT NULL) THEN 'valid'
                ELSE 'malformed' END AS cls
    FROM csv_records
)
"""

SCAN_CSV_SCHEMA_SQL = f"WITH {_CSV_RECORDS_SQL} SELECT * FROM csv_lenient"

SCAN_CSV_MALFORMED_NULL_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT file_name, line_no,
       CASE WHEN cls = 'valid' THEN fields[1] END AS DEST_COUNTRY_NAME,
       CASE WHEN cls = 'valid' THEN fields[2] END AS ORIGIN_COUNTRY_NAME,
       CASE WHEN cls = 'valid' THEN cnt END AS "count"
FROM csv_classes WHERE NOT blank
"""

SCAN_CSV_HEADER_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT file_name, line_no, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count"
FROM (SELECT *, min(line_no) OVER (PARTITION BY file_name) AS first_line FROM csv_lenient)
WHERE line_no <> first_line
"""

CSV_DESTINATION_TOTALS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS SumCounting
FROM csv_lenient GROUP BY DEST_COUNTRY_NAME
"""

CSV_DISTINCT_DESTINATIONS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT count(DISTINCT DEST_COUNTRY_NAME) AS distinct_destinations FROM csv_lenient
"""

CSV_COUNT_CUBES_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT "count", pow(CAST("count" AS DOUBLE), 3.0) AS countToPower3
FROM csv_lenient WHERE "count" IS NOT NULL
"""

CSV_POWER_LISTS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT "count", [1.0::DOUBLE, CAST("count" AS DOUBLE), CAST("count" AS DOUBLE) * CAST("count" AS DOUBLE)]
       AS countPowerList
FROM csv_lenient WHERE "count" IS NOT NULL
"""

CSV_POWER_ROWS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, pow(CAST("count" AS DOUBLE), CAST(e AS DOUBLE)) AS countPower
FROM csv_lenient, (SELECT unnest([0, 1, 2]) AS e)
WHERE "count" IS NOT NULL
"""

CSV_DESTINATION_MEANS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT DEST_COUNTRY_NAME, avg(CAST("count" AS DOUBLE)) AS mean_count
FROM csv_lenient WHERE "count" IS NOT NULL GROUP BY DEST_COUNTRY_NAME
"""

CSV_FILE_VALIDATION_REPORT_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'header') AS header_lines,
       count(*) FILTER (WHERE cls = 'blank') AS blank_lines,
       count(*) FILTER (WHERE cls = 'valid') AS valid_lines,
       count(*) FILTER (WHERE cls = 'malformed') AS malformed_lines,
       coalesce(bool_or(line_no = 1 AND cls = 'header'), false) AS has_header
FROM csv_classes GROUP BY file_name
"""

# Valid CSV records with the year from the file name, as the ingest writes them.
CSV_VALID_RECORDS_SQL = f"""WITH {_CSV_RECORDS_SQL}
SELECT file_name, line_no,
       TRY_CAST(nullif(regexp_extract(file_name, '([0-9]{{4}})-summary', 1), '') AS INTEGER) AS year,
       fields[1] AS DEST_COUNTRY_NAME, fields[2] AS ORIGIN_COUNTRY_NAME, cnt AS "count"
FROM csv_classes WHERE cls = 'valid'
"""

_TEXT_RECORDS_SQL = r"""
text_parsed AS (
    SELECT dir_name, file_name, line_no,
           list_transform(string_split(line, ','), lambda f: nullif(f, '')) AS fields
    FROM summary_text_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), text_records AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS cnt
    FROM text_parsed
), text_valid AS (
    SELECT *, len(fields) = 3 AND (fields[3] IS NULL OR cnt IS NOT NULL) AS ok FROM text_records
)
"""

SCAN_TEXT_PART_DIR_SQL = f"""WITH {_TEXT_RECORDS_SQL}
SELECT dir_name, file_name, line_no,
       CASE WHEN ok THEN fields[1] END AS DEST_COUNTRY_NAME,
       CASE WHEN ok THEN fields[2] END AS ORIGIN_COUNTRY_NAME,
       CASE WHEN ok THEN cnt END AS "count"
FROM text_valid
"""

TEXT_VALID_RECORDS_SQL = f"""WITH {_TEXT_RECORDS_SQL}
SELECT dir_name, file_name, line_no,
       TRY_CAST(nullif(regexp_extract(dir_name, 'year=([0-9]{{4}})', 1), '') AS INTEGER) AS year,
       fields[1] AS DEST_COUNTRY_NAME, fields[2] AS ORIGIN_COUNTRY_NAME, cnt AS "count"
FROM text_valid WHERE ok
"""

_JSON_RECORDS_SQL = r"""
json_src AS (
    SELECT file_name, line_no, line,
           regexp_full_match(line, '[\s\x{0B}\x{85}\p{Z}]*') AS blank,
           CASE WHEN json_valid(line) THEN line END AS j
    FROM summary_json_lines
), json_objects AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM json_src
), json_records AS (
    SELECT *,
           NOT blank AND o IS NOT NULL
           AND coalesce(len(json_keys(o)) = len(list_distinct(json_keys(o))), false)
           AND coalesce(json_type(o, '$.count') IN ('BIGINT', 'NULL')
                        OR (json_type(o, '$.count') = 'UBIGINT'
                            AND TRY_CAST(json_extract_string(o, '$.count') AS BIGINT) IS NOT NULL), true)
           AND coalesce(json_type(o, '$.DEST_COUNTRY_NAME') IN ('VARCHAR', 'NULL'), true)
           AND coalesce(json_type(o, '$.ORIGIN_COUNTRY_NAME') IN ('VARCHAR', 'NULL'), true) AS ok
    FROM json_objects
), json_fields AS (
    SELECT *,
           CASE WHEN ok THEN json_extract_string(o, '$.DEST_COUNTRY_NAME') END AS DEST_COUNTRY_NAME,
           CASE WHEN ok THEN json_extract_string(o, '$.ORIGIN_COUNTRY_NAME') END AS ORIGIN_COUNTRY_NAME,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(o, '$.count') AS BIGINT) END AS "count"
    FROM json_records
)
"""

SCAN_JSON_LINES_SQL = f"""WITH {_JSON_RECORDS_SQL}
SELECT file_name, line_no, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count"
FROM json_fields WHERE NOT blank
"""

JSON_VALID_RECORDS_SQL = f"""WITH {_JSON_RECORDS_SQL}
SELECT file_name, line_no,
       TRY_CAST(nullif(regexp_extract(file_name, '([0-9]{{4}})-summary', 1), '') AS INTEGER) AS year,
       DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count"
FROM json_fields WHERE ok
"""

ALL_SOURCES_DESTINATION_TOTALS_SQL = f"""WITH {_CSV_RECORDS_SQL}, {_TEXT_RECORDS_SQL.strip()}, {_JSON_RECORDS_SQL.strip()},
valid AS (
    SELECT 'csv' AS source, fields[1] AS DEST_COUNTRY_NAME, cnt AS "count" FROM csv_classes WHERE cls = 'valid'
    UNION ALL
    SELECT 'json', DEST_COUNTRY_NAME, "count" FROM json_fields WHERE ok
    UNION ALL
    SELECT 'text', fields[1], cnt FROM text_valid WHERE ok
)
SELECT source, DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS SumCounting, count(*) AS rows
FROM valid GROUP BY source, DEST_COUNTRY_NAME
"""


def reconcile_csv_json_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Routes whose valid records or flights differ between the CSV and the JSON summaries.

    Both landings are reduced in one grouped pass, without a join; null names are values of
    their own.
    """
    route = ("year", DEST, ORIGIN)
    csv = csv_lines.valid_csv_records(_csv(spark, input_dir)).select(*route, "count", F.lit(True).alias("csv"))
    json = json_lines.valid_json_records(_json(spark, input_dir)).select(
        "year", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in (DEST, ORIGIN)], "count", F.lit(False).alias("csv"))
    compared = csv.union(json).groupBy(*route).agg(
        F.count_if("csv").alias("csv_rows"), F.count_if(~F.col("csv")).alias("json_rows"),
        F.sum(F.when(F.col("csv"), F.col("count"))).alias("csv_count"), F.sum(F.when(~F.col("csv"), F.col("count"))).alias("json_count"))
    same = (F.col("csv_rows") == F.col("json_rows")) & F.col("csv_count").eqNullSafe(F.col("json_count"))
    return compared.where(~same)
