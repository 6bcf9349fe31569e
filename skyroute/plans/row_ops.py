"""Row-level jobs over the typed report lines: projections, powers, expansion, mapping.

None of these shuffles: each is a scan plus a projection (and a filter), so Spark
pipelines them in one generated stage and pushes the filters and the column list into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.functions.powers import power_list, register_power_functions
from skyroute.operators.partitioning import key_by
from skyroute.operators.transforms import expand_powers, route_label

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"


def scan_parquet_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report lines read from Parquet under the declared schema."""
    return tables.route_counts(spark, input_dir)


SCAN_PARQUET_COUNTS_SQL = """
SELECT * FROM route_counts
"""


def project_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Destination and origin of every line, repeated pairs kept."""
    return tables.route_counts(spark, input_dir).select(DEST, ORIGIN)


PROJECT_COLUMNS_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME FROM route_counts
"""


def project_exprs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aliased SQL expressions; the count feeds two output columns."""
    return tables.route_counts(spark, input_dir).selectExpr(
        "DEST_COUNTRY_NAME",
        "`count` AS counting",
        "CAST(`count` AS DOUBLE) AS count_double",
        "year",
    )


PROJECT_EXPRS_SQL = """
SELECT DEST_COUNTRY_NAME, "count" AS counting, CAST("count" AS DOUBLE) AS count_double, year
FROM route_counts
"""


def filter_after_project(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and its cube, filtered after the projection.

    Catalyst moves the null filter below the projection and into the scan
    (``PushedFilters: [IsNotNull(count)]``), so the rows equal those of filtering first.
    """
    register_power_functions(spark)
    projected = tables.route_counts(spark, input_dir).selectExpr(
        "`count`", "powerFunction(`count`, 3) AS countToPower3"
    )
    return projected.filter("`count` IS NOT NULL")


FILTER_AFTER_PROJECT_SQL = """
SELECT "count", pow(CAST("count" AS DOUBLE), 3.0) AS countToPower3
FROM route_counts WHERE "count" IS NOT NULL
"""


def sql_power_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube of every count through ``powerFunction`` called from SQL text."""
    register_power_functions(spark)
    return spark.sql(
        "SELECT `count`, powerFunction(`count`, 3) AS countToPower3 FROM {lines}",
        lines=tables.route_counts(spark, input_dir),
    )


SQL_POWER_FUNCTION_SQL = """
SELECT "count", pow(CAST("count" AS DOUBLE), 3.0) AS countToPower3 FROM route_counts
"""


def count_power_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line with ``[1, c, c^2]`` of its count (null count gives a null list).

    The list function is also registered as ``powerListFunction`` for SQL text; the job
    itself uses the same expression directly.
    """
    register_power_functions(spark)
    rc = tables.route_counts(spark, input_dir)
    return rc.select(DEST, ORIGIN, "count", power_list("count").alias("countPowerList"))


COUNT_POWER_LISTS_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count",
       CASE WHEN "count" IS NULL THEN NULL
            ELSE [1.0::DOUBLE, CAST("count" AS DOUBLE), CAST("count" AS DOUBLE) * CAST("count" AS DOUBLE)]
       END AS countPowerList
FROM route_counts
"""


def count_power_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three rows per line with a count: exponent 0, 1, 2 and the power."""
    rc = tables.route_counts(spark, input_dir)
    return expand_powers(rc, [DEST, ORIGIN], "count", "countPower", position="exponent")


COUNT_POWER_ROWS_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, CAST(e AS INTEGER) AS exponent,
       pow(CAST("count" AS DOUBLE), CAST(e AS DOUBLE)) AS countPower
FROM route_counts, (SELECT unnest([0, 1, 2]) AS e)
WHERE "count" IS NOT NULL
"""


def map_rows_route_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per line: ``origin -> dest`` label, year and count as a double."""
    rc = tables.route_counts(spark, input_dir)
    return rc.select(
        route_label(ORIGIN, DEST).alias("route"),
        "year",
        F.col("count").cast("double").alias("flights"),
    )


MAP_ROWS_ROUTE_LABEL_SQL = """
SELECT ORIGIN_COUNTRY_NAME || ' -> ' || DEST_COUNTRY_NAME AS route, year,
       CAST("count" AS DOUBLE) AS flights
FROM route_counts
"""


def key_by_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """``(key, value)`` pairs: the origin and the whole line (origin included)."""
    return key_by(tables.route_counts(spark, input_dir), ORIGIN)


PREVIEW_ROWS = 20


def preview_rows(spark: SparkSession, input_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """``n`` report lines for a quick look, in no particular order.

    A plain ``limit``: Spark reads partitions one after another until it has ``n`` rows,
    so the cost does not grow with the table.
    """
    return tables.route_counts(spark, input_dir).limit(n)
