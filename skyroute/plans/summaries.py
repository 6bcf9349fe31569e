"""Reports that summarise report lines at several levels, over time, and against what is usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.operators import current_state
from skyroute.workspace import materialize, run_dir

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"

# The current state of every report line, as a DuckDB table expression.
_CURRENT_SQL = """(
    SELECT * FROM route_counts QUALIFY row_number() OVER (PARTITION BY report_id, line_no ORDER BY reported_at DESC) = 1
)"""


def region_country_year_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inbound flights and distinct origins by region, country and year, with all subtotals.

    Lines are reduced to one row per country, year and origin before the levels are formed, so
    what is repeated for each level grows with the routes, not with the deliveries.  ``level``
    tells a subtotal from a group whose region is null.
    """
    lines = current_state.latest_per_key(tables.route_counts(spark, input_dir))
    countries = tables.countries(spark, input_dir).select("country_name", "region")
    flown = lines.groupBy(DEST, "year", ORIGIN).agg(F.sum("count").alias("count"))
    named = flown.join(countries, flown[DEST] == countries["country_name"]).select("region", "country_name", "year", ORIGIN, "count")
    levels = {0: "country_year", 1: "country", 2: "region_year", 3: "region", 6: "year", 7: "all"}
    left_out = F.grouping_id("region", "country_name", "year")
    sets = [["region", "country_name", "year"], ["region", "country_name"], ["region", "year"], ["region"], ["year"], []]
    totals = named.groupingSets([[F.col(c) for c in s] for s in sets], "region", "country_name", "year").agg(
        left_out.alias("left_out"), F.sum("count").alias("total_count"), F.count_distinct(ORIGIN).alias("origins"))
    level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])[F.col("left_out").cast("int")]
    return totals.select(level.alias("level"), "region", "country_name", "year", "total_count", "origins")


REGION_COUNTRY_YEAR_SUBTOTALS_SQL = f"""
WITH named AS (
    SELECT region, country_name, year, "count", ORIGIN_COUNTRY_NAME AS origin
    FROM {_CURRENT_SQL} JOIN countries ON country_name = DEST_COUNTRY_NAME
), levels AS (
    SELECT 'country_year' AS level, region, country_name, year, "count", origin FROM named
    UNION ALL SELECT 'country', region, country_name, NULL, "count", origin FROM named
    UNION ALL SELECT 'region_year', region, NULL, year, "count", origin FROM named
    UNION ALL SELECT 'region', region, NULL, NULL, "count", origin FROM named
    UNION ALL SELECT 'year', NULL, NULL, year, "count", origin FROM named
    UNION ALL SELECT 'all', NULL, NULL, NULL, "count", origin FROM named
)
SELECT level, region, country_name, year, CAST(sum("count") AS BIGINT) AS total_count, count(DISTINCT origin) AS origins
FROM levels GROUP BY level, region, country_name, year
"""


def year_totals_by_month_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report lines and flights of each reporting year as they stood at every month's end.

    A delivery changes the state by its own values less those of the delivery it replaces (a
    repeated one by nothing).  These changes are added up per month and year, and running
    totals over the months give every past state in one pass, without rebuilding any.
    """
    line = Window.partitionBy(*current_state.LINE_KEY).orderBy(current_state.VERSION_COLUMN)
    month = F.trunc("reported_at", "month").alias("month")
    lines = tables.route_counts(spark, input_dir).select(*current_state.LINE_KEY, "year", "count", "reported_at")
    changes = lines.select(month, "year", "count", F.lag(F.struct("year", "count")).over(line).alias("old"))

    def change(year: Column, count: Column, sign: int) -> Column:
        return F.struct(
            year.alias("year"), F.lit(sign).alias("lines"), (count * sign).alias("flights"),
            F.when(count.isNotNull(), sign).otherwise(0).alias("counted"))

    both = F.array(change(F.col("year"), F.col("count"), 1), F.when(F.col("old").isNotNull(), change(F.col("old.year"), F.col("old.count"), -1)))
    by_month = changes.select("month", F.inline(F.array_compact(both))).groupBy("month", "year").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "flights", "counted")]).alias("by_month")
    months = lines.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    starts = by_month.groupBy("year").agg(F.min("month").alias("first"))
    dates = starts.join(F.broadcast(months), F.col("month") >= F.col("first")).select("month", "year")
    so_far = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = dates.join(by_month, ["month", "year"], "left").select(
        F.last_day("month").alias("as_of"), "year", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "flights", "counted")])
    return totals.where("lines > 0").select(
        "as_of", "year", F.col("lines").alias("report_lines"), F.when(F.col("counted") > 0, F.col("flights")).alias("SumCounting"))


YEAR_TOTALS_BY_MONTH_END_SQL = """
WITH dates AS (
    SELECT last_day(m) AS as_of FROM (SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(reported_at)) FROM route_counts)::TIMESTAMP,
        (SELECT date_trunc('month', max(reported_at)) FROM route_counts)::TIMESTAMP, INTERVAL 1 MONTH)) AS m)
), state AS (
    SELECT as_of, arg_max(year, reported_at) AS year, arg_max(struct_pack(c := "count"), reported_at).c AS "count"
    FROM dates JOIN route_counts ON reported_at < as_of + INTERVAL 1 DAY GROUP BY as_of, report_id, line_no
)
SELECT as_of, year, count(*) AS report_lines, CAST(sum("count") AS BIGINT) AS SumCounting FROM state GROUP BY as_of, year
"""


def store_route_sketches(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Write one row per reporting year to ``target``: a mergeable sketch of its distinct routes."""
    both = F.col(DEST).isNotNull() & F.col(ORIGIN).isNotNull()
    route = F.when(both, F.xxhash64(DEST, ORIGIN))
    years = tables.route_counts(spark, input_dir).groupBy("year").agg(F.hll_sketch_agg(route, 14).alias("routes"))
    return materialize(years, target)


def routes_in_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct routes for every span of the years that ``sketches`` holds.

    Only the sketches are read: the spans of a few dozen years are listed, and each merges its own.
    """
    years = sorted(r.year for r in sketches.select("year").collect())
    spans = [(first, last, year) for i, first in enumerate(years) for j, last in enumerate(years[i:], i) for year in years[i:j + 1]]
    listed = sketches.sparkSession.createDataFrame(spans, "first_year int, last_year int, year int")
    return listed.join(sketches, "year").groupBy("first_year", "last_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"))


def routes_by_year_span(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Distinct routes flown in any span of years, from one sketch per year stored at ``target``."""
    return routes_in_spans(store_route_sketches(spark, input_dir, target or f"{run_dir(spark, 'route_sketches')}/years"))


ROUTES_BY_YEAR_SPAN_SQL = """
WITH years AS (SELECT DISTINCT year FROM route_counts),
flown AS (
    SELECT DISTINCT year, DEST_COUNTRY_NAME AS d, ORIGIN_COUNTRY_NAME AS o FROM route_counts
    WHERE DEST_COUNTRY_NAME IS NOT NULL AND ORIGIN_COUNTRY_NAME IS NOT NULL
)
SELECT a.year AS first_year, b.year AS last_year, count(DISTINCT (d, o)) FILTER (d IS NOT NULL) AS exact_routes
FROM years a JOIN years b ON a.year <= b.year LEFT JOIN flown ON flown.year BETWEEN a.year AND b.year
GROUP BY a.year, b.year
"""

# A count this many times its route's median has probably gained digits.
OVERSIZED = 100


def oversized_route_counts(spark: SparkSession, input_dir: str, times: int = OVERSIZED) -> DataFrame:
    """Report lines whose count is more than ``times`` the median count of their route.

    Medians come from how often each count occurs on a route, in order of size: a busy route is
    sorted as a stream and never held as a list.  Only the counts found too large meet the lines.
    Both are written to the shared job folder: the lines, which are read twice, are worked out once,
    and the counts have a known size, so a few of them are sent to the lines and not the reverse.
    """
    base = run_dir(spark, "oversized_route_counts")
    latest = current_state.latest_per_key(tables.route_counts(spark, input_dir).repartition("report_id"))
    latest = latest.where(F.col(DEST).isNotNull() & F.col(ORIGIN).isNotNull() & F.col("count").isNotNull()).drop("reported_at")
    lines = materialize(latest, f"{base}/lines")
    counts = lines.groupBy(DEST, ORIGIN, "count").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(DEST, ORIGIN)
    rising = route.orderBy("count")
    placed = counts.withColumns({"last": F.sum("n").over(rising), "all": F.sum("n").over(route.orderBy("count").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})

    def value_at(place: Column) -> Column:
        here = (F.col("last") >= place) & (F.col("last") - F.col("n") < place)
        return F.max(F.when(here, F.col("count"))).over(rising)

    middle = (value_at(F.floor((F.col("all") + 1) / 2)) + value_at(F.floor(F.col("all") / 2) + 1)) / 2
    large = placed.withColumn("usual_count", middle).where((F.col("usual_count") > 0) & (F.col("count") > times * F.col("usual_count")))
    large = materialize(large.select(DEST, ORIGIN, "count", "usual_count"), f"{base}/large")
    return lines.join(large, [DEST, ORIGIN, "count"]).select(
        "report_id", "line_no", "year", DEST, ORIGIN, "count", "usual_count")


OVERSIZED_ROUTE_COUNTS_SQL = f"""
WITH lines AS (
    SELECT * FROM {_CURRENT_SQL} WHERE DEST_COUNTRY_NAME IS NOT NULL AND ORIGIN_COUNTRY_NAME IS NOT NULL
), usual AS (
    SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, CAST(median("count") AS DOUBLE) AS usual_count FROM lines GROUP BY ALL
)
SELECT report_id, line_no, year, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count", usual_count
FROM lines JOIN usual USING (DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME)
WHERE usual_count > 0 AND "count" > 100 * usual_count
"""
