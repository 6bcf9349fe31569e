"""Reports over the typed report lines (``route_counts``) and the country list.

Each job is a function of ``(spark, input_dir)`` returning a DataFrame.  Where the result
can be stated exactly in SQL, a DuckDB query over the same tables (registered as views
under their table names) is kept beside the job as ``<JOB>_SQL``; the test suite checks
the job against it.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.functions.names import name_match_key
from skyroute.operators import aggregates, current_state, mean_state, validation
from skyroute.operators.transforms import lookup_join

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"


def distinct_destinations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact number of distinct non-null destination spellings."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.distinct_count(rc, DEST, "distinct_destinations")


DISTINCT_DESTINATIONS_SQL = """
SELECT count(DISTINCT DEST_COUNTRY_NAME) AS distinct_destinations FROM route_counts
"""


def destination_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total flights per destination spelling (null its own group), every row counted."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.group_sum(rc, [DEST], "count", "SumCounting")


DESTINATION_TOTALS_SQL = """
SELECT DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS SumCounting
FROM route_counts GROUP BY DEST_COUNTRY_NAME
"""


def destination_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean count per destination over rows with a count."""
    rc = tables.route_counts(spark, input_dir).where(F.col("count").isNotNull())
    return aggregates.group_mean(rc, [DEST], "count", "mean_count")


DESTINATION_MEANS_SQL = """
SELECT DEST_COUNTRY_NAME, avg(CAST("count" AS DOUBLE)) AS mean_count
FROM route_counts WHERE "count" IS NOT NULL GROUP BY DEST_COUNTRY_NAME
"""


def destination_means_null_as_zero(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean count per destination where a null count is a row adding zero."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.group_mean(rc, [DEST], "count", "mean_count", nulls="zero")


DESTINATION_MEANS_NULL_AS_ZERO_SQL = """
SELECT DEST_COUNTRY_NAME, avg(coalesce(CAST("count" AS DOUBLE), 0.0)) AS mean_count
FROM route_counts GROUP BY DEST_COUNTRY_NAME
"""


def destination_mean_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean per destination from per-split (count, total) states merged by adding."""
    rc = tables.route_counts(spark, input_dir)
    return mean_state.mean_states(rc, [DEST], "count")


DESTINATION_MEAN_STATES_SQL = """
SELECT DEST_COUNTRY_NAME,
       CAST(count(*) AS DOUBLE) AS state_count,
       sum(CAST("count" AS DOUBLE)) AS state_total,
       sum(CAST("count" AS DOUBLE)) / count(*) AS mean_count
FROM route_counts WHERE "count" IS NOT NULL GROUP BY DEST_COUNTRY_NAME
"""


def destination_year_means_sql(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean per (year, destination) through ``aggMean`` called from SQL text."""
    rc = tables.route_counts(spark, input_dir)
    return mean_state.grouped_mean_sql(spark, rc, ["year", DEST], "count")


DESTINATION_YEAR_MEANS_SQL_SQL = """
SELECT year, DEST_COUNTRY_NAME, avg(CAST("count" AS DOUBLE)) AS mean_count
FROM route_counts WHERE "count" IS NOT NULL GROUP BY year, DEST_COUNTRY_NAME
"""


def destination_traffic_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total and mean count per destination over rows with a count."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.sum_and_mean(rc, [DEST], "count", "total_cnt", "mean_cnt")


DESTINATION_TRAFFIC_SUMMARY_SQL = """
SELECT DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS total_cnt,
       sum(CAST("count" AS DOUBLE)) / count(*) AS mean_cnt
FROM route_counts WHERE "count" IS NOT NULL GROUP BY DEST_COUNTRY_NAME
"""


def route_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total flights and rows per (destination, origin) pair over every row."""
    rc = tables.route_counts(spark, input_dir)
    return rc.groupBy(DEST, ORIGIN).agg(
        F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("rows")
    )


ROUTE_TOTALS_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME,
       CAST(sum("count") AS BIGINT) AS total_count, count(*) AS rows
FROM route_counts GROUP BY DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME
"""


def current_route_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report lines reduced to their latest delivery (one row per report line).

    Rows are placed by report first, so picking the latest and later steps per report move none again.
    """
    return current_state.latest_per_key(tables.route_counts(spark, input_dir).repartition("report_id"))


# The current state of route_counts as a DuckDB relation, shared by the SQL below.
_CURRENT_SQL = """
(SELECT * FROM route_counts
 QUALIFY row_number() OVER (PARTITION BY report_id, line_no ORDER BY reported_at DESC) = 1)
"""


def route_year_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights and contributing reports per (year, destination, origin) in the current state."""
    cur = current_route_counts(spark, input_dir)
    # Distinct reports are counted in two grouped steps: per report, where the rows already are,
    # and then per route, partially aggregated.
    per_report = cur.groupBy("year", DEST, ORIGIN, "report_id").agg(F.sum("count").alias("_s"))
    return per_report.groupBy("year", DEST, ORIGIN).agg(
        F.sum("_s").alias("count"), F.count(F.lit(1)).alias("reports")
    )


ROUTE_YEAR_TOTALS_SQL = f"""
SELECT year, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME,
       CAST(sum("count") AS BIGINT) AS "count", count(DISTINCT report_id) AS reports
FROM {_CURRENT_SQL} GROUP BY year, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME
"""


def current_destination_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights per (year, destination) after restatements replace earlier deliveries."""
    cur = current_route_counts(spark, input_dir)
    return cur.groupBy("year", DEST).agg(F.sum("count").alias("SumCounting"))


CURRENT_DESTINATION_TOTALS_SQL = f"""
SELECT year, DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS SumCounting
FROM {_CURRENT_SQL} GROUP BY year, DEST_COUNTRY_NAME
"""


def country_traffic_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Outbound, inbound and net flights per country name, from both ends of each line."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.inbound_outbound(rc, ORIGIN, DEST, "count")


COUNTRY_TRAFFIC_BALANCE_SQL = """
WITH ends AS (
    SELECT ORIGIN_COUNTRY_NAME AS country_name, "count" AS o, NULL::BIGINT AS i FROM route_counts
    UNION ALL
    SELECT DEST_COUNTRY_NAME, NULL::BIGINT, "count" FROM route_counts
)
SELECT country_name,
       CAST(coalesce(sum(o), 0) AS BIGINT) AS outbound,
       CAST(coalesce(sum(i), 0) AS BIGINT) AS inbound,
       CAST(coalesce(sum(o), 0) - coalesce(sum(i), 0) AS BIGINT) AS net
FROM ends WHERE country_name IS NOT NULL GROUP BY country_name
"""

TOP_K = 10


def top_destinations_by_total(spark: SparkSession, input_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` destinations with the largest totals, ties broken by name, ranked from 1.

    Totals are a partial aggregate; the top ``k`` are taken with a bounded per-task
    top-k (``TakeOrderedAndProject``), so only ``k`` rows per task reach the final merge.
    """
    rc = tables.route_counts(spark, input_dir).where(F.col(DEST).isNotNull())
    totals = rc.groupBy(DEST).agg(F.sum("count").alias("total")).where(F.col("total").isNotNull())
    top = totals.orderBy(F.col("total").desc(), F.col(DEST).asc()).limit(k)
    order = Window.orderBy(F.col("total").desc(), F.col(DEST).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), DEST, "total")


TOP_DESTINATIONS_BY_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, DEST_COUNTRY_NAME) AS INTEGER) AS rank,
       DEST_COUNTRY_NAME, total
FROM (SELECT DEST_COUNTRY_NAME, CAST(sum("count") AS BIGINT) AS total
      FROM route_counts WHERE DEST_COUNTRY_NAME IS NOT NULL
      GROUP BY DEST_COUNTRY_NAME HAVING sum("count") IS NOT NULL)
ORDER BY total DESC, DEST_COUNTRY_NAME LIMIT 10
"""


def region_traffic_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inbound flights per region of the destination, matched by exact canonical name.

    Lines are totalled per destination first, so the join sees one row per spelling.
    """
    rc = tables.route_counts(spark, input_dir)
    per_dest = rc.where(F.col(DEST).isNotNull()).groupBy(DEST).agg(F.sum("count").alias("_total"))
    ctry = tables.countries(spark, input_dir)
    joined = per_dest.join(ctry, per_dest[DEST] == ctry["country_name"])
    return joined.groupBy("region").agg(
        F.sum("_total").alias("total_count"), F.count_distinct("country_name").alias("destinations")
    )


REGION_TRAFFIC_TOTALS_SQL = """
SELECT c.region, CAST(sum(r."count") AS BIGINT) AS total_count,
       count(DISTINCT c.country_name) AS destinations
FROM route_counts r JOIN countries c ON r.DEST_COUNTRY_NAME = c.country_name
GROUP BY c.region
"""


def approx_distinct_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct (destination, origin) pairs with both names."""
    rc = tables.route_counts(spark, input_dir)
    return rc.agg(aggregates.approx_distinct([DEST, ORIGIN]).cast("bigint").alias("approx_routes"))


def approx_count_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of counts per destination."""
    rc = tables.route_counts(spark, input_dir).where(F.col("count").isNotNull())
    agg = rc.groupBy(DEST).agg(
        F.count(F.lit(1)).alias("rows"),
        aggregates.approx_percentiles("count", [0.5, 0.9]).alias("_p"),
    )
    return agg.select(DEST, "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def group_counts_by_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every count of each origin as one ascending list (nulls first), with the row count."""
    rc = tables.route_counts(spark, input_dir)
    return aggregates.sorted_values_per_key(rc, ORIGIN, "count", "counts")


GROUP_COUNTS_BY_ORIGIN_SQL = """
SELECT ORIGIN_COUNTRY_NAME, list("count" ORDER BY "count" ASC NULLS FIRST) AS counts,
       count(*) AS rows
FROM route_counts GROUP BY ORIGIN_COUNTRY_NAME
"""


def unknown_country_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Names used as destination or origin that are not an exact canonical spelling."""
    rc = tables.route_counts(spark, input_dir)
    ctry = tables.countries(spark, input_dir)
    return validation.unknown_names(rc, ctry, DEST, ORIGIN)


UNKNOWN_COUNTRY_NAMES_SQL = """
WITH ends AS (
    SELECT DEST_COUNTRY_NAME AS name, 1 AS d, 0 AS o FROM route_counts
    UNION ALL
    SELECT ORIGIN_COUNTRY_NAME, 0, 1 FROM route_counts
)
SELECT name, CAST(sum(d) AS BIGINT) AS dest_rows, CAST(sum(o) AS BIGINT) AS origin_rows
FROM ends
WHERE name IS NOT NULL AND name NOT IN (SELECT country_name FROM countries)
GROUP BY name
"""


def report_restatement_diffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report lines whose count changed between the first and the latest delivery."""
    rc = tables.route_counts(spark, input_dir)
    return current_state.restatement_diffs(rc, carry=[DEST, ORIGIN])


REPORT_RESTATEMENT_DIFFS_SQL = """
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY report_id, line_no ORDER BY reported_at) AS f,
           row_number() OVER (PARTITION BY report_id, line_no ORDER BY reported_at DESC) AS l
    FROM route_counts
)
SELECT a.report_id, a.line_no,
       a.reported_at AS first_reported_at, b.reported_at AS last_reported_at,
       a."count" AS first_count, b."count" AS last_count,
       b.DEST_COUNTRY_NAME, b.ORIGIN_COUNTRY_NAME
FROM ranked a JOIN ranked b ON a.report_id = b.report_id AND a.line_no = b.line_no
WHERE a.f = 1 AND b.l = 1 AND a.reported_at <> b.reported_at
  AND a."count" IS DISTINCT FROM b."count"
"""


def dedupe_report_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """One copy of every distinct report-line row (duplicate deliveries collapse)."""
    return current_state.distinct_rows(tables.route_counts(spark, input_dir))


DEDUPE_REPORT_LINES_SQL = """
SELECT DISTINCT * FROM route_counts
"""


def lookup_expand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every report line fetched by its destination's canonical country row."""
    ctry = tables.countries(spark, input_dir)
    rc = tables.route_counts(spark, input_dir)
    joined = lookup_join(ctry, rc, "country_name", DEST)
    return joined.select(
        "country_name", "country_code", "region",
        "report_id", "line_no", "year", ORIGIN, "count", "reported_at",
    )


LOOKUP_EXPAND_SQL = """
SELECT c.country_name, c.country_code, c.region, r.report_id, r.line_no, r.year,
       r.ORIGIN_COUNTRY_NAME, r."count", r.reported_at
FROM countries c JOIN route_counts r ON c.country_name = r.DEST_COUNTRY_NAME
"""


def canonical_destination_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights per canonical destination country, folding variant spellings onto it.

    A spelling matches a country when both have the same match key (Unicode composition,
    white space collapsed and trimmed, case folded; see ``skyroute.functions.names``).
    Totals are computed per raw spelling first, so the key - which needs a Python worker
    for the composition step - is computed once per distinct spelling.  Each key maps to
    one country (the smallest name if two canonical names share a key).  Spellings that
    match no country, junk included, are reported under a null ``country_name``; rows
    without a destination are left out.
    """
    rc = tables.route_counts(spark, input_dir).where(F.col(DEST).isNotNull())
    per_spelling = rc.groupBy(DEST).agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    keyed = per_spelling.withColumn("_key", name_match_key(F.col(DEST)))
    ctry = tables.countries(spark, input_dir)
    canon = (
        ctry.select(name_match_key(F.col("country_name")).alias("_key"),
                    F.struct("country_name", "region").alias("_c"))
        .groupBy("_key")
        .agg(F.min("_c").alias("_c"))
        .select("_key", "_c.country_name", "_c.region")
    )
    joined = keyed.join(canon, "_key", "left")
    return joined.groupBy("country_name", "region").agg(
        F.sum("_total").alias("total_count"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("spellings"),
    )


def route_year_over_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current-state flights per route and year with the previous reported year's flights.

    Routes are totalled per year first (partially aggregated), then a window per route,
    ordered by year, reads the previous row: each window partition holds one row per year
    of one route, so even the busiest route's partition stays small.  ``prev_year`` is the
    closest earlier year the route was reported; ``change`` is null when either count is.
    """
    cur = current_route_counts(spark, input_dir)
    yearly = cur.groupBy(DEST, ORIGIN, "year").agg(F.sum("count").alias("count"))
    route = Window.partitionBy(DEST, ORIGIN).orderBy("year")
    return yearly.select(
        DEST,
        ORIGIN,
        "year",
        "count",
        F.lag("year").over(route).alias("prev_year"),
        F.lag("count").over(route).alias("prev_count"),
    ).withColumn("change", F.col("count") - F.col("prev_count"))


ROUTE_YEAR_OVER_YEAR_SQL = f"""
WITH yearly AS (
    SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, year, CAST(sum("count") AS BIGINT) AS "count"
    FROM {_CURRENT_SQL} GROUP BY DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, year
)
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, year, "count",
       lag(year) OVER w AS prev_year, lag("count") OVER w AS prev_count,
       "count" - lag("count") OVER w AS change
FROM yearly
WINDOW w AS (PARTITION BY DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME ORDER BY year)
"""


def origin_count_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often each origin reported each count: the bounded form of a list of all its counts."""
    rc = tables.route_counts(spark, input_dir)
    return rc.groupBy(ORIGIN, "count").agg(F.count(F.lit(1)).alias("rows"))


ORIGIN_COUNT_HISTOGRAMS_SQL = """
SELECT ORIGIN_COUNTRY_NAME, "count", count(*) AS rows FROM route_counts GROUP BY ALL
"""


def report_line_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each report line with the period in which it was valid.

    A delivery that repeats the one before it begins no version, so repeated rows need no
    separate removal.  ``valid_to`` is null for the version that still holds.

    Lines move in blocks of neighbours.  These share most of their values, so they take less room on the
    way, and a report with very many lines is still spread over all tasks.
    """
    line = Window.partitionBy("report_id", "block", "line_no").orderBy("reported_at")
    repeated = [F.col(c).eqNullSafe(F.lag(c).over(line)) for c in ("year", DEST, ORIGIN, "count")]
    changed = (F.row_number().over(line) == 1) | ~reduce(and_, repeated)
    # A fixed number of tasks: chosen by what the rows take on the way, there would be too few for what they take in memory.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = tables.route_counts(spark, input_dir).withColumn("block", F.shiftright("line_no", 5)).repartition(tasks, "report_id", "block")
    begun = lines.withColumn("begins", changed).where("begins")
    return begun.select(
        "report_id", "line_no", "year", DEST, ORIGIN, "count",
        F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(line).alias("valid_to"))


REPORT_LINE_HISTORY_SQL = """
WITH compared AS (
  SELECT DISTINCT * FROM route_counts
), marked AS (
  SELECT *, lag(reported_at) OVER w IS NULL OR year IS DISTINCT FROM lag(year) OVER w
    OR DEST_COUNTRY_NAME IS DISTINCT FROM lag(DEST_COUNTRY_NAME) OVER w
    OR ORIGIN_COUNTRY_NAME IS DISTINCT FROM lag(ORIGIN_COUNTRY_NAME) OVER w
    OR "count" IS DISTINCT FROM lag("count") OVER w AS begins
  FROM compared WINDOW w AS (PARTITION BY report_id, line_no ORDER BY reported_at)
)
SELECT report_id, line_no, year, DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, "count", reported_at AS valid_from,
  lead(reported_at) OVER (PARTITION BY report_id, line_no ORDER BY reported_at) AS valid_to
FROM marked WHERE begins
"""


# How many earlier results `hub_ranks` combines.
_REMEMBERED = 4


def hub_ranks(links: DataFrame, damping: float = 0.85, error: float = 5e-5, rounds: int = 5) -> DataFrame:
    """Ranks the names of ``links`` (``origin``, ``dest``, ``weight``): ``country_name, hub_rank``.

    In each round every name gets a fixed score and hands its own on along its links, by their
    share of the weight that leaves it.  What names without a link out keep would be spread
    evenly, like the fixed score, so scaling the scores to a sum of one accounts for it.
    ``rounds`` are planned together between checkpoints.  From one checkpoint to the next,
    scores swing where traffic goes to one large market and back.  The next rounds therefore start
    from the mix of the last few results whose changes cancel out best (Anderson acceleration).
    They end when the distance still to go, which the last change bounds, is below ``error`` of
    the smallest possible score.
    """
    leaving = links.groupBy("origin").agg(F.sum("weight").alias("total"))
    shares = links.join(leaving, "origin").select("origin", "dest", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    names = shares.select(F.explode(F.array("origin", "dest")).alias("name")).distinct().checkpoint()
    none = F.array().cast("array<double>")
    scores = names.select("name", F.lit(1 / (1 - damping)).alias("score"), none.alias("results"), none.alias("changes"))
    left, kept = damping**rounds, 0
    while True:
        new = scores.select("name", "score")
        for _ in range(rounds):
            given = shares.join(new, F.col("origin") == F.col("name")).groupBy("dest").agg(F.sum(F.col("score") * F.col("share")).alias("given"))
            new = names.join(given, F.col("name") == F.col("dest"), "left").select("name", (1 + damping * F.coalesce("given", F.lit(0.0))).alias("score"))
        before, kept = scores.withColumnRenamed("score", "before"), min(kept + 1, _REMEMBERED)
        done = new.join(before, "name").select(
            "name", F.slice(F.concat(F.array("score"), "results"), 1, kept).alias("results"),
            F.slice(F.concat(F.array(F.col("score") - F.col("before")), "changes"), 1, kept).alias("changes")).checkpoint()
        products = [F.sum(F.get("changes", F.lit(i)) * F.get("changes", F.lit(j))) for i in range(kept) for j in range(kept)]
        change, whole, *products = done.agg(F.sum(F.abs(F.get("changes", F.lit(0)))), F.sum(F.get("results", F.lit(0))), *products).first()
        if (change or 0.0) * left / (1 - left) <= error:
            return done.select(F.col("name").alias("country_name"), (F.get("results", F.lit(0)) / (whole or 1.0)).alias("hub_rank"))
        products = np.reshape(products, (kept, kept))
        size = np.sqrt(np.diag(products))
        mix = np.linalg.pinv(products / np.outer(size, size), 1e-12, hermitian=True) @ (1 / size) / size
        mixed = [F.get("results", F.lit(i)) * float(m) for i, m in enumerate(mix / mix.sum())]
        scores = done.withColumn("score", reduce(add, mixed))


def country_hub_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Countries by how much traffic reaches them from countries that themselves rank high."""
    current = current_state.latest_per_key(tables.route_counts(spark, input_dir))
    links = current.where(F.col(ORIGIN) != F.col(DEST)).groupBy(F.col(ORIGIN).alias("origin"), F.col(DEST).alias("dest")).agg(F.sum("count").alias("weight"))
    return hub_ranks(links.where("weight > 0"))
