"""Jobs that write route data back out: yearly CSV summaries, current-state upserts, ORC.

Every job writes into a fresh folder under the shared job folder (``spark.checkpoint.dir``)
and never deletes: reruns produce new folders or new versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute import tables
from skyroute.operators import commits, current_state
from skyroute.sources import files
from skyroute.workspace import materialize, run_dir

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"

# CSV layout of a yearly summary file: header line, comma separator, names quoted only when
# they hold a comma, quote or line break, inner quotes doubled, null as an empty field and
# the empty string as "", names never trimmed.
SUMMARY_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def yearly_route_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current-state count per (year, destination, origin): the grain of a yearly summary."""
    cur = current_state.latest_per_key(tables.route_counts(spark, input_dir))
    return cur.groupBy("year", DEST, ORIGIN).agg(F.sum("count").alias("count"))


def write_yearly_csv(df: DataFrame, path: str) -> None:
    """Write ``year, DEST, ORIGIN, count`` rows as one headed CSV file per ``year=`` folder.

    Rows are hash-partitioned by year first, so each year is written by exactly one task
    and its folder holds a single file.  The input is already aggregated to one row per
    route and year, so a year's file is bounded by the number of routes, not by traffic.
    """
    (
        df.repartition("year")
        .sortWithinPartitions("year", DEST, ORIGIN)
        .write.mode("errorifexists")
        .options(**SUMMARY_CSV_OPTIONS)
        .partitionBy("year")
        .csv(path)
    )


def read_yearly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read yearly summaries written by ``write_yearly_csv`` (header skipped)."""
    return (
        spark.read.schema(T.StructType([*tables.SUMMARY_SCHEMA.fields, T.StructField("year", T.IntegerType())]))
        .options(header="true", escape='"', multiLine="true", ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def export_yearly_summary_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the current route counts as one CSV summary per year; return the rows written.

    The aggregated rows are written once as Parquet and both the CSV export and the
    returned table read that copy, so the aggregation runs once.
    """
    base = run_dir(spark, "export_yearly_csv")
    rows = materialize(yearly_route_counts(spark, input_dir), f"{base}/rows")
    write_yearly_csv(rows, f"{base}/csv")
    return rows.select("year", DEST, ORIGIN, "count")


# Deliveries reported before this instant are merged first, the rest second; the cut only
# splits the work into two merges and does not change the merged result.
DEFAULT_MERGE_CUT = dt.datetime(2020, 1, 1)


def upsert_report_lines(
    spark: SparkSession, input_dir: str, cut: dt.datetime = DEFAULT_MERGE_CUT, target: str | None = None,
    buckets: int = current_state.DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the deliveries into the current-state table at ``target`` (default: a new one), in two merges.

    The later deliveries are merged first and the earlier ones second, so the second
    merge must keep the later versions it finds; the returned table is the target after
    both merges.
    """
    target = target or f"{run_dir(spark, 'upsert_report_lines')}/current"
    rc = tables.route_counts(spark, input_dir)
    is_later = F.coalesce(
        F.col("reported_at") >= F.lit(cut.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"),
        F.lit(False),
    )
    later = rc.where(is_later)
    earlier = rc.where(~is_later)
    current_state.merge_latest(spark, target, later, buckets=buckets)
    current_state.merge_latest(spark, target, earlier, buckets=buckets)
    return current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA)


def scan_orc_routes(spark: SparkSession, path: str) -> DataFrame:
    """Report lines stored as ORC, read with the declared schema (nothing inferred)."""
    return files.read_orc(spark, path, tables.ROUTE_COUNTS_SCHEMA)


def _merge_years(spark: SparkSession, input_dir: str, target: str, buckets: int) -> Iterator[tuple[int, current_state.Merge]]:
    """Merges each calendar year's deliveries into ``target``, in order, and tells what each merge did."""
    rc = tables.route_counts(spark, input_dir)
    for year, prepared in current_state.prepare_merges(spark, target, rc, F.year("reported_at"), buckets=buckets).items():
        start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        delivered = rc.where((F.col("reported_at") >= start) & (F.col("reported_at") < end))
        yield year, current_state.merge_latest(spark, target, delivered, buckets=buckets, prepared=prepared)


def yearly_delivery_merges(
    spark: SparkSession, input_dir: str, target: str | None = None, buckets: int = current_state.DEFAULT_BUCKETS
) -> DataFrame:
    """Merge each year's deliveries into the table at ``target`` and log what every run did.

    Returns ``delivery_year, inserted, replaced, target_rows, SumCounting``.  The years are run
    in order; a later call with the same ``target`` (default: a new one) goes on from there.
    The table's rows and flights are carried on from run to run by what each merge changed, which is
    read once for all runs.
    """
    target, log = target or f"{run_dir(spark, 'yearly_delivery_merges')}/current", []
    runs = list(_merge_years(spark, input_dir, target, buckets))
    changes, _ = current_state.changes_since(spark, target, tables.ROUTE_COUNTS_SCHEMA, 0, by_merge=True)
    signed = F.sum("sign"), F.sum(F.when(F.col("count").isNotNull(), F.col("sign"))), F.sum(F.col("count") * F.col("sign"))
    changed = {merge: [change or 0 for change in sums] for merge, *sums in changes.groupBy("merge").agg(*signed).collect()}
    own = [changed.pop(merge.name, [0, 0, 0]) for _, merge in runs]  # a run that changes nothing has no rows
    totals = [sum(sums) for sums in zip([0, 0, 0], *changed.values(), strict=True)]  # of the table before these runs
    for (year, merge), sums in zip(runs, own, strict=True):
        rows, counted, flights = totals = [total + change for total, change in zip(totals, sums, strict=True)]
        log.append((year, merge.inserted, merge.replaced, rows, flights if counted else None))
    return spark.createDataFrame(log, "delivery_year int, inserted bigint, replaced bigint, target_rows bigint, SumCounting bigint")


_TOTALS = "DEST_COUNTRY_NAME string, flights bigint, counted bigint, old_total bigint, new_total bigint"


def update_destination_totals(spark: SparkSession, lines: str, totals: str) -> DataFrame:
    """Bring the destination totals at ``totals`` up to date with the current-state table at ``lines``.

    Only what merges changed since the last update is read.  The commit that makes the new
    totals current also says which state of the lines they reflect, so an update that is lost
    half-way is simply made up for by the next.  Returns the totals that changed:
    ``DEST_COUNTRY_NAME, old_total, new_total``, null where no line has a count.
    """
    number, state = commits.latest(spark, totals)
    changes, reflected = current_state.changes_since(spark, lines, tables.ROUTE_COUNTS_SCHEMA, state.get("reflected", 0))
    changes = changes.groupBy(DEST).agg(
        F.sum(F.col("count") * F.col("sign")).alias("flights"), F.sum(F.when(F.col("count").isNotNull(), F.col("sign"))).alias("counted"))
    rows = changes.select(DEST, "flights", "counted", F.lit(None).cast("bigint").alias("old_total"))
    if number:
        held = spark.read.schema(_TOTALS).parquet(f"{totals}/{state['part']}")
        rows = rows.union(held.select(DEST, "flights", "counted", F.col("new_total").alias("old_total")))
    summed = rows.groupBy(DEST).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("flights", "counted")], F.max("old_total").alias("old_total"))
    part = f"part={uuid.uuid4().hex}"
    updated = materialize(summed.withColumn("new_total", F.when(F.col("counted") > 0, F.col("flights"))), f"{totals}/{part}")
    commits.commit(spark, totals, number + 1, {"part": part, "reflected": reflected})
    return updated.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(DEST, "old_total", "new_total")


def destination_total_updates(
    spark: SparkSession, input_dir: str, target: str | None = None, buckets: int = current_state.DEFAULT_BUCKETS
) -> DataFrame:
    """Merge each year's deliveries and publish the destination totals that every run changed.

    ``target`` (default: a new folder) keeps the merged lines in ``lines`` and the totals in
    ``totals``; a later call goes on from there.
    """
    target, published = target or run_dir(spark, "destination_total_updates"), []
    for year, _ in _merge_years(spark, input_dir, f"{target}/lines", buckets):
        changed = update_destination_totals(spark, f"{target}/lines", f"{target}/totals")
        published.append(changed.select(F.lit(year).alias("delivery_year"), "*"))
    none = spark.createDataFrame([], "delivery_year int, DEST_COUNTRY_NAME string, old_total bigint, new_total bigint")
    return reduce(DataFrame.union, published or [none])


DESTINATION_TOTAL_UPDATES_SQL = """
WITH runs AS (
    SELECT DISTINCT year(reported_at) AS run FROM route_counts
), state AS (
    SELECT run, arg_max(struct_pack(d := DEST_COUNTRY_NAME, c := "count"), reported_at) AS s
    FROM runs JOIN route_counts ON year(reported_at) <= run GROUP BY run, report_id, line_no
), totals AS (
    SELECT run, s.d AS dest, sum(s.c) AS total FROM state GROUP BY ALL
), grid AS (
    SELECT runs.run, d.dest, total, lag(total) OVER (PARTITION BY d.dest ORDER BY runs.run) AS old_total
    FROM runs CROSS JOIN (SELECT DISTINCT dest FROM totals) AS d
    LEFT JOIN totals AS t ON t.run = runs.run AND t.dest IS NOT DISTINCT FROM d.dest
)
SELECT run AS delivery_year, dest AS DEST_COUNTRY_NAME, CAST(old_total AS BIGINT) AS old_total, CAST(total AS BIGINT) AS new_total
FROM grid WHERE total IS DISTINCT FROM old_total
"""
