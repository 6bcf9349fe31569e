"""Command line: run one job as a standalone Spark application.

    python -m skyroute run JOB INPUT_DIR [--target PATH] [--output PATH] [--show N]
    python -m skyroute totals [--csv PATH] [--json PATH] [--text PATH]
    python -m skyroute publish INPUT_DIR TARGET_DIR [--csv PATH] [--json PATH]
    python -m skyroute ingest-stream {csv,json} LANDING_DIR TARGET_DIR
    python -m skyroute totals-stream LANDING_DIR TARGET_DIR
    python -m skyroute list

``INPUT_DIR`` is the folder holding the tables (``route_counts.parquet``, ...).  Jobs that
ingest, merge or lay out rows keep their table in ``--target`` and go on from what it holds.
``totals`` and ``publish`` read delivered files by path or pattern; the latter spells countries
as the list in ``INPUT_DIR`` does.  With
``--output`` the result is written there as Parquet (the folder must not exist yet);
otherwise the first ``--show`` rows are printed.  Master, memory and the shared
``spark.checkpoint.dir`` come from ``spark-submit`` or the Spark defaults file.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from skyroute.jobs import JOBS


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"skyroute-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyroute")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("input_dir")
    run.add_argument("--target")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    files = sub.add_parser("totals", help="total delivered files per format and year")
    for kind in ("csv", "json", "text"):
        files.add_argument(f"--{kind}")
    clean = sub.add_parser("publish", help="write clean yearly summaries of delivered files")
    clean.add_argument("input_dir")
    clean.add_argument("target_dir")
    for kind in ("csv", "json"):
        clean.add_argument(f"--{kind}")
    ing = sub.add_parser("ingest-stream", help="ingest newly landed summary files")
    ing.add_argument("format", choices=["csv", "json"])
    ing.add_argument("landing_dir")
    ing.add_argument("target_dir")
    tot = sub.add_parser("totals-stream", help="update running destination totals")
    tot.add_argument("landing_dir")
    tot.add_argument("target_dir")
    sub.add_parser("list", help="list the batch jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "run":
        spark = _session(args.job)
        kept = {"target": args.target} if args.target else {}
        result = JOBS[args.job](spark, args.input_dir, **kept)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    if args.command == "totals":
        from skyroute.plans.delivered import delivered_yearly_totals

        delivered_yearly_totals(_session("totals"), args.csv, args.json, args.text).orderBy("source", "year").show(1000)
        return 0
    if args.command == "publish":
        from skyroute import tables
        from skyroute.plans.publish import publish_clean_summaries

        spark = _session("publish")
        publish_clean_summaries(spark, tables.countries(spark, args.input_dir), args.target_dir, args.csv, args.json)
        return 0
    if args.command == "ingest-stream":
        from skyroute.streaming import ingest

        spark = _session(f"ingest-{args.format}")
        run_ingest = ingest.ingest_csv_stream if args.format == "csv" else ingest.ingest_json_stream
        t = args.target_dir.rstrip("/")
        run_ingest(spark, args.landing_dir, f"{t}/ingested", f"{t}/_checkpoint")
        return 0
    if args.command == "totals-stream":
        from skyroute.streaming import aggregates

        spark = _session("totals")
        t = args.target_dir.rstrip("/")
        totals = aggregates.running_totals(
            aggregates.read_route_stream(spark, args.landing_dir), ["DEST_COUNTRY_NAME"], "count"
        )
        aggregates.run_update_log(totals, ["DEST_COUNTRY_NAME"], f"{t}/totals_log", f"{t}/_checkpoint", "destination_totals")
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
