"""Streaming ingest and running totals survive stops and restarts without loss or repeats."""

import datetime as dt

import pytest

from skyroute import tables
from skyroute.plans import ingest as batch_ingest
from skyroute.sources import csv_lines
from skyroute.streaming.ingest import ingest_csv_stream
from tests.support import bag

T = dt.datetime(2020, 5, 1)

# Made-up landed CSV files: a header, a quoted name, a malformed line and a blank line.
FILE_A = [
    ("landing/csv/feed/2014-summary-a.csv", 1, "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count", T),
    ("landing/csv/feed/2014-summary-a.csv", 2, '"Cove, East",Avalon,5', T),
    ("landing/csv/feed/2014-summary-a.csv", 3, "Avalon,Brill,n/a", T),
    ("landing/csv/feed/2014-summary-a.csv", 4, "", T),
]
FILE_B = [
    ("landing/csv/feed/2015-summary-b.csv", 1, "Brill,Avalon,7\r", T),
    ("landing/csv/feed/2015-summary-b.csv", 2, "Brill,Avalon,7\r", T),
    ("landing/csv/feed/2015-summary-b.csv", 3, ",Avalon,", T),
]


def test_csv_stream_restart_equals_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    args = (f"{out}/ingested", f"{out}/checkpoint")
    spark.createDataFrame(FILE_A, tables.LANDED_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/w1")
    ingest_csv_stream(spark, f"{landing}/*", *args)
    ingest_csv_stream(spark, f"{landing}/*", *args)  # restart with nothing new
    spark.createDataFrame(FILE_B, tables.LANDED_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/w2")
    ingest_csv_stream(spark, f"{landing}/*", *args)
    got = batch_ingest.read_ingested(spark, f"{out}/ingested")
    every = spark.createDataFrame(FILE_A + FILE_B, tables.LANDED_LINES_SCHEMA)
    expected = csv_lines.valid_csv_records(every)
    assert bag(got.collect()) == bag(expected.collect())
    assert bag(r for r in got.collect()) == bag([
        ("landing/csv/feed/2014-summary-a.csv", 2, 2014, "Cove, East", "Avalon", 5),
        ("landing/csv/feed/2015-summary-b.csv", 1, 2015, "Brill", "Avalon", 7),
        ("landing/csv/feed/2015-summary-b.csv", 2, 2015, "Brill", "Avalon", 7),
        ("landing/csv/feed/2015-summary-b.csv", 3, 2015, None, "Avalon", None),
    ])
    quarantined = batch_ingest.read_quarantine(spark, f"{out}/ingested").select("line_no", "line").collect()
    assert [tuple(r) for r in quarantined] == [(3, "Avalon,Brill,n/a")]
