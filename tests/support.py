"""Helpers shared by the tests: DuckDB over the same tables and bag comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in tuple(r)) for r in rows)


def assert_same_bag(spark_df, input_dir: str, sql: str, digits: int = 12) -> None:
    cols, expected = duckdb_rows(input_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = spark_df.collect()
    b_got, b_exp = bag(got, digits), bag(expected, digits)
    if b_got != b_exp:
        missing = list((b_exp - b_got).items())[:5]
        extra = list((b_got - b_exp).items())[:5]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}"
        )
