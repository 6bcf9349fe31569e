"""Finds the listed names within a few edits of each name, without comparing all of them.

A listed name is cut into one segment more than the edits allowed.  However the edits fall, one
segment stays whole, and stands in the other name at most that many places further left or right.
So names first meet on equal segments, a plain equi-join, and only those that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _segment(length: Column, number: int, of: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a name of ``length`` characters."""
    start, end = (F.floor(length * k / of).cast("int") for k in (number, number + 1))
    return start, end - start


def closest_names(names: DataFrame, listed: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``name`` and the ``entry`` closest to it, with their ``distance``.

    ``names`` has distinct ``name`` with the ``key`` to compare, ``listed`` has ``entry`` with its
    ``listed_key``.  An edit inserts, deletes or replaces one code point.  Ties give several
    rows; a name with nothing within ``edits`` gives none, nor does a null key.
    """
    size, parts = F.length("listed_key"), edits + 1
    segments = []
    for k in range(parts):
        start, width = _segment(size, k, parts)
        segments.append(F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring("listed_key", start + 1, width).alias("text")))
    by_segment = listed.select("entry", "listed_key", F.inline(F.array(*segments)))

    own, places = F.length("key"), []
    for longer in range(-edits, edits + 1):
        for k in range(parts):
            start, width = _segment(own + longer, k, parts)
            for moved in range(-edits, edits + 1):
                at = start + moved
                fits = (at >= 0) & (at + width <= own) & (own + longer >= 0)
                places.append(F.when(fits, F.struct((own + longer).alias("size"), F.lit(k).alias("part"), F.substring("key", at + 1, width).alias("text"))))
    met = names.select("name", "key", F.inline(F.array_distinct(F.array_compact(F.array(*places))))).join(by_segment, ["size", "part", "text"])
    pairs = met.select("name", "key", "entry", "listed_key").distinct()
    distance = F.levenshtein("key", "listed_key", edits)
    near = pairs.select("name", "entry", distance.alias("distance")).where("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("name"))
    return near.withColumn("least", least).where("distance = least").drop("least")
