"""Matching keys for country names spelled differently by different feeds.

Feeds spell a country with different case, leading or trailing spaces, doubled inner
spaces or decomposed accents.  ``name_match_key`` maps all of these to one key:
Unicode NFC composition, then white-space runs collapsed to one space, trimmed, and
lower-cased.  Composition has no Spark built-in, so it runs as an Arrow UDF; callers
apply it to distinct names (after an aggregate), never to every row.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def nfc(col: Column) -> Column:
    """Unicode NFC composition of a string column (an Arrow UDF; null stays null)."""

    # Defined here so that it is shipped to Python workers by value.
    def compose(names: pa.Array) -> pa.Array:
        import unicodedata

        return pa.array(
            [None if s is None else unicodedata.normalize("NFC", s) for s in names.to_pylist()],
            type=pa.string(),
        )

    return F.arrow_udf(compose, "string")(col)


def name_match_key(col: Column | str) -> Column:
    """Case-, space- and composition-insensitive key of a name; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(nfc(c), "\\s+", " ")
    return F.lower(F.trim(collapsed))
