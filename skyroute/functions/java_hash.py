"""Java-compatible string hash and partition ids, as native column expressions.

Java's ``String.hashCode`` starts at 0 and applies ``h = 31 * h + u`` to each UTF-16 code
unit ``u``, wrapping to a signed 32-bit integer.  A character outside the Basic
Multilingual Plane is two code units (a surrogate pair).  Spark's own ``hash`` is
Murmur3 and places rows elsewhere, so keys that must land where a JVM partitioner would
put them use this expression instead.

The expression splits the string into characters (code points), folds them modulo 2**32
in a ``bigint`` - a supplementary character contributes its high and low surrogate as two
steps - and maps the result to the signed range.  It stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_32_BITS = 4294967295
_SIGN_BIT = 2147483648
# First high and low surrogate code units, and the first supplementary code point.
_HIGH_SURROGATE = 55296
_LOW_SURROGATE = 56320
_SUPPLEMENTARY = 65536


def _fold(h: Column, c: Column) -> Column:
    cp = F.ascii(c).cast("bigint")
    bmp = (h * 31 + cp).bitwiseAND(F.lit(_LOW_32_BITS))
    offset = cp - _SUPPLEMENTARY
    high = F.lit(_HIGH_SURROGATE) + F.floor(offset / 1024)
    low = F.lit(_LOW_SURROGATE) + offset % 1024
    pair = (h * 961 + high * 31 + low).bitwiseAND(F.lit(_LOW_32_BITS))
    return F.when(cp < _SUPPLEMENTARY, bmp).otherwise(pair).cast("bigint")


def java_string_hash(col: Column | str) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of a string column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.aggregate(F.split(c, ""), F.lit(0).cast("bigint"), _fold)
    # flipping the sign bit gives the signed value and names the costly fold only once
    return (folded.bitwiseXOR(F.lit(_SIGN_BIT)) - F.lit(_SIGN_BIT)).cast("int")


def partition_id_of_hash(h: Column, num_partitions: int) -> Column:
    """``h`` modulo ``num_partitions`` made non-negative; a null hash (null key) gives 0."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return F.coalesce(F.pmod(h, F.lit(num_partitions)), F.lit(0)).cast("int")


def java_partition_id(col: Column | str, num_partitions: int) -> Column:
    """Partition id in ``[0, num_partitions)``: the Java hash modulo n, made non-negative.

    A null key goes to partition 0.
    """
    return partition_id_of_hash(java_string_hash(col), num_partitions)
