"""Column functions: powers, power lists and the Java-compatible string hash."""

from skyroute.functions.java_hash import java_partition_id, java_string_hash

__all__ = [
    "java_partition_id",
    "java_string_hash",
]
