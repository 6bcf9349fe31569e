"""Jobs that put delivered country names right with the help of the country list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.functions.names import name_match_key, nfc
from skyroute.operators.similar_names import closest_names
from skyroute.sources.csv_lines import parse_count
from skyroute.sources.text_parts import data_files_only, year_from_dir_name
from skyroute.workspace import run_dir

DEST = "DEST_COUNTRY_NAME"
ORIGIN = "ORIGIN_COUNTRY_NAME"


def suggest_country_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """The listed names closest to each spelling that is not on the country list, within two edits.

    Spellings are counted first, so each is compared once however often it was delivered.  Case,
    white space at the ends and repeated, and the composition of accents make no difference.
    """
    listed = tables.countries(spark, input_dir).select(F.col("country_name").alias("entry"))
    ends = tables.route_counts(spark, input_dir).select(F.explode(F.array_distinct(F.array_compact(F.array(DEST, ORIGIN)))).alias("name"))
    unlisted = ends.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).join(listed, F.col("name") == F.col("entry"), "left_anti")
    spelled = unlisted.withColumn("key", name_match_key("name")).checkpoint()
    near = closest_names(spelled.select("name", "key"), listed.withColumn("listed_key", name_match_key("entry")))
    return near.join(spelled, "name").select(F.col("name").alias("spelling"), F.col("entry").alias("country_name"), "distance", "rows")


def _readings(parts: Column, keys: Column, count_fits: Column, with_commas: list[str]) -> Column:
    """Every way to end the destination at one of a line's commas, as far as the names allow it."""
    names = F.size(parts) - 1

    def known(start: Column, size: Column) -> Column:
        key = F.trim(F.regexp_replace(F.array_join(F.slice(keys, start, size), ","), r"\s+", " "))
        return (size == 1) | F.coalesce(key.isin(with_commas), F.lit(False))

    first = F.filter(F.sequence(F.lit(1), names - 1), lambda n: count_fits & known(F.lit(1), n) & known(n + 1, names - n))
    return F.transform(first, lambda n: F.struct(
        F.array_join(F.slice(parts, 1, n), ",").alias(DEST), F.array_join(F.slice(parts, n + 1, names - n), ",").alias(ORIGIN)))


def recover_ambiguous_lines(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Lines with more than two commas, with the one reading that fits the country list, if any.

    The count is what follows the last comma.  A name may hold commas only if it is a listed
    country.  The list is short and bounded, so its names with commas are part of the plan.
    """
    keyed = countries.where(F.col("country_name").contains(",")).select(name_match_key("country_name").alias("key"))
    with_commas = sorted(r.key for r in keyed.distinct().collect())
    ambiguous = data_files_only(lines).where(F.length("line") - F.length(F.replace("line", F.lit(","))) > 2)
    split = ambiguous.withColumns({"parts": F.split("line", ","), "keys": F.split(F.lower(nfc(F.col("line"))), ",")})
    last = F.element_at("parts", -1)
    count = parse_count(F.when(last != "", last))
    split = split.withColumns({"read_count": count, "fitting": _readings(F.col("parts"), F.col("keys"), (last == "") | count.isNotNull(), with_commas)})
    only = F.when(F.size("fitting") == 1, F.get("fitting", F.lit(0)))
    return split.select(
        "dir_name", "file_name", "line_no", year_from_dir_name(F.col("dir_name")).alias("year"), F.size("fitting").alias("readings"),
        *[F.when(only[c] != "", only[c]).alias(c) for c in (DEST, ORIGIN)], F.when(only.isNotNull(), F.col("read_count")).alias("count"), "line")


def recover_text_export_lines(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Recover exported lines that commas in country names made ambiguous.

    Recovered rows go to ``kind=routes`` of a new table at ``target``, by year, and lines with no
    or several fitting readings to ``kind=quarantine`` with their text, in one write.  Returns
    what was found for every line, read back from there.
    """
    target = target or f"{run_dir(spark, 'recovered_text')}/lines"
    found = recover_ambiguous_lines(tables.read_table(spark, input_dir, "summary_text_lines"), tables.countries(spark, input_dir))
    recovered = F.col("readings") == 1
    stored = found.withColumns({"line": F.when(~recovered, F.col("line")), "kind": F.when(recovered, "routes").otherwise("quarantine")})
    stored.hint("rebalance", "kind", "year").write.partitionBy("kind", "year").parquet(target)
    return spark.read.schema(stored.schema).parquet(target).select(*[c for c in found.columns if c != "line"])
