"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps
itself; between stages they are written as Parquet and read again, so a lost executor or a
failed stage never costs the work of earlier ones.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm import decontaminate, language_id, mixing, pii, simhash
from skyroute.llm.texts import unused_name
from skyroute.workspace import materialize, run_dir


def known_language(spark: SparkSession, docs: DataFrame, input_dir: str, languages: Collection[str] = ()) -> DataFrame:
    """Keeps the documents written in one of ``languages`` (default: in any that has labelled documents).

    The text decides, not the label; documents without a label get the language found.  Texts that
    are null, empty or without a letter are in no language.  Without any labelled document there
    is no model to ask, and all texts with a letter stay.  An empty table stays empty, and
    repeated rows are judged alike.
    """
    found = unused_name(docs, "language")
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter())
    named = language_id.identify(docs, model, into=found).where(F.col(found)["lang"].isin([*(languages or model.languages)]))
    return named.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).drop(found)


def one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Null texts and texts without a word are one group.  Ids play no part: different texts under one
    id all stay, and repeated rows are copies like any other.
    """
    return simhash.without_near_duplicates(docs)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item, however long they are.

    Null and empty texts hold none, and an empty benchmark leaves all documents.
    """
    found = unused_name(docs, "contamination")
    benchmark = spark.read.parquet(f"{input_dir}/benchmark.parquet")
    return decontaminate.find_contamination(docs, benchmark, into=found).where(F.size(F.col(found)["run_starts"]) == 0).drop(found)


def without_personal_data(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Puts tags in place of personal data, and counts the characters of changed texts anew.

    All documents stay; null texts stay null.
    """
    found = unused_name(docs, "personal")
    redacted = F.col(found)["redacted"]
    changed = pii.find_personal_data(docs, pii.train(docs), into=found)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(redacted.isNotNull(), F.length(redacted)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.withColumn("text", F.coalesce(redacted, "text")).drop(found)


def mixed(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Repeats and thins documents until all sources have equal shares, in random order.

    Documents without a source share a source of their own; rows that repeat an id get the same
    number of copies each.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", not_in_benchmarks),
    ("personal data", without_personal_data),
    ("mixture", mixed),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The training mixture of the documents in ``input_dir``."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, input_dir), run_dir(spark, f"corpus-{number}"))
    return docs
