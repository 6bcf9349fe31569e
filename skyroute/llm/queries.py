"""The corpus jobs by name: each applies one operator to its whole table.

Every job is a function of ``(spark, input_dir)``, where the folder holds the corpus tables as
Parquet, and returns one row per document, page, query or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm import clustering, decontaminate, language_id, lm_score, mixing, pii, quality_rules, repeats, simhash, topk, url_filter


def mixed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The documents with all sources at equal shares: (doc_id, source, text, copy) in random order."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return mixing.mix_sources(docs.select("doc_id", "source", "text"))


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each document lies inside windows of 10 words that a benchmark item has too."""
    found = decontaminate.find_contamination(
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        spark.read.parquet(f"{input_dir}/benchmark.parquet"),
        into="found", carry=["doc_id"],
    )
    hit = F.aggregate(F.zip_with("found.run_ends", "found.run_starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.run_starts") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights::DOUBLE[], v.weights::DOUBLE[])::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
), ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score FROM scored
)
SELECT * FROM ranked WHERE rank <= 10
"""


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 10 highest inner products for every hundredth vector, over vectors in steps of 1/1024."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return topk.top_k(vectors.select(F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("weights")), F.col("id") % 100 == 0)


#: Sections of the crawl with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """A verdict for every page's url, from fixed rules and the labels of the pages' documents.

    A page's path ends in the id of the document it shows.  A page is bad if its document is
    labelled toxic or of low quality.
    """
    pages = spark.read.parquet(f"{input_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    bad = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    shown = F.regexp_extract(url_filter.url_path(F.col("url")), r"/([0-9]+)(?:\.html|/)?$", 1).try_cast("long")
    return url_filter.judge_urls(pages.withColumn("doc_id", shown).join(bad, "doc_id", "left"), URL_RULES)


def languages_of_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's language, from a model that never saw a third of the documents."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    named = language_id.identify(docs, model, into="named", carry=["doc_id"])
    return named.select("doc_id", held_out.alias("held_out"), F.col("named.lang").alias("lang_pred"), F.col("named.score").alias("score"))


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    found = pii.find_personal_data(docs, pii.train(docs), into="found", carry=["doc_id"])
    base = F.filter("found.spans", lambda s: ~s["added"])

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(number, pii.KINDS),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found.spans")).alias("spans"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's log-probability, from a model that never saw a seventh of the documents."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = lm_score.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that occurs twice in the corpus."""
    cut = repeats.remove_repeats(spark.read.parquet(f"{input_dir}/documents.parquet"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 components, taken in steps of 1/1024, with its inertia."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet").select("vec_id", topk.quantized(F.col("embedding")).alias("weights"))
    clustered, centroids = clustering.cluster_vectors(vectors)
    about = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = about.agg(F.sum("cluster_inertia").alias("inertia"))
    texts = spark.createDataFrame([(c, ",".join(map(str, x))) for c, x in enumerate(centroids)], "cluster int, components string")
    about = about.join(F.broadcast(texts), "cluster").crossJoin(F.broadcast(total))
    return clustered.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def quality_of_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely each document is of good quality, from rules that never saw a fifth of the labels."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    known = quality_rules.text_statistics(docs, carry=["doc_id"]).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").select("doc_id", "quality")
    model = quality_rules.train(known.where(~held_out).join(labels, "doc_id"))
    score = model.score(F.col("statistics"))
    return known.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))
