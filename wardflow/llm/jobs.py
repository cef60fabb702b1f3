"""Jobs over a tables folder: each applies one operator to a whole table and reports per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import decontaminate, divergence, fingerprints, identifiers, language, mixing, nearest, pages, sharding, similar, toxicity, urls
from wardflow.sources.tables import Tables


#: Rules of :func:`judged_urls`.
URL_RULES = [urls.Rule("net/", "block"), urls.Rule("example.net/en/", "allow"), urls.Rule("example.com/de/", "block"), urls.Rule("org/fr/", "allow")]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = Tables(spark, tables_dir)["embeddings"].select("vec_id", nearest.whole_components(F.col("embedding")).alias("vector"))
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    planned = mixing.plan_mix(Tables(spark, tables_dir)["documents"].select("doc_id", "source", "text"))
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the component that shared three-word shingles link them to."""
    return similar.similar_documents(Tables(spark, tables_dir)["documents"], size=3, percent=90)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    t = Tables(spark, tables_dir)
    found = decontaminate.find_passages(t["documents"].select("doc_id", "text"), t["benchmark"])
    items = F.array_join(F.array_sort(F.transform("passages.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out quarter."""
    docs = Tables(spark, tables_dir)["documents"].withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train_languages(docs.where("not held_out"))
    named = language.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return named.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in a uniform shuffle into eight shards of equal row counts."""
    docs = Tables(spark, tables_dir)["documents"].select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(docs, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the host and path rules allow or block."""
    return urls.judge_urls(Tables(spark, tables_dir)["pages"].select("page_id", "url"), URL_RULES).drop("url")


def personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal identifiers in each document."""
    found = identifiers.find_identifiers(Tables(spark, tables_dir)["documents"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select(
        "doc_id", *[count(kind) for kind in identifiers.FORMATS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = pages.extract_text(Tables(spark, tables_dir)["pages"].select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that never saw the held-out quarter."""
    t = Tables(spark, tables_dir)
    docs = t["documents"].select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "text")
    model = toxicity.train_toxicity(docs, t["labels"].where(~language.held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(docs, model, column="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their fingerprint and the group that chains of similar fingerprints connect."""
    found = fingerprints.near_duplicates(Tables(spark, tables_dir)["documents"], size=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return divergence.source_divergence(Tables(spark, tables_dir)["documents"], min_docs=10, top=10)
