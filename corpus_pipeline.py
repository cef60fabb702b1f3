"""From raw documents to shuffled training shards.

``STAGES`` are applied in order.  Each takes what the one before it kept, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.llm import decontaminate, language, mixing, sharding, similar
from wardflow.sources.tables import Tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter or text, whose language cannot be told."""
    model = language.train_languages(docs.where(~language.held_out(F.col("doc_id"))))
    named = language.identify_language(docs, model)
    return named.where(F.col("language.name") != language.UNKNOWN).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies, and one of equal rows.

    Near copies share at least 80% of their runs of five words.
    """
    found = similar.similar_documents(docs, size=5, percent=80)
    first = runtime.cut_lineage(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))
    # one shuffle by id serves the join and the search for equal rows
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    if first.where("doc_id is null").isEmpty():
        return kept
    return kept.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.find_passages(docs, Tables(spark, sf_dir)["benchmark"])
    return found.where("passages.n_hit = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source to its target weight; a document may be left out or repeated up to three times."""
    return mixing.mix_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``, the document's place in a uniform shuffle."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is a Parquet table in the run's shared folder."""
    folder = runtime.run_folder(spark, "corpus")
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
