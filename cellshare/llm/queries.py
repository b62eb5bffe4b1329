"""Jobs over the tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.

Each takes the session and the folder that holds `<table>.parquet`, runs one
operator over the whole table and returns ids with digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.llm import languages, quality, toxicity
from cellshare.llm.benchmark_leaks import benchmark_leaks
from cellshare.llm.line_dedup import drop_common_lines
from cellshare.llm.mixture import cycled_weights, mix_sources
from cellshare.llm.near_copies import near_copies
from cellshare.llm.near_vectors import near_vectors
from cellshare.llm.nearest_vectors import nearest
from cellshare.llm.ranked_search import rank_documents
from cellshare.llm.repeated_passages import remove_repeats
from cellshare.llm.text_arrays import held_out
from cellshare.llm.url_filter import Rule, judge_urls, page_links
from cellshare.llm.whitening import whiten
from cellshare.sources.sinks import write_and_read
from cellshare.sources.tables import table_path

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by URL_RULES and what its links say about its address."""
    pages = _read(spark, base_dir, "pages")
    found = judge_urls(pages, page_links(pages), [Rule.parse(x) for x in URL_RULES])
    return found.select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest rows for every fiftieth vector id."""
    vectors = _read(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    return benchmark_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def common_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, lines before and lines dropped, and a digest of what stays."""
    kept = drop_common_lines(_read(spark, base_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned without the held-out third."""
    docs, out = _read(spark, base_dir, "documents"), held_out("doc_id", 3, 1)
    machine = toxicity.fit(docs, _read(spark, base_dir, "labels").where(~out), "toxic")
    scored = docs.select("doc_id", out.alias("held_out"), toxicity.score("text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned without the held-out fifth."""
    docs, out = _read(spark, base_dir, "documents").select("doc_id", "text"), held_out("doc_id", 5, 0)
    measured = write_and_read(quality.with_statistics(docs).drop("text"), "text-statistics")
    model = quality.fit(measured, _read(spark, base_dir, "labels").where(~out), "quality")
    scored = measured.select("doc_id", out.alias("held_out"), quality.score("statistics", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned without the held-out third."""
    docs, out = _read(spark, base_dir, "documents"), held_out("doc_id", 3, 1)
    model = languages.fit(docs.where(~out))
    found = languages.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near copies; the one with the smallest id is kept."""
    groups = near_copies(_read(spark, base_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, words before and words removed, and a digest of what stays."""
    kept = remove_repeats(_read(spark, base_dir, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    docs = _read(spark, base_dir, "documents")
    return mix_sources(docs, cycled_weights(docs, (1, 2, 3))).select("doc_id", "size", "source_size", "target", "taken")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four strongest whitened components of each vector."""
    return whiten(_read(spark, base_dir, "embeddings"), components=4)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), k=10)


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's links and group of near vectors; the one with the smallest id is kept."""
    groups = near_vectors(_read(spark, base_dir, "embeddings"), cosine=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
