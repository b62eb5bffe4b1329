"""Clean a corpus of documents and mix it for training, in stages.

Each stage takes the documents that the one before left. `run` writes them as a
table between stages, so a lost executor costs one stage at most.

Documents with a null or empty text pass every stage but the last, which takes no words
of them. Repeated rows pass together, or all go. Other columns stay as they are. An
empty table gives an empty one. Ids are expected to be unique: where texts share an id,
a decision about one holds for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellshare.llm import toxicity
from cellshare.llm.benchmark_leaks import benchmark_leaks
from cellshare.llm.line_dedup import drop_common_lines
from cellshare.llm.mixture import cycled_weights, mix_sources
from cellshare.llm.near_copies import near_copies
from cellshare.sources.sinks import write_and_read
from cellshare.sources.tables import table_path

LEAK_WORDS = 8


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scored below 0.7 by a model of the table `labels`. Without labels all
    score 0.5 and stay."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    machine = toxicity.fit(docs, labels, "toxic")
    return docs.where(toxicity.score("text", machine) < 0.7)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that five or more of them share. `n_chars`
    follows the text."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_copies(docs, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def reject_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no item of the table `benchmark`. Items of fewer than
    LEAK_WORDS words are common phrases, so meeting one is no reason to reject."""
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    leaks = leaks.where(F.col("compared_words") >= LEAK_WORDS)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes words of, with `taken` and the figures it
    follows from. Sources weigh 1, 2, 3 in turn."""
    return mix_sources(docs, cycled_weights(docs, (1, 2, 3))).where("taken > 0")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", reject_leaks),
    ("source mixture", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table `documents` after all stages."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
