"""Preparation of a training corpus, from stored documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the stored tables, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.contamination import find_benchmark_passages
from churnwise.llm.lines import drop_site_boilerplate
from churnwise.llm.packing import pack_documents
from churnwise.llm.shingle_join import similar_documents
from churnwise.llm.staging import Stage, if_small
from churnwise.llm.toxicity import fit_toxicity, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """The documents whose id isn't among the rejected ones."""
    ids = Stage(docs.sparkSession, label).write("rejected", rejected.select("doc_id").distinct())
    return docs.join(if_small(ids), "doc_id", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5"), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a hundredth or more of a source's documents share; all documents stay."""
    cleaned = drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, similar_documents(docs).where("doc_id != component_id"), "duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_passages(docs, items), "benchmark")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_repeated_lines), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_benchmark_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result written before the next one reads it."""
    stage = Stage(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage.write(name, step(spark, docs, sf_dir))
    return docs
