"""The operators applied to the tables of a folder, with production parameters.

Each function takes a session and a folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_repeats import drop_repeated_bytes
from churnwise.llm.contamination import find_benchmark_passages
from churnwise.llm.cover_tree import similar_vectors
from churnwise.llm.extraction import extract_main_text
from churnwise.llm.lines import drop_site_boilerplate
from churnwise.llm.packing import pack_documents
from churnwise.llm.passages import drop_repeated_passages
from churnwise.llm.shingle_join import similar_documents
from churnwise.llm.toxicity import fit_toxicity, score_toxicity
from churnwise.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept from training, a fixed fifth of all."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document from a model trained on the labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents")
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that a hundredth or more of their source's documents share."""
    return drop_site_boilerplate(_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_lines", "n_dropped_lines", "text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each pair."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80 % alike."""
    return similar_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    return pack_documents(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine similarity of at least 0.95."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' word counts and checksums without passages of 20 words that occur earlier in the corpus."""
    return drop_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def byte_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' sizes and checksums without strings of 200 bytes that occur more than once in the corpus."""
    return drop_repeated_bytes(_table(spark, folder, "documents")).drop("kept")
