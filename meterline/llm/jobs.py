"""One runnable job per operator: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.contamination import benchmark_overlap
from meterline.llm.language_model import text_scores
from meterline.llm.mixing import mix_sources
from meterline.llm.near_duplicates import near_duplicates as group_near_duplicates
from meterline.llm.nearest_vectors import nearest_vectors
from meterline.llm.personal_data import personal_data as find_personal_data
from meterline.llm.phrases import phrases as mine_phrases
from meterline.llm.quality import quality_scores
from meterline.llm.repeated_passages import repeated_passages as find_repeated_passages
from meterline.llm.toxicity import toxicity_scores
from meterline.llm.words import limit_batches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    return benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, voted by the labelled ones most like it."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of each document so that the sources meet their weights."""
    return mix_sources(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: direct identifiers and the terms that disclose them."""
    return find_personal_data(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model trained on the others."""
    return text_scores(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return find_repeated_passages(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, folder, "documents"))
