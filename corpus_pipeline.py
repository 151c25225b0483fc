"""From raw documents to a training mix, in five stages.

Toxic documents, near duplicates and documents that repeat benchmark passages
go, personal data is masked, and the sources are mixed to their weights. Each
stage works on what the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.contamination import without_contaminated
from meterline.llm.mixing import mixed_documents
from meterline.llm.near_duplicates import without_near_duplicates
from meterline.llm.personal_data import masked_documents
from meterline.llm.toxicity import without_toxic
from meterline.llm.words import limit_batches
from meterline.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    limit_batches(spark)
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat passages of the benchmark."""
    limit_batches(spark)
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    limit_batches(spark)
    return masked_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix, one row per pass over a document, with the words to take in it in ``taken``."""
    limit_batches(spark)
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``sf_dir``."""
    workspace = new_workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{number}")
        docs = spark.read.parquet(f"{workspace}/{number}")
    return docs
