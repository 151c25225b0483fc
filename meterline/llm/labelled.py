"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """Whether a document is kept from training: its id's checksum is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled documents outside the held-out fold.

    The rows are chosen by a hash of their id, evenly over the labels table. A
    document labelled more than once takes its largest label. Null ids, labels
    and texts are left out.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
                    .filter(~held_out()).groupBy("doc_id").agg(F.max("label").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most ``most`` pairs of numbers, so they may go to every task.
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label")
