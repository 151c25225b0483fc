"""Quality scores by nearest-neighbour voting among labelled documents.

A text is described by its byte trigrams, which show case, punctuation and
markup as well as spelling, and by its repeated words. Latent semantic analysis of a bounded set of
labelled documents reduces them to short vectors. Every document is compared
with all labelled vectors, and the labels of the nearest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.labelled import held_out, training_rows
from meterline.llm.words import Words, text_blocks

#: Labelled documents voted with, at most; their vectors go to every task.
TRAINING_DOCUMENTS = 4_000

#: Counted trigram slots, and dimensions that they are reduced to.
SLOTS, DIMENSIONS = 4096, 48

#: Columns of a text's description: the trigram slots, and one for words that repeat the word before.
COLUMNS = SLOTS + 1

#: Neighbours that vote.
NEIGHBOURS = 15


class QualityModel:
    """Projection of trigram counts, and the projected vectors of the labelled documents."""

    def __init__(self, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.projection, self.vectors, self.labels = projection, vectors, labels

    def score(self, texts: pa.Array) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near = np.maximum(_unit(describe(texts) @ self.projection) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # A steep power of the cosine, plus a trace so that a text like no other still gets a vote.
        weight = np.take_along_axis(near, best, axis=1).astype(float) ** 8 + 1e-6
        votes = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.where(near.any(axis=1), votes, self.labels.mean())


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the whole text of every document for quality.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1). At most ``TRAINING_DOCUMENTS`` labelled documents
    outside the held-out fold vote. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on). Null
    and empty texts are like no other text, so all labelled documents vote
    alike; without labels every score is 0.5.
    """
    model = fit(training_rows(docs, labels, "quality", TRAINING_DOCUMENTS))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(batch.column("text")))],
                ["doc_id", "held_out", "score"])

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
                .mapInArrow(scored, "doc_id long, held_out boolean, score double")
                .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def describe(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each text's trigrams and of its repeated words, one row per text."""
    words = Words(texts)
    data = words.data.astype(np.uint32)
    slot = np.zeros(len(data), np.int64)
    if len(data) > 2:
        slot[:-2] = ((data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA77 ^ data[2:] * 0xC2B2AE3D) * np.uint32(0x27D4EB2F)
                     >> np.uint32(20)) % SLOTS
    lengths = np.diff(words.first_byte)
    row = np.repeat(np.arange(len(texts)) * SLOTS, lengths)
    # Trigrams that would reach into the next text don't count.
    within = np.arange(len(data)) + 2 < np.repeat(words.first_byte[1:], lengths)
    counts = np.bincount((row + slot)[within], minlength=len(texts) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
    again = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    repeats = np.diff(np.append(0, np.cumsum(again))[words.bounds]) / np.maximum(words.counts, 1)
    shares = counts / np.maximum(lengths, 1).astype(np.float32)[:, None]
    return np.sqrt(np.column_stack([shares, repeats.astype(np.float32)]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(rows: DataFrame) -> QualityModel:
    """Fit the latent vectors on the bounded rows of ``text`` and ``label``, within one task."""
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
                 .mapInArrow(_fit, "label int, vector array<float>").toPandas())
    table = np.array(found["vector"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    labelled = found["label"].to_numpy() >= 0
    return QualityModel(table[~labelled], table[labelled], found["label"].to_numpy()[labelled].astype(float))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the projection, labelled -1, then the vectors of the training texts."""
    parts = [(describe(x.column("text")), x.column("label").to_numpy()) for x in text_blocks(batches)]
    if not parts:
        return
    counts, labels = np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * rarity
    # Leading right singular vectors by subspace iteration.
    basis = np.random.default_rng(0).standard_normal((COLUMNS, DIMENSIONS), np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    projection = rarity[:, None] * basis
    table = np.concatenate([projection, _unit(counts @ projection)]).astype(np.float32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.full(COLUMNS, -1), labels]).astype(np.int32)),
         pa.ListArray.from_arrays(np.arange(0, table.size + 1, DIMENSIONS, dtype=np.int32), pa.array(table.ravel()))],
        ["label", "vector"])
