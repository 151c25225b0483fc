"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are words, word beginnings (which catch inflected and compound
forms), word pairs and pairs with one word skipped. Per-coordinate learning
rates and the L1 penalty leave few weights other than zero, which are sent to
every scoring task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.labelled import held_out, training_rows
from meterline.llm.words import LETTERS, RunHash, Words, distinct, text_blocks

#: Feature slots as a power of two; the weights take at most 4 bytes per slot.
SLOT_POWER = 20

#: Labelled documents learned from, at most.
TRAINING_DOCUMENTS = 20_000

#: Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6, 7, 8)

EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the whole text of every document for toxicity.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1). The model learns from at most ``TRAINING_DOCUMENTS``
    labelled documents outside the held-out fold. Returns one row per input
    row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on). Null and empty texts get the score of a text without any feature;
    without labels every score is 0.5.
    """
    weights = train(training_rows(docs, labels, "toxic", TRAINING_DOCUMENTS))
    scored = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(
        lambda batches: _scored(batches, weights),
        "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all their columns, whose toxicity score is below 0.5."""
    weights = train(training_rows(docs, labels, "toxic", TRAINING_DOCUMENTS))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(score(batch.column("text"), weights) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def train(rows: DataFrame) -> np.ndarray:
    """Fit the weights, one per slot and the last for the bias, on rows of ``text`` and ``label``.

    The bounded training set runs through one task, epoch by epoch in an order
    that depends on the texts alone, so reruns agree.
    """
    epochs = (rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))))
                  .repartition(1).sortWithinPartitions("epoch", F.xxhash64("text", "epoch"), "label"))
    found = epochs.mapInArrow(_fit, "slot int, weight float").toPandas()
    weights = np.zeros((1 << SLOT_POWER) + 1, np.float32)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    slots, owner = _slots(texts)
    used = np.flatnonzero(weights[slots])
    pairs = distinct(owner[used] * np.int64(1 << SLOT_POWER) + slots[used])  # each feature counts once in a text
    total = np.bincount(pairs >> SLOT_POWER, weights[pairs & ((1 << SLOT_POWER) - 1)], len(texts))
    return _logistic(total + float(weights[-1]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts of a block, and the text that each belongs to."""
    words = Words(texts, LETTERS)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), words.counts)
    kinds = [(words.hashes, owner)]
    for length in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > length)
        start = words.start[longer]
        kinds.append((words.byte_runs.of(start, start + length), owner[longer]))
    if len(owner) > 1:
        first = np.flatnonzero(owner[1:] == owner[:-1])
        kinds.append((RunHash(words.hashes).of(first, first + 2), owner[first]))
    if len(owner) > 2:
        first = np.flatnonzero(owner[2:] == owner[:-2])
        kinds.append((words.hashes[first] * np.uint64(3) + words.hashes[first + 2] * np.uint64(5), owner[first]))
    slots = np.concatenate([x for x, _ in kinds]) >> np.uint64(64 - SLOT_POWER)
    return slots.astype(np.int64), np.concatenate([x for _, x in kinds])


def _weights(z: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """The minimiser of the proximal step: zero wherever ``z`` does not exceed the L1 penalty."""
    return (np.clip(z, -L1, L1) - z) / ((BETA + rate) / ALPHA + L2)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    size = (1 << SLOT_POWER) + 1
    z, n = np.zeros(size), np.zeros(size)

    for batch in text_blocks(batches):
        slots, owner = _slots(batch.column("text"))
        pairs = distinct(owner * np.int64(1 << SLOT_POWER) + slots)
        ends = np.searchsorted(pairs, np.arange(1, batch.num_rows + 1, dtype=np.int64) << SLOT_POWER)
        slots = pairs & ((1 << SLOT_POWER) - 1)
        for a, b, label in zip([0, *ends[:-1]], ends, batch.column("label").to_pylist()):
            at = np.append(slots[a:b], size - 1)
            z_at, n_at = z[at], n[at]
            rate = np.sqrt(n_at)
            w = _weights(z_at, rate)
            gradient = _logistic(w.sum()) - label
            n_at += gradient * gradient
            z[at] = z_at + gradient - (np.sqrt(n_at) - rate) / ALPHA * w
            n[at] = n_at
    w = _weights(z, np.sqrt(n)).astype(np.float32)
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(w[used])], ["slot", "weight"])


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(score(batch.column("text"), weights))],
            ["doc_id", "held_out", "score"])
