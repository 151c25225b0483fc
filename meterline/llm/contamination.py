"""Benchmark passages in documents, found by winnowed fingerprints.

Every run of ``WINDOW`` consecutive words is represented by the smallest hash
among its shorter word runs (its fingerprint), so any span of that many words
shared by a document and a benchmark item yields at least one common
fingerprint. Hits are then extended to whole windows and confirmed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.membership import MembershipFilter, without
from meterline.llm.words import LETTERS, RunHash, Words, ranges, text_blocks

#: Words of a window.
WINDOW = 13

#: Words of the runs whose smallest hash is a window's fingerprint.
GRAM = 8


def benchmark_overlap(docs: DataFrame, items: DataFrame, percent: int = 5) -> DataFrame:
    """Words of each document that lie in passages of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters,
    digits and non-ASCII characters, compared without case of A-Z. An item is
    matched by windows of ``WINDOW`` consecutive words; one of fewer words is
    a single window.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any window found), ``n_items`` and ``items_sha256`` (number and
    digest of the items with windows found), ``contaminated`` (``n_hit`` is
    positive and at least ``percent`` % of the words) and ``text_hash``
    (``xxhash64`` of the text, to find the row again).

    Null, empty and wordless texts have no words and are clean; such items
    match nothing. A null ``item_id`` marks words but is not counted.
    """
    windows = items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_windows, "item_id long, window long, length int, fingerprint long").distinct().checkpoint()
    known = MembershipFilter.of(windows.select("fingerprint"))
    short = [row[0] for row in windows.filter(F.col("length") < WINDOW).select("length").distinct().collect()]
    scanned = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        lambda batches: _document_windows(batches, known, short),
        "doc_id long, text_hash long, n_words long, "
        "windows array<struct<window:long,length:int,starts:array<int>>>")
    candidates = (scanned.withColumn("row", F.monotonically_increasing_id())
                         .select("row", "doc_id", "text_hash", "n_words", F.explode_outer("windows").alias("found"))
                         # Rows without candidates get keys of their own, so that no key is common.
                         .withColumn("window", F.coalesce("found.window", F.xxhash64("row"))))
    hits = candidates.join(windows.select("window", "item_id", F.lit(True).alias("hit")), "window", "left")
    spans = F.collect_set(F.when(F.col("hit") & F.col("found").isNotNull(), F.col("found")))
    covered = F.flatten(F.transform(spans, lambda x: F.flatten(F.transform(
        x["starts"], lambda s: F.sequence(s, s + x["length"] - 1)))))
    items_found = F.collect_set(F.when(F.col("found").isNotNull(), F.col("item_id").cast("string")))
    return (hits.groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                F.size(items_found).cast("long").alias("n_items"),
                F.sha2(F.array_join(F.array_sort(items_found), ","), 256).alias("items_sha256"),
                F.first("text_hash").alias("text_hash"))
                .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                        F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words").alias("contaminated"),
                        "text_hash"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all their columns, that are not contaminated by benchmark items."""
    found = benchmark_overlap(docs, items).filter("contaminated").select("text_hash").distinct().checkpoint()
    return without(docs, F.xxhash64("text"), found)


def _fingerprints(runs: RunHash, n_words: int, starts: np.ndarray) -> np.ndarray:
    """The smallest hash among the short runs of the window that begins at each start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.arange(n_words - GRAM + 1)
    grams = runs.of(first, first + GRAM)
    lowest = grams[: len(grams) - (WINDOW - GRAM)]
    for i in range(1, WINDOW - GRAM + 1):
        lowest = np.minimum(lowest, grams[i : i + len(lowest)])
    return lowest[starts]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        words = Words(batch.column("text"), LETTERS)
        counts = np.where(words.counts >= WINDOW, words.counts - WINDOW + 1, np.minimum(words.counts, 1))
        start = ranges(words.bounds[:-1], counts)
        length = np.minimum(np.repeat(words.counts, counts), WINDOW)
        runs = RunHash(words.hashes)
        window = runs.of(start, start + length)
        fingerprint = window.copy()
        whole = length == WINDOW
        fingerprint[whole] = _fingerprints(runs, len(words.hashes), start[whole])
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(rows), pa.array(window.view(np.int64)), pa.array(length.astype(np.int32)),
             pa.array(fingerprint.view(np.int64))], ["item_id", "window", "length", "fingerprint"])


def _document_windows(batches: Iterator[pa.RecordBatch], known: MembershipFilter,
                      short: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        words = Words(batch.column("text"), LETTERS)
        runs = RunHash(words.hashes)
        found = []
        for length in [*short, WINDOW]:
            counts = np.maximum(words.counts - length + 1, 0)
            start = ranges(words.bounds[:-1], counts)
            if length == WINDOW:
                prints = _fingerprints(runs, len(words.hashes), start)
                # Neighbouring windows mostly share their fingerprint: look each stretch up once.
                head = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
                hit = np.repeat(known.may_hold(prints[head]), np.diff(np.append(head, len(prints))))
            else:
                hit = known.may_hold(runs.of(start, start + length))
            start = start[hit]
            found.append((start, runs.of(start, start + length), np.full(len(start), length, np.int32)))
        start, window, length = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(words.counts),
             _nested(words.bounds, start, window, length)], ["doc_id", "text_hash", "n_words", "windows"])


def _nested(bounds: np.ndarray, start: np.ndarray, window: np.ndarray, length: np.ndarray) -> pa.Array:
    """For each text its distinct windows, each with all places where it begins."""
    owner = np.searchsorted(bounds, start, side="right") - 1
    order = np.lexsort((start, window, owner))
    owner, start, window, length = owner[order], start[order], window[order], length[order]
    fresh = np.append(True, (window[1:] != window[:-1]) | (owner[1:] != owner[:-1]))[: len(window)]
    head = np.flatnonzero(fresh)
    places = pa.ListArray.from_arrays(np.append(head, len(window)).astype(np.int32),
                                      pa.array((start - bounds[owner]).astype(np.int32)))
    parts = pa.StructArray.from_arrays([pa.array(window[head].view(np.int64)), pa.array(length[head]), places],
                                       ["window", "length", "starts"])
    return pa.ListArray.from_arrays(np.searchsorted(owner[head], np.arange(len(bounds))).astype(np.int32), parts)
