"""Fingerprints of documents by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur. Each of ``SAMPLES`` samples draws a few random numbers per term, the same
in every text, and picks one term and a level of its weight. Two texts pick alike with
a chance equal to the generalised Jaccard similarity of their weighted terms:
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import Words, mix, text_blocks

#: Samples in a fingerprint, one byte each; the likeness of two strays by 0.06 at most in two thirds of all cases.
SAMPLES = 64

#: Terms that are drawn for at once, so that the arrays stay in the processor's cache.
TERMS_AT_ONCE = 1 << 14

def fingerprinted(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Replace the whole texts in ``columns`` by their fingerprints, strings of hexadecimal digits.

    Other columns stay. Words are compared without regard to the case of A-Z,
    and white space between them does not matter. A null text counts as empty;
    empty and blank texts have the fingerprint of zeros. A text of one word has
    that word as its only term.
    """
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, columns[0]):
            texts = pa.concat_arrays([batch.column(c).cast(pa.large_string()) for c in columns])
            found = fingerprints(texts)
            for i, column in enumerate(columns):
                place = batch.schema.get_field_index(column)
                batch = batch.set_column(place, column, found.slice(i * batch.num_rows, batch.num_rows))
            yield batch

    return docs.mapInArrow(replaced, docs.schema)


def likeness(a: str, b: str) -> Column:
    """Estimate of the similarity of two texts, 0 to 1, from the columns that hold their fingerprints.

    Samples of different terms agree in one of 256 cases, which is taken off.
    Texts without words are alike, and unlike all others.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(2 * SAMPLES), F.lit(2)),
                           lambda i: F.substring(a, i, 2) == F.substring(b, i, 2))) / SAMPLES
    nothing = F.lit("00" * SAMPLES)
    one_empty = (F.col(a) == nothing) != (F.col(b) == nothing)
    return F.when(one_empty, 0.0).otherwise(F.greatest(F.lit(0.0), (same - 1 / 256) / (1 - 1 / 256)))


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    terms, weights, counts = weighted_terms(texts)
    # Equal terms of equal weight draw alike, so each is drawn for once in a block of texts.
    order = np.lexsort((weights, terms))
    new = np.append(True, (np.diff(terms[order]) != 0) | (np.diff(weights[order]) != 0))[: len(order)]
    seen_first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    in_text_order = np.argsort(seen_first)  # so that a text's terms lie close together
    place = np.empty(len(in_text_order), np.int64)
    place[in_text_order] = np.arange(len(place))
    which = np.empty(len(order), np.int64)
    which[order] = place[np.cumsum(new) - 1]
    terms, weights = terms[seen_first[in_text_order]], weights[seen_first[in_text_order]]
    some = counts > 0
    starts = (np.cumsum(counts) - counts)[some]
    picked = np.zeros((len(counts), SAMPLES), np.uint8)
    if some.any():
        logs = np.log(weights.astype(np.float32))
        for i in range(SAMPLES):
            drawn = np.concatenate([draw(terms[a : a + TERMS_AT_ONCE], logs[a : a + TERMS_AT_ONCE], i)
                                    for a in range(0, len(terms), TERMS_AT_ONCE)])
            least = np.minimum.reduceat(drawn.take(which, mode="clip"), starts)
            # The low half of the smallest value names the term and level that were picked.
            picked[some, i] = mix(least & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1)
    return pa.array([x.tobytes().hex() for x in picked], pa.string())


def weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and weights of each text's different terms, joined, and how many each text has."""
    pairs, counts = Words(texts).shingles(2)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((pairs, owner))
    pairs, owner = pairs[order], owner[order]
    first = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(owner) != 0))[: len(pairs)])
    return pairs[first], np.diff(np.append(first, len(pairs))), np.bincount(owner[first], minlength=len(counts))


def draw(terms: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """Each term's value in a sample, in the upper 32 bits, above a hash of the term and its level.

    With r and c gamma distributed (shape 2) and b uniform, all fixed by term
    and sample, a weight w reaches level t = floor(ln(w) / r + b) and draws the
    value c / exp(r * (t - b + 1)). The term of the smallest value is picked.
    """
    bits = mix(terms + np.uint64((sample + 1) * 0x9E3779B97F4A7C15 % 2**64))
    uniform = (bits.view(np.uint16).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 16)
    # -ln(u * v), with u and v uniform from 0 to 1, is gamma distributed with shape 2.
    c, r = -np.log((uniform[0::2] * uniform[1::2]).reshape(-1, 2)).T
    b = (bits * np.uint64(0xD6E8FEB86659FD93)).view(np.uint16)[3::4].astype(np.float32) / np.float32(1 << 16)
    level = np.floor(log_weights / r + b)
    drawn = np.empty((len(terms), 2), np.uint32)
    drawn[:, 0] = (terms.view(np.uint32)[1::2]) ^ (level.astype(np.uint32) * np.uint32(0x9E3779B1))
    drawn[:, 1] = (c * np.exp(-r * (level - b + 1))).view(np.uint32)
    return drawn.view("<u8").ravel()
