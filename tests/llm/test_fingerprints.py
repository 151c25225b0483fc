"""Fingerprints against the exact similarity of weighted word pairs; the texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from meterline.llm.fingerprints import SAMPLES, fingerprinted, fingerprints, likeness


def similarity(a: str, b: str) -> float:
    pairs = [Counter(zip(x, x[1:])) for x in (a.split(), b.split())]
    return sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())


def test_collision_rate_is_generalised_jaccard_similarity(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        # Few words in a row, so that many pairs repeat and their weights differ; others in each row, so that errors don't add up.
        words = [f"{i}{x}" for x in "abcdefgh"]
        a = draw.choices(words[: draw.randint(2, 8)], k=draw.randint(30, 400))
        b = a[: int(len(a) * draw.random())] + draw.choices(words, k=draw.randint(5, 200))
        rows.append((" ".join(a), " ".join(b)))
    docs = spark.createDataFrame([(a, b, similarity(a, b)) for a, b in rows], "a string, b string, exact double")
    got = fingerprinted(docs, ["a", "b"]).select("exact", likeness("a", "b").alias("estimate")).toPandas()
    error = got.estimate - got.exact
    assert abs(error.mean()) < 0.01
    assert error.std() < 1.2 * 0.5 / np.sqrt(SAMPLES)
    assert np.corrcoef(got.estimate, got.exact)[0, 1] > 0.95


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    texts = ["One two  three", "one TWO three", "x", None, "", " \n", "é ü é", "long " * 50_000, "x", "one two four"]
    alone = [fingerprints(pa.array([x], pa.string()))[0].as_py() for x in texts]
    assert fingerprints(pa.array(texts)).to_pylist() == alone
    assert alone[0] == alone[1] and alone[2] == alone[8] and len(set(alone)) == 6
    assert alone[3] == alone[4] == alone[5] == "00" * SAMPLES


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "kept"), (1, "", "kept"), (1, "a b", None), (1, "a b", None)],
                                 "doc_id long, text string, fingerprint string")
    got = fingerprinted(docs)
    assert got.columns == docs.columns
    assert sorted(r.fingerprint or "" for r in got.collect()) == ["", "", "kept", "kept"]
    assert fingerprinted(docs.limit(0)).count() == 0
    pairs = spark.createDataFrame([("", "a"), ("", ""), ("a", "a"), ("a", "b")], "a string, b string")
    assert [r[0] for r in fingerprinted(pairs, ["a", "b"]).select(likeness("a", "b")).collect()][:3] == [0, 1, 1]
