"""Scores and mixes of very small inputs; the texts are made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm.mixing import mix_sources
from meterline.llm.quality import fit


def test_quality_of_a_text_does_not_depend_on_its_neighbours(spark):
    good, bad = "A plain sentence about the sea and its ships. ", "<a> buy!! $$$ now >> "
    model = fit(spark.createDataFrame([(x * (i + 1), int(x == good)) for i in range(10) for x in (good, bad)],
                                      "text string, label int"))
    texts = ["ok", "", None, "a", good, bad]
    alone = [model.score(pa.array([x], pa.string()))[0] for x in texts]
    for order in ([0, 1, 2, 3, 4, 5], [5, 0, 4, 1, 5, 3], [4, 0, 5, 1, 4, 3]):
        assert list(model.score(pa.array([texts[i] for i in order]))) == pytest.approx([alone[i] for i in order], abs=1e-5)
    assert alone[1] == alone[2] == 0.5 and alone[4] > 0.9 and alone[5] < 0.1


@pytest.mark.parametrize("sizes", [(199, 100, 100), (1, 1, 1), (100, 1, 3), (7, 0, 2), (5, 500, 5)])
def test_every_source_meets_its_target(spark, sizes):
    rows = [(10 * i + j, f"s{i}", " ".join(["w"] * (n // 4 if j else n - 3 * (n // 4)))) for i, n in enumerate(sizes) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs).withColumn("source", F.floor(F.col("doc_id") / 10)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") - 2 * F.col("size")).alias("excess"))
    for row in found.collect():
        assert abs(row.taken - row.target) <= 1 and row.excess <= 0
