"""Graph jobs against brute-force answers: a dense power iteration in numpy
and a union-find over the same edges."""

import numpy as np
import pytest

from meterline.operators.graph import connected_components, stationary_rank


def test_rank_with_dangling_node(spark):
    # Made-up three-node graph where node 3 has no outgoing trips.
    e = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 2.0)], "src int, dst int, weight double")
    got = {row.node: row.rank for row in stationary_rank(e).collect()}
    p = np.array([[0, 1, 0], [1 / 3, 0, 2 / 3], [1 / 3, 1 / 3, 1 / 3]])
    r = np.full(3, 1 / 3)
    for _ in range(500):
        r = 0.05 + 0.85 * r @ p
    assert max(abs(got[i + 1] - r[i]) for i in range(3)) < 1e-9


def test_components_of_separate_groups(spark):
    # Made-up graph with two islands and a self-loop.
    e = spark.createDataFrame([(5, 6, 1.0), (7, 6, 1.0), (9, 9, 1.0), (3, 4, 1.0)],
                              "src int, dst int, weight double")
    got = {row.node: row.component for row in connected_components(e).collect()}
    assert got == {5: 5, 6: 5, 7: 5, 9: 9, 3: 3, 4: 3}
