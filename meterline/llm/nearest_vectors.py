"""Nearest neighbours by largest inner product, searched through stable random projections.

Vectors get one more component that brings them all to the same length, which
turns the largest inner product into the smallest distance. A Gaussian
projection to a few dimensions is then indexed by a kd-tree: the squared
projected distance, divided by the true one, follows a chi-square law. A query
first searches its own cell. The distance of the neighbours found there tells
how far the projection has to be searched until closer ones have become
unlikely; further cells, and vectors in them, are verified only up to there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions of the projection; even, for the closed form of the chi-square law.
PROJECTED = 8

#: The search ends once a neighbour as near as those found would have been met with this probability.
CONFIDENCE = 0.98

#: Vectors, and queries, that meet in one task; larger cells are cut into blocks.
BLOCK_ROWS = 4096

#: Vectors that the tree's splits are fitted on, at most. All vectors are then placed in its cells.
SAMPLE_ROWS = 32_768


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; equal scores rank by ``vec_id``. A
    query's own id is no neighbour of it. Fewer than ``k`` candidates are all
    returned. Ids or vectors that are null, and vectors that are zero, hold a
    null or non-finite component or differ in length from most others, take no
    part. Of rows that repeat an id the smallest vector counts.
    """
    points = _usable(vectors).checkpoint()
    common = (points.groupBy(F.size("vector").alias("size"))
                    .agg(F.count(F.lit(1)).alias("n"), F.max(F.sqrt(_square("vector"))).alias("longest"))
                    .orderBy(F.desc("n"), F.desc("size")).first())
    if common is None:
        return points.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                             F.lit(0.0).alias("score"))
    index = _Index.fit(points.filter(F.size("vector") == common["size"]), common["size"], common["n"],
                       common["longest"])
    fits = F.size("vector") == common["size"]
    placed = points.filter(fits).mapInArrow(index.place, "vec_id long, vector array<double>, cell int").checkpoint()
    asked = _usable(queries).filter(fits)

    own = asked.mapInArrow(index.place, "vec_id long, vector array<double>, cell int")
    first = _search(placed, own.withColumn("reach", F.lit(math.inf)), index, k).checkpoint()
    found = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    bound = F.when(F.col("n") >= k, F.col("worst")).otherwise(-math.inf)
    further = (asked.join(found, asked["vec_id"] == found["query_id"], "left")
                    .select("vec_id", "vector", F.coalesce(bound, F.lit(-math.inf)).alias("worst"))
                    .mapInArrow(index.visits, "vec_id long, vector array<double>, cell int, reach double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(_search(placed, further, index, k))
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def _square(vector: str) -> F.Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
                .filter(F.exists("vector", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with the given probability."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * half, high) if below < probability else (low, 2 * half)
    return high


class _Index:
    """The projection and the kd-tree over it: a complete binary tree whose leaves are the cells."""

    def __init__(self, size: int, longest: float, depth: int, sample: np.ndarray):
        self.size, self.longest, self.depth = size, longest, depth
        self.projection = np.random.default_rng(0).standard_normal((size + 1, PROJECTED))
        self.stretch = chi_square_quantile(CONFIDENCE, PROJECTED)
        self.split = np.zeros((1 << depth, 2))  # dimension and value of each inner node; the root is 1
        self.low = np.full((2 << depth, PROJECTED), -np.inf)
        self.high = np.full((2 << depth, PROJECTED), np.inf)
        members = {1: self.project(sample)}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            dimension = int(np.argmax(own.var(axis=0))) if len(own) else 0
            value = float(np.median(own[:, dimension])) if len(own) else 0.0
            self.split[node] = dimension, value
            right = own[:, dimension] >= value
            for child, part in ((2 * node, own[~right]), (2 * node + 1, own[right])):
                members[child] = part
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, dimension] = self.low[2 * node + 1, dimension] = value

    @classmethod
    def fit(cls, points: DataFrame, size: int, count: int, longest: float) -> _Index:
        sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
        depth = max(0, math.ceil(math.log2(count / BLOCK_ROWS)))
        depth = min(depth, int(math.log2(SAMPLE_ROWS)) - 4)  # 16 sampled vectors in a cell, at least
        return cls(size, longest, depth, _matrix(sample["vector"].combine_chunks(), size))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.projection

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        """Queries are brought to the common length, which changes no order of their neighbours."""
        return queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None] @ self.projection[:-1]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each vector its cell."""
        for batch in batches:
            at, node = self.project(_matrix(batch.column("vector"), self.size)), np.ones(batch.num_rows, np.int64)
            for _ in range(self.depth):
                dimension, value = self.split[node].T
                node = 2 * node + (at[np.arange(len(at)), dimension.astype(int)] >= value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node.astype(np.int32))],
                                             ["vec_id", "vector", "cell"])

    def reach(self, queries: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Squared projected distance up to which neighbours better than the worst found are to be looked for."""
        cosine = worst / np.linalg.norm(queries, axis=1) / self.longest
        return np.maximum(2 * self.longest**2 * (1 - cosine), 0) * self.stretch

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each further cell that a query has to visit."""
        leaves = np.arange(1 << self.depth, 2 << self.depth)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                queries = _matrix(batch.column("vector"), self.size)
                reach = self.reach(queries, batch.column("worst").to_numpy())
                at = self.project_queries(queries)
                away = np.zeros((len(at), len(leaves)))
                for i in range(PROJECTED):
                    x = at[:, i, None]
                    away += np.maximum(np.maximum(self.low[leaves, i] - x, x - self.high[leaves, i]), 0) ** 2
                home = next(self.place(iter([batch.select(["vec_id", "vector"])]))).column("cell").to_numpy()
                query, leaf = np.nonzero((away <= reach[:, None]) & (leaves != home[:, None]))
                rows = pa.array(query)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(rows), batch.column("vector").take(rows),
                     pa.array(leaves[leaf].astype(np.int32)), pa.array(reach[query])],
                    ["vec_id", "vector", "cell", "reach"])


def _search(placed: DataFrame, visits: DataFrame, index: _Index, k: int) -> DataFrame:
    """The best ``k`` vectors of each visited block of a cell for each query.

    A cell's vectors and the queries that visit it are both dealt out in
    blocks, so a cell of many equal vectors, or one that all queries visit,
    is searched by many tasks.
    """
    visits = visits.checkpoint()

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    plan = blocks(placed, "parts").join(blocks(visits, "askers"), "cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(plan, "cell")
                    .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    keys = ("cell", "parts", "askers")
    return (dealt(placed, "parts", "askers").groupBy(*keys)
            .cogroup(dealt(visits, "askers", "parts").groupBy(*keys))
            .applyInArrow(lambda points, queries: _best(points, queries, index, k),
                          "query_id long, vec_id long, score double"))


def _best(points: pa.Table, queries: pa.Table, index: _Index, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if points.num_rows and queries.num_rows:
        ids = points["vec_id"].to_numpy()
        vectors = _matrix(points["vector"].combine_chunks(), index.size)
        projected = index.project(vectors)
        asked, reach = queries["vec_id"].to_numpy(), queries["reach"].to_numpy()
        wanted = _matrix(queries["vector"].combine_chunks(), index.size)
        at = index.project_queries(wanted)
        for i in range(len(asked)):
            near = np.flatnonzero((((projected - at[i]) ** 2).sum(axis=1) <= reach[i]) & (ids != asked[i]))
            # Row sums, unlike a matrix product, give equal vectors equal scores.
            score = (vectors[near] * wanted[i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), asked[i]), ids[near[best]], score[best]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
