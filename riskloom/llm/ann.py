"""Approximate nearest neighbours by inner product, from forests of hash prefixes.

Vectors are dealt into shards of bounded size. In a shard, every tree gives
each vector a long string of bits, one for the side of each of its planes,
and sorts the strings. A query first finds, in each tree, the vectors whose
strings share the longest prefix with its own; then all trees go up together,
one bit at a time, until enough candidates share a prefix with it. Those are
scored exactly, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.work import written

SHARD_ROWS = 16384
QUERY_ROWS = 16384
TREES = 10
BITS = 32
#: Share of a shard that a query's candidates, counted once per tree, must reach.
CANDIDATES = 1.2


class Forest:
    """Sorted hash strings of one shard's vectors, for each tree.

    Vectors get one more component that makes all norms equal, and queries a
    zero there: the largest inner product is then the smallest distance. A
    plane lies midway between two vectors drawn at random.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 5):
        norms = (vectors**2).sum(axis=1)
        vectors = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        draw = np.random.default_rng(seed)
        a, b = draw.choice(vectors, (2, trees * bits))
        self.normals, self.offsets = a - b, ((a + b) * (a - b)).sum(axis=1) / 2
        self.trees, self.bits = trees, bits
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, first bit highest, of shape (trees, vectors)."""
        sides = (vectors @ self.normals.T > self.offsets).reshape(len(vectors), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the places of the vectors that share the longest common prefix giving at least ``least`` in all trees together."""
        codes = self.codes(np.column_stack([queries, np.zeros(len(queries))]))
        spans = np.zeros((self.bits + 1, 2, self.trees, len(queries)), np.int64)
        for depth in range(self.bits + 1):
            rest = self.bits - depth
            low = codes >> rest << rest
            for tree in range(self.trees):
                spans[depth, 0, tree] = np.searchsorted(self.sorted[tree], low[tree])
                spans[depth, 1, tree] = np.searchsorted(self.sorted[tree], low[tree] + (1 << rest))
        enough = (spans[:, 1] - spans[:, 0]).sum(axis=1) >= least
        depths = np.where(enough.any(axis=0), self.bits - np.argmax(enough[::-1], axis=0), 0)
        found = []
        for query, depth in enumerate(depths.tolist()):
            hit = np.zeros(self.order.shape[1], bool)
            for tree, (a, b) in enumerate(spans[depth, :, :, query].T.tolist()):
                hit[self.order[tree, a:b]] = True
            found.append(np.flatnonzero(hit))
        return found


def _usable(vector: Column) -> Column:
    """A vector with only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, neighbours: int = 20, trees: int = TREES, bits: int = BITS,
           candidates: float = CANDIDATES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other rows by inner product, ties to the smaller id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries
    among its rows. Vectors that are null, zero, or hold a null or non-finite
    component, and rows without an id, take no part. Only vectors of equal
    length are compared. A query without any candidate has no row.
    """
    usable = written(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).withColumn("size", F.size("embedding")), "vectors")
    queries = usable.where(is_query)
    shards, blocks = (max(1, -(-df.count() // rows)) for df, rows in ((usable, SHARD_ROWS), (queries, QUERY_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["size", "shard", "block"]
    points = usable.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def nearest(points: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if points.num_rows and asked.num_rows:
            own, vectors = _matrix(points)
            ids, wanted = _matrix(asked)
            forest = Forest(vectors, trees, bits)
            rows = []
            for at in range(0, len(ids), 1024):
                for query, vector, places in zip(ids[at:], wanted[at:at + 1024], forest.candidates(
                        wanted[at:at + 1024], int(candidates * len(own)) + neighbours)):
                    places = places[own[places] != query]
                    scores = vectors[places] @ vector
                    best = np.lexsort((own[places], -scores))[:neighbours]
                    rows.append((np.full(len(best), query), own[places[best]], scores[best]))
            out = [np.concatenate(c) for c in zip(*rows)]
        return pa.table(out, ["query_id", "vec_id", "score"])

    found = asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(
        lambda q, p: nearest(p, q), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in order of id."""
    table = table.combine_chunks().sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
