"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a long string of bits, one per random
hyperplane, and keeps the strings sorted. A query descends in each tree to the
rows that share the longest prefix with it; then all trees ascend together,
one bit at a time, until they offer enough candidates. Those are scored
exactly. Rows are dealt to shards by a hash, each shard with a forest of its
own, and each block of queries visits every shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"
# Queries scored in one matrix product, which takes less memory than a copy of one query's candidates.
QUERIES_AT_ONCE = 16


class Forest:
    """Sorted hash strings of a set of vectors, ``trees`` times ``bits`` random hyperplanes."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits))
        self.bits = bits
        self.vectors = vectors
        self.longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))
        codes = [self.code(vectors, t) for t in range(trees)]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order, strict=True)]

    def code(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return ((vectors @ self.planes[tree]) > 0) @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def search(self, queries: np.ndarray, k: int, share: float, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and scores of its ``k`` best candidates.

        The trees ascend until the rows under their prefixes number ``share``
        of all rows, rows under several prefixes counted each time, and at
        least ``least`` of them per tree.
        """
        trees = range(len(self.order))
        codes = np.array([self.code(queries, t) for t in trees])
        wanted = max(share * len(self.vectors), least * len(self.order))
        lows = np.zeros(codes.shape, np.int64)
        highs = np.full(codes.shape, len(self.vectors))
        open_ = np.ones(len(queries), bool)
        for drop in range(self.bits + 1):
            first = codes[:, open_] >> drop << drop
            low = np.array([np.searchsorted(self.sorted[t], first[t]) for t in trees])
            high = np.array([np.searchsorted(self.sorted[t], first[t] + (1 << drop)) for t in trees])
            lows[:, open_], highs[:, open_] = low, high
            still = np.flatnonzero(open_)[(high - low).sum(axis=0) < wanted]
            open_[:] = False
            open_[still] = True
            if not len(still):
                break
        found = []
        for q, query in enumerate(queries):
            if q % QUERIES_AT_ONCE == 0:
                # All rows are scored, as copying out the candidates, usually most of them, takes longer.
                products = queries[q : q + QUERIES_AT_ONCE] @ self.vectors.T
            near = np.zeros(len(self.vectors), bool)
            for t in trees:
                near[self.order[t][lows[t, q] : highs[t, q]]] = True
            rough = np.where(near, products[q % QUERIES_AT_ONCE], -np.inf)
            if len(rough) > k:
                # Ties with the last place stay, so that the caller can settle them by id.
                near &= rough >= np.partition(rough, -k)[-k] - 1e-12 * (1 + self.longest * np.sqrt(query @ query))
            rows = np.flatnonzero(near)
            # Summed row by row, equal vectors get equal scores wherever they stand.
            found.append((rows, (self.vectors[rows] * query).sum(axis=1)))
        return found


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part, repeated rows once.

    Left out are rows without id and vectors that are missing, empty, zero, or
    hold a missing or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select("vec_id", vector.alias("vector")).where("vec_id is not null and size(vector) > 0")
            .where(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id", "vector"]))


def neighbours(queries: DataFrame, rows: DataFrame, k: int = 20, trees: int = 32, bits: int = 32,
               share: float = 1.2, least: int = 200, shard_rows: int = 10_000, query_rows: int = 5_000,
               seed: int = 3) -> DataFrame:
    """The ``k`` rows nearest to each query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames have ``vec_id`` and ``vector`` as ``usable`` gives them; vectors
    of another length than a query's are no candidates for it, nor is a row with
    the query's id. Equal scores go to the smaller id. ``share`` sets how far the
    trees ascend; the default finds nine in ten true neighbours even among
    vectors without any structure, and clustered ones need far less.
    """
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    left = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(rows_here: pd.DataFrame, queries_here: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, some in queries_here.groupby(queries_here["vector"].map(len)):
            fit = rows_here[rows_here["vector"].map(len) == size]
            if not len(fit):
                continue
            ids = fit["vec_id"].to_numpy()
            forest = Forest(np.stack(fit["vector"].to_numpy()), trees, bits, seed)
            own = some["vec_id"].to_numpy()
            for query, (at, scores) in zip(own, forest.search(np.stack(some["vector"].to_numpy()), k + 1, share, least), strict=True):
                order = np.lexsort((ids[at], -scores))
                order = order[ids[at][order] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][order], "score": scores[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
