"""Exact k-means over integer vectors that skips most distance computations.

Every vector remembers its distance to each centroid as last computed, and in
which iteration that was. All earlier centroids are kept, so the bound is loosened
by how far the centroid has moved in total since then, which is less than the sum of
its steps. Only where the bounds cannot tell the nearest centroid are distances
computed again, in exact integers, so the result equals that of the plain method.

The vectors and what they remember are written as a table in each iteration. The
driver sees the centroids and one sum per centroid and component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.plans.workspace import run_dir

# A row holds a vector, or (without an id) the change of the centroids' sums that a batch causes.
STATE = "vec_id long, vector array<int>, cluster int, distance array<double>, seen array<int>, moved array<long>"
LARGEST = 1 << 27


class Clustering(NamedTuple):
    """``rows`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids`` the components by cluster."""

    rows: DataFrame
    centroids: list[list[int]]


def integer_vectors(embeddings: DataFrame, size: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component rounded down to a multiple of 1 / ``scale``.

    Left out are rows without id, and vectors that are missing, have another
    length, or hold a missing or non-finite component or one so large that
    squared distances would not fit 64 bits.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & fits)
            .select("vec_id", scaled.cast("array<int>").alias("vector")))


def hashed_start(vectors: DataFrame, count: int = 8, seed: int = 3) -> list[list[int]]:
    """``count`` vectors to start from, chosen by a hash of their ids (fewer if there are not so many)."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row["vector"] for row in vectors.orderBy(order, "vector").limit(count).collect()]


def exact(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Squared distances as 64-bit integers."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassigned(vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray, seen: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The nearest of the latest centroids for each vector; updates ``distance`` and ``seen`` in place.

    ``distance[i, j]`` is that of vector i to centroid j as it was in iteration
    ``seen[i, j]``. A vector with cluster -1 has no distances yet.
    """
    now, count = len(history) - 1, history.shape[1]
    shift = np.sqrt(((history - history[now]).astype(float) ** 2).sum(2))
    slack = shift[seen, np.arange(count)]
    rows = np.arange(len(vectors))
    own = np.maximum(cluster, 0)
    above = distance[rows, own] + slack[rows, own]
    above[cluster < 0] = np.inf
    below = distance - slack
    margin = 1e-9 * (1 + np.where(np.isinf(above), 0, above))
    open_ = below <= (above + margin)[:, None]
    unsure = np.flatnonzero((open_.sum(1) > 1) | (cluster < 0))
    # First the distance to the present centroid alone, which often settles it.
    known = unsure[cluster[unsure] >= 0]
    for j in range(count):
        at = known[cluster[known] == j]
        distance[at, j], seen[at, j] = np.sqrt(exact(vectors[at], history[now, j])), now
    above[known] = distance[known, own[known]]
    open_[known] = below[known] <= (above[known] + margin[known])[:, None]
    unsure = unsure[(open_[unsure].sum(1) > 1) | (cluster[unsure] < 0)]
    best = np.full(len(unsure), np.iinfo(np.int64).max)
    nearest = cluster.copy()
    for j in range(count):
        some = np.flatnonzero(open_[unsure, j] | (cluster[unsure] == j))
        at = unsure[some]
        found = exact(vectors[at], history[now, j])
        distance[at, j], seen[at, j] = np.sqrt(found), now
        closer = found < best[some]
        best[some[closer]], nearest[at[closer]] = found[closer], j
    return nearest


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel(), kind))


def _iteration(history: np.ndarray, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    count, width = history.shape[1:]

    def matrix(batch: pa.RecordBatch, name: str, columns: int) -> np.ndarray:
        return np.array(batch.column(name).flatten()).reshape(-1, columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch, "vector", width).astype(np.int64)
            if len(history) == 1:
                before = np.full(len(vectors), -1)
                distance, seen = np.zeros((len(vectors), count)), np.zeros((len(vectors), count), np.int64)
            else:
                before = np.array(batch.column("cluster"))
                distance, seen = matrix(batch, "distance", count).copy(), matrix(batch, "seen", count).astype(np.int64)
            cluster = reassigned(vectors, before, distance, seen, history)
            if last:
                squared = exact(vectors, history[-1][cluster])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(squared)],
                                                 ["vec_id", "cluster", "distance"])
                continue
            moved, rows = np.zeros((count, width + 1), np.int64), np.column_stack([vectors, np.ones(len(vectors), np.int64)])
            joined, left = cluster != before, (cluster != before) & (before >= 0)
            np.add.at(moved, cluster[joined], rows[joined])
            np.subtract.at(moved, before[left], rows[left])
            names = ["vec_id", "vector", "cluster", "distance", "seen", "moved"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), _lists(distance, pa.float64()),
                 _lists(seen, pa.int32()), pa.nulls(len(vectors), pa.list_(pa.int64()))], names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind) for kind in (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.int32()))]
                + [_lists(moved.reshape(1, -1), pa.int64())], names)

    return run


def _delete(frame: DataFrame, path: str) -> None:
    """Remove a table that this run has written and needs no more."""
    jvm, context = frame.sparkSession._jvm, frame.sparkSession.sparkContext._jsc
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context.hadoopConfiguration()).delete(target, True)


def clustered(vectors: DataFrame, start: list[list[int]], iterations: int = 10) -> Clustering:
    """Assign every row of ``vectors`` (``vec_id``, ``vector`` of integers) to one of ``len(start)`` clusters.

    Each iteration assigns every vector to the nearest centroid, the smaller number
    in a tie, and moves each centroid to the mean of its vectors, rounded down.
    A cluster without vectors keeps its centroid. Iterations that would change
    nothing are left out. Rows of one id are clustered each for itself.
    """
    if not start:
        none = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clustering(none.where("false"), [])
    history = np.array([start], np.int64)
    count, width = history.shape[1:]
    sums = np.zeros((count, width + 1), object)
    state, old = vectors, None
    for _ in range(iterations):
        path = run_dir(vectors.sparkSession, "clustering")
        state.mapInArrow(_iteration(history, False), STATE).write.parquet(path)
        if old:
            _delete(vectors, old)
        old = path
        written = vectors.sparkSession.read.schema(STATE).parquet(path)
        state = written.where("vec_id is not null")
        moved = written.where("moved is not null").select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col"))
        for at, change in moved.collect():
            sums[divmod(at, width + 1)] += change
        new = [[x // row[-1] for x in row[:-1]] if row[-1] else list(old_) for row, old_ in zip(sums, history[-1], strict=True)]
        if (history[-1] == np.array(new, np.int64)).all():
            break
        history = np.concatenate([history, np.array([new], np.int64)])
    path = run_dir(vectors.sparkSession, "clusters")
    state.mapInArrow(_iteration(history, True), "vec_id long, cluster int, distance long").write.parquet(path)
    if old:
        _delete(vectors, old)
    rows = vectors.sparkSession.read.schema("vec_id long, cluster int, distance long").parquet(path)
    return Clustering(rows, history[-1].tolist())
