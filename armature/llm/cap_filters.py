"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if their inner product exceeds a
limit. The directions are the products of two small random codes, one for each half
of a rotated space, so that all filters a vector passes are found from a few
hundred inner products, however many filters there are. Vectors that are near to
each other pass the same filters, and only those that share one are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.graph import components
from armature.plans.workspace import stored


class Caps(NamedTuple):
    """``codes`` product codes of ``words`` directions in each half; a vector passes filters above ``limit``."""

    size: int
    codes: int
    words: int
    limit: float


@functools.lru_cache(maxsize=32)
def _halves(size: int, code: int, words: int) -> list[np.ndarray]:
    rng = np.random.default_rng([size, code])
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    halves = [h for h in np.array_split(rotation, 2, axis=1) if h.shape[1]]
    out = []
    for half in halves:
        directions = rng.standard_normal((words, half.shape[1]))
        directions /= np.linalg.norm(directions, axis=1)[:, None]
        out.append(half @ directions.T / np.sqrt(len(halves)))
    return out


def passed(units: np.ndarray, caps: Caps) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter for every filter that a unit vector passes."""
    rows, filters = [], []
    step = max(16, 100_000 // caps.words)
    if len(units) > step:
        for start in range(0, len(units), step):
            row, found = passed(units[start : start + step], caps)
            rows.append(row + start)
            filters.append(found)
        return np.concatenate(rows), np.concatenate(filters)
    for code in range(caps.codes):
        scores = [units @ half for half in _halves(caps.size, code, caps.words)]
        if len(scores) == 1:
            row, word = np.nonzero(scores[0] > caps.limit)
        else:
            # Only words that exceed the limit together with the best of the other half.
            row, first = np.nonzero(scores[0] > caps.limit - scores[1].max(1)[:, None])
            at, second = np.nonzero(scores[1][row] > caps.limit - scores[0][row, first][:, None])
            row, word = row[at], first[at] * caps.words + second
        rows.append(row)
        filters.append((code * caps.words**2 + word) % (1 << 31))
    return np.concatenate(rows), np.concatenate(filters)


def fitted(size: int, vectors: int, codes: int, each: int, load: int) -> Caps:
    """Filters for ``vectors`` vectors: each passes about ``each``, and about ``load`` pass one."""
    words = max(2, round((vectors * each / codes / load) ** 0.5))
    some = np.random.default_rng(1).standard_normal((200, size))
    some /= np.linalg.norm(some, axis=1)[:, None]
    low, high = -1.0, 1.0
    for _ in range(16):
        middle = (low + high) / 2
        low, high = (middle, high) if len(passed(some, Caps(size, codes, words, middle))[0]) > each * len(some) else (low, middle)
    return Caps(size, codes, words, low)


def units(raw: pd.Series, kind: str) -> np.ndarray:
    """Unit vectors, in double precision, from the bytes of vectors of components of ``kind``."""
    vectors = np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(float)
    vectors = vectors / np.abs(vectors).max(1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def links_within(rows: pd.DataFrame, least: float, kind: str) -> pd.DataFrame | None:
    """Links among the rows that share a filter: ``key``, how many vectors it links to, and ``root``.

    A pair that shares several filters is counted under the smallest one. Rows
    of two parts are compared across the parts only. ``root`` is the smallest key
    that can be reached by these links.
    """
    vectors = units(rows["vector"], kind)
    near = vectors @ vectors.T >= least
    np.fill_diagonal(near, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        part = rows["part"].to_numpy()
        near &= part[:, None] != part
    some = np.flatnonzero(near.any(1))
    if not len(some):
        return None
    near, rows = near[np.ix_(some, some)], rows.iloc[some]
    own = [np.frombuffer(x, np.int32) for x in rows["filters"]]
    row, filters = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)
    earlier = filters < rows["filter"].iloc[0]
    names, column = np.unique(filters[earlier], return_inverse=True)
    row = row[earlier]
    for start in range(0, len(names), 4096):
        here = (column >= start) & (column < start + 4096)
        passes = np.zeros((len(own), min(4096, len(names) - start)), np.float32)
        passes[row[here], column[here] - start] = 1
        near &= passes @ passes.T == 0
    keys, root = rows["key"].to_numpy(), rows["key"].to_numpy()
    while True:
        lower = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    found = pd.DataFrame({"key": keys, "links": near @ rows["copies"].to_numpy(), "root": root})
    return found[near.any(1)]


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95, codes: int = 12, each: int = 24, load: int = 128,
                           part_rows: int = 1024) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    Two vectors of equal length are linked if their cosine is ``least`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that can be reached by links, and a row is ``kept`` if that is its own.
    Rows without id, and vectors that are missing, empty, zero, or hold a missing
    or non-finite component, have no links. A repeated row is one more vector;
    different vectors of one id share their links.

    Equal vectors are compared once. Every vector passes about ``each`` filters; the
    number of filters grows with that of vectors, so that about ``load`` share
    one. Where more than ``part_rows`` do, parts of them are compared with each
    other in tasks of their own. Links are counted where they are found, so pairs are
    never written out. Of pairs exactly at the limit more than 99 in 100
    share a filter among a million vectors, and nearer ones do so more often.
    """
    kind = "f4" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "f8"
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(valid, vector).alias("vector"))
    # 128 bits tell vectors apart.
    rows = rows.select("vec_id", "vector", *(F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "vector")).alias(f"hash{k}") for k in (0, 1)))
    same = ["hash0", "hash1"]
    distinct = stored(rows.where("vector is not null").groupBy(*same).agg(
        F.min("vec_id").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    caps = {size: fitted(size, n, codes, each, load)
            for size, n in distinct.groupBy(F.size("vector")).count().collect()}

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].map(len)):
                raw = some["vector"].map(lambda x: np.asarray(x, kind).tobytes())
                row, filters = passed(units(raw, kind), caps[size])
                order = np.argsort(row, kind="stable")
                own = np.split(filters[order].astype(np.int32), np.cumsum(np.bincount(row, minlength=len(some)))[:-1])
                yield pd.DataFrame({"key": some["key"], "copies": some["copies"], "size": size, "vector": raw,
                                    "filters": [x.tobytes() for x in own], "filter": own})

    passing = stored(distinct.select("key", "copies", "vector").mapInPandas(
        filtered, "key long, copies long, size int, vector binary, filters binary, filter array<int>"), "filters")
    bucket = ["size", "filter"]
    each_filter = passing.withColumn("filter", F.explode("filter"))
    # Usually few or none: written, so that Spark knows their size and need not shuffle the vectors to join them.
    crowded = stored(each_filter.groupBy(*bucket).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
                     .where("parts > 1"), "crowded-filters")
    part = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (each_filter.join(crowded, bucket, "left").withColumn("part", part).withColumn("other", other)
             .select("key", "copies", "vector", "filters", *bucket, "part",
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    group = [*bucket, "low", "high"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            names = batch[group].to_numpy()
            ends = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1)]
            for start, end in zip(ends, ends[1:], strict=False):
                if end - start > 1 and (found := links_within(batch.iloc[start:end], least, kind)) is not None:
                    yield found
            rest = batch.iloc[ends[-1]:]
        if rest is not None and len(rest) > 1 and (found := links_within(rest, least, kind)) is not None:
            yield found

    found = stored(dealt.repartition(*group).sortWithinPartitions(*group)
                   .mapInPandas(linked, "key long, links long, root long"), "vector-links")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select(*same, "key", "copies").join(counts, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
               .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root")))
    return (rows.drop("vector").join(classes, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
