"""Clustering, near-duplicate vectors and ranked search against brute force on small invented rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from armature.llm import cap_filters, clustering, ranked_search

ODD = [(-1, None, "x"), (-2, [], "x"), (-3, [float("nan")] * 8, "x"), (-4, [None] + [1.0] * 7, "x"), (-5, [float("inf")] * 8, "x"),
       (None, [1.0] * 8, "x"), (-6, [1.0] * 5, "x")]
SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(vectors, centroids, iterations):
    def distances():
        return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)

    centroids = np.array(centroids)
    for _ in range(iterations):
        nearest = distances().argmin(1)
        for j in set(nearest):
            centroids[j] = vectors[nearest == j].sum(0) // (nearest == j).sum()
    return distances().argmin(1), distances().min(1), centroids


@pytest.mark.parametrize("iterations", [0, 1, 10])
def test_clusters_equal_the_plain_method(spark, iterations):
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.normal(c, 0.4, (120, 8)) for c in (-1, 0, 0.5)]).astype(np.float32)
    rows[7] = rows[8]
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)] + ODD, SCHEMA)
    vectors = clustering.integer_vectors(frame, size=8)
    start = clustering.hashed_start(vectors, 5)
    start.append([9000] * 8)  # stays empty, and keeps its centroid
    found = clustering.clustered(vectors, start, iterations)
    nearest, distance, centroids = plain_kmeans(np.floor(rows.astype(float) * 1024).astype(int), start, iterations)
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.rows.collect()}
    assert got == {i: (c, d) for i, (c, d) in enumerate(zip(nearest.tolist(), distance.tolist(), strict=True))}
    assert found.centroids == centroids.tolist()


def test_clusters_of_ties_and_of_nothing(spark):
    vectors = spark.createDataFrame([(1, [0]), (2, [2]), (2, [2]), (3, [1])], "vec_id long, vector array<int>")
    found = clustering.clustered(vectors, [[0], [2]], 0).rows.collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0), (2, 1, 0), (2, 1, 0), (3, 0, 1)]
    assert clustering.clustered(vectors.limit(0), clustering.hashed_start(vectors.limit(0))).rows.count() == 0


def test_history_bounds_spare_most_distances(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(c, 30, (500, 16)) for c in (-900, 0, 900, 1800)]).astype(np.int64)
    history = vectors[[1, 501, 1001, 1501]][None]
    cluster, distance, seen = np.full(2000, -1), np.zeros((2000, 4)), np.zeros((2000, 4), np.int64)
    computed = []
    plain = clustering.exact
    monkeypatch.setattr(clustering, "exact", lambda v, c: computed.append(len(v)) or plain(v, c))
    for _ in range(5):
        cluster = clustering.reassigned(vectors, cluster, distance, seen, history)
        centroids = [vectors[cluster == j].mean(0).astype(np.int64) for j in range(4)]
        history = np.concatenate([history, np.array(centroids)[None]])
    assert sum(computed) < 2 * 2000 * 4  # the plain method computes 5 * 2000 * 4


def copies(rng, base, cosine, count):
    """Vectors at the given cosine to ``base``."""
    noise = rng.standard_normal((count, len(base)))
    noise -= np.outer(noise @ base, base)
    return cosine * base + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise, axis=1)[:, None]


@pytest.mark.parametrize("part_rows", [1024, 16])
def test_near_vectors_equal_brute_force(spark, part_rows):
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((1200, 8 * 4))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows = np.concatenate([rows, *(copies(rng, rows[i], c, n) for i, c, n in ((0, 0.985, 80), (1, 0.96, 40), (2, 0.97, 1)))]) * 3
    rows[5] = rows[6] = rows[7]
    rows = rows.astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)] + ODD, SCHEMA)
    got = {r["vec_id"]: r for r in cap_filters.near_duplicate_vectors(frame, part_rows=part_rows).collect()}
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = units @ units.T >= 0.95
    root = np.arange(len(rows))
    while (lower := np.where(near, root, len(rows)).min(1)).tolist() != root.tolist():
        root = lower
    links = near.sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([got[i]["component_id"] == root[i] for i in range(len(rows))]) > 0.995
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in range(len(rows)))
    assert got[5]["n_links"] == 2 and got[7]["component_id"] == 5
    assert all(tuple(got[i])[1:] == (0, i, True) for i in range(-6, 0)) and tuple(got[None])[1:] == (0, None, True)
    assert cap_filters.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_ranked_search_equals_brute_force(spark):
    rng = random.Random(7)
    names = [f"{c}{n}" for c in "abÉé" for n in range(60)]
    texts = [" ".join(rng.choices(names[: rng.randint(5, 240)], k=rng.randint(1, 200))) for _ in range(700)]
    texts[3] = texts[4] = "A0, a0! \u00e90-a1"
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(9000, None, ""), (9001, " .\t", ""), (None, "a0 a0 b1", "")]
    items = [(i, " ".join(rng.choices(names, k=12))) for i in range(20)] + [(20, "a0 a0"), (21, "missing"), (22, None), (None, "a0"), (23, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    found = ranked_search.ranked(documents, spark.createDataFrame(items, "item_id long, text string"), k=15, block_chars=400, together=32)
    got = {}
    for row in sorted(found.collect()):
        got.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))

    def words(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))

    counted = [(i, words(t)) for i, t, _ in rows if words(t)]
    length = sum(c.total() for _, c in counted)
    for item, text in items[:22]:
        scores = []
        for doc_id, own in counted:
            m = 50 + 50 * own.total() * len(counted) // length
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * sum(w in c for _, c in counted) + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 20 * m)) for w in words(text) if own[w])
            if doc_id is not None and score:
                scores.append((-score, doc_id))
        assert got.get(item, []) == [(at + 1, i, -s) for at, (s, i) in enumerate(sorted(scores)[:15])]
    assert set(got) == set(range(21))
    assert ranked_search.ranked(documents.limit(0), documents.selectExpr("doc_id as item_id", "text").limit(2)).count() == 0
    assert ranked_search.ranked(documents, found.selectExpr("item_id", "'a' as text").limit(0)).count() == 0


def test_words_of_long_texts(monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE", 10)
    text = "one two three thirteenletters four, five" + "x" * 30
    assert ranked_search.terms(text.encode()) == Counter(text.replace(",", "").encode().split())
