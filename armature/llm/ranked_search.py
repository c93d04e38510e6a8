"""Ranked word search over documents by hashed max-sketches.

A word adds more to a document's score the more often it occurs there, and the
shorter the document is. Each document folds these impacts into a few hundred
numbers: every word has a place by its hash, and each place keeps the largest
impact. Looked up there, the words of a query give an upper bound of the score, for
all queries of a batch in one matrix product. Documents are then scored
exactly in descending order of their bounds, until no bound reaches the last place.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of ASCII letters and digits and of all other characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SLICE = 1 << 20
DOCUMENTS, WORDS = -1, -2


def terms(text: bytes | None) -> Counter:
    """How often each word occurs in a text given as UTF-8; only A to Z are lower-cased."""
    found: Counter = Counter()
    text = text or b""
    start = 0
    while start < len(text):
        part = text[start : start + SLICE].translate(_WORD_BYTES)
        if start + SLICE < len(text):
            gap = part.rfind(b" ")
            if gap < 0:  # a word longer than a slice: take all of it
                rest = text[start:].translate(_WORD_BYTES)
                gap = rest.find(b" ")
                part = rest if gap < 0 else rest[:gap]
            else:
                part = part[:gap]
        found.update(part.split())
        start += len(part) + 1
    return found


class Queries(NamedTuple):
    """A batch of queries: their ids and, for each, its words with their weights."""

    ids: list[int]
    weights: list[dict[bytes, int]]


def impact(times, length_factor: int):
    """What a word that occurs ``times`` times adds to a score, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * length_factor)


def length_factor(length: int, documents: int, words: int) -> int:
    """100 for a document of average length, half of it from the length."""
    return 50 + 50 * length * documents // words


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py()


def statistics(documents: DataFrame, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have words, how many words they have, and how many hold each word of ``vocabulary``."""
    names = sorted(vocabulary)
    number = {name: at for at, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in _texts(batch):
                if found := terms(text):
                    held[DOCUMENTS] += 1
                    held[WORDS] += found.total()
                    held.update(number[x] for x in found.keys() & number.keys())
        yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.int64()), "n": pa.array(held.values(), pa.int64())})

    # At most one row per word of the vocabulary comes to the driver.
    totals = dict(documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    return totals.pop(DOCUMENTS, 0), totals.pop(WORDS, 0), {names[k]: n for k, n in totals.items()}


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: Queries, k: int, places: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        self.least = np.ones(len(queries.ids))  # a score that a document must reach
        self.places = places
        self.lookup = np.zeros((places, len(queries.ids)))
        for q, weights in enumerate(queries.weights):
            for word, weight in weights.items():
                self.lookup[zlib.crc32(word) % places, q] += weight
        self.vocabulary = {word for weights in queries.weights for word in weights}

    def add(self, ids: list[int], found: list[Counter], factors: list[int]) -> None:
        """Take in documents by their words and length factors."""
        sketches = np.zeros((len(ids), self.places))
        row = np.repeat(np.arange(len(ids)), [len(x) for x in found])
        place = np.array([zlib.crc32(word) % self.places for x in found for word in x], np.int64)
        times = np.array([n for x in found for n in x.values()], np.int64)
        np.maximum.at(sketches, (row, place), impact(times, np.array(factors, np.int64)[row]))
        bounds = sketches @ self.lookup
        impacts = [{word: impact(x[word], m) for word in x.keys() & self.vocabulary} for x, m in zip(found, factors, strict=True)]
        for q in np.flatnonzero((bounds >= self.least).any(0)):
            heap, weights, bound = self.heaps[q], self.queries.weights[q], bounds[:, q]
            for at in np.argsort(-bound, kind="stable"):
                if bound[at] < self.least[q]:
                    break
                own = impacts[at]
                score = sum(weights[word] * own[word] for word in own.keys() & weights.keys())
                if score > 0:
                    (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(heap, (score, -ids[at]))
                    if len(heap) == self.k:
                        self.least[q] = heap[0][0]


def _searched(documents: DataFrame, queries: Queries, totals: tuple[int, int], k: int, places: int, together: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k, places)
        ids, found, factors = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch), strict=True):
                if doc_id is not None and (own := terms(text)):
                    ids.append(doc_id)
                    found.append(own)
                    factors.append(length_factor(own.total(), *totals))
                if len(ids) == together:
                    best.add(ids, found, factors)
                    ids, found, factors = [], [], []
        if ids:
            best.add(ids, found, factors)
        rows = [(item, -doc_id, score) for item, heap in zip(queries.ids, best.heaps, strict=True) for score, doc_id in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(documents: DataFrame, items: DataFrame, k: int = 50, places: int = 4096, block_chars: int = 4_000_000,
           together: int = 256) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents
    without a common word are not listed, and equal scores go to the smaller id.
    A word's weight is ``1000 ln((2 N + 2) / (2 n + 1))``, rounded down, where n of N
    documents hold it. Texts that are missing or have no word count nowhere.
    Documents without id count in the statistics but are not listed; repeated rows are
    documents of their own. Items of one id are one item, and those without id are
    left out.

    Items are taken in blocks of about ``block_chars`` characters; the driver holds
    one block at a time, and each block reads the documents twice. Every task
    returns its ``k`` best documents for each item.
    """
    spark = documents.sparkSession
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        words: dict[int, Counter] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(item, Counter()).update(terms(text.encode("utf-8", "replace")))
        total, length, held = statistics(documents, {word for own in words.values() for word in own})
        weight = {word: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for word, n in held.items()}
        queries = Queries(list(words), [{word: weight[word] for word in own if word in weight} for own in words.values()])
        found = found.union(_searched(documents, queries, (total, length), k, places, together))
    # First within shares of the documents, so that no task sees the results of all others.
    order = [F.desc("score"), "doc_id"]
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k).drop("rank")
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
