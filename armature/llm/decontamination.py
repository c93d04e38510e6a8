"""Benchmark passages in training documents by greedy string tiling.

Runs of a few words that a document shares with a benchmark item are the
seeds. The longest match, found by running hashes, is marked as a tile, then the
longest one that overlaps no tile, and so on, until none of the least length is left. The share
of the item's words under tiles tells how much of it the document holds, in
whatever order its passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.columns import unused_name
from armature.llm.words import shingles, word_hashes

MATCHES = "array<struct<item_id: long, coverage: double, tiles: array<struct<document_word: int, item_word: int, words: int>>>>"


class Runs:
    """Hashes of all runs of a given number of words, for a text with some words marked.

    ``powers`` are those of the hashes' base, up to the length of the longest text to compare.
    """

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        self.powers = powers
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)])])
        self.marked = np.zeros(len(words) + 1, np.int64)  # how many of the first words are

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` words without a marked one."""
        at = np.flatnonzero(self.marked[size:] == self.marked[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.powers[len(self.powers) - 1 - at]

    def mark(self, at: int, size: int) -> None:
        self.marked[at + 1 :] += np.minimum(np.arange(1, len(self.marked) - at), size)


def tiles(document: np.ndarray, item: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts given as word hashes: document word, item word and length of each tile.

    The longest run that both have unmarked is found by halving, and marked; ties go
    to the earliest in the document, then in the item. No pairs of positions are
    listed, so repetitive texts take no more memory than others.
    """
    powers = np.full(max(len(document), len(item)) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    texts, found = (Runs(document, powers), Runs(item, powers)), []
    bound = min(len(document), len(item))
    while True:
        best, low, high = None, length, bound
        while low <= high:
            size = low if best is None else (low + high + 1) // 2
            (at, hashes), (to, others) = (text.of(size) for text in texts)
            common = np.flatnonzero(np.isin(hashes, others))
            if len(common):
                best = (int(at[common[0]]), int(to[others == hashes[common[0]]][0]), size)
                low = size + 1
            elif best is None:
                return found
            else:
                high = size - 1
        if best is None:
            return found
        for text, start in zip(texts, best, strict=False):
            text.mark(start, best[2])
        found.append(best)
        bound = best[2]


class Index:
    """The shingles of a block of benchmark items, sorted by hash.

    Items shorter than a shingle are in an index of their own, as a whole.
    """

    def __init__(self, items: pd.DataFrame, length: int):
        self.ids = items["item_id"].tolist()
        self.words = [word_hashes(t) for t in items["text"]]
        self.sizes = np.array([len(w) for w in self.words], int)
        self.grams: dict[int, tuple[np.ndarray, ...]] = {}
        for size in sorted({min(n, length) for n in self.sizes.tolist()} - {0}):
            own = np.flatnonzero(np.minimum(self.sizes, length) == size)
            grams, times = zip(*[np.unique(shingles(self.words[i], size), return_counts=True) for i in own], strict=True)
            joined = np.concatenate(grams)
            order = np.argsort(joined, kind="stable")
            # Most shingles of a document are in no item: one look at a bit says so.
            maybe = np.zeros(1 << 22, bool)
            maybe[joined >> np.uint64(42)] = True
            self.grams[size] = joined[order], np.repeat(own, [len(g) for g in grams])[order], np.concatenate(times)[order], maybe

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple[int | None, float, list]]:
        words = word_hashes(text)
        for size, (known, items, times, maybe) in self.grams.items():
            if len(words) < size:
                continue
            grams = shingles(words, size)
            grams = np.unique(grams[maybe[grams >> np.uint64(42)]])
            low, high = (np.searchsorted(known, grams, side) for side in ("left", "right"))
            count = high - low
            if not count.any():
                continue
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            # An item of which common shingles can't cover enough needs no tiling.
            candidates, at = np.unique(items[entry], return_inverse=True)
            shared = np.bincount(at, times[entry])
            for item in candidates[shared * size >= coverage * self.sizes[candidates]].tolist():
                found = tiles(words, self.words[item], size)
                covered = sum(n for *_, n in found) / int(self.sizes[item])
                if covered >= coverage:
                    yield self.ids[item], covered, found


def _matches(index: Broadcast, coverage: float):
    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([list(index.value.matches(text, coverage)) for text in texts], dtype=object)

    return matches


def contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 4, coverage: float = 0.5,
                 block_words: int = 2_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``coverage``.

    Returns ``doc_id``, ``item_id``, ``coverage`` and the ``tiles``. The items
    are taken in blocks of about ``block_words`` words, each sent to all tasks,
    so a large benchmark takes more passes, not more memory. Tiles have ``length``
    words at least; an item of fewer words is found where it stands as a whole, also
    within an ordinary phrase. Missing texts and items without words match nothing.
    Repeated rows give repeated pairs.
    """
    items = benchmark.where("text is not null").select("item_id", "text").dropDuplicates()
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"\s+")) + 1)).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    spark = documents.sparkSession
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        index = spark.sparkContext.broadcast(Index(part, length))

        found.append(documents.select("doc_id", F.explode(_matches(index, coverage)("text")).alias("match"))
                     .select("doc_id", "match.*"))
    return reduce(DataFrame.union, found)


def decontaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item.

    Documents without an id are judged by their text alone, like any other.
    """
    row = unused_name(documents, "row")
    marked = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    found = contaminated(marked.select(F.col(row).alias("doc_id"), "text"), benchmark, **options)
    return (marked.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").drop(row))
