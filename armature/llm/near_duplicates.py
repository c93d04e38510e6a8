"""Near-duplicate documents by order min-hash.

The symbols of a document are its five-word shingles, each labelled with how
often it has occurred before. For every sketch a document picks the shingles
with the smallest hashes and keeps them in text order, so two documents share
a sketch only if they hold the same passages in the same order. Documents that
share one are candidates; a banded alignment of their shingles decides.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.columns import unused_name
from armature.llm.graph import components
from armature.llm.store import stored
from armature.llm.words import mixed, shingles, word_hashes

# Numbers of 64 bits in the bitmap of a text's symbols.
MARKS = 16


def labelled_shingles(text: str | None, size: int) -> np.ndarray:
    """The shingles of a text in order, repeated ones told apart by their number."""
    found = shingles(word_hashes(text), size)
    order = np.argsort(found, kind="stable")
    new = np.ones(len(found), bool)
    new[1:] = found[order][1:] != found[order][:-1]
    if not new.all():
        at = np.arange(len(found))
        number = np.empty(len(found), np.uint64)
        number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        found = mixed(found + number * np.uint64(0x9E3779B97F4A7C15))
    return found


def sketches(symbols: np.ndarray, count: int, picks: int) -> list[int]:
    """``count`` hashes of the ``picks`` smallest symbols in text order, each under a hash of its own."""
    out = []
    for k in range(count):
        h = (symbols ^ np.uint64(0x2545F4914F6CDD1D * (k + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(31)
        chosen = np.sort(np.argpartition(h, picks - 1)[:picks]) if len(h) > picks else np.arange(len(h))
        value = 0
        for x in symbols[chosen].tolist():
            value = (value * 0x9E3779B97F4A7C15 + x + k) % (1 << 64)
        out.append(value - (1 << 63))
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Symbols aligned in order over all symbols of both; 0 if that is surely below ``least``.

    Two documents of similarity ``least`` leave few symbols unaligned, and so
    no aligned pair lies further from the diagonal than the band below.
    """
    both = len(a) + len(b)
    needed = least / (1 + least) * both
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, at, to = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at - to) <= both - 2 * needed + 1e-9
    to = to[near][np.argsort(at[near])]
    if len(to) < needed - 1e-9:
        return 0.0
    length = len(to)
    if (to[1:] < to[:-1]).any():  # passages out of order: the longest increasing run counts
        ends: list[int] = []
        for x in to.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        length = len(ends)
    return length / (both - length)


def marks(symbols: np.ndarray) -> np.ndarray:
    """A small bitmap in which each symbol sets the bit that its hash names."""
    at = np.unique(mixed(symbols.astype(np.uint64)) % np.uint64(64 * MARKS))
    bits = np.zeros(MARKS, np.uint64)
    np.bitwise_or.at(bits, (at // np.uint64(64)).astype(int), np.uint64(1) << at % np.uint64(64))
    return bits.view(np.int64)


def _most_shared(a: Column, b: Column) -> Column:
    """No fewer symbols than two texts share, by their sizes and marks.

    Each mark that only one of them has stands for a symbol, or more, that the other lacks.
    """
    def held(x: Column, y: Column) -> Column:
        lacking = F.zip_with(x["marks"], y["marks"], lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b))))
        return x["size"] - F.aggregate(lacking, F.lit(0), lambda total, n: total + n)

    return F.least(held(a, b), held(b, a))


def _with_head(shared: DataFrame, least: float) -> DataFrame:
    """Each text with the one whose sketches are the most widely shared, among those of similar length.

    In a group of copies that were each changed elsewhere this is the text
    nearest to their common source, which is near to all of them although they
    may not be near to one another.
    """
    fame = shared.groupBy("text_key").agg(F.sum("n").alias("fame"))
    step = F.floor(F.log("size") / F.lit(-math.log(least)))
    members = (shared.select("key", "size", "text_key").join(fame, "text_key")
               .withColumn("step", F.explode(F.array(step, step + 1))))
    heads = members.groupBy("key", "step").agg(F.max(F.struct("fame", "text_key", "size")).alias("head"))
    return (members.join(heads, ["key", "step"])
            .where((F.col("text_key") != F.col("head.text_key"))
                   & (F.least("size", "head.size") >= least * F.greatest("size", "head.size")))
            .select(F.greatest("text_key", "head.text_key").alias("text_key"), F.least("text_key", "head.text_key").alias("first")))


def _with_neighbour(shared: DataFrame, least: float) -> DataFrame:
    """Each text with the one before it under the same sketch, by length and by the next sketch."""
    lists = F.array(F.struct("key", F.lit(0).cast("long").alias("next")), F.struct((F.col("key") + 1).alias("key"), "next"))
    order = ["key", "next", "size", "text_key"]

    def adjacent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            last = batch.tail(1)
            key, size, text = (rows[c].to_numpy() for c in ("key", "size", "text_key"))
            near = (key[1:] == key[:-1]) & (text[1:] != text[:-1])
            near &= np.minimum(size[1:], size[:-1]) >= least * np.maximum(size[1:], size[:-1])
            yield pd.DataFrame({"text_key": np.maximum(text[1:], text[:-1])[near], "first": np.minimum(text[1:], text[:-1])[near]})

    return (shared.select(F.explode(lists).alias("list"), "size", "text_key")
            .select("list.*", "size", "text_key").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(adjacent, "text_key long, first long"))


def _across_groups(shared: DataFrame, roots: DataFrame, content: DataFrame, least: float) -> DataFrame:
    """The pairs that can be similar among texts that share a sketch but are in different groups so far.

    Where many texts share a passage, two similar ones may have met neither as
    head nor as neighbour. Their symbols are ordered from rare to common. Of two
    similar texts, the first symbol that both have lies among the first fifth of the
    longer one and the first ninth of the shorter one, and enough symbols follow it in both. So
    texts are joined on their rare symbols only, and a common passage brings nobody
    together. Of the pairs that meet, small bitmaps of their symbols rule out most that
    are too different, before any text is fetched.
    """
    group = F.coalesce("root", "text_key").alias("group")
    crowds = shared.where("n > 2").select("key", "text_key").join(roots, F.col("text_key") == F.col("node"), "left").select("key", "text_key", group)
    mixed_keys = crowds.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b").select("key")
    texts = stored(crowds.join(mixed_keys, "key", "left_semi").select("text_key", "group").distinct(), "crowded-texts")

    def symbols_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(np.frombuffer(x, np.int32)) for x in batch["symbols"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "group": batch["group"], "symbols": own})

    symbols = stored(content.join(texts, "text_key").select("text_key", "group", "symbols")
                     .mapInPandas(symbols_of, "text_key long, group long, symbols array<int>")
                     .select("text_key", "group", F.explode("symbols").alias("symbol")), "crowded-symbols")
    common = stored(symbols.groupBy("symbol").agg(F.count("*").alias("texts")).where("texts > 1"), "symbol-counts")
    ordered = (symbols.join(common, "symbol", "left").groupBy("text_key", "group")
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "symbol"))).alias("all")))

    @F.pandas_udf("array<long>")
    def marked(symbols: pd.Series) -> pd.Series:
        return symbols.map(marks)

    size = F.size("all")
    begin = F.slice("all", F.lit(1), size - F.ceil(least * size - 1e-9).cast("int") + 1)
    met = F.transform(F.filter(begin, lambda e: e["texts"] > 1), lambda e: e["symbol"])
    first = (ordered.withColumn("marks", marked(F.col("all.symbol")))
             .select("text_key", "group", size.alias("size"), "marks", met.alias("rare"), F.posexplode(begin).alias("at", "entry"))
             .where("entry.texts > 1"))
    before = F.slice("rare", F.lit(1), F.array_position("rare", F.col("entry.symbol")).cast("int") - 1)
    rare = stored(first.select("entry.symbol", F.struct("text_key", "group", "size", "marks", before.alias("before"), "at").alias("text")), "rare-symbols")
    one, other = F.col("one"), F.col("other")
    needed = least / (1 + least) * (one["size"] + other["size"]) - 1e-9
    return (rare.select("symbol", F.col("text").alias("one")).join(rare.select("symbol", F.col("text").alias("other")), "symbol")
            .where("one.group <> other.group and (one.size, one.text_key) < (other.size, other.text_key)")
            .where((one["size"] >= least * other["size"] - 1e-9)
                   & (F.least(one["size"] - one["at"], other["size"] - other["at"]) >= needed)
                   # Each pair meets once, at the first symbol that both have.
                   & ~F.arrays_overlap(one["before"], other["before"])
                   & (_most_shared(one, other) >= needed))
            .select(F.greatest("one.text_key", "other.text_key").alias("text_key"), F.least("one.text_key", "other.text_key").alias("first")))


def near_duplicates(documents: DataFrame, shingle: int = 5, least: float = 0.8, count: int = 12,
                    picks: int = 2) -> DataFrame:
    """``doc_id``, ``row``, ``group_id`` and ``group_row`` for every row of ``documents`` (``doc_id``, ``text``).

    Rows of one group are linked by similarities of ``least`` or more; the
    group's id is the smallest ``doc_id`` in it. Texts with the same words are
    one node of the graph, however many copies there are. Under each of its
    sketches a text is first compared with the most widely shared text, and with its
    neighbours by length and by the next sketch, which joins groups of copies at a few
    comparisons each. Texts that share a sketch but are in different groups then are
    compared wherever their rare shingles allow the similarity. No task
    holds all texts that share a sketch. Two texts of similarity ``least`` share
    no sketch at all once in some 100,000 cases.

    ``row`` identifies a row by its id and text, and ``group_row`` is that of the
    group's first row, whose id is the group's; repeated rows share it. Missing
    texts and texts without words are in no group: their ``group_id`` is their
    own id. Texts shorter than a shingle are duplicates if all words agree.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    @F.pandas_udf("size long, text_key long, sketches array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            symbols = labelled_shingles(text, shingle)
            if len(symbols):
                weights = np.arange(1, 2 * len(symbols), 2, dtype=np.uint64)
                key = int(mixed((symbols * weights).sum(keepdims=True) + np.uint64(len(symbols)))[0]) - (1 << 63)
                out.append((len(symbols), key, sketches(symbols, count, picks)))
            else:
                out.append((0, 0, []))
        return pd.DataFrame(out, columns=["size", "text_key", "sketches"])

    sketch = stored(rows.select("doc_id", "row", sketched("text").alias("sketch")).select("doc_id", "row", "sketch.*"), "sketches")
    texts = sketch.where("size > 0").groupBy("text_key", "size").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("copy"), F.first("sketches").alias("sketches"))
    keys = (texts.select("text_key", "size", "sketches", F.posexplode("sketches").alias("at", "key"))
            .select("text_key", "size", "key", F.element_at("sketches", (F.col("at") + 1) % count + 1).alias("next")))
    crowd = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(crowd, "key"), "shared")
    candidates = stored(_with_head(shared, least).union(_with_neighbour(shared, least)).distinct(), "candidates")

    wanted = (candidates.select("text_key").union(candidates.select("first")).distinct()
              .join(texts.select("text_key", F.col("copy.row").alias("row")), "text_key"))

    def symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"], "symbols": [
                (labelled_shingles(text, shingle) >> np.uint64(32)).astype(np.uint32).tobytes() for text in batch["text"]]})

    content = stored(rows.join(wanted, "row").select("text_key", "text")
                     .mapInPandas(symbols, "text_key long, symbols binary").dropDuplicates(["text_key"]), "symbols")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([aligned_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least) >= least - 1e-12
                          for x, y in zip(a, b, strict=True)], dtype=bool)

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(content, "text_key")
                .join(content.select(F.col("text_key").alias("first"), F.col("symbols").alias("other")), "first")
                .where(similar("symbols", "other")).select(F.col("text_key").alias("a"), F.col("first").alias("b")))

    roots = components(compared(candidates))
    rest = compared(stored(_across_groups(shared, roots, content, least), "candidates-across-groups"))
    # A group is represented by its root, so that its links need not be found again.
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))
    classes = (texts.select("text_key", "copy").join(roots, F.col("text_key") == F.col("node"), "left")
               .select("text_key", "copy", F.coalesce("root", "text_key").alias("class")))
    firsts = classes.groupBy("class").agg(F.min("copy").alias("first"))
    named = classes.join(firsts, "class").select("text_key", "first")
    return (sketch.withColumn("text_key", F.when(F.col("size") > 0, F.col("text_key"))).join(named, "text_key", "left")
            .select("doc_id", "row", F.when(F.col("first").isNotNull(), F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("group_id"),
                    F.coalesce("first.row", "row").alias("group_row")))


def one_per_group(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the smallest id.

    Documents without words all stay, and of repeated rows one stays.
    """
    first = near_duplicates(documents, **options).where("row = group_row").select("row").distinct()
    row = unused_name(documents, "row")
    return (documents.withColumn(row, F.xxhash64("doc_id", "text"))
            .join(first.withColumnRenamed("row", row), row, "left_semi").dropDuplicates([row]).drop(row))
