"""Choice of training text by cross-entropy difference.

Two bigram models, one of the wanted texts and one of about as much text drawn
from the whole corpus, share one vocabulary. The mean difference of their losses
per word tells how much more a document resembles the wanted texts than the
corpus at large. No document is scored with its own words: where a model has
learned from it, its counts are taken off first.

The counts of words and pairs grow with the corpus, so they stay a distributed
table, dealt into ranges of their hashes. Documents are scored in parts of a
few million characters: each part asks every range once for the counts of its
distinct words and pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.llm.columns import unused_name
from armature.llm.store import stored
from armature.llm.words import mixed, word_hashes

WORDS_AT_ONCE = 1_000_000
CHARACTERS_AT_ONCE = 6_000_000
# So that small corpora are spread over many tasks too.
FEWEST_PARTS = 64
# Enough to tell apart the words and pairs of a corpus of terabytes but for some in a million; each byte less saves an eighth of the traffic.
KEY_BITS = 56
COUNTS = ["everywhere", "background", "wanted"]


def grams(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, even, and of each with the word before it in its text, odd (0 for first words)."""
    words = np.concatenate([np.zeros(0, np.uint64), *texts])
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(64 - KEY_BITS) | np.uint64(1)
    sizes = np.array([len(t) for t in texts if len(t)], int)
    pairs[np.cumsum(sizes) - sizes] = 0
    return words >> np.uint64(64 - KEY_BITS) & ~np.uint64(1), pairs


def packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers, compressed byte by byte, all lowest ones first: small numbers take little room."""
    data = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and how often each occurs.

    For counts numpy sorts the keys. For the keys alone it would hash them, which
    takes many times as long when millions of them differ.
    """
    return np.unique(keys, return_counts=True)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges, by the first ``bits`` bits, that sorted keys fall in, and where."""
    of = (keys >> np.uint64(KEY_BITS - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    for start, end in pairwise([*starts, len(keys)]):
        yield int(of[start]), slice(start, end)


def _parts(characters: int) -> int:
    return max(FEWEST_PARTS, characters // CHARACTERS_AT_ONCE)


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _drawn(row: np.ndarray, share: float) -> np.ndarray:
    """Whether rows belong to the text drawn for the background, a ``share`` of all."""
    return mixed(row.astype(np.int64).view(np.uint64)) / 2.0**64 < share


@dataclass
class Models:
    """``counts``: for each range its sorted keys, and their counts in the background and in the wanted texts.

    ``totals`` are the words of the background and of the wanted texts, ``unknown``
    those of them outside the vocabulary of ``size`` words. ``wanted`` holds the
    ids of the wanted texts, and the background is a ``share`` of all texts.
    """

    counts: DataFrame
    bits: int
    size: int
    totals: tuple[int, int]
    unknown: tuple[int, int]
    smoothing: float
    wanted: DataFrame
    share: float


def _counted(batches: Iterator[pd.DataFrame], bits: int, share: float) -> Iterator[pd.DataFrame]:
    """How often words and pairs occur, summed over a million words at a time."""
    def summed(texts: list[np.ndarray], models: list[tuple[bool, bool]]) -> pd.DataFrame:
        words, pairs = grams(texts)
        real = pairs > 0
        found = np.concatenate([words, pairs[real]])
        keys, counts = tallied(found)
        sums = [counts]
        for chosen in np.repeat(np.array(models), [len(t) for t in texts], axis=0).T:
            some, counts = tallied(found[np.concatenate([chosen, chosen[real]])])
            sums.append(np.zeros(len(keys), np.int64))
            sums[-1][np.searchsorted(keys, some)] = counts
        return pd.DataFrame([(r, _packed_keys(keys[s]), *[packed(x[s]) for x in sums]) for r, s in _ranges(keys, bits)],
                            columns=["range", "keys", *COUNTS])

    texts, models, n = [], [], 0
    for batch in batches:
        for text, good, drawn in zip(batch["text"], batch["wanted"], _drawn(batch["row"].to_numpy(), share), strict=True):
            words = word_hashes(text)
            if len(words):
                texts.append(words)
                models.append((bool(drawn), bool(good)))
                n += len(words)
            if n >= WORDS_AT_ONCE:
                yield summed(texts, models)
                texts, models, n = [], [], 0
    if texts:
        yield summed(texts, models)


def _lengths(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """Characters of all texts and of the wanted ones. Texts are measured before the join, which then moves only their lengths."""
    lengths = documents.select("doc_id", F.length("text").alias("length")).join(marks, "doc_id", "left")
    return lengths.agg(F.sum("length"), F.sum(F.when(F.col("wanted"), F.col("length"))))


def fit(documents: DataFrame, wanted: DataFrame, least: int = 2, smoothing: float = 50.0) -> Models:
    """Models of the texts of ``documents`` whose ``doc_id`` is in ``wanted``, and of as much text drawn from all.

    Models of unlike size would differ in what they know, not only in what
    they are about. The vocabulary comes from every word and pair of every text: it
    has those that occur ``least`` times, however large the corpus is. Rarer
    words count as one unknown word, and rarer pairs fall back on their words.
    """
    # Labels grow with the corpus, so they are joined by key at any size.
    ids = wanted.select("doc_id").where("doc_id is not null").distinct()
    marks = ids.withColumn("wanted", F.lit(True)).hint("merge")
    marked = documents.select("doc_id", "text", _row().alias("row")).join(marks, "doc_id", "left")
    characters, good = [x or 0 for x in _lengths(documents, marks).first()]
    bits, share = (_parts(characters) - 1).bit_length(), good / max(1, characters)

    def total(part: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.concatenate([_unpacked_keys(k) for k in part["keys"]]), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([unpacked(x) for x in part[c]]), len(keys)).astype(np.int64) for c in COUNTS]
        often, word = sums[0] >= least, keys % np.uint64(2) == 0
        return pd.DataFrame([(part["range"].iloc[0], _packed_keys(keys[often]), *[packed(x[often]) for x in sums[1:]], (often & word).sum(),
                              *[x[word].sum() for x in sums[1:]], *[x[word & ~often].sum() for x in sums[1:]])])

    numbers = ["size", "words", "wanted_words", "unknown", "wanted_unknown"]
    counts = stored(marked.select("text", "row", F.coalesce("wanted", F.lit(False)).alias("wanted"))
                    .mapInPandas(lambda batches: _counted(batches, bits, share), "range long, keys binary, " + ", ".join(f"{c} binary" for c in COUNTS))
                    .groupBy("range").applyInPandas(total, "range long, keys binary, background binary, wanted binary, "
                                                    + ", ".join(f"{n} long" for n in numbers)), "counts")
    size, *words = [x or 0 for x in counts.agg(*[F.sum(n) for n in numbers]).first()]
    return Models(counts.select("range", "keys", "background", "wanted"), bits, size, tuple(words[:2]), tuple(words[2:]), smoothing, ids, share)


def _own(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    _, at, counts = np.unique(text * (keys.max(initial=0) + 1) + keys, return_inverse=True, return_counts=True)
    return counts[at]


def scored(documents: DataFrame, models: Models) -> DataFrame:
    """``documents``, those that the models were fitted on, with a struct ``loss``.

    It has ``words``, ``target``, ``background`` and their ``difference``. Losses are
    means per word, in nats. The lower the difference, the nearer a text is to the
    wanted ones. Missing texts and texts without words have no words and no
    losses (0). A column called ``loss`` is replaced.
    """
    bits, size, totals, unknown, smoothing, share = models.bits, models.size, models.totals, models.unknown, models.smoothing, models.share
    documents = documents.drop("loss")
    row, part_name = (unused_name(documents, n) for n in ("row", "part"))
    n_parts = _parts(documents.agg(F.sum(F.length("text"))).first()[0] or 0)
    part_of = F.pmod(F.col(row), F.lit(n_parts))
    parts = documents.withColumn(row, _row()).withColumn(part_name, part_of).groupBy(part_name)

    def asked(table: pa.Table) -> pa.Table:
        keys, _ = tallied(np.concatenate(grams([word_hashes(t) for t in table["text"].to_pylist()])))
        rows = [(r, _packed_keys(keys[s])) for r, s in _ranges(keys, bits)]
        return pa.table({"range": pa.array([r for r, _ in rows], pa.int64()), "part": pa.array([table[part_name][0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array([k for _, k in rows], pa.binary())})

    def answered(asking: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.zeros(0, np.uint64), np.zeros((2, 1), np.uint64)
        if len(known):
            keys = _unpacked_keys(known["keys"].iloc[0])
            counts = np.pad([unpacked(known[c].iloc[0]) for c in ("background", "wanted")], ((0, 0), (0, 1)))
            counts[0, :-1] += np.uint64(1)  # so that 0 means unknown
        keys = np.append(keys, np.uint64(0))  # the last entry is for what the models don't hold
        rows = []
        for r, part, data in zip(asking["range"], asking["part"], asking["keys"], strict=True):
            wanted = _unpacked_keys(data)
            at = np.searchsorted(keys[:-1], wanted)
            found = counts[:, np.where(keys[at] == wanted, at, len(keys) - 1)]
            rows.append((part, r, packed(found[0]), packed(found[1])))
        return pd.DataFrame(rows, columns=["part", "range", "background", "wanted"])

    def losses(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = [word_hashes(t) for t in table["text"].to_pylist()]
        n = np.array([len(t) for t in texts], int)
        means = np.zeros((2, len(texts)))
        if n.any() and size:
            words, pairs = grams(texts)
            at = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
            word, pair = at[: len(words)], at[len(words) :]
            labelled = answers.filter(pa.compute.equal(answers["range"], -1))
            answers = answers.filter(pa.compute.greater_equal(answers["range"], 0)).sort_by("range")
            drawn, good = [np.concatenate([unpacked(x) for x in answers[c].to_pylist()]).astype(float) for c in ("background", "wanted")]
            known, later = drawn[word] > 0, np.flatnonzero(pairs)
            rows, text = table[row].to_numpy(), np.repeat(np.arange(len(texts)), n)
            wanted = np.isin(rows, np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(x, ">i8") for x in labelled["wanted"].to_pylist()]]))
            own_word, own_pair = _own(text, word), _own(text, pair)
            own_unknown = np.bincount(text, ~known, len(texts))[text]
            for k, counts, total, rare, learned in ((0, good, totals[1], unknown[1], wanted),
                                                    (1, np.maximum(drawn - 1, 0), totals[0], unknown[0], _drawn(rows, share))):
                own = learned[text]
                alone = counts[word] - own * own_word * known
                p = (np.where(known, alone, rare - own * own_unknown) + 1) / (total - own * n[text] + size + 1)
                together = counts[pair[later]] - (own * own_pair)[later] * (drawn[pair[later]] > 0)
                p[later] = (together + smoothing * p[later]) / (alone[later - 1] + smoothing)
                means[k, n > 0] = -np.add.reduceat(np.log(p), (np.cumsum(n) - n)[n > 0]) / n[n > 0]
        loss = pa.StructArray.from_arrays([pa.array(x) for x in (n, *means, means[0] - means[1])], ["words", "target", "background", "difference"])
        return table.drop_columns([row, part_name]).append_column("loss", loss)

    answers = (parts.applyInArrow(asked, "range long, part long, keys binary").groupBy("range")
               .cogroup(models.counts.groupBy("range"))
               .applyInPandas(answered, "part long, range long, background binary, wanted binary"))
    # Which rows are wanted reaches each part as one more message, so that no text is shuffled for it.
    labelled = (documents.select("doc_id", _row().alias(row)).join(models.wanted.hint("merge"), "doc_id", "left_semi").select(row).distinct()
                .groupBy(part_of.alias("part")).agg(F.array_join(F.collect_list(F.lpad(F.hex(row), 16, "0")), "").alias("rows"))
                .select("part", F.lit(-1).cast("long").alias("range"), F.lit(b"").alias("background"), F.to_binary("rows", F.lit("hex")).alias("wanted")))
    kind = T.StructType([T.StructField("words", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in ("target", "background", "difference")]])
    return parts.cogroup(answers.unionByName(labelled).groupBy("part")).applyInArrow(losses, T.StructType([*documents.schema.fields, T.StructField("loss", kind)]))
