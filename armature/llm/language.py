"""Language identification with averaged, hashed subword embeddings.

Every character n-gram of a text (two to four letters, word boundaries
included) is hashed to an embedding; the text is the average of its
embeddings, and a linear softmax names the language. Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample of
labelled documents; prediction reads every whole text. A text is rejected if too
many of its n-grams never occurred in the language it seems to be in, which tells
an unknown language even where the softmax is sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.words import code_point_table, code_points

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``weights``: for each language what each n-gram bucket adds to its logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    #: For each language which n-gram buckets occurred in its training texts.
    seen: np.ndarray
    #: Texts of which a smaller share of n-grams is known in the language are rejected.
    cutoff: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its calibrated probability, and whether to accept it; ``und`` for a text without letters."""
        total, known, n = np.zeros(len(self.languages), np.float64), np.zeros(len(self.languages), np.int64), 0
        for buckets in subwords(text):
            total += [np.take(w, buckets).sum(dtype=np.float64) for w in self.weights]
            known += np.array([np.count_nonzero(np.take(s, buckets)) for s in self.seen], np.int64)
            n += len(buckets)
        if not n or not self.languages:
            return UNKNOWN, 0.0, False
        p = _softmax(total / n + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(known[best] >= self.cutoff * n)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text, slice by slice; nothing if it has no letter."""
    for codes in code_points(text or ""):
        letter = code_point_table(str.isalpha)[codes]
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one boundary after each word
        edge = np.full(1, 32, np.uint32)
        line = np.concatenate([edge, np.where(letter, codes, edge)[keep], edge])
        h, out = line, []
        for size in range(2, max(SIZES) + 1):
            h = h[:-1] * np.uint32(0x9E3779B1) + line[size - 1 :]
            if not len(h):
                break
            if size in SIZES:
                out.append((h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(16))
        yield np.concatenate(out)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each labelled text its distinct buckets and their shares."""
    for batch in batches:
        rows = []
        for language, text in zip(batch["lang"], batch["text"], strict=True):
            counts = np.zeros(BUCKETS, np.int64)
            for buckets in subwords(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
            if seen := counts.sum():
                used = np.flatnonzero(counts)
                rows.append((language, used.astype(np.uint16).tobytes(), (counts[used] / seen).astype(np.float32).tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "shares"])


def train(documents: DataFrame, per_language: int = 600, dimensions: int = 8, rounds: int = 3,
          rate: float = 2.0, rejected: float = 0.005, seed: int = 17) -> LanguageModel:
    """Fit on about ``per_language`` labelled documents of each language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. The sample is chosen by
    a hash of the id, and never holds more than twice ``per_language`` rows per
    language. A fifth of it is kept back to fit the temperature of the
    probabilities and the cutoff. To every language the texts of the others are an
    unknown one: the cutoff lies between what all but ``rejected`` of its own texts
    reach and what 99 in 100 of the others stay under, a quarter of the way, as
    related languages come nearer than those. Texts or labels that are missing, and texts without letters, take no
    part; without any labelled text the model knows no language.
    """
    known = documents.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), np.zeros((0, BUCKETS), bool), 0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_language / n))])
    chosen = (known.where(draw < share[F.col("lang")])
              .withColumn("draw", F.xxhash64("doc_id", "text", F.lit(seed)))
              .orderBy("draw", "lang").limit(2 * per_language * len(counts)))
    # Spread again after the sort, which leaves one partition.
    bags = chosen.select("lang", "text").repartition(len(counts) * 4).mapInPandas(_bags, "lang string, buckets binary, shares binary").toPandas()
    languages = sorted(set(bags["lang"]))
    label = bags["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    data = [(np.frombuffer(b, np.uint16), np.frombuffer(w, np.float32), y)
            for b, w, y in zip(bags["buckets"], bags["shares"], label, strict=True)]
    data.sort(key=lambda x: (x[2], x[0].tobytes()))
    rng = np.random.default_rng(seed)
    data = [data[i] for i in rng.permutation(len(data))]
    cut = max(1, len(data) * 4 // 5)
    weights, bias = _descend(data[:cut], len(languages), dimensions, rounds, rate, rng)
    logits = np.array([shares @ weights[buckets] + bias for buckets, shares, _ in data[cut:] or data])
    truth = np.array([y for *_, y in data[cut:] or data])
    heat = min(np.geomspace(0.25, 8, 41), key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    seen = np.zeros((len(languages), BUCKETS), bool)
    for buckets, _, y in data[:cut]:
        seen[y, buckets] = True
    shares = np.array([seen[:, buckets] @ share for buckets, share, _ in data[cut:] or data])
    own = shares[np.arange(len(truth)), truth]
    shares[np.arange(len(truth)), truth] = 0
    cutoff = float(np.quantile(own, rejected))
    cutoff -= max(0.0, cutoff - float(np.quantile(shares.max(axis=1), 0.99))) / 4
    return LanguageModel(languages, np.ascontiguousarray((weights / heat).T, np.float32), bias / heat, seen, cutoff)


def _descend(data, languages: int, dimensions: int, rounds: int, rate: float, rng) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent over one text at a time.

    N-grams that no text has keep no weight, so a text in an unseen language
    gets even odds and a low probability.
    """
    embeddings = (rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions).astype(np.float32)
    output, bias = np.zeros((dimensions, languages)), np.zeros(languages)
    touched = np.zeros(BUCKETS, bool)
    steps, step = rounds * len(data), 0
    for _ in range(rounds):
        for i in rng.permutation(len(data)):
            buckets, shares, y = data[i]
            touched[buckets] = True
            hidden = shares @ embeddings[buckets]
            wrong = _softmax(hidden @ output + bias)
            wrong[y] -= 1
            now = rate * (1 - step / steps)
            back = output @ wrong
            output -= now * np.outer(hidden, wrong)
            bias -= 0.01 * now * wrong
            embeddings[buckets] -= now * len(buckets) ** 0.5 * shares[:, None] * back
            step += 1
    embeddings[~touched] = 0
    return embeddings @ output, bias


def identified(documents: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """Every row of ``documents`` with a struct ``column``: ``name``, ``score``, ``accepted``.

    A text that is missing or has no letter is ``und`` with score 0 and not
    accepted. Only the text is read, whole; rows, repeated or not, are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, accepted boolean")
    def named(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["name", "score", "accepted"])

    return documents.withColumn(column, named(F.col("text")))


def held_out(doc_id: str | Column = "doc_id", parts: int = 5) -> Column:
    """Whether a document is kept from training: one in ``parts``, by CRC-32 of its id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == 0, F.lit(False))
