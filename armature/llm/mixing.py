"""Mixing sources to target weights by capped water-filling.

Every source is to give a share of the mix by its weight, but none more than
``epochs`` times what it holds. Sources whose share exceeds that are held at
their limit, and what they leave over is dealt to the others by weight, until
no source is above its limit. The words of a source are then drawn as whole
repetitions of all its documents, plus one more of a seeded sample of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, total: float, epochs: float) -> DataFrame:
    """Target words of each source of ``sizes`` (``source``, ``source_size``, ``weight``).

    ``total`` is the mix's size over the size of all sources. Sources are filled
    in order of how soon they reach their limit: the first one that doesn't
    reach it at the level of those left sets the level for itself and the rest.
    There is one row per source, not per document.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weights
    return (sizes.withColumn("limit", F.col("source_size") * F.lit(float(epochs)))
            .withColumn("turn", F.row_number().over(order)).withColumn("level", level)
            .withColumn("turn", F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("turn")))
            .withColumn("level", F.min_by("level", "turn").over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total: float = 1.5,
          epochs: float = 2.0, slices: int = 4096, seed: int = 7) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target``, ``repeats`` and ``taken``.

    Sources, ordered by code point with the missing source last, take the
    weights in turn. ``taken`` is how many words the mix draws from a document:
    ``repeats`` times all of them, and for the one document of a source at which
    its target is met, a part of a further repetition. So each source gives its
    target to the word. Documents without words give none. The draw depends only
    on ids and texts, so reruns agree, and repeated rows are drawn one by one.

    The order of a source's documents is that of a hash, cut into ``slices``:
    a running sum over the slices, then one within each slice, so no task sorts
    all documents of a large source. Columns of those names are replaced.
    """
    sized = (documents.withColumn("size", word_count(F.col("text")))
             .withColumn("_draw", F.xxhash64("doc_id", "text", F.lit(seed)))
             .withColumn("_slice", F.pmod(F.shiftright("_draw", 20), F.lit(slices))))
    sums = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    by_code = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sums.groupBy("source").agg(F.sum("_sum").alias("source_size"))
               .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_code) - 1) % len(weights) + 1).cast("int"))))
    targets = source_targets(sources, total, epochs)
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_part"), "_start", "source_size", "target"))
    inside = Window.partitionBy("source", "_slice").orderBy("_draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    more = F.round(F.col("target")).cast("long") - F.col("_whole") * F.col("source_size")
    further = F.greatest(F.lit(0), F.least(F.col("size"), more - F.col("_start") - F.col("_within")))
    keep = [c for c in documents.columns if c not in ("size", "source_size", "target", "repeats", "taken")]
    return (sized.withColumn("_within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("source_size", "target")
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")))
            .withColumn("_whole", whole).withColumn("_further", further)
            .withColumn("repeats", F.col("_whole") + F.when((F.col("_further") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0))
            .withColumn("taken", F.col("_whole") * F.col("size") + F.col("_further"))
            .select(*keep, "size", "source_size", "target", "repeats", "taken"))


def drawn(mix: DataFrame) -> DataFrame:
    """The mix itself: one row per repetition, with its number in ``repetition``.

    The last, partial repetition of a source has its text cut after the last
    word that the mix takes. Documents of which nothing is taken are absent.
    """
    part = F.col("taken") - F.col("repeats") * F.col("size")
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    start = F.concat_ws("", F.slice(words, F.lit(1), (part + lead).cast("int")))
    count = (F.col("repeats") + F.when(part > 0, 1).otherwise(0)).cast("int")
    return (mix.where("taken > 0")
            .withColumn("repetition", F.explode(F.sequence(F.lit(1), count)))
            .withColumn("text", F.when(F.col("repetition") > F.col("repeats"), start).otherwise(F.col("text"))))
