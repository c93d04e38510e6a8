"""Segments of players in which a treatment works differently, found and measured on different halves."""

from __future__ import annotations

import math
import os
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions import encode_flag, hash_uniform, norm_ppf, safe_div
from armature.plans import common
from armature.plans.segments import clean_country, clean_platform
from armature.plans.workspace import run_dir, stored

NUMBERS = ["rounds_before", "active_days_before", "purchases_before", "days_unseen"]
LABELS = ["platform", "country", "acquisition_channel"]
ROOT = "all"


class Split(NamedTuple):
    """A condition that divides the users of a segment."""

    experiment_id: int
    segment: str
    fact: str
    value: str
    z: float

    def condition(self) -> str:
        return f"{self.fact} <= {self.value}" if self.fact in NUMBERS else f"{self.fact} = {self.value}"


def players_with_facts(spark: SparkSession, root: str) -> DataFrame:
    """Established players with their arm, outcome (``_kept``), facts from before the assignment, and ``half``."""
    t = common.tables(spark, root)
    profile = t.players.select("userid", clean_platform(F.col("platform")).alias("platform"),
                               clean_country(F.col("country")).alias("country"), "acquisition_channel")
    half = F.when(hash_uniform(F.col("userid").cast("string")) < 0.5, "find").otherwise("estimate")
    return (t.established_results.join(profile, "userid", "left")
            .select("experiment_id", "userid", "version", half.alias("half"), encode_flag("retention_7").alias("_kept"), *NUMBERS, *LABELS))


def _arm_counts(treated: Column) -> list[Column]:
    return [f.alias(name) for name, f in (
        ("n_c", F.count_if(~treated)), ("s_c", F.coalesce(F.sum(F.when(~treated, F.col("_kept"))), F.lit(0))),
        ("n_t", F.count_if(treated)), ("s_t", F.coalesce(F.sum(F.when(treated, F.col("_kept"))), F.lit(0))))]


def _effect(n_c: float, s_c: float, n_t: float, s_t: float) -> tuple[float, float]:
    """Control minus treatment rate, and its variance with one success and failure added to each arm."""
    rates = [(s + 1) / (n + 2) for s, n in ((s_c, n_c), (s_t, n_t))]
    return s_c / n_c - s_t / n_t, sum(r * (1 - r) / n for r, n in zip(rates, (n_c, n_t), strict=True))


def best_splits(found: DataFrame, cuts: dict[str, list[int]], least: int, level: float) -> list[Split]:
    """The most significant split of each segment of ``found``, if it stands out among all that were tried.

    One aggregation counts both arms for every segment, fact and value; numbers
    are counted between their ``cuts``. The driver sees these counts only.
    """
    def entry(fact: str, value: Column) -> Column:
        return F.struct(F.lit(fact).alias("fact"), value.cast("string").alias("value"))

    def cuts_below(name: str) -> Column:
        return reduce(add, [(F.col(name) > cut).cast("int") for cut in cuts[name]])

    known = [F.when(F.col(name).isNotNull(), entry(name, cuts_below(name))) for name in NUMBERS if name in cuts]
    known += [F.when(F.col(name).isNotNull(), entry(name, F.col(name))) for name in LABELS]
    known.append(entry(ROOT, F.lit("")))
    rows = (found.select("experiment_id", "segment", "version", "_kept", F.explode(F.array_compact(F.array(*known))).alias("_at"))
            .groupBy("experiment_id", "segment", "_at.fact", "_at.value").agg(*_arm_counts(F.col("version") == "treatment")).collect())
    by: dict[tuple[int, str], dict[str, dict[str, tuple]]] = {}
    for row in rows:
        by.setdefault((row[0], row[1]), {}).setdefault(row[2], {})[row[3]] = tuple(row)[4:]
    splits = []
    for (experiment, segment), counted in sorted(by.items()):
        total = counted.pop(ROOT)[""]
        tried = []
        for fact, values in counted.items():
            below = (0, 0, 0, 0)
            for value in sorted(values, key=(int if fact in NUMBERS else str)):
                below = tuple(a + b for a, b in zip(below, values[value], strict=True)) if fact in NUMBERS else values[value]
                above = tuple(a - b for a, b in zip(total, below, strict=True))
                if min(below[0], below[2], above[0], above[2]) < least or fact in NUMBERS and int(value) >= len(cuts[fact]):
                    continue
                (d1, v1), (d2, v2) = _effect(*below), _effect(*above)
                name = f"{cuts[fact][int(value)]:g}" if fact in NUMBERS else value
                tried.append(Split(experiment, segment, fact, name, abs(d1 - d2) / math.sqrt(v1 + v2)))
        if tried and (best := max(tried, key=lambda s: (s.z, s.fact, s.value))).z > norm_ppf(1 - level / 2 / len(tried)):
            splits.append(best)
    return splits


def divided(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """``rows`` with the segments of ``splits`` divided; a missing fact fails its condition."""
    segment = F.col("segment")
    for s in splits:
        holds = F.col(s.fact) <= float(s.value) if s.fact in NUMBERS else F.col(s.fact) == s.value
        here = (F.col("experiment_id") == s.experiment_id) & (F.col("segment") == s.segment)
        before = "" if s.segment == ROOT else f"{s.segment} and "
        segment = F.when(here, F.when(holds, before + s.condition()).otherwise(f"{before}not {s.condition()}")).otherwise(segment)
    return rows.withColumn("segment", segment)


def effect_segments(players: DataFrame, depth: int = 3, bins: int = 16, least: int = 100, level: float = 0.05) -> DataFrame:
    """``players`` with the ``segment`` of each, learned from the half named 'find'.

    A segment is split where the treatment's effect differs most between the two
    parts, if the difference is significant at ``level`` after allowing for every
    split tried, and each part has ``least`` users in either arm. Segments are described
    by their conditions, so users with equal facts share one.
    """
    rows = players.withColumn("segment", F.lit(ROOT))
    usable = (F.col("half") == "find") & F.col("_kept").isNotNull() & F.col("version").isin("control", "treatment")
    steps = [k / bins for k in range(1, bins)]
    quantiles = rows.where(usable).agg(*[F.percentile_approx(c, steps, 10_000).alias(c) for c in NUMBERS]).first()
    cuts = {c: sorted(set(quantiles[c])) for c in NUMBERS if quantiles[c]}
    open_ = rows.where(usable)
    for _ in range(depth):
        splits = best_splits(open_, cuts, least, level)
        if not splits:
            break
        rows = divided(rows, splits)
        open_ = rows.where(usable)
    return rows


def segment_effect_tree(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """For every established player the segment, and the treatment's effect on day-7 retention there.

    Segments are learned from one half of the players and measured on the other,
    so the estimates are not flattered by the search. Also writes a table with one
    row per segment.
    """
    rows = stored(effect_segments(stored(players_with_facts(spark, root), "players-with-facts")), "segments")
    usable = (F.col("half") == "estimate") & F.col("_kept").isNotNull()
    sums = rows.where(usable).groupBy("experiment_id", "segment").agg(
        F.count(F.lit(1)).alias("users"), *_arm_counts(F.col("version") == "treatment"))
    control, treated = safe_div("s_c", "n_c"), safe_div("s_t", "n_t")
    diff = control - treated
    half = norm_ppf(0.975) * F.sqrt(safe_div(control * (1 - control), "n_c") + safe_div(treated * (1 - treated), "n_t"))
    every = rows.select("experiment_id", "segment").distinct().join(sums, ["experiment_id", "segment"], "left").select(
        "experiment_id", "segment", F.coalesce("users", F.lit(0)).cast("long").alias("users"), diff.alias("diff"),
        (diff - half).alias("ci_lo"), (diff + half).alias("ci_hi"))
    path = os.path.join(out_dir or run_dir(spark, "segment_effect_tree"), "segments")
    every.write.mode("overwrite").parquet(path)
    effects = spark.read.schema(every.schema).parquet(path)
    return rows.select("experiment_id", "userid", "half", "segment").join(effects, ["experiment_id", "segment"]).select(
        "experiment_id", "userid", "half", "segment", "users", "diff", "ci_lo", "ci_hi")
