"""Exposure-log operators: counted exposures, first exposure, contamination,
hash-based assignment and sample-ratio checks computed from the log.

The log is delivered at least once: a redelivered copy repeats the whole row
under the same ``exposure_id``. Counted exposures are deduplicated on that id
(a shuffle on a uniformly spread key), after the row filters have run so the
shuffle carries only usable rows. Per-user reductions are hash aggregations
with decomposable aggregates (min of a struct, counts, bounded arm sets), so
a user with very many exposures is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions import hash_uniform

USER_KEY = ["experiment_id", "userid"]


def designed_labels(arms: DataFrame) -> DataFrame:
    return arms.select("experiment_id", "arm").distinct()


def usable_exposures(
    exposures: DataFrame,
    experiments: DataFrame,
    arms: DataFrame,
    require_before_end: bool = False,
) -> DataFrame:
    """Exposure rows, copies included, with a user, a designed arm label and a time not before the start.

    With ``require_before_end`` the exposure must also fall before the
    experiment's end (the usable window of the clean exposure table).
    """
    windows = experiments.select("experiment_id", "start_ts", "end_ts")
    e = (
        exposures.where(F.col("userid").isNotNull())
        .join(designed_labels(arms), ["experiment_id", "arm"], "left_semi")
        .join(windows, "experiment_id")
        .where(F.col("exposed_ts") >= F.col("start_ts"))
    )
    if require_before_end:
        e = e.where(F.col("exposed_ts") < F.col("end_ts"))
    return e.drop("start_ts", "end_ts")


def counted_exposures(
    exposures: DataFrame,
    experiments: DataFrame,
    arms: DataFrame,
    require_before_end: bool = False,
) -> DataFrame:
    """Usable exposures, each once."""
    return usable_exposures(exposures, experiments, arms, require_before_end).dropDuplicates(["exposure_id"])


def exposure_problems(exposures: DataFrame, experiments: DataFrame, arms: DataFrame) -> DataFrame:
    """Exposure rows that cannot be used, each with its first failing reason."""
    windows = experiments.select("experiment_id", "start_ts", "end_ts").withColumn("_known", F.lit(True))
    labels = designed_labels(arms).withColumn("_designed", F.lit(True))
    e = exposures.join(windows, "experiment_id", "left").join(labels, ["experiment_id", "arm"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_experiment"))
        .when(F.col("userid").isNull(), F.lit("null_userid"))
        .when(F.col("_designed").isNull(), F.lit("unknown_arm"))
        .when(F.col("exposed_ts") < F.col("start_ts"), F.lit("before_start"))
        .when(F.col("exposed_ts") >= F.col("end_ts"), F.lit("after_end"))
    )
    return e.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *exposures.columns, "reason"
    )


def first_exposures(counted: DataFrame) -> DataFrame:
    """First counted exposure per (experiment, user), with exposure and arm counts.

    The earliest exposure by ``exposed_ts`` (ties: smallest ``exposure_id``)
    is the minimum of a struct ordered that way; arrival time plays no part.
    """
    first = F.min(F.struct("exposed_ts", "exposure_id", "arm", "platform"))
    g = counted.groupBy(*USER_KEY).agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("n_exposures"),
        F.size(F.collect_set("arm")).cast("long").alias("n_arms"),
    )
    return g.select(
        *USER_KEY,
        F.col("_first.arm").alias("arm"),
        F.col("_first.exposed_ts").alias("first_exposed_ts"),
        F.col("_first.exposure_id").alias("exposure_id"),
        F.col("_first.platform").alias("platform"),
        "n_exposures",
        "n_arms",
    )


FRAGMENT_SCHEMA = (
    "experiment_id bigint, userid bigint, part int, first_arm string, last_arm string, "
    "switches bigint, arms array<string>"
)


def _run_fragments(batches):
    """Per-user pieces of one range partition sorted by (experiment, user, time, id).

    Yields one row per user run in the partition: its first and last arm, the
    arm changes inside the run and its distinct arms. A run can continue
    across Arrow batches, so the open run is carried to the next batch.
    """
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    carry = None  # (experiment_id, userid, first_arm, last_arm, switches, arms)

    def frame(rows):
        cols = ["experiment_id", "userid", "first_arm", "last_arm", "switches", "arms"]
        out = pd.DataFrame(rows, columns=cols)
        out.insert(2, "part", part)
        return out

    for b in batches:
        if b.empty:
            continue
        exp = b["experiment_id"].to_numpy()
        usr = b["userid"].to_numpy()
        arm = b["arm"].to_numpy(dtype=object)
        starts = np.ones(len(b), dtype=bool)
        starts[1:] = (exp[1:] != exp[:-1]) | (usr[1:] != usr[:-1])
        changed = np.zeros(len(b), dtype=bool)
        changed[1:] = ~starts[1:] & (arm[1:] != arm[:-1])
        run = np.cumsum(starts) - 1
        bounds = np.flatnonzero(starts)
        ends = np.append(bounds[1:], len(b)) - 1
        inner = np.bincount(run, weights=changed, minlength=len(bounds)).astype(np.int64)
        rows = [
            [exp[i], usr[i], arm[i], arm[j], int(k), sorted(set(arm[i : j + 1]))]
            for i, j, k in zip(bounds, ends, inner)
        ]
        if carry is not None:
            if (carry[0], carry[1]) == (rows[0][0], rows[0][1]):
                head = rows[0]
                step = int(carry[3] != head[2])
                rows[0] = [carry[0], carry[1], carry[2], head[3], carry[4] + step + head[4],
                           sorted(set(carry[5]) | set(head[5]))]
            else:
                yield frame([carry])
        if len(rows) > 1:
            yield frame(rows[:-1])
        carry = rows[-1]
    if carry is not None:
        yield frame([carry])


def exposure_switches(rows: DataFrame) -> DataFrame:
    """Arm changes between consecutive exposures of each user, and the user's arms.

    ``rows``: experiment_id, userid, exposed_ts, exposure_id, arm, with unique
    ``exposure_id``. The rows are range-partitioned on the full order
    (experiment, user, time, id): Spark samples the key distribution, so a
    user with a large share of the log is split over many tasks instead of
    being sorted in one. Each sorted partition yields per-user pieces, and
    the pieces of a user are joined in partition order: a change at a piece
    boundary counts when a piece's first arm differs from the previous
    piece's last arm. The number of pieces per user is at most the number of
    partitions, so the final grouping is bounded.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*USER_KEY, "exposed_ts", "exposure_id"]
    ordered = (
        rows.select(*order, "arm")
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
    )
    pieces = ordered.mapInPandas(_run_fragments, FRAGMENT_SCHEMA)
    g = pieces.groupBy(*USER_KEY).agg(
        F.array_sort(F.collect_list(F.struct("part", "first_arm", "last_arm"))).alias("_p"),
        F.sum("switches").alias("_inner"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("arms")))).alias("_arms"),
    )
    later = F.slice("_p", 2, F.greatest(F.size("_p") - 1, F.lit(0)))
    earlier = F.slice("_p", 1, F.greatest(F.size("_p") - 1, F.lit(0)))
    steps = F.zip_with(later, earlier, lambda a, b: (a["first_arm"] != b["last_arm"]).cast("long"))
    across = F.aggregate(steps, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return g.select(
        *USER_KEY,
        F.array_join("_arms", ",").alias("arms"),
        (F.col("_inner") + across).alias("n_switches"),
    )


def exposure_contamination(counted: DataFrame, first: DataFrame) -> DataFrame:
    """Users exposed to two or more arms, with the arms and the number of switches.

    Only users already known to be contaminated reach the ordered pass
    (``exposure_switches``), which splits heavy users over many tasks.
    """
    multi = first.where(F.col("n_arms") > 1).select(*USER_KEY, F.col("arm").alias("first_arm"))
    rows = counted.join(multi.select(*USER_KEY), USER_KEY, "left_semi")
    g = exposure_switches(rows)
    return g.join(multi, USER_KEY).select(*USER_KEY, "arms", "first_arm", "n_switches")


def assign_arms(units: DataFrame, experiments: DataFrame, arms: DataFrame) -> DataFrame:
    """Reproducible arm assignment from the experiment salt and designed weights.

    ``u`` is the first 8 hex digits of MD5(salt + ':' + unit) over 2^32; the
    unit gets the first arm (labels in byte order) whose cumulative weight
    exceeds ``u``, else the last arm. The per-experiment arm list comes from
    the catalogue and is attached with a size-checked broadcast.
    """
    ordered = Window.partitionBy("experiment_id").orderBy("arm").rowsBetween(Window.unboundedPreceding, 0)
    cum = arms.select("experiment_id", "arm", F.sum("weight").over(ordered).alias("cum"))
    plan = cum.groupBy("experiment_id").agg(
        F.array_sort(F.collect_list(F.struct("arm", "cum"))).alias("_arms")
    )
    design = experiments.select("experiment_id", "salt").join(plan, "experiment_id", "left")
    u = hash_uniform(F.concat(F.col("salt"), F.lit(":"), F.col("userid").cast("string")))
    out = units.join(design, "experiment_id").withColumn("u", u)
    hit = F.filter("_arms", lambda a: F.col("u") < a["cum"])
    chosen = F.coalesce(F.get(hit, F.lit(0))["arm"], F.element_at("_arms", -1)["arm"])
    return out.select("experiment_id", "userid", "u", chosen.alias("assigned_arm"))
