"""Daily batches of the result export: validation and merge into the unit table.

The unit table is kept as a state table with one row per (experiment, user):
the latest ``loaded_at``, the winning values and every arm label the key was
ever seen under. Merging a batch is ``reduce(state rows + batch rows)`` with
the reduction of ``operators.units``: it is idempotent and order-free, so
re-applying a batch changes nothing and the final table equals a one-shot
ingest of the whole export. A contaminated key stays in the state (with two
labels) and therefore stays out of the published units.

Each applied batch writes what it says of the keys it touched, one row per key, and
then a progress marker; a restart resumes after the last marker. Every ``WHOLE``-th
batch, and the last one of a run, also merges the changes into a complete snapshot. As
the reduction may be applied again at will, the state is always the reduction of the
newest snapshot and the changes since, so a batch need not read the state to join it.
All of it is written, not cached, so a lost executor never forces a recomputation of
earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions import encode_flag, utc_date
from armature.operators import units as U
from armature.plans import common
from armature.plans.workspace import run_dir
from armature.sources.files import path_exists

WHOLE = 20
RAW_COLUMNS = ["experiment_id", "userid", "version", "sum_gamerounds", "retention_1", "retention_7", "loaded_at"]


def classify_batches(results: DataFrame, experiments: DataFrame, arms: DataFrame) -> DataFrame:
    """Distinct raw rows per batch day with their reason and number of copies.

    Identical rows are grouped (a partial aggregate, so heavy repetition is
    combined before the shuffle). A failing row keeps all its copies under
    its reason; a passing row yields one 'ok' copy and ``k - 1`` 'repeat'.
    """
    known = experiments.select("experiment_id").distinct().withColumn("_known", F.lit(True))
    designed = (
        arms.select("experiment_id", F.col("arm").alias("version")).distinct()
        .withColumn("_designed", F.lit(True))
    )
    grouped = (
        results.withColumn("batch_day", utc_date("loaded_at"))
        .groupBy("batch_day", *RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    flagged = grouped.join(known, "experiment_id", "left").join(designed, ["experiment_id", "version"], "left")
    bad_flag = encode_flag("retention_1").isNull() | encode_flag("retention_7").isNull()
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_experiment"))
        .when(F.col("userid").isNull(), F.lit("null_userid"))
        .when(F.col("_designed").isNull(), F.lit("unknown_arm"))
        .when(bad_flag, F.lit("bad_flag"))
        .when(F.col("sum_gamerounds").isNull() | (F.col("sum_gamerounds") < 0), F.lit("bad_rounds"))
    )
    flagged = flagged.withColumn("_reason", reason)
    split = F.when(
        F.col("_reason").isNull(),
        F.array(
            F.struct(F.lit("ok").alias("reason"), F.lit(1).cast("long").alias("copies")),
            F.struct(F.lit("repeat").alias("reason"), (F.col("_k") - 1).alias("copies")),
        ),
    ).otherwise(F.array(F.struct(F.col("_reason").alias("reason"), F.col("_k").alias("copies"))))
    out = flagged.select("batch_day", *RAW_COLUMNS, F.inline(split))
    return out.where(F.col("copies") > 0)


def batch_counts(classified: DataFrame) -> DataFrame:
    """Rows per batch day and reason."""
    return classified.groupBy("batch_day", "reason").agg(F.sum("copies").cast("long").alias("rows"))


def _marker_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "applied")


def _applied(spark: SparkSession, out_dir: str) -> tuple[int, dict[str, str]]:
    """Number of the latest snapshot, and of each merged day the content it last had."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(_marker_dir(out_dir))
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return 0, {}
    marks = sorted(s.getPath().getName().split("_") for s in fs.listStatus(p))
    return int(marks[-1][0]) if marks else 0, {day: content for _, day, content in marks}


def _mark_applied(spark: SparkSession, out_dir: str, step: int, day: str, content: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(_marker_dir(out_dir), f"{step:08d}_{day}_{content}"))
    p.getFileSystem(conf).create(p, True).close()


def _day_contents(accepted: DataFrame) -> dict[str, str]:
    """A fingerprint of each day's rows: their number and the sum of their hashes."""
    total = F.sum(F.xxhash64(*accepted.columns).cast("decimal(38,0)"))
    rows = accepted.groupBy("batch_day").agg(F.count(F.lit(1)).alias("n"), total.alias("h")).collect()
    return {str(r["batch_day"]): f"{r['n']}x{int(r['h']) % 2**64:x}" for r in rows}


def merge_batch(state: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """New state after merging encoded batch rows into ``state``."""
    rows = batch_rows if state is None else U.state_as_rows(state).unionByName(batch_rows)
    return U.reduce_unit_rows(rows)


def apply_batches(
    spark: SparkSession,
    accepted: DataFrame,
    out_dir: str,
    days: list[str] | None = None,
    stop_after: int | None = None,
    at_once: bool = False,
) -> str | None:
    """Merge accepted rows batch by batch (by ``batch_day``), resuming from markers.

    ``accepted`` holds raw rows that passed validation, with ``batch_day``. A day
    is merged when its rows differ from those it had when last merged, so days
    may arrive late and in any order, and rows added to a merged day are not
    lost; merging known rows again changes nothing. Snapshots are numbered in
    the order of the merges. Returns the path of the latest one, which is complete. ``stop_after``
    applies at most that many batches (a later call resumes); ``at_once`` merges
    them in one step, with the same result and one snapshot.
    """
    contents = _day_contents(accepted)
    step, applied = _applied(spark, out_dir)
    open_days = [d for d in sorted(contents) if (days is None or d in days) and applied.get(d) != contents[d]]
    open_days = open_days[:stop_after]
    if open_days:
        # Written once by day, so that no batch reads the days of the others.
        arrived = run_dir(spark, "export-days")
        wanted = accepted.where(F.col("batch_day").cast("string").isin(open_days))
        wanted.hint("rebalance", "batch_day").write.partitionBy("batch_day").parquet(arrived)
        by_day = spark.read.parquet(arrived)
    for group in [open_days] if at_once and open_days else [[day] for day in open_days]:
        batch = U.encoded_rows(by_day.where(F.col("batch_day").cast("string").isin(group)))
        step += 1
        merge_batch(None, batch).write.mode("overwrite").parquet(_changes(out_dir, step))
        for day in group:
            _mark_applied(spark, out_dir, step, day, contents[day])
        if step % WHOLE == 0:
            _write_snapshot(spark, out_dir, step)
    if step and not path_exists(spark, os.path.join(_snapshot(out_dir, step), "_SUCCESS")):
        _write_snapshot(spark, out_dir, step)
    return _snapshot(out_dir, step) if step else None


def _snapshot(out_dir: str, step: int) -> str:
    return os.path.join(out_dir, "state", f"{step:08d}")


def _changes(out_dir: str, step: int) -> str:
    return os.path.join(out_dir, "changes", f"{step:08d}")


def _state(spark: SparkSession, out_dir: str, step: int) -> DataFrame | None:
    """State rows after ``step``: the newest complete snapshot and the changes since, which may repeat a key."""
    paths = []
    while step and not path_exists(spark, os.path.join(_snapshot(out_dir, step), "_SUCCESS")):
        paths.append(_changes(out_dir, step))
        step -= 1
    if step:
        paths.append(_snapshot(out_dir, step))
    return spark.read.parquet(*paths) if paths else None


def _write_snapshot(spark: SparkSession, out_dir: str, step: int) -> None:
    whole = U.reduce_unit_rows(U.state_as_rows(_state(spark, out_dir, step)))
    whole.write.mode("overwrite").parquet(_snapshot(out_dir, step))


def unit_table_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge each day's export batch into the unit table, in date order.

    Rows whose label is no designed arm of their experiment are quarantined;
    every other row reaches the merge (flags that fail to encode become
    NULL, negative rounds become NULL), so the final table equals a one-shot
    ingest of the whole export. Identical repeated rows are harmless because
    the merge is idempotent.
    """
    out_dir = out_dir or run_dir(spark, "unit_table_upsert")
    t = common.tables(spark, root)
    raw, arms = t.player_results, t.experiment_arms
    quarantine = os.path.join(out_dir, "quarantine_unknown_arm")
    unknown = U.unknown_arm_rows(raw, arms).withColumn("batch_day", utc_date("loaded_at"))
    unknown.write.mode("overwrite").parquet(quarantine)
    accepted = U.valid_result_rows(raw, arms).withColumn("batch_day", utc_date("loaded_at"))
    snapshot = apply_batches(spark, accepted, out_dir)
    if snapshot is None:
        return spark.createDataFrame([], U.UNITS_SCHEMA)
    return U.units_from_state(spark.read.parquet(snapshot))


# After all batches the merged table equals a one-shot ingest of the export.
def _unit_table_upsert_sql() -> str:
    from armature.plans.results import INGEST_RESULTS_SQL

    return INGEST_RESULTS_SQL


UNIT_TABLE_UPSERT_SQL = _unit_table_upsert_sql()
