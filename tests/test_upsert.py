"""Daily batch merge: resume after a stop, re-apply, and equal a one-shot ingest."""

import os
import tempfile

from pyspark.sql import functions as F

from armature.functions import utc_date
from armature.operators import units as U
from armature.plans import common
from armature.plans.upsert import apply_batches
from rows import frame, result


def test_resume_and_replay_equal_one_shot(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    t = common.tables(spark, root)
    accepted = U.valid_result_rows(t.player_results, t.experiment_arms).withColumn(
        "batch_day", utc_date("loaded_at")
    )
    days = sorted(str(r[0]) for r in accepted.select("batch_day").distinct().collect())
    days = days[:12]
    out = tempfile.mkdtemp(prefix="armature-upsert-")
    apply_batches(spark, accepted, out, days=days, stop_after=5)
    snap = apply_batches(spark, accepted, out, days=days)
    got = U.units_from_state(spark.read.parquet(snap))
    subset = accepted.where(F.col("batch_day") <= F.lit(days[-1]).cast("date")).drop("batch_day")
    want = U.clean_units(subset, t.experiment_arms)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # re-applying an already merged batch changes nothing
    from armature.plans.upsert import merge_batch

    again = merge_batch(spark.read.parquet(snap), U.encoded_rows(accepted.where(F.col("batch_day") == F.lit(days[3]).cast("date"))))
    assert sorted(map(tuple, U.units_from_state(again).collect())) == sorted(map(tuple, got.collect()))


def test_a_batch_writes_only_the_keys_it_touches(spark, tmp_path):
    rows = [result(1, "c", 5, 0), result(2, "t", 1, 0), result(2, "t", 4, 1), result(1, "t", 1, 2)]
    accepted = frame(spark, "player_results", rows).withColumn("batch_day", utc_date("loaded_at"))
    out = str(tmp_path)
    snapshot = apply_batches(spark, accepted, out)
    assert [spark.read.parquet(os.path.join(out, "changes", f"{n:08d}")).count() for n in (1, 2, 3)] == [2, 1, 1]
    assert os.listdir(os.path.join(out, "state")) == [os.path.basename(snapshot)]
    assert [tuple(r)[1:4] for r in U.units_from_state(spark.read.parquet(snapshot)).collect()] == [(2, "t", 4)]


def test_a_batch_is_merged_without_reading_the_state(spark, tmp_path):
    """A change holds only what its own batch says; the snapshot still knows that users 1 and 3 were seen in both arms."""
    rows = [result(1, "c", 5, 0), result(2, "c", 1, 0), result(3, "c", 1, 0), result(1, "t", 1, 1), result(2, "c", 4, 1), result(2, "c", 4, 1),
            result(3, "t", 2, 1), result(3, "c", 9, 2), result(None, "c", 3, 2)]
    accepted = frame(spark, "player_results", rows).withColumn("batch_day", utc_date("loaded_at"))
    out = str(tmp_path)
    apply_batches(spark, accepted, out, stop_after=2)
    snapshot = apply_batches(spark, accepted, out)
    second, third = (spark.read.parquet(os.path.join(out, "changes", f"{n:08d}")) for n in (2, 3))
    assert {r["userid"]: r["arms_seen"] for r in second.collect()} == {1: ["t"], 2: ["c"], 3: ["t"]}
    assert {r["userid"]: r["arms_seen"] for r in third.collect()} == {3: ["c"], None: ["c"]}
    state = spark.read.parquet(snapshot)
    assert {r["userid"]: (r["sum_gamerounds"], r["arms_seen"]) for r in state.collect()} == {
        1: (1, ["c", "t"]), 2: (4, ["c"]), 3: (9, ["c", "t"]), None: (3, ["c"])}
