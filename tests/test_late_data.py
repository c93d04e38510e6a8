"""Late, repeated and incomplete input: nothing is lost, and undefined cases keep their stated result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from armature.functions import utc_date
from armature.operators import exposures
from armature.operators import units as U
from armature.plans import common, upsert
from armature.plans import results as results_plan
from rows import ARMS, EXPERIMENTS, at, result


def _accepted(spark, data_root):
    t = common.tables(spark, os.path.join(data_root, "sf0.001"))
    return U.valid_result_rows(t.player_results, t.experiment_arms).withColumn("batch_day", utc_date("loaded_at")), t


def test_merge_keeps_late_days_and_rows_added_to_merged_days(spark, data_root):
    accepted, t = _accepted(spark, data_root)
    first, second, third = sorted(str(r[0]) for r in accepted.select("batch_day").distinct().collect())[:3]
    out = tempfile.mkdtemp(prefix="armature-upsert-")
    some = accepted.where((F.col("batch_day") != second) & ((F.col("batch_day") != first) | (F.col("userid") % 2 == 0)))
    upsert.apply_batches(spark, some, out, days=[first, third])
    upsert.apply_batches(spark, accepted, out, days=[second])
    snapshot = upsert.apply_batches(spark, accepted, out, days=[first, second, third])
    assert upsert.apply_batches(spark, accepted, out, days=[first, second, third]) == snapshot
    want = U.clean_units(accepted.where(F.col("batch_day") <= third).drop("batch_day"), t.experiment_arms)
    got = U.units_from_state(spark.read.parquet(snapshot))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_last_arm_takes_what_weights_leave_over(spark):
    experiments = spark.createDataFrame([(1, "ab")], "experiment_id long, salt string")
    arms = spark.createDataFrame([(1, "a", 0.3), (1, "b", 0.3)], "experiment_id long, arm string, weight double")
    users = spark.range(200).select(F.lit(1).cast("long").alias("experiment_id"), F.col("id").alias("userid"))
    rows = exposures.assign_arms(users, experiments, arms).collect()
    assert len(rows) == 200
    assert all(r["assigned_arm"] == ("a" if r["u"] < 0.3 else "b") for r in rows)


def test_validated_batches_reach_the_unit_table(spark, folder, tmp_path):
    rows = [result(1, "c", 5, 0), result(1, "c", 5, 0), result(2, "t", -1, 0, "yes"), result(3, "T", 1, 1), result(4, "c", 1, 1, experiment=9)]
    root = folder(player_results=rows, experiment_arms=ARMS, experiments=EXPERIMENTS)
    out = str(tmp_path / "out")
    counts = {(r["batch_day"].day, r["reason"]): r["rows"] for r in results_plan.results_batch_validation(spark, root, out).collect()}
    assert counts == {(1, "ok"): 1, (1, "repeat"): 1, (1, "bad_flag"): 1, (2, "unknown_arm"): 1, (2, "unknown_experiment"): 1}

    def table(name):
        return spark.read.parquet(os.path.join(out, name))

    assert sorted(r["userid"] for r in table("quarantine").collect()) == [3, 4]
    assert sorted(r["reason"] for r in table("flawed").collect()) == ["bad_flag", "repeat"]
    assert sorted(map(tuple, table("units").collect())) == sorted(map(tuple, upsert.unit_table_upsert(spark, root).collect()))
    assert sorted(r["userid"] for r in table("units").collect()) == [1, 2]
