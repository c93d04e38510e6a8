"""Arm switches per user: the split, ordered pass against a direct count."""

import random

from pyspark.sql import functions as F

from armature.operators.exposures import exposure_switches


def _direct(rows):
    by_user = {}
    for exp, user, ts, eid, arm in sorted(rows):
        by_user.setdefault((exp, user), []).append(arm)
    out = {}
    for key, arms in by_user.items():
        switches = sum(1 for a, b in zip(arms, arms[1:]) if a != b)
        out[key] = (",".join(sorted(set(arms))), switches)
    return out


def test_switches_match_direct_count_with_a_hot_user(spark):
    # made-up exposure rows: one user holds most of the log and is split over
    # several range partitions and Arrow batches; ties in time break on the id
    rng = random.Random(3)
    rows = []
    eid = 0
    for i in range(6000):
        eid += 1
        rows.append((1, 7, 1_000 + i // 3, eid, rng.choice(["a", "b", "b", "c"])))
    for user in range(20, 60):
        for i in range(rng.randint(1, 6)):
            eid += 1
            rows.append((rng.choice([1, 2]), user, rng.randint(0, 50), eid, rng.choice(["a", "b"])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "experiment_id bigint, userid bigint, ts long, exposure_id bigint, arm string")
    df = df.withColumn("exposed_ts", F.timestamp_seconds("ts")).drop("ts")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        got = {(r.experiment_id, r.userid): (r.arms, r.n_switches) for r in exposure_switches(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _direct(rows)


def test_single_exposure_user_has_no_switch(spark):
    df = spark.createDataFrame(
        [(1, 1, 5, 1, "a")], "experiment_id bigint, userid bigint, ts long, exposure_id bigint, arm string"
    ).withColumn("exposed_ts", F.timestamp_seconds("ts"))
    row = exposure_switches(df).first()
    assert (row.arms, row.n_switches) == ("a", 0)
