"""Approximate aggregates and learned models, checked by their stated laws."""

import os

from pyspark.sql import functions as F

from armature.functions import encode_flag
from armature.plans import common, exposure, models, robust


def test_approx_distinct_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = exposure.approx_distinct_users(spark, root)
    exact = exposure.counted(spark, root).groupBy("experiment_id", "arm").agg(F.count_distinct("userid").alias("n"))
    rows = approx.join(exact, ["experiment_id", "arm"]).collect()
    assert rows
    good = sum(abs(r.approx_users - r.n) <= 0.05 * r.n for r in rows)
    assert good >= 0.95 * len(rows)
    assert all(r.approx_users >= 1 for r in rows)


def test_approx_quantiles_rank_law(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    q = {(r.experiment_id, r.arm): r for r in robust.approx_rounds_quantiles(spark, root).collect()}
    units = common.clean_units(spark, root).where(F.col("sum_gamerounds").isNotNull())
    groups = {}
    for r in units.select("experiment_id", "arm", "sum_gamerounds").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert q[key].n == n
        for p, v in ((0.5, q[key].q50), (0.9, q[key].q90), (0.99, q[key].q99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for a in pos:
        for b in neg:
            wins += 1.0 if a > b else 0.5 if a == b else 0.0
    return wins / (len(pos) * len(neg))


def test_retention_predictor_quality(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    pred = models.retention7_predictor(spark, root)
    units = common.clean_units(spark, root).select("experiment_id", "userid", "retention_7_flag")
    rows = pred.join(units, ["experiment_id", "userid"]).where("holdout").collect()
    pairs = [(r.p_retained, r.retention_7_flag) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) >= 0.65
    mean_p = sum(p for p, _ in pairs) / len(pairs)
    rate = sum(y for _, y in pairs) / len(pairs)
    assert abs(mean_p - rate) <= 0.03


def test_effect_model_recovers_a_known_effect(spark):
    """The treatment lifts retention from 0.3 to 0.6 for users who bought before, and changes nothing for others."""
    u = F.col("userid")
    buyer = u % 2 == 0
    treated = F.floor(u / 2) % 2 == 0
    rate = F.when(buyer & treated, 0.6).otherwise(0.3)
    rows = spark.range(12000).select(
        F.lit(1).cast("long").alias("experiment_id"), F.col("id").alias("userid")
    ).select(
        "*", F.when(treated, "treatment").otherwise("control").alias("version"), (u % 5 == 0).alias("holdout"),
        (u % 7).alias("rounds_before"), F.lit(3).alias("active_days_before"), buyer.cast("long").alias("purchases_before"),
        F.when(u % 11 > 0, u % 3).cast("int").alias("days_unseen"),
        F.when(F.pmod(F.xxhash64(u), F.lit(1000)) < rate * 1000, "True").otherwise("False").alias("retention_7"),
    )
    platforms = spark.createDataFrame([(1, "ios"), (2, None)], "userid long, platform string")
    got = models.retention_effects(rows, platforms).where("holdout").groupBy((u % 2).alias("odd")).agg(F.avg("effect").alias("e"))
    effect = {r["odd"]: r["e"] for r in got.collect()}
    assert abs(effect[0] - 0.3) < 0.05 and abs(effect[1]) < 0.05


def test_effects_rank_unseen_players(spark, data_root):
    """In the holdout the half with the larger predicted effect gains more from the treatment."""
    root = os.path.join(data_root, "sf0.1")
    flags = common.tables(spark, root).established_results.select("experiment_id", "userid", encode_flag("retention_7").alias("y"))
    out = models.heterogeneous_effect_model(spark, root).join(flags, ["experiment_id", "userid"]).where("holdout").toPandas()
    for _, part in out.groupby("experiment_id"):
        part = part.assign(high=part["effect"] > part["effect"].median())
        rate = part.groupby(["high", "arm"])["y"].mean()
        gain = rate[:, "treatment"] - rate[:, "control"]
        assert gain[True] > gain[False]
