"""A 90,189-row unit table that aggregates to the published two-arm summary.

The rows are made up: only the per-arm totals match the original data
(44,700 / 45,489 players, day-1 and day-7 retained counts, total rounds with
one 49,854-round player in control). The full unit path must reproduce the
published summary and results.
"""

import pytest
from pyspark.sql import functions as F

from armature.operators import decision as D
from armature.operators import inference as I
from armature.operators import units as U
from armature.operators import validity as V


def _arm(spark, label, n, r1, r7, rounds_expr, offset):
    i = F.col("id")
    return spark.range(n).select(
        F.lit(1).cast("long").alias("experiment_id"),
        (i + offset).alias("userid"),
        F.lit(label).alias("arm"),
        rounds_expr(i).cast("long").alias("sum_gamerounds"),
        (i < r1).cast("tinyint").alias("retention_1_flag"),
        (i < r7).cast("tinyint").alias("retention_7_flag"),
    )


@pytest.fixture(scope="module")
def golden_units(spark):
    ctrl = _arm(spark, "gate_30", 44700, 20035, 8502,
                lambda i: F.when(i == 0, 49854).when(i <= 15292, 52).otherwise(51), 0)
    treat = _arm(spark, "gate_40", 45489, 20120, 8279,
                 lambda i: F.when(i < 13591, 52).otherwise(51), 1_000_000)
    return ctrl.unionByName(treat).repartition(7)


@pytest.fixture(scope="module")
def catalogue(spark):
    arms = spark.createDataFrame([(1, "gate_40", 0.5, False), (1, "gate_30", 0.5, True)],
                                 "experiment_id long, arm string, weight double, is_control boolean")
    metrics = spark.createDataFrame(
        [(1, "retention_7", "binary", "primary"), (1, "retention_1", "binary", "secondary"),
         (1, "sum_gamerounds", "mean", "guardrail")],
        "experiment_id long, metric string, kind string, role string")
    return arms, metrics


def test_summary_matches_published_file(golden_units):
    rows = [tuple(r)[1:] for r in U.arm_summary(golden_units).collect()]
    assert rows == [("gate_30", 44700, 0.4482, 0.1902, 52.46, 2344795), ("gate_40", 45489, 0.4423, 0.1820, 51.30, 2333530)]


def test_unit_path_reproduces_published_results(spark, golden_units, catalogue):
    arms, metrics = catalogue
    counts = U.metric_counts(golden_units)
    sc = {r.metric: r for r in I.metric_scorecard(U.pair_arms(counts, arms, metrics)).collect()}
    assert sc["retention_7"].p_value == pytest.approx(0.0016, abs=5e-5)
    assert sc["retention_7"].diff == pytest.approx(0.0082, abs=5e-5)
    assert sc["retention_1"].p_value == pytest.approx(0.074, abs=5e-4)
    assert sc["sum_gamerounds"].diff == pytest.approx(1.16, abs=5e-3)
    sizes = golden_units.groupBy("experiment_id", "arm").agg(F.count(F.lit(1)).alias("n"))
    srm = V.srm_test(V.arm_shares(sizes, arms))
    s = srm.first()
    assert s.chi2 == pytest.approx(6.90, abs=5e-3) and s.p_value == pytest.approx(0.0086, abs=5e-5)
    assert s.status == "marginal"
    sc_df = I.metric_scorecard(U.pair_arms(counts, arms, metrics))
    assert D.launch_decision(sc_df, srm).first().decision == "keep_control"
    primary = U.pair_arms(counts, arms, metrics).where("role = 'primary'")
    assert V.required_sample_size(primary).first().n_required == 24657
    assert V.achieved_power(primary).first().power == pytest.approx(0.966, abs=5e-4)


def test_repartitioning_changes_nothing(golden_units, catalogue):
    arms, metrics = catalogue
    a = I.metric_scorecard(U.pair_arms(U.metric_counts(golden_units), arms, metrics))
    b = I.metric_scorecard(U.pair_arms(U.metric_counts(golden_units.repartition(3, "userid")), arms, metrics))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_decision_digest_text(spark, golden_units, catalogue):
    arms, metrics = catalogue
    counts = U.metric_counts(golden_units)
    sc = I.metric_scorecard(U.pair_arms(counts, arms, metrics))
    sizes = golden_units.groupBy("experiment_id", "arm").agg(F.count(F.lit(1)).alias("n"))
    srm = V.srm_test(V.arm_shares(sizes, arms))
    exps = spark.createDataFrame([(1, "cookie_gate")], "experiment_id long, exp_key string")
    lines = {r.position: r.text for r in D.decision_summary(exps, sc, srm, D.launch_decision(sc, srm)).collect()}
    assert lines[1] == "cookie_gate"
    assert lines[3] == "retention_7"
    assert lines[4] == "PASS (p=0.0086)"
    assert lines[5].startswith("+0.820 pp (p=0.0015")
    assert lines[7] == "+1.16 (no significance test)"
    assert lines[8] == "keep_control"
