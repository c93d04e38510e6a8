"""Tests, intervals, power and decisions on known counts."""

import pytest
from pyspark.sql import functions as F

from armature.operators import decision as D
from armature.operators import inference as I
from armature.operators import units as U
from armature.operators import validity as V
from fixtures import PUBLISHED_SUMMARY, pairs_frame, tiny_units, two_arm_catalogue


def _by_metric(df):
    return {r.metric: r for r in df.collect()}


def test_tiny_units_scorecard(spark):
    units = tiny_units(spark)
    arms, metrics = two_arm_catalogue(spark)
    sc = _by_metric(I.metric_scorecard(U.pair_arms(U.metric_counts(units), arms, metrics)))
    d7, d1, rounds = sc["retention_7"], sc["retention_1"], sc["sum_gamerounds"]
    assert d7.z == pytest.approx(1.224745, abs=1e-6)
    assert d7.p_value == pytest.approx(0.220671, abs=1e-6)
    assert (d7.ci_lo, d7.ci_hi) == (pytest.approx(-0.165649, abs=1e-6), pytest.approx(0.832316, abs=1e-6))
    assert d1.z == pytest.approx(0.585540, abs=1e-6)
    assert d1.p_value == pytest.approx(0.558185, abs=1e-6)
    assert (rounds.value_ctrl, rounds.value_treat) == (pytest.approx(840.166667, abs=1e-6), pytest.approx(5.333333, abs=1e-6))
    assert rounds.rel_diff == pytest.approx(156.53125, abs=1e-9)
    assert rounds.z is None and rounds.p_value is None and rounds.ci_lo is None


def _published_pairs(spark):
    (c, nc, r1c, r7c, _, tc), (t, nt, r1t, r7t, _, tt) = PUBLISHED_SUMMARY
    return pairs_frame(
        spark,
        [
            ("retention_7", "binary", "primary", nc, round(r7c * nc), nt, round(r7t * nt)),
            ("retention_1", "binary", "secondary", nc, round(r1c * nc), nt, round(r1t * nt)),
            ("sum_gamerounds", "mean", "guardrail", nc, tc, nt, tt),
        ],
    )


def test_published_results_are_reproduced(spark):
    pairs = _published_pairs(spark)
    sc = _by_metric(I.metric_scorecard(pairs))
    d7, d1, g = sc["retention_7"], sc["retention_1"], sc["sum_gamerounds"]
    assert (d7.s_ctrl, d7.s_treat, d1.s_ctrl, d1.s_treat) == (8502, 8279, 20035, 20120)
    assert d7.diff == pytest.approx(0.008201, abs=1e-6)
    assert d7.rel_diff == pytest.approx(0.045062, abs=1e-6)
    assert d7.z == pytest.approx(3.164359, abs=1e-6)
    assert d7.p_value == pytest.approx(0.001554, abs=1e-6)
    assert (d7.ci_lo, d7.ci_hi) == (pytest.approx(0.003121, abs=1e-6), pytest.approx(0.013282, abs=1e-6))
    assert d7.winner == "control"
    assert d1.z == pytest.approx(1.784195, abs=1e-6)
    assert d1.p_value == pytest.approx(0.074392, abs=1e-6)
    assert (d1.ci_lo, d1.ci_hi) == (pytest.approx(-0.000582, abs=1e-6), pytest.approx(0.012393, abs=1e-6))
    assert g.diff == pytest.approx(1.16, abs=5e-3) and g.rel_diff == pytest.approx(0.0226, abs=5e-4)

    bonf = _by_metric(I.bonferroni_alpha(I.metric_scorecard(pairs)))
    assert bonf["retention_7"].alpha_adj == 0.05
    assert bonf["retention_1"].alpha_adj == pytest.approx(0.016667, abs=1e-6)

    impact = I.business_impact(I.metric_scorecard(pairs)).first()
    assert impact.users_lost == pytest.approx(8201.30, abs=0.01)
    assert impact.value_at_risk == pytest.approx(41006.49, abs=0.01)
    assert I.practical_significance(I.metric_scorecard(pairs)).where("metric = 'retention_7'").first().practical is False

    primary = pairs.where(F.col("role") == "primary")
    assert V.required_sample_size(primary).first().n_required == 24657
    pw = V.achieved_power(primary).first()
    assert pw.power == pytest.approx(0.9663, abs=5e-5)
    assert pw.power_equal_n == pytest.approx(0.9650, abs=5e-5)
    assert V.power_adequacy(primary).first().adequate is True


def _srm(spark, n_c, n_t):
    sizes = spark.createDataFrame([(1, "control", n_c), (1, "treatment", n_t)], "experiment_id long, arm string, n long")
    arms, _ = two_arm_catalogue(spark)
    return V.srm_test(V.arm_shares(sizes, arms))


@pytest.mark.parametrize(
    "n_c,n_t,chi2,p,status",
    [(44700, 45489, 6.902405, 0.008608, "marginal"), (500, 500, 0.0, 1.0, "ok"),
     (540, 460, 6.4, 0.011412, "marginal"), (560, 440, 14.4, 0.000148, "srm")],
)
def test_srm(spark, n_c, n_t, chi2, p, status):
    r = _srm(spark, n_c, n_t).first()
    assert r.chi2 == pytest.approx(chi2, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)
    assert r.status == status
    assert r.passed is (status != "srm")


def _decide(spark, primary, guardrail=(50.0, 50.0), sizes=(1000, 1000)):
    n_c, n_t = sizes
    rows = [("retention_7", "binary", "primary", n_c, primary[0], n_t, primary[1]),
            ("sum_gamerounds", "mean", "guardrail", n_c, int(guardrail[0] * n_c), n_t, int(guardrail[1] * n_t))]
    sc = I.metric_scorecard(pairs_frame(spark, rows))
    srm = _srm(spark, 500, 500)
    return D.launch_decision(sc, srm).first(), _by_metric(sc)


def test_decisions(spark):
    d, sc = _decide(spark, (300, 200))
    assert sc["retention_7"].z == pytest.approx(5.163978, abs=1e-6)
    assert sc["retention_7"].winner == "control" and d.decision == "keep_control"
    d, sc = _decide(spark, (200, 300))
    assert sc["retention_7"].z == pytest.approx(-5.163978, abs=1e-6)
    assert sc["retention_7"].winner == "treatment" and d.decision == "launch"
    d, sc = _decide(spark, (250, 245))
    assert sc["retention_7"].p_value == pytest.approx(0.795583, abs=1e-6)
    assert sc["retention_7"].winner is None and d.decision == "launch"
    d, _ = _decide(spark, (250, 245), guardrail=(50.0, 45.0))
    assert d.guardrail_ok is False and d.decision == "keep_control"


def test_undefined_statistics_are_null(spark):
    d, sc = _decide(spark, (0, 0))
    r = sc["retention_7"]
    assert r.z is None and r.p_value is None and r.rel_diff is None
    assert d.decision == "invalid"
    d, sc = _decide(spark, (100, 0), sizes=(1000, 0))
    assert sc["retention_7"].n_treat == 0 and sc["retention_7"].value_treat is None
    assert d.decision == "invalid"


def test_srm_failure_invalidates(spark):
    rows = [("retention_7", "binary", "primary", 1000, 200, 1000, 300)]
    sc = I.metric_scorecard(pairs_frame(spark, rows))
    assert D.launch_decision(sc, _srm(spark, 560, 440)).first().decision == "invalid"


def test_swapping_arms_negates_z_and_keeps_p(spark):
    a = I.proportion_ztest(pairs_frame(spark, [("m", "binary", "primary", 900, 300, 1100, 330)])).first()
    b = I.proportion_ztest(pairs_frame(spark, [("m", "binary", "primary", 1100, 330, 900, 300)])).first()
    assert a.z == pytest.approx(-b.z, rel=1e-12)
    assert a.p_value == pytest.approx(b.p_value, rel=1e-12)
    assert a.diff == pytest.approx(-b.diff, rel=1e-12)


def test_benjamini_hochberg(spark):
    df = spark.createDataFrame(
        [(1, "t", "a", 0.01), (1, "t", "b", 0.03), (1, "t", "c", 0.04), (1, "t", "d", None)],
        "experiment_id long, arm string, metric string, p_value double",
    )
    got = {r.metric: (r.p_adj, r.rejected) for r in I.bh_adjust(df).collect()}
    assert got["a"][0] == pytest.approx(0.03)
    assert got["b"][0] == pytest.approx(0.04)
    assert got["c"][0] == pytest.approx(0.04)
    assert got["d"] == (None, None)


def test_minimum_detectable_effect_by_bisection(spark):
    import math
    from statistics import NormalDist

    rows = [("retention_7", "binary", "primary", 44700, 8502, 45489, 8279),
            ("retention_7", "binary", "primary", 300, 60, 250, 40)]
    out = V.minimum_detectable_effect(pairs_frame(spark, rows[:1])).first()
    za = NormalDist().inv_cdf(0.975)

    def power(p0, nc, nt, m):
        root = math.sqrt(p0 * (1 - p0) / nc + (p0 + m) * (1 - p0 - m) / nt)
        return 0.5 * math.erfc((za - m / root) / math.sqrt(2))

    p0, nc, nt = 8502 / 44700, 44700, 45489
    lo, hi = 0.0, 1 - p0
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (lo, mid) if power(p0, nc, nt, mid) >= 0.8 else (mid, hi)
    assert out.mde == pytest.approx(hi, abs=1e-6)
    assert out.power_at_mde >= 0.8 - 1e-12
