"""CUPED adjustment and the always-valid sequential test against direct computations.

Inputs are small rows built here, with odd cases: a unit revised on a later
day, a unit that turns up under a second arm, NULL flags, a row loaded twice
and ties on ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from armature.operators import adjustment as A
from armature.operators import sequential as S

UTC = dt.timezone.utc


def _ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


# --- CUPED -----------------------------------------------------------------


def _cuped_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for arm, lift in (("control", 0.0), ("b", 0.3), ("c", -0.2)):
        for _ in range(60 if arm != "c" else 5):
            x = rnd.expovariate(0.5)
            y = 1.5 * x + lift + rnd.gauss(0, 1)
            rows.append((1, "m", arm, float(y), float(x)))
    rows.append((2, "m", "control", 1.0, 0.0))  # a group of one unit
    return rows


def test_pooled_theta_and_adjusted_moments_match_direct(spark):
    rows = _cuped_rows()
    df = spark.createDataFrame(rows, "experiment_id long, metric string, arm string, y double, x double")
    got = {
        (r.experiment_id, r.arm): r
        for r in A.adjusted_arms(A.pooled_theta(A.arm_moments(df.repartition(3)))).collect()
    }
    e1 = [r for r in rows if r[0] == 1]
    xs, ys = [r[4] for r in e1], [r[3] for r in e1]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    theta = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    for arm in ("control", "b", "c"):
        adj = [r[3] - theta * (r[4] - mx) for r in e1 if r[2] == arm]
        m = sum(adj) / len(adj)
        v = sum((a - m) ** 2 for a in adj) / (len(adj) - 1)
        g = got[(1, arm)]
        assert g.theta == pytest.approx(theta, rel=1e-9)
        assert g.mean_adj == pytest.approx(m, rel=1e-9)
        assert g.var_adj == pytest.approx(v, rel=1e-7)
    assert got[(2, "control")].theta == 0.0
    assert got[(2, "control")].var_adj == 0.0


def test_adjustment_shrinks_the_interval_and_keeps_the_effect(spark):
    rnd = random.Random(11)
    rows = []
    for arm, lift in (("control", 0.0), ("b", 0.5)):
        for _ in range(4000):
            x = rnd.gauss(10, 3)
            rows.append((1, "m", arm, 2.0 * x + lift + rnd.gauss(0, 1), x))
    df = spark.createDataFrame(rows, "experiment_id long, metric string, arm string, y double, x double")
    m = A.adjusted_arms(A.pooled_theta(A.arm_moments(df)))
    cols = ["n", "mean_y", "var_y", "mean_adj", "var_adj"]
    c = m.where("arm = 'control'").select("experiment_id", *[F.col(k).alias(f"{k}_ctrl") for k in cols])
    t = m.where("arm = 'b'").select("experiment_id", *[F.col(k).alias(f"{k}_treat") for k in cols])
    r = A.adjusted_comparison(c.join(t, "experiment_id")).collect()[0]
    assert r.variance_reduction > 0.9
    assert r.se_adj < r.se
    assert r.diff_adj == pytest.approx(-0.5, abs=4 * r.se_adj)
    assert r.ci_lo_adj < -0.5 < r.ci_hi_adj


def test_pre_period_window_excludes_the_anchor_day(spark):
    per_day = spark.createDataFrame(
        [(1, dt.date(2026, 3, 10), 5), (1, dt.date(2026, 3, 9), 2), (1, dt.date(2026, 2, 24), 7),
         (1, dt.date(2026, 2, 23), 100), (2, dt.date(2026, 3, 11), 4)],
        "userid long, day date, rounds long",
    )
    anchors = spark.createDataFrame(
        [(7, 1, dt.date(2026, 3, 10)), (8, 1, dt.date(2026, 3, 12)), (7, 3, dt.date(2026, 3, 10))],
        "experiment_id long, userid long, anchor_day date",
    )
    got = {
        (r.experiment_id, r.userid): r.pre_rounds for r in A.with_pre_period_activity(anchors, per_day, 14).collect()
    }
    # 7/1: days 24 Feb .. 9 Mar count (2 + 7), the anchor day and 23 Feb do not
    assert got == {(7, 1): 9, (8, 1): 7, (7, 3): 0}


# --- sequential test -------------------------------------------------------

ROW_SCHEMA = (
    "experiment_id long, userid long, loaded_at timestamp, arm string, sum_gamerounds long, "
    "retention_1_flag tinyint, retention_7_flag tinyint, seen string"
)


def _result_rows():
    r = []

    def add(user, day, hour, arm, r7):
        r.append((1, user, _ts(day, hour), arm, 1, None, r7, arm))

    add(1, 1, 1, "control", 1)
    add(2, 1, 2, "b", 0)
    add(3, 1, 3, "b", 1)
    add(3, 1, 3, "b", 1)  # the same file loaded twice
    add(4, 2, 1, "control", None)  # flag that did not encode
    add(4, 3, 1, "control", 0)  # revised later: now counts
    add(2, 3, 5, "b", 1)  # revised value
    add(5, 2, 4, "control", 1)
    add(5, 4, 1, "b", 1)  # seen under a second arm: drops out from day 4
    add(6, 4, 2, "b", 0)
    add(6, 4, 2, "b", 1)  # tie on loaded_at: the larger value wins
    add(7, 2, 9, "control", 0)
    add(7, 2, 8, "control", 1)  # earlier the same day: the later row wins
    return r


def _brute_force_totals(rows):
    days = sorted({r[2].date() for r in rows})
    out = {}
    for d in days:
        upto = [r for r in rows if r[2].date() <= d]
        for user in {r[1] for r in upto}:
            mine = [r for r in upto if r[1] == user]
            if len({r[7] for r in mine}) > 1:
                continue
            last = max(r[2] for r in mine)
            vals = [r[6] for r in mine if r[2] == last and r[6] is not None]
            if not vals:
                continue
            key = (mine[0][3], d)
            n, s = out.get(key, (0, 0))
            out[key] = (n + 1, s + max(vals))
    return days, out


def test_daily_totals_equal_the_table_rebuilt_each_day(spark):
    rows = _result_rows()
    df = spark.createDataFrame(rows, ROW_SCHEMA).repartition(4)
    metric = spark.createDataFrame([(1, "retention_7")], "experiment_id long, metric string")
    arms = spark.createDataFrame([(1, "control"), (1, "b")], "experiment_id long, arm string")
    totals = S.cumulative_arm_totals(S.daily_unit_deltas(df, metric), arms).collect()
    days, expected = _brute_force_totals(rows)
    got = {(r.arm, r.day): (r.n, r.s) for r in totals}
    assert sorted({d for _, d in got}) == days
    for arm in ("control", "b"):
        for d in days:
            assert got[(arm, d)] == expected.get((arm, d), (0, 0)), (arm, d)


def test_msprt_p_values_and_running_minimum(spark):
    totals = spark.createDataFrame(
        [(1, "control", dt.date(2026, 3, d), n, s) for d, n, s in ((1, 0, 0), (2, 400, 80), (3, 900, 180), (4, 2000, 420))]
        + [(1, "b", dt.date(2026, 3, d), n, s) for d, n, s in ((1, 10, 2), (2, 400, 120), (3, 900, 200), (4, 2000, 500))],
        "experiment_id long, arm string, day date, n long, s long",
    )
    frame = spark.createDataFrame([(1, "b", "control", "retention_7")], "experiment_id long, arm string, control_arm string, metric string")
    got = sorted(S.msprt(totals, frame, tau=0.05).collect(), key=lambda r: r.day)
    assert got[0].rate_ctrl is None and got[0].log_lr is None
    assert got[0].p_always_valid == 1.0 and got[0].stop is False
    running = 1.0
    for r in got[1:]:
        pc, pt = r.rate_ctrl, r.rate_treat
        var = pc * (1 - pc) / r.n_ctrl + pt * (1 - pt) / r.n_treat
        day_p = S.msprt_p_value(pc - pt, var, 0.05)
        running = min(running, day_p)
        assert r.p_always_valid == pytest.approx(running, rel=1e-9)
        assert r.z == pytest.approx((pc - pt) / math.sqrt(var), rel=1e-9)
        # a day's mixture p-value is never below the fixed-horizon one of the same z
        assert day_p >= r.p_fixed - 1e-12
    assert [r.p_always_valid for r in got[1:]] == sorted([r.p_always_valid for r in got[1:]], reverse=True)
