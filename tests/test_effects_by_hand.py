"""Lost users, survival, attribution, segments, risk and history on made-up rows, worked out by hand or by brute force."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from armature.operators import exposures as E
from armature.plans import analysis, attribution, distribution, losses, segments, targeting, trends
from armature.streaming import alerts
from rows import ARMS, EXPERIMENTS, at, event, exposed, frame, result

METRICS = [dict(experiment_id=1, metric="retention_7", kind="binary", role="primary"),
           dict(experiment_id=1, metric="sum_gamerounds", kind="mean", role="guardrail")]


def test_weighting_undoes_a_planted_loss(spark, folder):
    """Both arms keep half of iOS and no other players, but the treatment loses three in four iOS results."""
    players, exposures, results = [], [], []
    for user in range(160):
        arm, ios, kept = "ct"[user % 2], user % 4 < 2, user % 8 < 4
        players.append(dict(userid=user, install_ts=at(0), platform="iOS " if ios else "android"))
        exposures.append(exposed(user, user, arm, 1))
        if arm == "c" or not ios or user % 32 < 8:
            results.append(result(user, arm, 1, 9, str(ios and kept)))
    root = folder(players=players, exposures=exposures, player_results=results, experiments=EXPERIMENTS, experiment_arms=ARMS)
    first, second = losses.lost_user_weighting(spark, root).orderBy("experiment_id").collect()
    assert (first["lost_ctrl"], first["lost_treat"]) == (0.0, 0.375)
    assert first["plain_diff"] == pytest.approx(0.25 - 5 / 50)  # looks harmful, though nothing differs
    assert first["diff"] == pytest.approx(0.0)
    control = 0.25 * 0.25 / 40 + 2 * 40 * 0.25**2 / 80**2
    treated = 0.25 * 0.25 / 10 + 2 * 40 * 0.25**2 / 80**2
    assert first["ci_hi"] == pytest.approx(1.959964 * math.sqrt(control + treated))
    assert tuple(second) == (2, "t", None, None, None, None, None, None)


def test_survival_of_ten_players(spark):
    # Control: two leave on day 1, one on day 3, two stay for 4 days. Treatment: three leave on day 2, one stays 1 day, one 3.
    rows = [(1, "c", 1, 2, 2), (1, "c", 3, 1, 1), (1, "c", 4, 2, 0), (1, "t", 2, 3, 3), (1, "t", 1, 1, 0), (1, "t", 3, 1, 0)]
    table = losses.life_table(spark.createDataFrame(rows, "experiment_id long, arm string, time int, users long, left_users long"))
    got = {(r["arm"], r["day"]): (r["at_risk"], r["leavers"], round(r["survival"], 6)) for r in table.collect()}
    assert got == {
        ("c", 1): (5, 2, 0.6), ("c", 2): (3, 0, 0.6), ("c", 3): (3, 1, 0.4), ("c", 4): (2, 0, 0.4),
        ("t", 1): (5, 0, 1.0), ("t", 2): (4, 3, 0.25), ("t", 3): (1, 0, 0.25),
    }
    (test,) = losses.log_rank(table, frame(spark, "experiment_arms", ARMS)).collect()
    more = 3 - (2 * 5 / 10 + 3 * 4 / 7 + 1 * 1 / 4)
    variance = 2 * 8 * 25 / (100 * 9) + 3 * 4 * 4 * 3 / (49 * 6) + 1 * 3 * 3 / (16 * 3)
    assert test["z"] == pytest.approx(more / math.sqrt(variance))


def test_players_still_active_have_not_left(spark, folder):
    end = dict(EXPERIMENTS[0], end_ts=at(30))
    exposures = [exposed(1, 1, "c", 0), exposed(2, 2, "c", 0), exposed(3, 3, "c", 20), exposed(4, 4, "t", 0), exposed(5, 9, "t", 40)]
    events = [event(1, 1, "round_end", 4), event(2, 2, "round_end", 20), event(3, 3, "round_end", 21), event(4, 4, "round_end", 35)]
    root = folder(experiments=[end], experiment_arms=ARMS, exposures=exposures, game_events=events)
    got = [tuple(r)[1:6] for r in losses.churn_survival(spark, root).where("leavers > 0 or day = 16").orderBy("arm", "day").collect()]
    assert got == [("c", 5, 2, 1, 0.5), ("c", 16, 1, 0, 0.5), ("t", 1, 1, 1, 0.0)]  # the third started too late to judge


def test_events_belong_to_the_arm_last_shown(spark, folder):
    rng = random.Random(3)
    exposures = [exposed(i, rng.randrange(4), rng.choice("ct"), rng.randrange(0, 12), rng.choice((1, 2))) for i in range(40)]
    events = [event(i, rng.randrange(5), "Round_end ", rng.randrange(0, 12) + rng.choice((0, 0.5))) for i in range(80)]
    both = [EXPERIMENTS[0], dict(EXPERIMENTS[0], experiment_id=2, end_ts=at(7))]
    root = folder(experiments=both, experiment_arms=ARMS, exposures=exposures * 2, game_events=[*events, event(3, events[3]["userid"], "x", 0, late=9)])
    want = set()
    for e, x in itertools.product(events, both):
        own = sorted((s["exposed_ts"], s["exposure_id"], s["arm"]) for s in exposures
                     if s["userid"] == e["userid"] and s["experiment_id"] == x["experiment_id"])
        if e["event_ts"] < x["end_ts"] and (seen := [s for s in own if s[0] <= e["event_ts"]]):
            want.add((e["event_id"], x["experiment_id"], "round_end", seen[-1][2], seen[-1][1], seen[-1][2] != own[0][2]))
    got = attribution.exposure_asof_events(spark, root).where("event_id <> 3").select("event_id", "experiment_id", "event_type", "arm", "exposure_id", "switched").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == {w for w in want if w[0] != 3}


def test_daily_sketches_grow_without_rereading(spark, tmp_path):
    def day(number, users, experiment):
        return [exposed(1000 * number + u, u, "c", number, experiment) for u in users]

    def usable(rows):
        return E.usable_exposures(frame(spark, "exposures", rows), frame(spark, "experiments", [EXPERIMENTS[0], dict(EXPERIMENTS[0], experiment_id=2)]),
                                  frame(spark, "experiment_arms", ARMS))

    path = str(tmp_path / "sketches")
    attribution.add_daily_sketches(usable(day(0, range(100), 1) + day(0, range(50, 90), 2)), path)
    table = attribution.add_daily_sketches(usable(day(1, range(90, 130), 1) * 2), path)  # the second day alone
    windows = attribution.sketches_over(table, 2).withColumn("n", F.theta_sketch_estimate("users"))
    assert {(r["day"].day, r["experiment_id"]): r["n"] for r in windows.collect()} == {(1, 1): 100, (1, 2): 40, (2, 1): 130, (2, 2): 40}
    assert attribution.add_daily_sketches(usable(day(1, range(500), 1)), path).count() == 3  # known days stay


def planted_players(spark, effect):
    """20,000 players of one experiment; the treatment hurts those on iOS by ``effect`` and helps the others."""
    rng = np.random.default_rng(8)
    rows = []
    for user in range(20_000):
        ios, treated = rng.random() < 0.5, rng.random() < 0.5
        kept = rng.random() < 0.4 + (0 if not treated else -effect if ios else effect)
        rows.append((1, user, "treatment" if treated else "control", "find" if user % 2 else "estimate", int(kept),
                     int(rng.integers(0, 50)), int(rng.integers(0, 14)), 0, int(rng.integers(0, 9)), "ios" if ios else None, "DE", None))
    return spark.createDataFrame(rows, "experiment_id long, userid long, version string, half string, _kept int, rounds_before long, "
                                 "active_days_before int, purchases_before long, days_unseen int, platform string, country string, acquisition_channel string")


def test_effect_segments_are_found_only_where_they_are(spark):
    found = targeting.effect_segments(planted_players(spark, 0.1))
    mixed = found.groupBy("segment").agg(F.count_distinct(F.coalesce("platform", F.lit("none"))).alias("platforms")).collect()
    assert len(mixed) > 1 and {r["platforms"] for r in mixed} == {1}
    assert {r["segment"] for r in targeting.effect_segments(planted_players(spark, 0.0)).select("segment").distinct().collect()} == {"all"}


def test_risk_of_a_launch(spark):
    pairs = [(1, "t", "m", 40, 10, 60, 20), (2, "t", "m", 60, 20, 40, 10), (3, "t", "m", 0, 0, 0, 0), (4, "t", "m", 1000, 0, 1000, 1000)]
    got = distribution.posterior_risk(spark.createDataFrame(
        pairs, "experiment_id long, arm string, metric string, n_ctrl long, s_ctrl long, n_treat long, s_treat long")).orderBy("experiment_id").collect()
    rng = np.random.default_rng(1)
    control, treated = rng.beta(11, 31, 2_000_000), rng.beta(21, 41, 2_000_000)
    assert got[0]["prob_worse"] == pytest.approx((treated < control).mean(), abs=1e-3)
    assert got[0]["expected_loss"] == pytest.approx(np.maximum(control - treated, 0).mean(), abs=1e-4)
    assert got[1]["prob_worse"] == pytest.approx(1 - got[0]["prob_worse"], abs=1e-6)
    assert got[0]["expected_loss"] - got[1]["expected_loss"] == pytest.approx(11 / 42 - 21 / 62, abs=1e-6)
    assert got[2]["prob_worse"] == pytest.approx(0.5, abs=1e-6) and got[2]["expected_loss"] == pytest.approx(1 / 6, abs=1e-6)
    assert got[3]["prob_worse"] == pytest.approx(0, abs=1e-4)


def test_decile_intervals_hold_their_level(spark):
    """Of 300 pairs of samples from one heavy-tailed distribution, about 95% of the intervals hold 0."""
    rng = np.random.default_rng(2)
    rounds = np.floor(rng.lognormal(3, 1.5, (600, 400)))
    rows = spark.createDataFrame([(i // 2, "ct"[i % 2], int(x)) for i, own in enumerate(rounds) for x in own], "experiment_id long, arm string, x long")
    values = distribution.decile_values(rows, "x").toPandas().pivot(index=["experiment_id", "decile"], columns="arm", values=["value", "se"])
    assert values["value"]["c"].loc[0].to_list() == pytest.approx(np.quantile(rounds[0], np.arange(1, 10) / 10))
    half = 1.959964 * np.sqrt(values["se"]["c"] ** 2 + values["se"]["t"] ** 2)
    assert 0.93 < ((values["value"]["c"] - values["value"]["t"]).abs() <= half).mean() < 0.99


def test_planted_shift_is_dated_to_the_day():
    users = np.full(60, 1000.0)
    kept = np.where(np.arange(60) < 25, 400.0, 300.0) + np.random.default_rng(3).normal(0, 10, 60).round()
    assert trends.level_stretches(users, kept) == [0, 25]
    assert trends.level_stretches(users, np.full(60, 400.0)) == [0]
    assert trends.level_stretches(users[:3], np.zeros(3)) == [0]


def test_retention_levels_of_new_players(spark, folder):
    players, events = [], []
    for day in range(12):
        for k in range(60):
            user = 100 * day + k
            players.append(dict(userid=user, install_ts=at(day), platform="ios"))
            if k < (10 if day < 5 else 50):
                events.append(event(user, user, "ad_view", day + 1))
    got = trends.metric_change_points(spark, folder(players=players, game_events=events)).orderBy("metric", "from_day").collect()
    assert [tuple(r)[2:] for r in got] == [
        (date(2026, 3, 1), date(2026, 3, 5), 300, 50, 50 / 300), (date(2026, 3, 6), date(2026, 3, 11), 360, 300, 300 / 360),
        (date(2026, 3, 1), date(2026, 3, 5), 300, 0, 0.0)]


def test_paths_equal_brute_force_on_short_sequences(spark):
    rng = random.Random(5)
    days = [[rng.choice("abc") for _ in range(rng.randint(1, 6))] for _ in range(50)]
    rows = [(user, date(2026, 3, 1), at(k // 2 / 100), 10 * user + k, kind) for user, own in enumerate(days) for k, kind in enumerate(own)]
    got = trends.day_paths(spark.createDataFrame(rows, "userid long, day date, event_ts timestamp, event_id long, event_type string")).collect()
    for row in got:
        paths = [tuple(p) for p in row["paths"]]
        assert len(paths) == len(set(paths))
        assert set(paths) == {p for n in (1, 2, 3) for p in itertools.combinations(days[row["userid"]], n)}
    assert len(got) == 50


def test_history_of_a_unit(spark, folder):
    rows = [result(1, "c", 5, 0), result(1, "c", 5, 1), result(1, "c", 7, 2), result(1, "c", 6, 2), result(1, "t", 7, 3), result(1, "t", 7, 4),
            result(2, "t", None, 1, "yes"), result(2, "t", 0, 2, "yes"), result(3, "T", 1, 0)]
    root = folder(player_results=rows, experiment_arms=ARMS)
    got = trends.unit_history(spark, root).selectExpr("userid", "arm", "sum_gamerounds", "retention_7_flag", "day(valid_from)", "day(valid_to)")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "c", 5, 1, 1, 3), (1, "c", 7, 1, 3, 4), (2, "t", 0, None, 3, None), (2, "t", None, None, 2, 3)]


def test_alerts_survive_restarts_and_ignore_copies(spark, tmp_path):
    events = [event(1, 1, "a", 0), event(2, 2, "a", 0), event(3, 1, "a", 6.9), event(2, 2, "a", 0, late=5), event(4, 3, "a", 7), event(5, 2, "a", 9),
              event(6, 1, "a", 13.9), event(7, 3, "a", 16), event(8, 3, "a", 20.9)]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    counts = []
    for part in (events[:4], events[4:5], events[5:]):
        frame(spark, "game_events", part).coalesce(1).write.mode("append").parquet(landing)
        alerts.stalled_player_alerts(spark, landing, checkpoint, out, files_per_batch=1)
        counts.append(spark.read.schema(alerts.ALERTS).parquet(out).count())
    got = {(r["userid"], r["silent_since"].timestamp(), r["alert_ts"].timestamp()) for r in spark.read.schema(alerts.ALERTS).parquet(out).collect()}
    want = [(2, 0), (1, 6.9), (3, 7), (2, 9), (1, 13.9)]  # the copy was no sign of life; an event exactly a week later comes too late
    assert got == {(user, at(day).timestamp(), at(day + 7).timestamp()) for user, day in want}
    assert counts == [0, 1, 5]


# Readout tables and segments


def test_report_panels(spark, folder):
    rows = [result(u, "c", 10, 0, str(u < 3)) for u in range(4)] + [result(u, "t", 4, 0, str(u < 11)) for u in range(10, 14)]
    root = folder(player_results=rows, experiment_arms=ARMS[:2], experiment_metrics=METRICS)
    got = {(r["panel"], r["series"]): tuple(r)[3:] for r in analysis.report_panels(spark, root).collect()}
    p = math.erfc(0.5 / math.sqrt(0.25 / 2) / math.sqrt(2))  # rates 3/4 and 1/4, pooled 1/2
    half = 1.959964 * math.sqrt(2 * 0.1875 / 4)
    want = {
        ("arm_size", "c"): (4, None, None, 1.0), ("arm_size", "t"): (4, None, None, 1.0),
        ("retention_1", "c"): (0, None, None, None), ("retention_1", "t"): (0, None, None, None),
        ("retention_7", "c"): (0.75, None, None, None), ("retention_7", "t"): (0.25, None, None, p),
        ("sum_gamerounds", "c"): (10, None, None, None), ("sum_gamerounds", "t"): (4, None, None, None),
        ("primary_interval", "t"): (0.5, 0.5 - half, 0.5 + half, p),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, abs=1e-6) for v in values)


def test_scorecard_of_segments(spark, folder):
    rows = [result(u, "c", 2 * u, 0, str(u % 2 == 0)) for u in range(4)] + [result(u, "t", 1, 0, "False") for u in (4, 5)]
    players = [dict(userid=u, install_ts=at(0), platform=" iOS" if u < 2 or u == 4 else "android", country="xx") for u in range(5)]
    root = folder(player_results=rows, players=players, experiment_arms=ARMS[:2], experiment_metrics=METRICS)
    got = {tuple(r)[1:3] + (r["metric"],): tuple(r)[5:11] for r in segments.segment_scorecard(spark, root).collect()}
    z = 0.5 / math.sqrt(1 / 3 * 2 / 3 * 1.5)
    assert got[("platform", "ios", "retention_7")] == (2, 1, 0.5, 0.0, 0.5, pytest.approx(z))
    assert got[("platform", "android", "retention_7")] == (2, 0, 0.5, None, None, None)
    assert got[("platform", None, "sum_gamerounds")] == (0, 1, None, 1.0, None, None)  # no profile: a segment of its own
    assert got[("country", "XX", "sum_gamerounds")] == (4, 1, 3.0, 1.0, 2.0, None)
    assert len(got) == 10
