"""Jobs on a few made-up rows whose results are worked out by hand."""

from datetime import date

import pytest

from armature.operators.units import clean_units
from armature.plans import behaviour, overview
from rows import ARMS, EXPERIMENTS, at, event, exposed, frame, result


def test_clean_units(spark):
    rows = [
        result(1, "c", 5, 0), result(1, "c", 3, 1, "False"), result(1, "c", None, 1, " True"),  # the later load wins, by column
        result(2, "c", 5, 0), result(2, "t", 5, 0),  # seen in both arms
        result(3, "t", -1, 0, "yes"), result(3, "T", 9, 2),  # neither rounds nor flag; an unknown label doesn't count
    ]
    got = clean_units(frame(spark, "player_results", rows), frame(spark, "experiment_arms", ARMS)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "c", 3, 0, 0), (1, 3, "t", None, 0, None)]


def test_return_after_a_gate(spark, folder):
    events = [
        event(1, 1, "gate_reached", 1), event(1, 1, "gate_reached", 1, late=3), event(2, 1, "round_end", 2),  # gate: back; round: not
        event(3, 1, "Gate_reached ", 4), event(4, 1, "install", 4),  # not back
        event(5, 2, "gate_reached", 1), event(6, 2, "round_end", 9),  # the second is too near the end
        event(7, 3, "round_end", 1),
    ]
    root = folder(experiments=EXPERIMENTS, experiment_arms=ARMS, game_events=events,
                  exposures=[exposed(1, 1, "c", 0), exposed(2, 2, "c", 0), exposed(3, 3, "t", 0)])
    got = {r["arm"]: tuple(r)[2:] for r in behaviour.gate_return_effect(spark, root).collect()}
    assert got == {"c": (1, 0.5, 0.0, 0.5, None, None), "t": (0, None, None, None, None, None)}


def test_lifetime_value(spark, folder):
    players = [dict(userid=u, install_ts=at(0)) for u in (1, 2)] + [dict(userid=3, install_ts=at(40))]
    events = [
        event(1, 1, "purchase", 0, revenue_usd=2.0), event(1, 1, "purchase", 0, revenue_usd=2.0, late=1),
        event(2, 1, " Purchase", 7, revenue_usd=4.0), event(3, 1, "purchase", 30, revenue_usd=8.0),
        event(4, 2, "round_end", 6, revenue_usd=9.0), event(5, 2, "purchase", 20, revenue_usd=-1.0), event(6, 2, "round_end", 62),
    ]
    got = behaviour.player_lifetime_value(spark, folder(players=players, game_events=events)).orderBy("install_month").collect()
    assert tuple(got[0]) == (date(2026, 3, 1), 2, 1, 1.0, 2.5, 6.0, -1.0, True)
    assert tuple(got[1]) == (date(2026, 4, 1), 1, 0, 0.0, 0.0, None, 0.0, False)


def test_interaction_of_two_experiments(spark, folder):
    rows, user = [], 0
    for arm, other, kept in (("c", "c", 2), ("c", "t", 2), ("t", "c", 2), ("t", "t", 0)):
        for i in range(4):
            user += 1
            rows += [result(user, arm, 1, 0, str(i < kept)), result(user, other, 1, 0, "N/A", experiment=2)]
    (row,) = overview.experiment_interactions(spark, folder(player_results=rows, experiment_arms=ARMS)).collect()
    assert tuple(row)[:8] == (1, "t", 2, "t", 16, 0.0, 0.5, 0.5)
    assert row["z"] == pytest.approx(0.5 / (3 * 0.25 / 4) ** 0.5) and row["p_adj"] == row["p_value"] and row["split_p"] == 1.0


def test_cube_adds_up(spark, folder):
    players = [dict(userid=1, install_ts=at(0), platform="iOS", country="de "), dict(userid=2, install_ts=at(0), platform="ios", country="XX")]
    root = folder(player_results=[result(u, "c", u, 0) for u in (1, 2, 3)], experiment_arms=ARMS, players=players)
    cube = {(r["dims"], r["platform"], r["country"]): (r["users"], r["retained_7"], r["rounds"])
            for r in overview.dashboard_cube(spark, root).where("dims not like '%channel'").collect()}
    assert cube == {
        ("", None, None): (3, 3, 6), ("platform", "ios", None): (2, 2, 3), ("platform", None, None): (1, 1, 3),
        ("country", None, "DE"): (1, 1, 1), ("country", None, None): (2, 2, 5), ("platform,country", "ios", "DE"): (1, 1, 1),
        ("platform,country", "ios", None): (1, 1, 2), ("platform,country", None, None): (1, 1, 3),
    }
