"""Streams over made-up rows in several micro-batches: results, restarts, and state that lies in tables."""

import os

from armature.streaming import alerts
from rows import  at, event, frame


def _run(spark, tmp_path, name, parts, start):
    """Start the stream once per part; Spark's own state stores, which fill executor memory, stay unused."""
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "checkpoint", "out"))
    for part in parts:
        frame(spark, name, part).repartition(3).write.mode("append").parquet(landing)
        start(landing, checkpoint, out)
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    assert len(os.listdir(os.path.join(checkpoint, "commits"))) == 2 * len(parts)  # with checksums: one micro-batch per part
    return out


def test_alerts_keep_their_state_in_tables(spark, tmp_path):
    parts = [[event(1, 1, "a", 0), event(2, 2, "a", 1)], [event(3, 1, "a", 6), event(2, 2, "a", 1, late=7)], [event(4, 3, "a", 13)]]
    out = _run(spark, tmp_path, "game_events", parts, lambda s, c, o: alerts.stalled_player_alerts(spark, s, c, o))
    got = {(r["userid"], r["silent_since"].timestamp(), r["batch"]) for r in spark.read.parquet(out).collect()}
    assert got == {(2, at(1).timestamp(), 1), (1, at(6).timestamp(), 2)}
