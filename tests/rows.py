"""Made-up rows of the input tables, for tests whose results are worked out by hand."""

from datetime import datetime, timedelta, timezone

from armature.sources.schemas import TABLES

START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def at(days: float) -> datetime:
    return START + timedelta(days=days)


def frame(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


ARMS = [dict(experiment_id=e, arm=a, weight=0.5, is_control=a == "c") for e in (1, 2) for a in ("c", "t")]


def result(user, arm, rounds, day, r7="True", experiment=1):
    return dict(experiment_id=experiment, userid=user, version=arm, sum_gamerounds=rounds, retention_1="False",
                retention_7=r7, loaded_at=at(day))


def event(number, user, kind, day, **more):
    return dict(event_id=number, userid=user, event_type=kind, event_ts=at(day), received_ts=at(day + more.pop("late", 0)), **more)


def exposed(number, user, arm, day, experiment=1):
    return dict(exposure_id=number, experiment_id=experiment, userid=user, arm=arm, exposed_ts=at(day), received_ts=at(day), source="client")


EXPERIMENTS = [dict(experiment_id=1, exp_key="k", description="", start_ts=at(0), end_ts=at(10), status="completed", salt="s")]
