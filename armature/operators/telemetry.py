"""Client telemetry operators: deduplication, per-user metrics, daily activity
and joins of events to exposed users.

Telemetry is delivered at least once (a redelivered copy repeats an event
under the same ``event_id`` with a later ``received_ts``) and is skewed: a
single load-test device can send a tenth of all events. Therefore:

* deduplication is a hash aggregation on ``event_id`` (uniformly spread)
  keeping the earliest copy with ``min_by``;
* per-user work is expressed as aggregations with map-side partial
  aggregation, and events are reduced to (user, day) or (user, session)
  grain before any join where the semantics allow;
* joins of raw events to exposures rely on adaptive execution's skew-join
  splitting, with the event side pruned to the few columns needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions import clean_label, seconds_between, utc_date


def dedup_earliest(df: DataFrame, key: str, order: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order`` value.

    Only ``cols`` (default: all columns) are carried through the shuffle.
    Copies that tie on ``order`` are identical by contract.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    carried = [c for c in cols if c != key]
    g = df.groupBy(key).agg(F.min_by(F.struct(*carried), F.col(order)).alias("_row"))
    return g.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


def clean_events(events: DataFrame, cols: Sequence[str] | None = None, event_type: str | None = None) -> DataFrame:
    """Deduplicated events with a usable time and a normalised event type.

    With ``event_type`` only events of that type, which copies share, reach the
    shuffle of the deduplication.
    """
    cols = list(cols) if cols is not None else list(events.columns)
    usable = events.where(F.col("event_ts").isNotNull())
    if event_type is not None:
        usable = usable.where(clean_label("event_type") == event_type)
    d = dedup_earliest(usable, "event_id", "received_ts", cols)
    if "event_type" in d.columns:
        d = d.withColumn("event_type", clean_label("event_type"))
    return d.select(*cols)


def event_unit_metrics(events: DataFrame) -> DataFrame:
    """Per-user rounds and day-1 / day-7 retention flags from telemetry.

    Events are first reduced to (user, UTC day) with their round count, which
    bounds a heavy user by the number of calendar days; the per-user step
    then collects that bounded day set.
    """
    ev = clean_events(events, ["event_id", "userid", "event_type", "event_ts"])
    per_day = ev.groupBy("userid", utc_date("event_ts").alias("day")).agg(
        F.count_if(F.col("event_type") == "round_end").alias("rounds")
    )
    return unit_metrics_from_days(per_day)


def unit_metrics_from_days(per_day: DataFrame) -> DataFrame:
    """Per-user metrics from (userid, day, rounds) rows."""
    per_user = per_day.groupBy("userid").agg(
        F.min("day").alias("first_day"),
        F.sum("rounds").cast("long").alias("sum_gamerounds"),
        F.collect_set("day").alias("_days"),
    )
    return per_user.select(
        "userid",
        "first_day",
        "sum_gamerounds",
        F.array_contains("_days", F.date_add("first_day", 1)).cast("tinyint").alias("retention_1_flag"),
        F.array_contains("_days", F.date_add("first_day", 7)).cast("tinyint").alias("retention_7_flag"),
    )


def daily_activity(clean: DataFrame) -> DataFrame:
    """Events, distinct users and revenue per UTC day and event type."""
    return clean.groupBy(utc_date("event_ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("userid").alias("n_users"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )


def lateness(df: DataFrame, source: str, event_time: str) -> DataFrame:
    """Rows, late rows (over an hour) and the largest delay per source and UTC day."""
    delay = seconds_between("received_ts", event_time)
    return (
        df.select(utc_date(event_time).alias("day"), delay.alias("delay_s"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay_s") > 3600).alias("n_late"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .select(F.lit(source).alias("source"), "day", "n_rows", "n_late", "max_delay_s")
    )


def events_in_window(clean: DataFrame, exposed: DataFrame, end_ts: DataFrame) -> DataFrame:
    """Events of exposed users between their first exposure and the experiment end.

    ``exposed`` has experiment_id, userid, arm, first_exposed_ts; ``end_ts``
    has experiment_id, end_ts (catalogue-sized). The join key is the user.
    """
    e = exposed.join(end_ts, "experiment_id")
    j = clean.join(e, "userid")
    return j.where((F.col("event_ts") >= F.col("first_exposed_ts")) & (F.col("event_ts") < F.col("end_ts")))
