"""Alerts for players who have fallen silent, from the telemetry stream.

The time each player was last heard of lies in a table of the checkpoint folder
(``streaming.tables``), and so does the time up to which the stream has arrived. A
stopped query therefore resumes without losing or repeating an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.sources.schemas import GAME_EVENTS
from armature.streaming import tables as VT
from armature.streaming.jobs import file_stream, first_copies, run_merges

ALERTS = "userid long, silent_since timestamp, alert_ts timestamp"
# Times are in microseconds. The clock is a table of one row.
HEARD = T.StructType([T.StructField("userid", T.LongType(), False), T.StructField("at", T.LongType())])
CLOCK = T.StructType([T.StructField("id", T.IntegerType(), False), T.StructField("at", T.LongType())])


def silences(heard: DataFrame, micros: int) -> DataFrame:
    """Times ``at`` after which a user was not heard of for ``micros``, from rows of (userid, at).

    Within a stretch of that length nobody is silent for so long, so only the
    first and last time of each stretch are compared, however many events a user sends.
    """
    stretches = heard.groupBy("userid", F.floor(F.col("at") / micros).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("at"))
    later = F.lead("first").over(Window.partitionBy("userid").orderBy("stretch"))
    return stretches.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") >= F.col("at") + micros)).select("userid", "at")


def stalled_player_alerts(spark: SparkSession, source: str, checkpoint: str, output: str, days: int = 7,
                          files_per_batch: int | None = None):
    """Write an alert to ``output`` whenever a player has sent nothing for ``days`` days.

    ``source`` receives files of telemetry in order of arrival, and arrival is
    the clock: device times can be wrong. An alert is written by the
    micro-batch in which the stream reaches its time, to the microsecond, in a folder
    of that micro-batch (column ``batch``).
    """
    micros = days * 86_400_000_000
    events = file_stream(spark, source, GAME_EVENTS, files_per_batch).where("received_ts is not null").select(
        "event_id", "userid", "received_ts", F.unix_micros("received_ts").alias("at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        clock, heard = os.path.join(checkpoint, "clock"), os.path.join(checkpoint, "heard")
        before = VT.read_version(spark, clock, CLOCK, before=batch_id)
        arrived = before.select("at").unionByName(batch.select("at")).agg(F.lit(0).alias("id"), F.max("at").alias("at"))
        now = VT.upsert(spark, clock, arrived, batch_id, CLOCK).first()["at"]
        then = before.first()
        fresh = VT.unseen(spark, os.path.join(checkpoint, "events"), first_copies(batch, "event_id", ["userid", "at"]), "event_id", batch_id)
        known = VT.read_version(spark, heard, HEARD, before=batch_id)
        due = F.col("at") + micros
        silent = silences(known.unionByName(fresh.select("userid", "at")), micros).where(due <= now)
        if then is not None:
            silent = silent.where(due > then["at"])
        silent.select("userid", F.timestamp_micros("at").alias("silent_since"), F.timestamp_micros(due).alias("alert_ts")).write.mode(
            "overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
        last = VT.merge(known, fresh.select("userid", "at"), ["userid"], F.max("at").alias("at"))
        VT.upsert(spark, heard, last, batch_id, HEARD)

    return run_merges(events, merge, checkpoint)
