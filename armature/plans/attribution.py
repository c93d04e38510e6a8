"""Which arm an event belongs to when users switch arms, and how many users experiments share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import utc_date
from armature.operators import exposures as E
from armature.operators import telemetry as TL
from armature.plans import common
from armature.plans.exposure import counted
from armature.plans.sqlparts import CLEAN_EVENTS_CTE, COUNTED_EXPOSURES_CTE, FIRST_EXPOSURES_CTE
from armature.plans.workspace import run_dir, stored
from armature.sources.files import path_exists

USER = ["experiment_id", "userid"]


def exposure_spans(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """How long each counted exposure is a user's latest one: from ``exposed_ts`` until ``_until``.

    The next exposure or the end of the experiment ends it. Of exposures at one
    moment only that with the largest id has a span. ``_first_arm`` is the arm
    of the user's first exposure.
    """
    order = Window.partitionBy(*USER).orderBy("exposed_ts", "exposure_id")
    spans = exposures.select(
        *USER, "arm", "exposure_id", "exposed_ts", F.lead("exposed_ts").over(order).alias("_next"), F.first("arm").over(order).alias("_first_arm"))
    return (spans.join(experiments.select("experiment_id", "end_ts"), "experiment_id")
            .withColumn("_until", F.least("_next", "end_ts")).where("exposed_ts < _until").drop("_next", "end_ts"))


def exposure_asof_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the arm that its user had last been shown at that moment, per experiment.

    The spans of exposures are first cut to the days on which the user has
    events, and events then meet only the spans of their own user and day. So a
    device with a tenth of all events is spread over as many keys as it has days,
    and no event is compared with exposures of other days.
    """
    t = common.tables(spark, root)
    events = stored(TL.clean_events(t.game_events, ["event_id", "userid", "event_type", "event_ts"])
                    .withColumn("_day", utc_date("event_ts")), "events")
    spans = exposure_spans(counted(spark, root), t.experiments)
    days = events.select("userid", "_day").distinct()
    during = (F.col("_day") >= utc_date("exposed_ts")) & (F.col("_day") <= utc_date("_until"))
    daily = days.join(spans.withColumnRenamed("userid", "_user"), (F.col("userid") == F.col("_user")) & during).drop("_user")
    return (
        events.join(daily, ["userid", "_day"])
        .where((F.col("event_ts") >= F.col("exposed_ts")) & (F.col("event_ts") < F.col("_until")))
        .select("event_id", "experiment_id", "userid", "event_type", "event_ts", "arm", "exposure_id", "exposed_ts",
                (F.col("arm") != F.col("_first_arm")).alias("switched"))
    )


def add_daily_sketches(exposures: DataFrame, path: str) -> DataFrame:
    """Add a Theta sketch of the exposed users per experiment and UTC day to the table at ``path``, and return the table.

    Days that the table has already are not summarised again, so a daily run reads
    its own day only, as long as the exposure rows are filtered to it. Copies of an
    exposure do not matter to a sketch.
    """
    spark = exposures.sparkSession
    daily = exposures.groupBy("experiment_id", utc_date("exposed_ts").alias("day")).agg(F.theta_sketch_agg("userid").alias("users"))
    schema = daily.schema
    if path_exists(spark, path):
        known = spark.read.schema(schema).parquet(path).select("day").distinct()
        daily = daily.join(known, "day", "left_anti").select(*schema.names)
    daily.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def sketches_over(daily: DataFrame, days: int) -> DataFrame:
    """The users of each experiment in the ``days`` days up to each ``day``, from daily sketches alone."""
    last = daily.agg(F.max("day")).scalar()
    ahead = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), last)))
    return (daily.select("experiment_id", ahead.alias("day"), "users")
            .groupBy("day", "experiment_id").agg(F.theta_union_agg("users").alias("users")))


def exposure_overlap_sketches(spark: SparkSession, root: str, out_dir: str | None = None, days: int = 28) -> DataFrame:
    """About how many players every two experiments share in the four weeks up to each day.

    The exposure log is reduced to one small mergeable summary per experiment and
    day. Every question about a range of days is answered from these.
    """
    t = common.tables(spark, root)
    usable = E.usable_exposures(t.exposures, t.experiments, t.experiment_arms)
    path = os.path.join(out_dir or run_dir(spark, "exposure_overlap_sketches"), "daily_users")
    windows = stored(sketches_over(add_daily_sketches(usable, path), days), "windows")
    other = windows.select("day", F.col("experiment_id").alias("other_id"), F.col("users").alias("_other"))

    def size(sketch) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return windows.join(other, "day").where("experiment_id < other_id").select(
        "day", "experiment_id", "other_id", size("users").alias("approx_users"), size("_other").alias("approx_other"),
        size(F.theta_union("users", "_other")).alias("approx_either"),
        size(F.theta_intersection("users", "_other")).alias("approx_both"),
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

EXPOSURE_ASOF_EVENTS_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}, {CLEAN_EVENTS_CTE},
hits AS (
  SELECT e.event_id, c.experiment_id, e.userid, e.event_type, e.event_ts, c.arm, c.exposure_id, c.exposed_ts,
         row_number() OVER (PARTITION BY e.event_id, c.experiment_id ORDER BY c.exposed_ts DESC, c.exposure_id DESC) AS k
  FROM clean_events e JOIN counted c ON c.userid = e.userid AND c.exposed_ts <= e.event_ts
  JOIN experiments x ON x.experiment_id = c.experiment_id AND e.event_ts < x.end_ts)
SELECT h.event_id, h.experiment_id, h.userid, h.event_type, h.event_ts, h.arm, h.exposure_id, h.exposed_ts, h.arm <> f.arm AS switched
FROM hits h JOIN first_exp f ON f.experiment_id = h.experiment_id AND f.userid = h.userid WHERE h.k = 1"""

# Exact counts, which the approximate ones stay near to.
EXACT_OVERLAP_SQL = f"""
WITH {COUNTED_EXPOSURES_CTE},
d AS (SELECT DISTINCT experiment_id, userid, CAST(exposed_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM counted),
days AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM d),
w AS (SELECT DISTINCT days.day, d.experiment_id, d.userid FROM days JOIN d ON d.day BETWEEN days.day - 27 AND days.day),
n AS (SELECT day, experiment_id, count(*) AS n FROM w GROUP BY ALL),
b AS (
  SELECT a.day, a.experiment_id, o.experiment_id AS other_id, count(*) AS n
  FROM w a JOIN w o ON o.day = a.day AND o.userid = a.userid AND a.experiment_id < o.experiment_id GROUP BY ALL)
SELECT a.day, a.experiment_id, o.experiment_id AS other_id, a.n AS users, o.n AS other, a.n + o.n - coalesce(b.n, 0) AS either,
       coalesce(b.n, 0) AS both
FROM n a JOIN n o ON o.day = a.day AND a.experiment_id < o.experiment_id
LEFT JOIN b ON b.day = a.day AND b.experiment_id = a.experiment_id AND b.other_id = o.experiment_id"""
