"""What players do and are worth, from telemetry: returning after a gate, and lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import safe_div, seconds_between, two_sided_p, utc_date
from armature.operators import telemetry as TL
from armature.plans import common
from armature.plans.exposure import exposed_users
from armature.plans.sqlparts import CLEAN_EVENTS_CTE, FIRST_EXPOSURES_CTE, two_sided_p_sql

DAY_SECONDS = 86_400


def gate_return_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether players come back the next day more often after a gate than after their other events.

    Each user is their own control: the share of gate events that are followed
    by activity on the next UTC day, less that of the user's other events, is
    averaged per experiment and arm. Events are reduced to one row per user and
    day before they meet the exposures, so a busy device adds a few hundred rows.
    """
    t = common.tables(spark, root)
    events = TL.clean_events(t.game_events, ["event_id", "userid", "event_type", "event_ts"])
    days = events.groupBy("userid", utc_date("event_ts").alias("day")).agg(
        F.count_if(F.col("event_type") == "gate_reached").alias("gates"),
        F.count_if(~F.col("event_type").isin("gate_reached", "install")).alias("others"),
    )
    following = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    days = days.withColumn("back", F.coalesce(following == F.date_add("day", 1), F.lit(False)).cast("int"))
    window = t.experiments.select("experiment_id", utc_date("end_ts").alias("end_day"))
    exposed = exposed_users(spark, root).join(window, "experiment_id").select(
        "experiment_id", "arm", F.col("userid").alias("_user"), utc_date("first_exposed_ts").alias("first_day"), "end_day"
    )
    counted = (F.col("_user") == F.col("userid")) & (F.col("day") >= F.col("first_day")) & (
        F.date_add("day", 1) < F.col("end_day")
    )
    users = exposed.join(days, counted, "left").groupBy("experiment_id", "arm", "_user").agg(
        safe_div(F.sum(F.col("gates") * F.col("back")), F.sum("gates")).alias("gate"),
        safe_div(F.sum(F.col("others") * F.col("back")), F.sum("others")).alias("other"),
    )
    both = F.col("gate").isNotNull() & F.col("other").isNotNull()
    out = users.groupBy("experiment_id", "arm").agg(
        F.count_if(both).alias("users"),
        F.avg(F.when(both, F.col("gate"))).alias("gate_return"),
        F.avg(F.when(both, F.col("other"))).alias("other_return"),
        F.stddev_samp(F.when(both, F.col("gate") - F.col("other"))).alias("_s"),
    )
    out = out.withColumn("diff", F.col("gate_return") - F.col("other_return"))
    out = out.withColumn("z", safe_div("diff", F.col("_s") / F.sqrt("users"))).withColumn("p_value", two_sided_p("z"))
    return out.select("experiment_id", "arm", "users", "gate_return", "other_return", "diff", "z", "p_value")


def player_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue of a player over 7 and 30 days, per install month, and by day-7 retention.

    Events other than purchases only tell on which days a user was there, so
    they are reduced to one row per user and day before the join with players.
    ``complete`` tells whether telemetry reaches 30 days past the month's end.
    """
    t = common.tables(spark, root)
    events = TL.clean_events(t.game_events, ["event_id", "userid", "event_type", "event_ts", "revenue_usd"])
    bought = F.when(F.col("event_type") == "purchase", F.col("event_ts"))
    activity = events.groupBy("userid", utc_date("event_ts").alias("day"), bought.alias("bought_ts")).agg(
        F.sum("revenue_usd").alias("revenue")
    )
    players = t.players.select("userid", "install_ts")
    age = seconds_between("bought_ts", "install_ts")

    def revenue(days: int):
        return F.coalesce(F.sum(F.when((age >= 0) & (age < days * DAY_SECONDS), F.col("revenue"))), F.lit(0.0))

    back = F.coalesce(F.bool_or(F.col("day") == F.date_add(utc_date("install_ts"), 7)), F.lit(False))
    worth = players.join(activity, "userid", "left").groupBy("userid", "install_ts").agg(
        revenue(7).alias("r7"), revenue(30).alias("r30"), back.alias("back")
    )
    months = worth.groupBy(F.trunc(utc_date("install_ts"), "month").alias("install_month")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("back").alias("retained"),
        F.avg("r7").alias("ltv_7"),
        F.avg("r30").alias("ltv_30"),
        F.avg(F.when(F.col("back"), F.col("r30"))).alias("ltv_30_retained"),
        F.avg(F.when(~F.col("back"), F.col("r30"))).alias("ltv_30_lost"),
    )
    latest = t.game_events.agg(utc_date(F.max("received_ts"))).scalar()
    return months.withColumn("complete", latest >= F.date_add(F.add_months("install_month", 1), 30))


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

GATE_RETURN_EFFECT_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}, {CLEAN_EVENTS_CTE},
ev AS (
  SELECT e.*, EXISTS (SELECT 1 FROM clean_events n WHERE n.userid = e.userid AND n.day = e.day + 1) AS back
  FROM clean_events e WHERE e.event_type <> 'install'),
per_user AS (
  SELECT f.experiment_id, f.arm, f.userid,
         avg(CASE WHEN ev.event_type = 'gate_reached' THEN CAST(ev.back AS INT) END) AS gate,
         avg(CASE WHEN ev.event_type <> 'gate_reached' THEN CAST(ev.back AS INT) END) AS other
  FROM first_exp f JOIN experiments x ON x.experiment_id = f.experiment_id
  LEFT JOIN ev ON ev.userid = f.userid AND ev.day >= CAST(f.first_exposed_ts AT TIME ZONE 'UTC' AS DATE)
    AND ev.day + 1 < CAST(x.end_ts AT TIME ZONE 'UTC' AS DATE)
  GROUP BY ALL),
g AS (
  SELECT experiment_id, arm, count(gate + other) AS users, avg(gate) FILTER (WHERE other IS NOT NULL) AS gate_return,
         avg(other) FILTER (WHERE gate IS NOT NULL) AS other_return, stddev_samp(gate - other) AS s
  FROM per_user GROUP BY ALL),
t AS (SELECT *, gate_return - other_return AS diff, (gate_return - other_return) / nullif(s / sqrt(users), 0) AS z FROM g)
SELECT experiment_id, arm, users, gate_return, other_return, diff, z, {two_sided_p_sql('z')} AS p_value FROM t"""

PLAYER_LIFETIME_VALUE_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
p AS (
  SELECT userid, install_ts, CAST(install_ts AT TIME ZONE 'UTC' AS DATE) AS install_day FROM players),
worth AS (
  SELECT install_day,
    coalesce((SELECT sum(revenue_usd) FROM clean_events e WHERE e.userid = p.userid AND e.event_type = 'purchase'
       AND e.event_ts >= p.install_ts AND e.event_ts < p.install_ts + INTERVAL 168 HOUR), 0) AS r7,
    coalesce((SELECT sum(revenue_usd) FROM clean_events e WHERE e.userid = p.userid AND e.event_type = 'purchase'
       AND e.event_ts >= p.install_ts AND e.event_ts < p.install_ts + INTERVAL 720 HOUR), 0) AS r30,
    EXISTS (SELECT 1 FROM clean_events e WHERE e.userid = p.userid AND e.day = p.install_day + 7) AS back
  FROM p)
SELECT CAST(date_trunc('month', install_day) AS DATE) AS install_month, count(*) AS players,
       count(*) FILTER (WHERE back) AS retained, avg(r7) AS ltv_7, avg(r30) AS ltv_30,
       avg(r30) FILTER (WHERE back) AS ltv_30_retained, avg(r30) FILTER (WHERE NOT back) AS ltv_30_lost,
       (SELECT CAST(max(received_ts) AT TIME ZONE 'UTC' AS DATE) FROM game_events)
         >= CAST(date_trunc('month', install_day) + INTERVAL 1 MONTH AS DATE) + 30 AS complete
FROM worth GROUP BY ALL"""
