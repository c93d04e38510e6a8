"""When retention shifted, what players do before they leave, and what the unit table held on any day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import encode_flag, safe_div, utc_date
from armature.operators import telemetry as TL
from armature.operators.units import valid_result_rows
from armature.plans import common
from armature.plans.segments import clean_platform
from armature.plans.sqlparts import CLEAN_EVENTS_CTE, flag_sql
from armature.plans.workspace import stored

RETURN_DAYS = {"retention_1": 1, "retention_7": 7}
QUIET_DAYS = 14


def level_stretches(users: np.ndarray, kept: np.ndarray) -> list[int]:
    """Where the share ``kept / users`` of a daily series takes a new level: the first day of each stretch.

    Minimises the squared deviations from each stretch's share, in units of their variance,
    plus 3 ln(days) per stretch, by dynamic programming over the last shift.
    """
    days, share = len(users), kept.sum() / users.sum()
    if share in (0, 1):
        return [0]
    n, k, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (users, kept, kept**2 / users))
    best, since = np.zeros(days + 1), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        apart = squares[end] - squares[:end] - (k[end] - k[:end]) ** 2 / (n[end] - n[:end])
        costs = best[:end] + apart / (share * (1 - share)) + 3 * np.log(days)
        since[end] = costs.argmin()
        best[end] = costs[since[end]]
    starts, at = [], days
    while at:
        at = since[at]
        starts.append(int(at))
    return starts[::-1]


def metric_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of install dates over which day-1 and day-7 retention held one level, per platform.

    A new stretch dates a shift, to be compared with releases and outages. Players
    are reduced to counts per install date first; the search runs over these.
    """
    t = common.tables(spark, root)
    installed = utc_date("install_ts")
    latest = t.players.agg(utc_date(F.max("install_ts"))).scalar()
    targets = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(n).alias("after")) for m, n in RETURN_DAYS.items()]))
    players = (
        t.players.select("userid", clean_platform(F.col("platform")).alias("platform"), installed.alias("install_day"), targets.alias("_t"))
        .select("userid", "platform", "install_day", "_t.metric", F.date_add("install_day", F.col("_t.after")).alias("day"))
        .where(F.col("day") <= latest)
    )
    days = TL.clean_events(t.game_events, ["event_id", "userid", "event_ts"]).select(
        "userid", utc_date("event_ts").alias("day"), F.lit(1).alias("_back")).distinct()
    daily = players.join(days, ["userid", "day"], "left").groupBy("metric", "platform", "install_day").agg(
        F.count(F.lit(1)).alias("players"), F.count("_back").alias("retained"))

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("install_day")
        starts = level_stretches(series["players"].to_numpy(float), series["retained"].to_numpy(float))
        groups = series.groupby(np.searchsorted(starts, np.arange(len(series)), side="right"))
        return groups.agg(metric=("metric", "first"), platform=("platform", lambda x: x.iloc[0]), from_day=("install_day", "first"),
                          to_day=("install_day", "last"), players=("players", "sum"), retained=("retained", "sum"))

    found = daily.groupBy("metric", "platform").applyInPandas(
        stretches, "metric string, platform string, from_day date, to_day date, players long, retained long")
    return found.withColumn("rate", safe_div("retained", "players"))


def day_paths(events: DataFrame) -> DataFrame:
    """For every user and day the ``paths``: each list of one to three event types that occur in that order.

    A path of two exists if the first event of one type lies before the last of the
    other. For three, the earliest event of the middle type after the first one
    must lie before the last. So a day is described by a few times per pair of
    types, found by aggregation, and no task holds a day's events.
    """
    day = ["userid", "day"]
    at = F.struct("event_ts", "event_id")
    types = events.groupBy(*day, "event_type").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    firsts = types.groupBy(*day).agg(F.collect_list(F.struct("event_type", "first", "last")).alias("types"))
    starts = F.explode(F.filter("types", lambda x: x["first"] < F.struct("event_ts", "event_id"))).alias("_before")
    pairs = (
        events.join(firsts, day).select(*day, "event_type", at.alias("at"), starts)
        .groupBy(*day, F.col("_before.event_type").alias("start"), F.col("event_type").alias("then")).agg(F.min("at").alias("at"))
        .groupBy(*day).agg(F.collect_list(F.struct("start", "then", "at")).alias("pairs"))
    )
    one = F.transform("types", lambda x: F.array(x["event_type"]))
    two = F.transform("pairs", lambda p: F.array(p["start"], p["then"]))
    three = F.flatten(F.transform("pairs", lambda p: F.transform(
        F.filter("types", lambda x: x["last"] > p["at"]), lambda x: F.array(p["start"], p["then"], x["event_type"]))))
    none = F.array().cast("array<array<string>>")
    return firsts.join(pairs, day, "left").select(*day, F.concat(one, F.coalesce(two, none), F.coalesce(three, none)).alias("paths"))


def paths_before_leaving(spark: SparkSession, root: str) -> DataFrame:
    """Which sequences of events mark a player's last day more than their ordinary days.

    Counts, for every path of up to three event types, the share of last days and
    of ordinary days that hold it, over players who have been away for two weeks.
    """
    t = common.tables(spark, root)
    events = stored(TL.clean_events(t.game_events, ["event_id", "userid", "event_type", "event_ts"])
                    .withColumn("day", utc_date("event_ts")), "events")
    latest = t.players.agg(utc_date(F.max("install_ts"))).scalar()
    gone = events.groupBy("userid").agg(F.max("day").alias("_last")).where(F.col("_last") < F.date_sub(latest, QUIET_DAYS))
    days = stored(day_paths(events.join(gone.select("userid"), "userid", "left_semi")).join(gone, "userid")
                  .select((F.col("day") == F.col("_last")).alias("_is_last"), "paths"), "day-paths")
    totals = days.agg(F.count_if("_is_last").alias("_last_days"), F.count_if(~F.col("_is_last")).alias("_other_days")).first()
    counts = days.select("_is_last", F.explode("paths").alias("path")).groupBy("path").agg(
        F.count_if("_is_last").alias("last_days"), F.count_if(~F.col("_is_last")).alias("_others"))
    return counts.where("last_days > 0").select(
        "path", "last_days", safe_div("last_days", F.lit(totals["_last_days"])).alias("last_share"),
        safe_div("_others", F.lit(totals["_other_days"])).alias("other_share"),
    ).withColumn("ratio", safe_div("last_share", "other_share"))


def unit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that the unit table has had, with the load that began and the one that ended it.

    The rows with ``valid_from <= t`` and ``valid_to`` after t or missing are the
    unit table as of t. A user who appears in a second arm leaves the table for good.
    """
    t = common.tables(spark, root)
    values = ["arm", "sum_gamerounds", "retention_1_flag", "retention_7_flag"]
    key = ["experiment_id", "userid"]
    loads = valid_result_rows(t.player_results, t.experiment_arms).groupBy(*key, "loaded_at").agg(
        F.min("version").alias("_low"), F.max("version").alias("arm"),
        F.max(F.when(F.col("sum_gamerounds") >= 0, F.col("sum_gamerounds"))).alias("sum_gamerounds"),
        F.max(encode_flag("retention_1")).alias("retention_1_flag"), F.max(encode_flag("retention_7")).alias("retention_7_flag"))
    order = Window.partitionBy(*key).orderBy("loaded_at")
    state = F.when(F.min("_low").over(order) == F.max("arm").over(order), F.struct(*values))
    states = loads.select(*key, "loaded_at", state.alias("_state"))
    before = F.lag("_state").over(order)
    changed = states.withColumn("_same", before.eqNullSafe(F.col("_state")) & F.lag("loaded_at").over(order).isNotNull()).where("not _same")
    return changed.withColumn("valid_to", F.lead("loaded_at").over(order)).where("_state is not null").select(
        *key, "_state.*", F.col("loaded_at").alias("valid_from"), "valid_to")


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

PATHS_BEFORE_LEAVING_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
gone AS (
  SELECT userid, max(day) AS last FROM clean_events GROUP BY userid
  HAVING max(day) < (SELECT CAST(max(install_ts) AT TIME ZONE 'UTC' AS DATE) FROM players) - 14),
e AS (
  SELECT c.userid, c.day, c.event_type AS t, c.day = g.last AS is_last,
         row_number() OVER (PARTITION BY c.userid, c.day ORDER BY event_ts, event_id) AS k
  FROM clean_events c JOIN gone g ON g.userid = c.userid),
two AS (SELECT DISTINCT a.userid, a.day, a.is_last, a.t AS t1, b.t AS t2, min(b.k) AS k FROM e a JOIN e b ON b.userid = a.userid AND b.day = a.day AND b.k > a.k GROUP BY ALL),
paths AS (
  SELECT DISTINCT userid, day, is_last, [t] AS path FROM e UNION ALL
  SELECT userid, day, is_last, [t1, t2] FROM two UNION ALL
  SELECT DISTINCT a.userid, a.day, a.is_last, [a.t1, a.t2, b.t] FROM two a JOIN e b ON b.userid = a.userid AND b.day = a.day AND b.k > a.k),
n AS (SELECT count(DISTINCT (userid, day)) FILTER (WHERE is_last) AS l, count(DISTINCT (userid, day)) FILTER (WHERE NOT is_last) AS o FROM e),
c AS (SELECT path, count(*) FILTER (WHERE is_last) AS last_days, count(*) FILTER (WHERE NOT is_last) AS others FROM paths GROUP BY path)
SELECT path, last_days, last_days / n.l AS last_share, others / nullif(n.o, 0) AS other_share,
       (last_days / n.l) / nullif(others / nullif(n.o, 0), 0) AS ratio
FROM c, n WHERE last_days > 0"""

# The unit table is rebuilt as of every load of a key, and equal neighbours are merged.
UNIT_HISTORY_SQL = f"""
WITH valid AS (
  SELECT r.* FROM player_results r
  WHERE EXISTS (SELECT 1 FROM experiment_arms a WHERE a.experiment_id = r.experiment_id AND a.arm = r.version)),
times AS (SELECT DISTINCT experiment_id, userid, loaded_at AS t FROM valid),
states AS (
  SELECT s.experiment_id, s.userid, s.t, count(DISTINCT v.version) AS arms,
         max(v.version) FILTER (WHERE v.loaded_at = s.t) AS arm,
         max(CASE WHEN v.sum_gamerounds >= 0 THEN v.sum_gamerounds END) FILTER (WHERE v.loaded_at = s.t) AS sum_gamerounds,
         CAST(max({flag_sql('v.retention_1')}) FILTER (WHERE v.loaded_at = s.t) AS TINYINT) AS retention_1_flag,
         CAST(max({flag_sql('v.retention_7')}) FILTER (WHERE v.loaded_at = s.t) AS TINYINT) AS retention_7_flag
  FROM times s JOIN valid v ON v.experiment_id = s.experiment_id AND v.userid = s.userid AND v.loaded_at <= s.t GROUP BY ALL),
k AS (
  SELECT *, arms = 1 AS clean, CASE WHEN arms = 1 THEN concat_ws('|', arm, coalesce(CAST(sum_gamerounds AS VARCHAR), '-'),
         coalesce(CAST(retention_1_flag AS VARCHAR), '-'), coalesce(CAST(retention_7_flag AS VARCHAR), '-')) ELSE '' END AS state FROM states),
c AS (SELECT *, lag(state) OVER (PARTITION BY experiment_id, userid ORDER BY t) AS earlier FROM k),
p AS (SELECT *, lead(t) OVER (PARTITION BY experiment_id, userid ORDER BY t) AS valid_to FROM c WHERE earlier IS NULL OR earlier <> state)
SELECT experiment_id, userid, arm, sum_gamerounds, retention_1_flag, retention_7_flag, t AS valid_from, valid_to FROM p WHERE clean"""
