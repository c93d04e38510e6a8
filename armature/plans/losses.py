"""Players that an experiment loses: results missing from the export, and players who stop playing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import safe_div, two_sided_p, utc_date
from armature.operators import telemetry as TL
from armature.operators.units import single_control_frame
from armature.plans import common
from armature.plans.exposure import exposed_users
from armature.plans.segments import clean_platform
from armature.plans.sqlparts import CLEAN_EVENTS_CTE, FIRST_EXPOSURES_CTE, UNITS_CTE, two_sided_p_sql
from armature.plans.workspace import stored

Z = 1.959964
QUIET_DAYS = 14


def weighted_rates(groups: DataFrame) -> DataFrame:
    """Per experiment and arm: exposed and kept users, plain and weighted rate, and its variance.

    ``groups`` has one row per kind of player in an arm: ``exposed``, ``kept`` and
    ``retained`` users. Each kept user stands for ``exposed / kept`` users of the
    same kind, so kinds that get lost more often regain their share. Kinds
    without kept users cannot be represented and drop out of the weighting.
    """
    arm = Window.partitionBy("experiment_id", "arm")
    weight = F.when(F.col("kept") > 0, F.col("exposed"))
    rows = groups.withColumns({"_n": weight, "_r": safe_div("retained", "kept")})
    rows = rows.withColumn("_all", F.sum("_n").over(arm))
    rows = rows.withColumn("_rate", safe_div(F.sum(F.col("_n") * F.col("_r")).over(arm), "_all"))
    within = F.pow(F.col("_n") / F.col("_all"), 2) * F.col("_r") * (1 - F.col("_r")) / F.col("kept")
    between = F.col("_n") * F.pow(F.col("_r") - F.col("_rate"), 2) / F.pow("_all", F.lit(2))
    return rows.groupBy("experiment_id", "arm").agg(
        F.sum("exposed").alias("exposed"),
        F.sum("kept").alias("kept"),
        safe_div(F.sum("retained"), F.sum("kept")).alias("plain"),
        F.max("_rate").alias("rate"),
        F.sum(F.when(F.col("kept") > 0, within + between)).alias("variance"),
    )


def lost_user_weighting(spark: SparkSession, root: str) -> DataFrame:
    """The effect on day-7 retention, corrected for exposed users who have no usable result.

    If a treatment loses other kinds of player than control does, the plain
    difference compares different players. Results are weighted by platform and
    acquisition channel, so that both arms stand for all users exposed to them.
    """
    t = common.tables(spark, root)
    results = common.clean_units(spark, root).where("retention_7_flag is not null").select(
        "experiment_id", "userid", F.col("retention_7_flag").alias("_flag"))
    kinds = t.players.select("userid", clean_platform(F.col("platform")).alias("_platform"), F.col("acquisition_channel").alias("_channel"))
    groups = (
        exposed_users(spark, root).select("experiment_id", "userid", "arm")
        .join(results, ["experiment_id", "userid"], "left")
        .join(kinds, "userid", "left")
        .groupBy("experiment_id", "arm", "_platform", "_channel")
        .agg(F.count(F.lit(1)).alias("exposed"), F.count("_flag").alias("kept"), F.sum("_flag").alias("retained"))
    )
    rates = stored(weighted_rates(groups), "weighted-rates")
    lost = 1 - safe_div("kept", "exposed")

    def side(name: str, arm: str) -> DataFrame:
        return rates.select("experiment_id", F.col("arm").alias(arm), lost.alias(f"lost_{name}"),
                            *(F.col(c).alias(f"_{c}_{name}") for c in ("plain", "rate", "variance")))

    pairs = (
        single_control_frame(t.experiment_arms)
        .join(side("ctrl", "control_arm"), ["experiment_id", "control_arm"], "left")
        .join(side("treat", "arm"), ["experiment_id", "arm"], "left")
        .withColumn("diff", F.col("_rate_ctrl") - F.col("_rate_treat"))
    )
    half = Z * F.sqrt(F.col("_variance_ctrl") + F.col("_variance_treat"))
    return pairs.select(
        "experiment_id", "arm", "lost_ctrl", "lost_treat",
        (F.col("_plain_ctrl") - F.col("_plain_treat")).alias("plain_diff"), "diff",
        (F.col("diff") - half).alias("ci_lo"), (F.col("diff") + half).alias("ci_hi"),
    )


def life_table(times: DataFrame) -> DataFrame:
    """Kaplan-Meier table per experiment and arm: ``day``, ``at_risk``, ``leavers`` and ``survival``.

    ``times`` counts users (``users``, of whom ``left_users`` left) per
    experiment, arm and ``time``; the others were still active after it. Every
    day up to the arm's longest time has a row.
    """
    arm = ["experiment_id", "arm"]
    days = times.groupBy(*arm).agg(F.max("time").alias("_last")).select(
        *arm, F.explode(F.sequence(F.lit(1), "_last")).alias("day"))
    later = Window.partitionBy(*arm).orderBy(F.desc("day"))
    rows = (
        days.join(times.withColumnRenamed("time", "day"), [*arm, "day"], "left")
        .withColumn("at_risk", F.sum(F.coalesce("users", F.lit(0))).over(later))
        .withColumn("leavers", F.coalesce("left_users", F.lit(0)))
    )
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(Window.partitionBy(*arm).orderBy("day"))
    return rows.select(*arm, "day", "at_risk", "leavers", staying.alias("survival"))


def log_rank(table: DataFrame, arms: DataFrame) -> DataFrame:
    """Two-sided log-rank test of each treatment arm of a life table against its control: ``z`` and ``p_value``."""
    control = table.select("experiment_id", F.col("arm").alias("control_arm"), "day", F.col("at_risk").alias("_n"), F.col("leavers").alias("_d"))
    days = table.join(single_control_frame(arms), ["experiment_id", "arm"]).join(control, ["experiment_id", "control_arm", "day"], "left")
    own = F.col("at_risk").cast("double")
    n = own + F.coalesce("_n", F.lit(0))
    d = F.col("leavers") + F.coalesce("_d", F.lit(0))
    variance = safe_div(d * (n - d) * own * (n - own), n * n * (n - 1))
    sums = days.groupBy("experiment_id", "arm").agg(F.sum(F.col("leavers") - d * own / n).alias("_more"), F.sum(variance).alias("_v"))
    z = safe_div("_more", F.sqrt(F.when(F.col("_v") > 0, F.col("_v"))))
    return sums.withColumn("z", z).withColumn("p_value", two_sided_p("z")).select("experiment_id", "arm", "z", "p_value")


def churn_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long players stay after their first exposure, per arm, and whether a treatment makes them leave sooner.

    A player has left if no event follows for the last fourteen days of the
    experiment; the others count as still active, so late starters do not look
    like leavers. Events are reduced to one row per user and day before they
    meet the exposures, and users to counts per arm and time.
    """
    t = common.tables(spark, root)
    until: Column = F.least(utc_date("end_ts"), t.exposures.agg(utc_date(F.max("exposed_ts"))).scalar())
    windows = t.experiments.select("experiment_id", until.alias("_end"), F.date_sub(until, QUIET_DAYS).alias("_cut"))
    users = (
        exposed_users(spark, root).join(windows, "experiment_id")
        .select("experiment_id", "userid", "arm", utc_date("first_exposed_ts").alias("_start"), "_end", "_cut")
        .where("_start < _cut")
    )
    days = TL.clean_events(t.game_events, ["event_id", "userid", "event_ts"]).select(
        F.col("userid").alias("_user"), utc_date("event_ts").alias("_day")).distinct()
    played = (F.col("userid") == F.col("_user")) & (F.col("_day") >= F.col("_start")) & (F.col("_day") < F.col("_end"))
    spans = users.join(days, played, "left").groupBy("experiment_id", "arm", "userid", "_start", "_cut").agg(
        F.coalesce(F.max("_day"), "_start").alias("_last"))
    gone = F.col("_last") < F.col("_cut")
    time = F.when(gone, F.date_diff("_last", "_start") + 1).otherwise(F.date_diff("_cut", "_start"))
    times = spans.groupBy("experiment_id", "arm", time.alias("time")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(gone).alias("left_users"))
    table = stored(life_table(stored(times, "times-to-leave")), "life-table")
    return table.join(log_rank(table, t.experiment_arms), ["experiment_id", "arm"], "left")


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

SINGLE_CONTROL_SQL = """
  SELECT t.experiment_id, t.arm, c.arm AS carm FROM experiment_arms t JOIN experiment_arms c
    ON c.experiment_id = t.experiment_id AND c.is_control AND NOT t.is_control
  WHERE (SELECT count(*) FROM experiment_arms k WHERE k.experiment_id = t.experiment_id AND k.is_control) = 1"""

LOST_USER_WEIGHTING_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}, {UNITS_CTE},
u AS (
  SELECT f.experiment_id, f.arm, n.retention_7_flag AS flag, p.acquisition_channel AS channel,
         CASE WHEN lower(trim(p.platform)) IN ('android', 'ios') THEN lower(trim(p.platform)) END AS platform
  FROM first_exp f LEFT JOIN units n ON n.experiment_id = f.experiment_id AND n.userid = f.userid
  LEFT JOIN players p ON p.userid = f.userid),
g AS (SELECT experiment_id, arm, count(*) AS n, count(flag) AS k, avg(flag) AS r FROM u GROUP BY experiment_id, arm, platform, channel),
w AS (SELECT experiment_id, arm, sum(n) AS n, sum(n * r) / sum(n) AS r FROM g WHERE k > 0 GROUP BY ALL),
v AS (
  SELECT g.experiment_id, g.arm, sum((g.n / w.n) ^ 2 * g.r * (1 - g.r) / g.k + g.n * (g.r - w.r) ^ 2 / w.n ^ 2) AS v, any_value(w.r) AS r
  FROM g JOIN w ON w.experiment_id = g.experiment_id AND w.arm = g.arm WHERE g.k > 0 GROUP BY ALL),
s AS (SELECT experiment_id, arm, 1 - count(flag) / count(*) AS lost, avg(flag) AS plain FROM u GROUP BY ALL),
a AS (SELECT s.*, v.r, v.v FROM s LEFT JOIN v USING (experiment_id, arm)),
pairs AS ({SINGLE_CONTROL_SQL})
SELECT p.experiment_id, p.arm, c.lost AS lost_ctrl, t.lost AS lost_treat, c.plain - t.plain AS plain_diff, c.r - t.r AS diff,
       c.r - t.r - {Z} * sqrt(c.v + t.v) AS ci_lo, c.r - t.r + {Z} * sqrt(c.v + t.v) AS ci_hi
FROM pairs p LEFT JOIN a c ON c.experiment_id = p.experiment_id AND c.arm = p.carm
LEFT JOIN a t ON t.experiment_id = p.experiment_id AND t.arm = p.arm"""

CHURN_SURVIVAL_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}, {CLEAN_EVENTS_CTE},
x AS (
  SELECT experiment_id, least(CAST(end_ts AT TIME ZONE 'UTC' AS DATE),
         (SELECT CAST(max(exposed_ts) AT TIME ZONE 'UTC' AS DATE) FROM exposures)) AS stop FROM experiments),
u AS (
  SELECT f.experiment_id, f.arm, f.userid, x.stop, x.stop - 14 AS cut, CAST(f.first_exposed_ts AT TIME ZONE 'UTC' AS DATE) AS start
  FROM first_exp f JOIN x USING (experiment_id)),
l AS (
  SELECT u.*, coalesce((SELECT max(day) FROM clean_events e WHERE e.userid = u.userid AND e.day >= u.start AND e.day < u.stop), start) AS last
  FROM u WHERE start < cut),
t AS (SELECT experiment_id, arm, last < cut AS gone, CASE WHEN last < cut THEN last - start + 1 ELSE cut - start END AS time FROM l),
d AS (
  SELECT experiment_id, arm, CAST(unnest(range(1, max(time) + 1)) AS INT) AS day FROM t GROUP BY experiment_id, arm),
k AS (
  SELECT d.*, count(*) FILTER (WHERE t.time >= d.day) AS at_risk, count(*) FILTER (WHERE t.time = d.day AND t.gone) AS leavers
  FROM d JOIN t ON t.experiment_id = d.experiment_id AND t.arm = d.arm GROUP BY ALL),
s AS (SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY experiment_id, arm ORDER BY day) AS survival FROM k),
pairs AS ({SINGLE_CONTROL_SQL}),
j AS (
  SELECT p.experiment_id, p.arm, t.at_risk AS a, t.leavers AS o, t.at_risk + coalesce(c.at_risk, 0) AS n, t.leavers + coalesce(c.leavers, 0) AS d
  FROM pairs p JOIN k t ON t.experiment_id = p.experiment_id AND t.arm = p.arm
  LEFT JOIN k c ON c.experiment_id = p.experiment_id AND c.arm = p.carm AND c.day = t.day),
z AS (
  SELECT experiment_id, arm, sum(o - d * a / n) AS more, sum(CASE WHEN n > 1 THEN a / n * (1 - a / n) * d * (n - d) / (n - 1) END) AS v
  FROM j GROUP BY ALL),
q AS (SELECT experiment_id, arm, CASE WHEN v > 0 THEN more / sqrt(v) END AS z FROM z)
SELECT s.experiment_id, s.arm, s.day, s.at_risk, s.leavers, s.survival, q.z, {two_sided_p_sql('q.z')} AS p_value
FROM s LEFT JOIN q ON q.experiment_id = s.experiment_id AND q.arm = s.arm"""
