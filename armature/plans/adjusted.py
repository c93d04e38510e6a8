"""Jobs that sharpen or safeguard the scorecard.

* ``cuped_scorecard``: every configured metric compared with CUPED, using each
  unit's rounds in the two weeks before its first exposure as the covariate,
  so intervals shrink without moving the expected effect.
* ``sequential_test``: always-valid p-values of the primary metric for every
  day of the export, so a daily review may stop as soon as one crosses alpha
  without inflating the false-positive rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions import clean_label, utc_date
from armature.operators import adjustment as A
from armature.operators import sequential as S
from armature.operators import telemetry as TL
from armature.operators import units as U
from armature.plans import common
from armature.plans.exposure import exposed_users
from armature.plans.sqlparts import CLEAN_EVENTS_CTE, FIRST_EXPOSURES_CTE, UNITS_CTE, Z_975, flag_sql, two_sided_p_sql

KEY = ["experiment_id", "userid"]
PRE_DAYS = 14


def daily_rounds(events: DataFrame) -> DataFrame:
    """(userid, UTC day, rounds) from deduplicated ``round_end`` events.

    Copies of an event repeat the whole row, so the type filter may run
    before deduplication and only round events cross the shuffle.
    """
    rounds = events.where(F.col("event_ts").isNotNull() & (clean_label("event_type") == "round_end"))
    d = TL.dedup_earliest(rounds, "event_id", "received_ts", ["event_id", "userid", "event_ts"])
    return d.groupBy("userid", utc_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("rounds"))


def with_anchor_day(spark: SparkSession, root: str, units: DataFrame) -> DataFrame:
    """Adds ``anchor_day``: the UTC day of the unit's first exposure, else its experiment's start day."""
    t = common.tables(spark, root)
    first = exposed_users(spark, root).select(*KEY, utc_date("first_exposed_ts").alias("_first"))
    start = t.experiments.select("experiment_id", utc_date("start_ts").alias("_start"))
    return (
        units.join(first, KEY, "left")
        .join(start, "experiment_id", "left")
        .withColumn("anchor_day", F.coalesce("_first", "_start"))
        .drop("_first", "_start")
    )


def cuped_scorecard(spark: SparkSession, root: str, days: int = PRE_DAYS, alpha: float = 0.05) -> DataFrame:
    """Scorecard per experiment, treatment arm and metric, plain and CUPED-adjusted.

    Covariate: ``ln(1 + rounds)`` over the ``days`` UTC days before the unit's
    anchor day (its first exposure, or the experiment start when the exposure
    log has none). The log keeps one extreme player from setting the slope.
    """
    t = common.tables(spark, root)
    units = with_anchor_day(spark, root, common.clean_units(spark, root))
    joined = A.with_pre_period_activity(units, daily_rounds(t.game_events), days).withColumn(
        "_x", F.log1p("pre_rounds")
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("y"))
            for name, col in U.METRIC_COLUMNS.items()
        ]
    )
    configured = t.experiment_metrics.select("experiment_id", "metric").distinct()
    values = (
        joined.select("experiment_id", "arm", F.col("_x").alias("x"), F.inline(rows))
        .where(F.col("y").isNotNull())
        .join(configured, ["experiment_id", "metric"])
    )
    moments = A.adjusted_arms(A.pooled_theta(A.arm_moments(values)))
    frame = U.comparison_frame(t.experiment_arms, t.experiment_metrics)
    cols = ["n", "mean_y", "var_y", "mean_adj", "var_adj"]
    c = moments.select(
        "experiment_id", "metric", F.col("arm").alias("control_arm"), "theta", *[F.col(x).alias(f"{x}_ctrl") for x in cols]
    )
    tr = moments.select("experiment_id", "metric", "arm", *[F.col(x).alias(f"{x}_treat") for x in cols])
    p = frame.join(c, ["experiment_id", "control_arm", "metric"], "left").join(tr, ["experiment_id", "arm", "metric"], "left")
    p = p.withColumns({"n_ctrl": F.coalesce("n_ctrl", F.lit(0)), "n_treat": F.coalesce("n_treat", F.lit(0))})
    out = A.adjusted_comparison(p, alpha)
    return out.select(
        "experiment_id",
        "arm",
        "metric",
        "role",
        "kind",
        "n_ctrl",
        "n_treat",
        F.col("mean_y_ctrl").alias("mean_ctrl"),
        F.col("mean_y_treat").alias("mean_treat"),
        "diff",
        "se",
        "p_value",
        "theta",
        "diff_adj",
        "se_adj",
        "p_value_adj",
        "ci_lo_adj",
        "ci_hi_adj",
        "variance_reduction",
        "significant_adj",
    )


def sequential_test(spark: SparkSession, root: str, tau: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Always-valid p-value of the binary primary metric per experiment, treatment arm and load day.

    Each day's sample is the unit table as it stood at the end of that UTC
    day of the export (later revisions and contamination applied only from
    the day they load); the mixture SPRT statistic with a normal mixing
    distribution of scale ``tau`` gives a p-value that stays valid however
    often it is looked at.
    """
    t = common.tables(spark, root)
    rows = U.encoded_rows(U.valid_result_rows(t.player_results, t.experiment_arms))
    primary = t.experiment_metrics.where((F.col("role") == "primary") & (F.col("kind") == "binary"))
    deltas = S.daily_unit_deltas(rows, primary.select("experiment_id", "metric").distinct())
    cum = S.cumulative_arm_totals(deltas, t.experiment_arms)
    frame = U.comparison_frame(t.experiment_arms, primary)
    return S.msprt(cum, frame, tau, alpha)


_PRE = f"""
rounds AS (SELECT userid, day, count(*) AS r FROM clean_events WHERE event_type = 'round_end' GROUP BY ALL),
anch AS (
  SELECT u.experiment_id, u.userid,
         coalesce(CAST(f.first_exposed_ts AT TIME ZONE 'UTC' AS DATE), CAST(x.start_ts AT TIME ZONE 'UTC' AS DATE)) AS anchor_day
  FROM units u LEFT JOIN first_exp f ON f.experiment_id = u.experiment_id AND f.userid = u.userid
  LEFT JOIN experiments x ON x.experiment_id = u.experiment_id),
pre AS (
  SELECT a.experiment_id, a.userid, coalesce(sum(r.r), 0) AS pre_rounds
  FROM anch a LEFT JOIN rounds r ON r.userid = a.userid AND r.day < a.anchor_day AND r.day >= a.anchor_day - {PRE_DAYS}
  GROUP BY ALL)"""

CUPED_SCORECARD_SQL = f"""
WITH {UNITS_CTE}, {FIRST_EXPOSURES_CTE}, {CLEAN_EVENTS_CTE}, {_PRE},
lv AS (
  SELECT u.experiment_id, u.arm, m.metric, ln(1 + p.pre_rounds) AS x,
         CAST(CASE m.metric WHEN 'retention_1' THEN u.retention_1_flag WHEN 'retention_7' THEN u.retention_7_flag
              ELSE u.sum_gamerounds END AS DOUBLE) AS y
  FROM units u JOIN pre p ON p.experiment_id = u.experiment_id AND p.userid = u.userid
  JOIN (SELECT DISTINCT experiment_id, metric FROM experiment_metrics) m ON m.experiment_id = u.experiment_id),
v AS (SELECT * FROM lv WHERE y IS NOT NULL),
th AS (SELECT experiment_id, metric, avg(x) AS px,
              CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) ELSE 0 END AS theta
       FROM v GROUP BY ALL),
am AS (
  SELECT v.experiment_id, v.metric, v.arm, any_value(th.theta) AS theta, count(*) AS n, avg(y) AS my,
         coalesce(var_samp(y), 0) AS vy, avg(y - th.theta * (x - th.px)) AS ma,
         coalesce(var_samp(y - th.theta * (x - th.px)), 0) AS va
  FROM v JOIN th ON th.experiment_id = v.experiment_id AND th.metric = v.metric GROUP BY ALL),
fr AS (
  SELECT t.experiment_id, t.arm, c.arm AS carm, m.metric, m.role, m.kind
  FROM experiment_arms t LEFT JOIN experiment_arms c ON c.experiment_id = t.experiment_id AND c.is_control
  JOIN experiment_metrics m ON m.experiment_id = t.experiment_id
  WHERE NOT t.is_control),
j AS (
  SELECT fr.*, coalesce(c.n, 0) AS nc, coalesce(t.n, 0) AS nt, c.my AS mc, t.my AS mt, c.vy AS vc, t.vy AS vt,
         c.ma AS adj_c, t.ma AS adj_t, c.va AS wc, t.va AS wt, c.theta
  FROM fr LEFT JOIN am c ON c.experiment_id = fr.experiment_id AND c.arm = fr.carm AND c.metric = fr.metric
  LEFT JOIN am t ON t.experiment_id = fr.experiment_id AND t.arm = fr.arm AND t.metric = fr.metric),
k AS (
  SELECT *, CASE WHEN nc >= 2 AND nt >= 2 THEN mc - mt END AS diff,
         CASE WHEN nc >= 2 AND nt >= 2 AND sqrt(vc / nc + vt / nt) > 0 THEN sqrt(vc / nc + vt / nt) END AS se,
         CASE WHEN nc >= 2 AND nt >= 2 THEN adj_c - adj_t END AS diff_adj,
         CASE WHEN nc >= 2 AND nt >= 2 AND sqrt(wc / nc + wt / nt) > 0 THEN sqrt(wc / nc + wt / nt) END AS se_adj
  FROM j),
z AS (SELECT *, diff / se AS z0, diff_adj / se_adj AS z1 FROM k)
SELECT experiment_id, arm, metric, role, kind, nc AS n_ctrl, nt AS n_treat, mc AS mean_ctrl, mt AS mean_treat,
       diff, se, {two_sided_p_sql('z0')} AS p_value, theta, diff_adj, se_adj, {two_sided_p_sql('z1')} AS p_value_adj,
       diff_adj - {Z_975} * se_adj AS ci_lo_adj, diff_adj + {Z_975} * se_adj AS ci_hi_adj,
       CASE WHEN se > 0 THEN 1 - (se_adj * se_adj) / (se * se) END AS variance_reduction,
       {two_sided_p_sql('z1')} < 0.05 AS significant_adj
FROM z"""

SEQUENTIAL_TEST_SQL = f"""
WITH designed AS (SELECT DISTINCT experiment_id, arm FROM experiment_arms),
prim AS (SELECT DISTINCT experiment_id, metric FROM experiment_metrics WHERE role = 'primary' AND kind = 'binary'),
vr AS (
  SELECT r.experiment_id, r.userid, r.version, r.loaded_at, CAST(r.loaded_at AT TIME ZONE 'UTC' AS DATE) AS lday,
         CASE p.metric WHEN 'retention_1' THEN {flag_sql('r.retention_1')} WHEN 'retention_7' THEN {flag_sql('r.retention_7')} END AS y
  FROM player_results r JOIN designed d ON r.experiment_id = d.experiment_id AND r.version = d.arm
  JOIN prim p ON p.experiment_id = r.experiment_id),
grid AS (SELECT DISTINCT experiment_id, lday AS day FROM vr),
upto AS (SELECT g.day, r.* FROM grid g JOIN vr r ON r.experiment_id = g.experiment_id AND r.lday <= g.day),
keyed AS (
  SELECT day, experiment_id, userid, max(loaded_at) AS last_at, count(DISTINCT version) AS n_arms
  FROM upto GROUP BY ALL),
u AS (
  SELECT a.day, a.experiment_id, a.userid, max(a.version) AS arm, max(a.y) AS y
  FROM upto a JOIN keyed k ON a.day = k.day AND a.experiment_id = k.experiment_id AND a.userid = k.userid
    AND a.loaded_at = k.last_at
  WHERE k.n_arms = 1 GROUP BY ALL),
pa AS (SELECT day, experiment_id, arm, count(y) AS n, sum(y) AS s FROM u GROUP BY ALL),
fr AS (
  SELECT t.experiment_id, t.arm, c.arm AS carm, p.metric
  FROM experiment_arms t LEFT JOIN experiment_arms c ON c.experiment_id = t.experiment_id AND c.is_control
  JOIN prim p ON p.experiment_id = t.experiment_id
  WHERE NOT t.is_control),
j AS (
  SELECT fr.experiment_id, fr.arm, fr.metric, g.day, coalesce(c.n, 0) AS nc, coalesce(c.s, 0) AS sc,
         coalesce(t.n, 0) AS nt, coalesce(t.s, 0) AS st
  FROM fr JOIN grid g ON g.experiment_id = fr.experiment_id
  LEFT JOIN pa c ON c.experiment_id = fr.experiment_id AND c.arm = fr.carm AND c.day = g.day
  LEFT JOIN pa t ON t.experiment_id = fr.experiment_id AND t.arm = fr.arm AND t.day = g.day),
k AS (SELECT *, CASE WHEN nc > 0 THEN sc / nc END AS rc, CASE WHEN nt > 0 THEN st / nt END AS rt FROM j),
v AS (SELECT *, rc - rt AS diff, CASE WHEN rc * (1 - rc) / nc + rt * (1 - rt) / nt > 0
                                      THEN rc * (1 - rc) / nc + rt * (1 - rt) / nt END AS var FROM k),
l AS (SELECT *, diff / sqrt(var) AS z,
             0.5 * ln(var / (var + {{t2}})) + diff * diff * {{t2}} / (2 * var * (var + {{t2}})) AS log_lr FROM v),
q AS (SELECT *, min(CASE WHEN log_lr IS NULL THEN 1 ELSE exp(-greatest(log_lr, 0)) END) OVER (PARTITION BY experiment_id, arm ORDER BY day
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pav FROM l)
SELECT experiment_id, arm, metric, day, nc AS n_ctrl, nt AS n_treat, rc AS rate_ctrl, rt AS rate_treat, diff, z,
       {two_sided_p_sql('z')} AS p_fixed, log_lr, pav AS p_always_valid, pav < 0.05 AS stop
FROM q""".replace("{t2}", repr(0.01 ** 2))
