"""Robust guardrail jobs on clean units: outliers, capping, medians, rank
test, delta-method and bootstrap intervals, approximate quantiles and the
A/A calibration of the day-7 test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions import hash_uniform
from armature.operators import robust as R
from armature.operators import units as U
from armature.operators.inference import proportion_ztest
from armature.plans import common
from armature.plans.workspace import stored
from armature.sources.tables import spread
from armature.plans.sqlparts import UNITS_CTE, Z_975, two_sided_p_sql

UNIT_COLUMNS = U.UNIT_COLUMNS


def _capped(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Units and caps, both written once: the caps are one row per experiment, and Spark sees that."""
    units = common.stored_units(spark, root)
    return units, stored(R.quantile_cap(units, "sum_gamerounds"), "caps")


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Units whose rounds exceed the experiment's pooled 99th percentile."""
    units, caps = _capped(spark, root)
    out = R.flag_outliers(units, caps=caps)
    return out.select("experiment_id", "userid", "arm", "sum_gamerounds", "cap", "is_outlier")


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Every unit with rounds capped at the experiment's pooled 99th percentile."""
    units, caps = _capped(spark, root)
    out = R.winsorize(units, caps=caps)
    return out.select(*UNIT_COLUMNS, "sum_gamerounds_winsorized")


def arm_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median rounds per experiment and arm."""
    return R.arm_medians(common.clean_units(spark, root))


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Rank test of rounds between control and each treatment arm."""
    t = common.tables(spark, root)
    counts = R.value_counts(common.clean_units(spark, root), "sum_gamerounds")
    return R.mann_whitney(counts, U.comparison_frame(t.experiment_arms))


def _mean_frame(spark, root):
    t = common.tables(spark, root)
    return U.comparison_frame(t.experiment_arms, t.experiment_metrics).where(F.col("kind") == "mean")


def delta_method_ci(spark: SparkSession, root: str) -> DataFrame:
    """Large-sample test of mean differences with a delta-method relative interval."""
    values = U.long_values(common.clean_units(spark, root))
    m = R.moments(values, "x", by=("experiment_id", "arm", "metric"))
    frame = _mean_frame(spark, root)
    c = m.select("experiment_id", F.col("arm").alias("control_arm"), "metric",
                 F.col("n").alias("n_ctrl"), F.col("mean").alias("mean_ctrl"), F.col("var").alias("var_ctrl"))
    tr = m.select("experiment_id", "arm", "metric",
                  F.col("n").alias("n_treat"), F.col("mean").alias("mean_treat"), F.col("var").alias("var_treat"))
    p = frame.join(c, ["experiment_id", "control_arm", "metric"], "left").join(tr, ["experiment_id", "arm", "metric"], "left")
    out = R.mean_comparison(p)
    return out.select("experiment_id", "arm", "metric", "diff", "z", "p_value", "rel_diff", "rel_lo", "rel_hi")


def bootstrap_ci(spark: SparkSession, root: str, replicates: int = 200, seed: int = 42) -> DataFrame:
    """Poisson-bootstrap interval of the difference in means, reproducible from the seed."""
    frame = _mean_frame(spark, root)
    values = U.long_values(common.clean_units(spark, root))
    wanted = common.tables(spark, root).experiment_metrics.where("kind = 'mean'").select("experiment_id", "metric").distinct()
    # a small (experiment, metric) list: broadcast, so the expansion below runs
    # in the scan partitions rather than in a few partitions keyed by experiment
    values = values.join(wanted, ["experiment_id", "metric"], "left_semi")
    return R.bootstrap_diff(values, frame, replicates, seed)


def robust_guardrail_test(spark: SparkSession, root: str) -> DataFrame:
    """Test of mean rounds after capping at the pooled 99th percentile."""
    t = common.tables(spark, root)
    units, caps = _capped(spark, root)
    w = R.winsorize(units, caps=caps)
    m = R.moments(w, "sum_gamerounds_winsorized")
    frame = U.comparison_frame(t.experiment_arms)
    c = m.select("experiment_id", F.col("arm").alias("control_arm"),
                 F.col("n").alias("n_ctrl"), F.col("mean").alias("mean_ctrl"), F.col("var").alias("var_ctrl"))
    tr = m.select("experiment_id", "arm",
                  F.col("n").alias("n_treat"), F.col("mean").alias("mean_treat"), F.col("var").alias("var_treat"))
    p = frame.join(c, ["experiment_id", "control_arm"], "left").join(tr, ["experiment_id", "arm"], "left")
    out = R.mean_comparison(p).join(caps, "experiment_id", "left")
    ok = (F.col("n_ctrl") >= 2) & (F.col("n_treat") >= 2) & (F.col("mean_ctrl") != 0)
    lift = F.when(ok, (F.col("mean_treat") - F.col("mean_ctrl")) / F.col("mean_ctrl"))
    return out.select(
        "experiment_id", "arm", "cap", "mean_ctrl", "mean_treat", "diff", "z", "p_value", lift.alias("lift")
    )


def approx_rounds_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rounds per experiment and arm.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the count), so its memory does not grow with the data.
    """
    units = common.clean_units(spark, root).where(F.col("sum_gamerounds").isNotNull())
    g = units.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sum_gamerounds", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "experiment_id",
        "arm",
        "n",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


AA_SALTS = [f"aa{i}" for i in range(1, 101)]


def aa_salt_calibration(spark: SparkSession, root: str, salts: list[str] | None = None) -> DataFrame:
    """A/A re-splits of each experiment's units into halves, testing day-7 retention.

    Each salt splits units by MD5(salt:unit); the expansion is aggregated
    immediately into two halves per experiment and salt.
    """
    salts = salts or AA_SALTS
    units = common.clean_units(spark, root).where(F.col("retention_7_flag").isNotNull())
    rows = spread(units, "userid").select(
        "experiment_id", "userid", "retention_7_flag", F.explode(F.array(*[F.lit(s) for s in salts])).alias("salt")
    )
    u = hash_uniform(F.concat(F.col("salt"), F.lit(":"), F.col("userid").cast("string")))
    rows = rows.withColumn("_a", u < 0.5)
    g = rows.groupBy("experiment_id", "salt").agg(
        F.count_if(F.col("_a")).alias("n_ctrl"),
        F.count_if(~F.col("_a")).alias("n_treat"),
        F.sum(F.when(F.col("_a"), F.col("retention_7_flag")).otherwise(0)).cast("long").alias("s_ctrl"),
        F.sum(F.when(~F.col("_a"), F.col("retention_7_flag")).otherwise(0)).cast("long").alias("s_treat"),
    )
    z = proportion_ztest(g)
    return z.select(
        "experiment_id",
        "salt",
        F.col("n_ctrl").alias("n_a"),
        F.col("n_treat").alias("n_b"),
        F.col("s_ctrl").alias("s_a"),
        F.col("s_treat").alias("s_b"),
        "z",
        "p_value",
        (F.col("p_value") < 0.05).alias("rejected"),
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

_CAPPED = f"""
WITH {UNITS_CTE},
caps AS (SELECT experiment_id, quantile_cont(sum_gamerounds, 0.99) AS cap FROM units GROUP BY experiment_id),
capped AS (
  SELECT u.*, c.cap, sum_gamerounds > c.cap AS is_outlier,
         CASE WHEN sum_gamerounds IS NULL THEN NULL ELSE least(CAST(sum_gamerounds AS DOUBLE), c.cap) END
           AS sum_gamerounds_winsorized
  FROM units u LEFT JOIN caps c ON u.experiment_id = c.experiment_id),
cp AS (
  SELECT t.experiment_id, t.arm, c.arm AS carm FROM experiment_arms t
  JOIN experiment_arms c ON c.experiment_id = t.experiment_id AND c.is_control WHERE NOT t.is_control)"""

FLAG_OUTLIERS_SQL = _CAPPED + """
SELECT experiment_id, userid, arm, sum_gamerounds, cap, is_outlier FROM capped"""

WINSORIZE_SQL = _CAPPED + """
SELECT experiment_id, userid, arm, sum_gamerounds, retention_1_flag, retention_7_flag, sum_gamerounds_winsorized
FROM capped"""

ARM_MEDIANS_SQL = f"""
WITH {UNITS_CTE}
SELECT experiment_id, arm, count(sum_gamerounds) AS n, quantile_cont(sum_gamerounds, 0.5) AS median
FROM units GROUP BY experiment_id, arm"""

MANN_WHITNEY_SQL = _CAPPED + f""",
x AS (SELECT experiment_id, arm, sum_gamerounds AS v FROM units WHERE sum_gamerounds IS NOT NULL),
u AS (
  SELECT cp.experiment_id, cp.arm,
         (SELECT count(*) FROM x WHERE x.experiment_id = cp.experiment_id AND x.arm = cp.carm) AS n_ctrl,
         (SELECT count(*) FROM x WHERE x.experiment_id = cp.experiment_id AND x.arm = cp.arm) AS n_treat,
         (SELECT coalesce(sum(CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END), 0)
          FROM x a JOIN x b ON a.experiment_id = b.experiment_id
          WHERE a.experiment_id = cp.experiment_id AND a.arm = cp.carm AND b.arm = cp.arm) AS u,
         (SELECT sum(CAST(k AS DOUBLE) * k * k - k) FROM (
            SELECT count(*) AS k FROM x WHERE x.experiment_id = cp.experiment_id AND x.arm IN (cp.carm, cp.arm)
            GROUP BY v)) AS ties
  FROM cp),
s AS (
  SELECT *, CAST(n_ctrl AS DOUBLE) * n_treat / 12 * ((n_ctrl + n_treat) + 1
              - ties / nullif(CAST(n_ctrl + n_treat AS DOUBLE) * (n_ctrl + n_treat - 1), 0)) AS var,
         u - CAST(n_ctrl AS DOUBLE) * n_treat / 2 AS d
  FROM u),
z AS (SELECT *, CASE WHEN n_ctrl > 0 AND n_treat > 0 AND var > 0
                     THEN sign(d) * greatest(abs(d) - 0.5, 0) / sqrt(var) END AS z FROM s)
SELECT experiment_id, arm, n_ctrl, n_treat, CASE WHEN n_ctrl > 0 AND n_treat > 0 AND var > 0 THEN u ELSE 0.0 END AS u, z,
       {two_sided_p_sql('z')} AS p_value
FROM z"""

_MEAN_TEST = """
k AS (SELECT *, CASE WHEN nc >= 2 AND nt >= 2 THEN mc - mt END AS diff,
             CASE WHEN nc >= 2 AND nt >= 2 AND sqrt(vc / nc + vt / nt) > 0 THEN sqrt(vc / nc + vt / nt) END AS se,
             CASE WHEN nc >= 2 AND nt >= 2 AND mt <> 0 THEN (mc - mt) / mt END AS rel,
             CASE WHEN nc >= 2 AND nt >= 2 AND mt <> 0
                  THEN sqrt(vc / (nc * mt * mt) + mc * mc * vt / (nt * mt * mt * mt * mt)) END AS se_rel
      FROM j),
z AS (SELECT *, diff / se AS z FROM k)"""

DELTA_METHOD_CI_SQL = _CAPPED + f""",
mm AS (SELECT t.experiment_id, t.arm, c.arm AS carm, m.metric FROM experiment_arms t
       JOIN experiment_arms c ON c.experiment_id = t.experiment_id AND c.is_control
       JOIN experiment_metrics m ON m.experiment_id = t.experiment_id AND m.kind = 'mean'
       WHERE NOT t.is_control),
lv AS (SELECT experiment_id, arm, 'sum_gamerounds' AS metric, CAST(sum_gamerounds AS DOUBLE) AS x FROM units
       UNION ALL SELECT experiment_id, arm, 'retention_1', retention_1_flag FROM units
       UNION ALL SELECT experiment_id, arm, 'retention_7', retention_7_flag FROM units),
mo AS (SELECT experiment_id, arm, metric, count(x) AS n, avg(x) AS mean, var_samp(x) AS var FROM lv GROUP BY ALL),
j AS (SELECT mm.experiment_id, mm.arm, mm.metric, c.n AS nc, c.mean AS mc, c.var AS vc,
             t.n AS nt, t.mean AS mt, t.var AS vt
      FROM mm LEFT JOIN mo c ON c.experiment_id = mm.experiment_id AND c.arm = mm.carm AND c.metric = mm.metric
      LEFT JOIN mo t ON t.experiment_id = mm.experiment_id AND t.arm = mm.arm AND t.metric = mm.metric),
{_MEAN_TEST}
SELECT experiment_id, arm, metric, diff, z, {two_sided_p_sql('z')} AS p_value, rel AS rel_diff,
       rel - {Z_975} * se_rel AS rel_lo, rel + {Z_975} * se_rel AS rel_hi
FROM z"""

ROBUST_GUARDRAIL_TEST_SQL = _CAPPED + f""",
mo AS (SELECT experiment_id, arm, count(sum_gamerounds_winsorized) AS n, avg(sum_gamerounds_winsorized) AS mean,
              var_samp(sum_gamerounds_winsorized) AS var FROM capped GROUP BY ALL),
caps2 AS (SELECT experiment_id, max(cap) AS cap FROM capped GROUP BY experiment_id),
j AS (SELECT cp.experiment_id, cp.arm, c.n AS nc, c.mean AS mc, c.var AS vc, t.n AS nt, t.mean AS mt, t.var AS vt
      FROM cp LEFT JOIN mo c ON c.experiment_id = cp.experiment_id AND c.arm = cp.carm
      LEFT JOIN mo t ON t.experiment_id = cp.experiment_id AND t.arm = cp.arm),
{_MEAN_TEST}
SELECT z.experiment_id, z.arm, caps2.cap, mc AS mean_ctrl, mt AS mean_treat, diff, z, {two_sided_p_sql('z')} AS p_value,
       CASE WHEN nc >= 2 AND nt >= 2 AND mc <> 0 THEN (mt - mc) / mc END AS lift
FROM z LEFT JOIN caps2 ON z.experiment_id = caps2.experiment_id"""

AA_SALT_CALIBRATION_SQL = f"""
WITH {UNITS_CTE},
s AS (SELECT 'aa' || CAST(i AS VARCHAR) AS salt FROM range(1, 101) t(i)),
h AS (SELECT u.experiment_id, s.salt, u.retention_7_flag AS y,
             CAST(('0x' || substr(md5(s.salt || ':' || CAST(u.userid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
               AS is_a
      FROM units u, s WHERE u.retention_7_flag IS NOT NULL),
g AS (SELECT experiment_id, salt, count(*) FILTER (WHERE is_a) AS n_a, count(*) FILTER (WHERE NOT is_a) AS n_b,
             coalesce(sum(y) FILTER (WHERE is_a), 0) AS s_a, coalesce(sum(y) FILTER (WHERE NOT is_a), 0) AS s_b
      FROM h GROUP BY ALL),
p AS (SELECT *, (s_a + s_b) / nullif(n_a + n_b, 0) AS pooled FROM g),
z AS (SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND pooled > 0 AND pooled < 1
                     THEN (s_a / n_a - s_b / n_b) / sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)) END AS z FROM p)
SELECT experiment_id, salt, n_a, n_b, CAST(s_a AS BIGINT) AS s_a, CAST(s_b AS BIGINT) AS s_b, z,
       {two_sided_p_sql('z')} AS p_value, {two_sided_p_sql('z')} < 0.05 AS rejected
FROM z"""
