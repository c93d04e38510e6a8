"""Jobs over the exposure log: clean table, first exposures, contamination,
assignment, sample-ratio checks and reconciliation with the result export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import clean_label, utc_date
from armature.operators import exposures as E
from armature.operators import validity as V
from armature.plans import common
from armature.plans.sqlparts import COUNTED_EXPOSURES_CTE, FIRST_EXPOSURES_CTE, UNITS_CTE, chi2_sf_sql
from armature.plans.workspace import run_dir
from armature.sources import append_new_keys, replace_table

KEY = ["experiment_id", "userid"]


def counted(spark: SparkSession, root: str) -> DataFrame:
    t = common.tables(spark, root)
    return E.counted_exposures(t.exposures, t.experiments, t.experiment_arms)


def first_exposures(spark: SparkSession, root: str) -> DataFrame:
    """First counted exposure per experiment and user, with exposure counts."""
    return E.first_exposures(counted(spark, root))


def exposed_users(spark: SparkSession, root: str) -> DataFrame:
    """(experiment, user, arm, first exposure time): the analysed exposure population."""
    return first_exposures(spark, root).select(*KEY, "arm", "first_exposed_ts", "platform")


def exposure_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean, deduplicated exposure table; unusable rows quarantined with a reason.

    Usable: a user, a designed arm label, and an exposure time inside the
    experiment's [start, end) window. The table is merged on exposure_id, so a
    rerun over the same or overlapping input adds nothing.
    """
    out_dir = out_dir or run_dir(spark, "exposure_log_ingest")
    t = common.tables(spark, root)
    replace_table(
        E.exposure_problems(t.exposures, t.experiments, t.experiment_arms),
        os.path.join(out_dir, "quarantine"),
    )
    usable = E.counted_exposures(t.exposures, t.experiments, t.experiment_arms, require_before_end=True)
    table = os.path.join(out_dir, "exposures")
    append_new_keys(spark, usable, table, ["exposure_id"])
    return spark.read.parquet(table).select(*t.exposures.columns)


def exposure_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Users exposed to more than one arm, with arms, first arm and switches."""
    c = counted(spark, root)
    return E.exposure_contamination(c, E.first_exposures(c))


def _exposed_arm_sizes(spark, root, by=()):
    return exposed_users(spark, root).groupBy("experiment_id", *by, "arm").agg(F.count(F.lit(1)).alias("n"))


def exposure_srm(spark: SparkSession, root: str) -> DataFrame:
    """SRM from the exposure log, repeated on each designed arm row."""
    t = common.tables(spark, root)
    shares = V.arm_shares(_exposed_arm_sizes(spark, root), t.experiment_arms)
    srm = V.srm_test(shares)
    return shares.join(srm, "experiment_id").select(
        "experiment_id", "arm", "n", "expected", "chi2", "p_value", "status"
    )


def segment_srm(spark: SparkSession, root: str) -> DataFrame:
    """SRM within each platform of the first counted exposure."""
    t = common.tables(spark, root)
    sizes = (
        exposed_users(spark, root)
        .withColumn("segment", clean_label("platform"))
        .groupBy("experiment_id", "segment", "arm")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    full = V.grouped_srm(sizes, t.experiment_arms, ["segment"])
    return V.srm_from_expected(full, ["experiment_id", "segment"])


def daily_cumulative_srm(spark: SparkSession, root: str) -> DataFrame:
    """SRM per experiment as it stood at the end of each UTC day.

    New users per (experiment, arm, day) are a small aggregate; a calendar of
    days per experiment is generated with ``sequence`` and the running totals
    come from a window over those aggregated rows.
    """
    t = common.tables(spark, root)
    daily = (
        exposed_users(spark, root)
        .withColumn("day", utc_date("first_exposed_ts"))
        .groupBy("experiment_id", "arm", "day")
        .agg(F.count(F.lit(1)).alias("new"))
    )
    span = daily.groupBy("experiment_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("experiment_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    designed = t.experiment_arms.select("experiment_id", "arm", "weight")
    frame = days.join(designed, "experiment_id").join(daily, ["experiment_id", "arm", "day"], "left")
    run = Window.partitionBy("experiment_id", "arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    frame = frame.withColumn("n", F.sum(F.coalesce("new", F.lit(0))).over(run))
    total = F.sum("n").over(Window.partitionBy("experiment_id", "day"))
    frame = frame.withColumn("n_total", total).withColumn("expected", F.col("n_total") * F.col("weight"))
    return V.srm_from_expected(frame, ["experiment_id", "day"]).select(
        "experiment_id", "day", F.col("n_total").cast("long").alias("n_total"), "chi2", "p_value", "status"
    )


def assign_arms(spark: SparkSession, root: str) -> DataFrame:
    """Hash-based arm of every exposed user in every catalogued experiment."""
    t = common.tables(spark, root)
    users = t.exposures.where(F.col("userid").isNotNull()).select(*KEY).distinct()
    users = users.join(t.experiments.select("experiment_id"), "experiment_id", "left_semi")
    return E.assign_arms(users, t.experiments, t.experiment_arms)


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct exposed users per experiment and arm.

    No deduplication shuffle is needed: sketches ignore repeated users, so
    redelivered rows cannot change the estimate, and partial sketches merge
    map-side.
    """
    t = common.tables(spark, root)
    windows = t.experiments.select("experiment_id", "start_ts")
    rows = (
        t.exposures.where(F.col("userid").isNotNull())
        .join(E.designed_labels(t.experiment_arms), ["experiment_id", "arm"], "left_semi")
        .join(windows, "experiment_id")
        .where(F.col("exposed_ts") >= F.col("start_ts"))
    )
    return rows.groupBy("experiment_id", "arm").agg(
        F.approx_count_distinct("userid", 0.01).cast("double").alias("approx_users")
    )


def exposure_result_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Users in the exposure log, the result export, both, one side, or other arms."""
    t = common.tables(spark, root)
    exp = exposed_users(spark, root).select(*KEY, F.col("arm").alias("_exp_arm"))
    units = common.clean_units(spark, root).select(*KEY, F.col("arm").alias("_unit_arm"))
    both = exp.join(units, KEY, "full")
    g = both.groupBy("experiment_id").agg(
        F.count(F.col("_exp_arm")).alias("n_exposed"),
        F.count(F.col("_unit_arm")).alias("n_units"),
        F.count_if(F.col("_exp_arm").isNotNull() & F.col("_unit_arm").isNotNull()).alias("n_both"),
        F.count_if(F.col("_unit_arm").isNull()).alias("n_exposure_only"),
        F.count_if(F.col("_exp_arm").isNull()).alias("n_result_only"),
        F.count_if(F.col("_exp_arm") != F.col("_unit_arm")).alias("n_arm_mismatch"),
    )
    ids = t.experiment_arms.select("experiment_id").distinct()
    cols = ["n_exposed", "n_units", "n_both", "n_exposure_only", "n_result_only", "n_arm_mismatch"]
    return ids.join(g, "experiment_id", "left").select(
        "experiment_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

FIRST_EXPOSURES_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}
SELECT experiment_id, userid, arm, first_exposed_ts, exposure_id, platform, n_exposures, n_arms FROM first_exp"""

EXPOSURE_LOG_INGEST_SQL = """
SELECT DISTINCT e.exposure_id, e.experiment_id, e.userid, e.arm, e.exposed_ts, e.received_ts, e.source, e.platform,
       e.app_version
FROM exposures e JOIN experiments x ON e.experiment_id = x.experiment_id
WHERE e.userid IS NOT NULL AND e.exposed_ts >= x.start_ts AND e.exposed_ts < x.end_ts
  AND EXISTS (SELECT 1 FROM experiment_arms a WHERE a.experiment_id = e.experiment_id AND a.arm = e.arm)"""

EXPOSURE_CONTAMINATION_SQL = f"""
WITH {FIRST_EXPOSURES_CTE},
seq AS (
  SELECT c.*, lag(arm) OVER (PARTITION BY experiment_id, userid ORDER BY exposed_ts, exposure_id) AS prev
  FROM counted c)
SELECT s.experiment_id, s.userid, string_agg(DISTINCT s.arm, ',' ORDER BY s.arm) AS arms, f.arm AS first_arm,
       count(*) FILTER (WHERE s.prev IS NOT NULL AND s.prev <> s.arm) AS n_switches
FROM seq s JOIN first_exp f ON s.experiment_id = f.experiment_id AND s.userid = f.userid
WHERE f.n_arms > 1
GROUP BY s.experiment_id, s.userid, f.arm"""

_EXPOSED_SRM = f"""
WITH {FIRST_EXPOSURES_CTE},
sizes AS (SELECT experiment_id, arm, count(*) AS n FROM first_exp GROUP BY experiment_id, arm),
sh AS (
  SELECT a.experiment_id, a.arm, a.weight, coalesce(s.n, 0) AS n,
         sum(coalesce(s.n, 0)) OVER (PARTITION BY a.experiment_id) AS total,
         count(*) OVER (PARTITION BY a.experiment_id) AS k
  FROM experiment_arms a LEFT JOIN sizes s ON a.experiment_id = s.experiment_id AND a.arm = s.arm),
st AS (
  SELECT experiment_id, CASE WHEN max(total) > 0 THEN sum(power(n - total * weight, 2) / (total * weight)) END AS chi2,
         max(k) AS k
  FROM sh GROUP BY experiment_id),
st2 AS (SELECT experiment_id, chi2, {chi2_sf_sql('chi2', 'k - 1')} AS p_value FROM st)"""

EXPOSURE_SRM_SQL = _EXPOSED_SRM + """
SELECT sh.experiment_id, sh.arm, sh.n, sh.total * sh.weight AS expected, st2.chi2, st2.p_value,
       CASE WHEN st2.p_value < 0.001 THEN 'srm' WHEN st2.p_value < 0.05 THEN 'marginal'
            WHEN st2.p_value IS NOT NULL THEN 'ok' END AS status
FROM sh JOIN st2 ON sh.experiment_id = st2.experiment_id"""

SEGMENT_SRM_SQL = f"""
WITH {FIRST_EXPOSURES_CTE},
seg AS (SELECT experiment_id, lower(trim(platform)) AS segment, arm FROM first_exp),
present AS (SELECT DISTINCT experiment_id, segment FROM seg),
sizes AS (SELECT experiment_id, segment, arm, count(*) AS n FROM seg GROUP BY ALL),
sh AS (
  SELECT p.experiment_id, p.segment, a.arm, a.weight, coalesce(s.n, 0) AS n
  FROM present p JOIN experiment_arms a ON a.experiment_id = p.experiment_id
  LEFT JOIN sizes s ON s.experiment_id = p.experiment_id AND s.segment IS NOT DISTINCT FROM p.segment AND s.arm = a.arm),
tot AS (SELECT *, sum(n) OVER (PARTITION BY experiment_id, segment) AS n_total,
               count(*) OVER (PARTITION BY experiment_id, segment) AS k FROM sh),
st AS (
  SELECT experiment_id, segment, max(n_total) AS n_total,
         CASE WHEN max(n_total) > 0 THEN sum(power(n - n_total * weight, 2) / (n_total * weight)) END AS chi2,
         max(k) AS k
  FROM tot GROUP BY experiment_id, segment)
SELECT experiment_id, segment, n_total, chi2, p_value,
       CASE WHEN p_value < 0.001 THEN 'srm' WHEN p_value < 0.05 THEN 'marginal' WHEN p_value IS NOT NULL THEN 'ok' END
         AS status
FROM (SELECT *, {chi2_sf_sql('chi2', 'k - 1')} AS p_value FROM st)"""

DAILY_CUMULATIVE_SRM_SQL = f"""
WITH {FIRST_EXPOSURES_CTE},
fe AS (SELECT experiment_id, arm, CAST(first_exposed_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM first_exp),
span AS (SELECT experiment_id, min(d) AS d0, max(d) AS d1 FROM fe GROUP BY experiment_id),
days AS (SELECT experiment_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
cum AS (
  SELECT dd.experiment_id, dd.day, a.arm, a.weight,
         (SELECT count(*) FROM fe WHERE fe.experiment_id = dd.experiment_id AND fe.arm = a.arm AND fe.d <= dd.day) AS n
  FROM days dd JOIN experiment_arms a ON a.experiment_id = dd.experiment_id),
tot AS (SELECT *, sum(n) OVER (PARTITION BY experiment_id, day) AS n_total,
               count(*) OVER (PARTITION BY experiment_id, day) AS k FROM cum),
st AS (
  SELECT experiment_id, day, max(n_total) AS n_total,
         CASE WHEN max(n_total) > 0 THEN sum(power(n - n_total * weight, 2) / (n_total * weight)) END AS chi2,
         max(k) AS k
  FROM tot GROUP BY experiment_id, day)
SELECT experiment_id, day, CAST(n_total AS BIGINT) AS n_total, chi2, p_value,
       CASE WHEN p_value < 0.001 THEN 'srm' WHEN p_value < 0.05 THEN 'marginal' WHEN p_value IS NOT NULL THEN 'ok' END
         AS status
FROM (SELECT *, {chi2_sf_sql('chi2', 'k - 1')} AS p_value FROM st)"""

ASSIGN_ARMS_SQL = """
WITH users AS (
  SELECT DISTINCT e.experiment_id, e.userid, x.salt FROM exposures e
  JOIN experiments x ON e.experiment_id = x.experiment_id WHERE e.userid IS NOT NULL),
cum AS (
  SELECT experiment_id, arm,
         sum(weight) OVER (PARTITION BY experiment_id ORDER BY arm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         row_number() OVER (PARTITION BY experiment_id ORDER BY arm DESC) AS from_last
  FROM experiment_arms),
drawn AS (
  SELECT experiment_id, userid,
         CAST(('0x' || substr(md5(salt || ':' || CAST(userid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM users)
SELECT d.experiment_id, d.userid, d.u,
       coalesce((SELECT arm FROM cum WHERE cum.experiment_id = d.experiment_id AND d.u < cum.c ORDER BY arm LIMIT 1),
                (SELECT arm FROM cum WHERE cum.experiment_id = d.experiment_id AND from_last = 1)) AS assigned_arm
FROM drawn d"""

EXPOSURE_RESULT_RECONCILIATION_SQL = f"""
WITH {FIRST_EXPOSURES_CTE}, {UNITS_CTE},
j AS (
  SELECT coalesce(f.experiment_id, u.experiment_id) AS experiment_id, f.arm AS earm, u.arm AS uarm
  FROM first_exp f FULL JOIN units u ON f.experiment_id = u.experiment_id AND f.userid = u.userid),
g AS (
  SELECT experiment_id, count(earm) AS n_exposed, count(uarm) AS n_units,
         count(*) FILTER (WHERE earm IS NOT NULL AND uarm IS NOT NULL) AS n_both,
         count(*) FILTER (WHERE uarm IS NULL) AS n_exposure_only,
         count(*) FILTER (WHERE earm IS NULL) AS n_result_only,
         count(*) FILTER (WHERE earm <> uarm) AS n_arm_mismatch
  FROM j GROUP BY experiment_id)
SELECT i.experiment_id, coalesce(n_exposed, 0) AS n_exposed, coalesce(n_units, 0) AS n_units,
       coalesce(n_both, 0) AS n_both, coalesce(n_exposure_only, 0) AS n_exposure_only,
       coalesce(n_result_only, 0) AS n_result_only, coalesce(n_arm_mismatch, 0) AS n_arm_mismatch
FROM (SELECT DISTINCT experiment_id FROM experiment_arms) i LEFT JOIN g ON i.experiment_id = g.experiment_id"""
