"""Jobs that compare arms: tests, intervals, power, decisions and reports.

All of them start from the clean units of the result export and aggregate
them once into per-arm counts; everything after that runs on a few rows per
experiment, arm and metric.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import decision as D
from armature.operators import inference as I
from armature.operators import validity as V
from armature.plans import common
from armature.plans.sqlparts import (
    DECISION_CTE,
    PAIRS_CTE,
    SCORECARD_CTE,
    SCORECARD_SRM_CTE,
    SHARES_CTE,
    SRM_CTE,
    Z_80,
    Z_975,
    norm_sf_sql,
)
from armature.plans.workspace import run_dir
from armature.sources import replace_table

PAIR_KEY = ["experiment_id", "arm", "metric"]


def _binary_pairs(spark, root):
    return common.pairs(spark, root).where(F.col("kind") == "binary")


def _mean_pairs(spark, root):
    return common.pairs(spark, root).where(F.col("kind") == "mean")


def proportion_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-proportion z-test per experiment, treatment arm and binary metric."""
    return I.proportion_ztest(_binary_pairs(spark, root)).select(*PAIR_KEY, "z", "p_value", "significant")


def proportion_diff_ci(spark: SparkSession, root: str) -> DataFrame:
    """Unpooled Wald interval of control minus treatment per binary metric."""
    return I.proportion_diff_ci(_binary_pairs(spark, root)).select(*PAIR_KEY, "diff", "ci_lo", "ci_hi")


_EFFECT = ["value_ctrl", "value_treat", "diff", "rel_diff", "lift"]


def proportion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Arm rates with absolute and relative difference per binary metric."""
    return I.proportion_effect(_binary_pairs(spark, root)).select(*PAIR_KEY, *_EFFECT)


def mean_difference(spark: SparkSession, root: str) -> DataFrame:
    """Arm means with absolute and relative difference per mean metric."""
    return I.mean_difference(_mean_pairs(spark, root)).select(*PAIR_KEY, *_EFFECT)


SCORECARD_COLUMNS = [
    "experiment_id", "arm", "metric", "role", "n_ctrl", "s_ctrl", "n_treat", "s_treat", "value_ctrl",
    "value_treat", "diff", "rel_diff", "lift", "z", "p_value", "ci_lo", "ci_hi", "significant", "winner",
]


def experiment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Effect, test, interval and winner per experiment, treatment arm and metric."""
    return common.scorecard(spark, root).select(*SCORECARD_COLUMNS)


def bonferroni_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard with Bonferroni-adjusted alpha (primary metric unadjusted)."""
    return I.bonferroni_alpha(common.scorecard(spark, root)).select(
        *PAIR_KEY, "p_value", F.col("m").cast("long").alias("m"), "alpha_adj", "significant_adj"
    )


def bh_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values across each experiment's tests."""
    return I.bh_adjust(common.scorecard(spark, root)).select(*PAIR_KEY, "p_value", "p_adj", "rejected")


def practical_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether each effect reaches one point (0.01) in the metric's unit."""
    return I.practical_significance(common.scorecard(spark, root)).select(*PAIR_KEY, "diff", "practical")


def business_impact(spark: SparkSession, root: str) -> DataFrame:
    """Primary effect scaled to users lost and value at risk per month."""
    return I.business_impact(common.scorecard(spark, root)).select(
        "experiment_id", "arm", "metric", "diff", "users_lost", "value_at_risk"
    )


def arm_shares(spark: SparkSession, root: str) -> DataFrame:
    """Observed users, share and expected size of every designed arm."""
    return common.shares(spark, root).select("experiment_id", "arm", "n", "share", "expected")


def srm_test(spark: SparkSession, root: str) -> DataFrame:
    """Sample-ratio mismatch test per experiment over the clean units."""
    return common.srm(spark, root)


def required_sample_size(spark: SparkSession, root: str) -> DataFrame:
    """Units per arm needed for a one-point rise in the primary rate."""
    return V.required_sample_size(common.primary_pairs(spark, root)).select(
        "experiment_id", "arm", "baseline", "n_required"
    )


def achieved_power(spark: SparkSession, root: str) -> DataFrame:
    """Power for a one-point rise at the actual and at equal arm sizes."""
    return V.achieved_power(common.primary_pairs(spark, root)).select(
        "experiment_id", "arm", "power", "power_equal_n"
    )


def power_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Whether the smaller arm reaches the required size on the primary metric."""
    return V.power_adequacy(common.primary_pairs(spark, root)).select(
        "experiment_id", "arm", "n_min", "n_required", "adequate"
    )


def minimum_detectable_effect(spark: SparkSession, root: str) -> DataFrame:
    """Smallest detectable rise of the primary rate at 80% power, per arm."""
    return V.minimum_detectable_effect(common.primary_pairs(spark, root)).select(
        "experiment_id", "arm", "baseline", "mde", "power_at_mde"
    )


POWER_GRID = [round(0.005 * i, 3) for i in range(1, 11)]


def power_curve(spark: SparkSession, root: str) -> DataFrame:
    """Power of the primary comparison for effects 0.005, 0.010, ..., 0.050."""
    return V.power_curve(common.primary_pairs(spark, root), POWER_GRID).select(
        "experiment_id", "arm", "mde", "power"
    )


def launch_decision(spark: SparkSession, root: str) -> DataFrame:
    """Launch, keep control or invalid, per experiment and treatment arm."""
    units = common.stored_units(spark, root)
    out = D.launch_decision(common.scorecard(spark, root, units), common.srm(spark, root, units))
    return out.select("experiment_id", "arm", "srm_status", "primary_ok", "guardrail_ok", "decision")


def report_panels(spark: SparkSession, root: str) -> DataFrame:
    """Tidy rows behind the readout charts of every experiment."""
    units = common.stored_units(spark, root)
    shares = common.shares(spark, root, units)
    return D.report_panels(
        shares, common.counts(spark, root, units), V.srm_test(shares), common.scorecard(spark, root, units)
    )


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight-line text digest per experiment and treatment arm."""
    units = common.stored_units(spark, root)
    sc = common.scorecard(spark, root, units)
    srm = common.srm(spark, root, units)
    decisions = D.launch_decision(sc, srm)
    return D.decision_summary(common.tables(spark, root).experiments, sc, srm, decisions).select(
        "experiment_id", "arm", F.col("position").cast("int"), "item", "text"
    )


def experiment_readout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end readout: writes the scorecard, SRM, panel and digest tables.

    The unit table is written first and every report reads it back, so the
    raw export is reduced once and the reports never recompute it.
    """
    from armature.operators import units as U

    out_dir = out_dir or run_dir(spark, "experiment_readout")
    t = common.tables(spark, root)
    units_path = os.path.join(out_dir, "units")
    replace_table(U.clean_units(t.player_results, t.experiment_arms), units_path)
    units = spark.read.parquet(units_path)
    counts_path = os.path.join(out_dir, "counts")
    replace_table(U.metric_counts(units), counts_path)
    counts = spark.read.parquet(counts_path)
    pairs = U.pair_arms(counts, t.experiment_arms, t.experiment_metrics)
    sc = I.metric_scorecard(pairs)
    shares = V.arm_shares(common.arm_sizes(units), t.experiment_arms)
    srm = V.srm_test(shares)
    replace_table(sc, os.path.join(out_dir, "scorecard"))
    replace_table(srm, os.path.join(out_dir, "srm"))
    sc = spark.read.parquet(os.path.join(out_dir, "scorecard"))
    srm = spark.read.parquet(os.path.join(out_dir, "srm"))
    decisions = D.launch_decision(sc, srm)
    replace_table(D.report_panels(shares, counts, srm, sc), os.path.join(out_dir, "report_panels"))
    replace_table(D.decision_summary(t.experiments, sc, srm, decisions), os.path.join(out_dir, "decision_summary"))
    power = V.achieved_power(pairs.where(F.col("role") == "primary")).select("experiment_id", "arm", "power")
    out = decisions.join(power, ["experiment_id", "arm"], "left")
    return out.select(
        "experiment_id",
        "arm",
        "srm_p",
        "srm_status",
        "primary_metric",
        "primary_diff",
        "primary_p_value",
        "power",
        "primary_ok",
        "guardrail_ok",
        "decision",
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

PROPORTION_ZTEST_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, z, p_value, significant FROM scorecard WHERE kind = 'binary'"""

PROPORTION_DIFF_CI_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, diff, ci_lo, ci_hi FROM scorecard WHERE kind = 'binary'"""

PROPORTION_EFFECT_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, value_ctrl, value_treat, diff, rel_diff, lift FROM scorecard WHERE kind = 'binary'"""

MEAN_DIFFERENCE_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, value_ctrl, value_treat, diff, rel_diff, lift FROM scorecard WHERE kind = 'mean'"""

EXPERIMENT_SCORECARD_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, role, n_ctrl, s_ctrl, n_treat, s_treat, value_ctrl, value_treat, diff,
       rel_diff, lift, z, p_value, ci_lo, ci_hi, significant, winner
FROM scorecard"""

BONFERRONI_ALPHA_SQL = f"""
WITH {SCORECARD_CTE},
b AS (SELECT *, count(*) OVER (PARTITION BY experiment_id, arm) AS m FROM scorecard)
SELECT experiment_id, arm, metric, p_value, m,
       CASE WHEN role = 'primary' THEN 0.05 ELSE 0.05 / m END AS alpha_adj,
       p_value < CASE WHEN role = 'primary' THEN 0.05 ELSE 0.05 / m END AS significant_adj
FROM b"""

BH_ADJUST_SQL = f"""
WITH {SCORECARD_CTE},
t AS (SELECT experiment_id, arm, metric, p_value,
             count(*) OVER (PARTITION BY experiment_id) AS m,
             count(*) OVER (PARTITION BY experiment_id ORDER BY p_value
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS j
      FROM scorecard WHERE p_value IS NOT NULL),
a AS (SELECT t1.experiment_id, t1.arm, t1.metric,
             least(1.0, (SELECT min(t2.m * t2.p_value / t2.j) FROM t t2
                         WHERE t2.experiment_id = t1.experiment_id AND t2.p_value >= t1.p_value)) AS p_adj
      FROM t t1)
SELECT s.experiment_id, s.arm, s.metric, s.p_value, a.p_adj, a.p_adj <= 0.05 AS rejected
FROM scorecard s LEFT JOIN a ON s.experiment_id = a.experiment_id AND s.arm = a.arm AND s.metric = a.metric"""

PRACTICAL_SIGNIFICANCE_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, diff, abs(diff) >= 0.01 AS practical FROM scorecard"""

BUSINESS_IMPACT_SQL = f"""
WITH {SCORECARD_CTE}
SELECT experiment_id, arm, metric, diff, 1000000 * diff AS users_lost, 1000000 * diff * 5.0 AS value_at_risk
FROM scorecard WHERE role = 'primary'"""

ARM_SHARES_SQL = f"""
WITH {SHARES_CTE}
SELECT experiment_id, arm, n, CAST(n AS DOUBLE) / nullif(total, 0) AS share, total * weight AS expected FROM shares"""

SRM_TEST_SQL = f"""
WITH {SRM_CTE}
SELECT experiment_id, chi2, p_value,
       CASE WHEN p_value < 0.001 THEN 'srm' WHEN p_value < 0.05 THEN 'marginal' WHEN p_value IS NOT NULL THEN 'ok' END
         AS status,
       p_value >= 0.001 AS passed
FROM srm"""

_PRIMARY = f"""
WITH {PAIRS_CTE},
pp AS (SELECT *, CAST(s_ctrl AS DOUBLE) / nullif(n_ctrl, 0) AS p0 FROM pairs WHERE role = 'primary')"""

REQUIRED_SAMPLE_SIZE_SQL = _PRIMARY + f"""
SELECT experiment_id, arm, p0 AS baseline,
       CAST(CASE WHEN p0 + 0.01 <= 1 THEN ceil(power({Z_975} + {Z_80}, 2)
            * (p0 * (1 - p0) + (p0 + 0.01) * (1 - p0 - 0.01)) / 0.0001) END AS BIGINT) AS n_required
FROM pp"""

POWER_ADEQUACY_SQL = f"""
WITH r AS ({REQUIRED_SAMPLE_SIZE_SQL.replace("SELECT experiment_id, arm, p0 AS baseline,", "SELECT experiment_id, arm, least(n_ctrl, n_treat) AS n_min,")})
SELECT experiment_id, arm, n_min, n_required, n_min >= n_required AS adequate FROM r"""


def _power_sql(mde: str, n_t: str) -> str:
    root = f"sqrt(p0 * (1 - p0) / n_ctrl + (p0 + {mde}) * (1 - p0 - {mde}) / {n_t})"
    arg = f"({Z_975} - {mde} / {root})"
    return (
        f"(CASE WHEN n_ctrl > 0 AND n_treat > 0 AND p0 + {mde} <= 1 AND {root} > 0 "
        f"THEN {norm_sf_sql(arg)} END)"
    )


ACHIEVED_POWER_SQL = _PRIMARY + f"""
SELECT experiment_id, arm, {_power_sql('0.01', 'n_treat')} AS power, {_power_sql('0.01', 'n_ctrl')} AS power_equal_n
FROM pp"""

POWER_CURVE_SQL = _PRIMARY + f""",
g AS (SELECT pp.*, m.mde FROM pp, (SELECT unnest([0.005, 0.01, 0.015, 0.02, 0.025, 0.03, 0.035, 0.04, 0.045, 0.05])
                                   AS mde) m)
SELECT experiment_id, arm, CAST(mde AS DOUBLE) AS mde, {_power_sql('mde', 'n_treat')} AS power FROM g"""

LAUNCH_DECISION_SQL = f"""
WITH {DECISION_CTE}
SELECT experiment_id, arm, srm_status, primary_ok, guardrail_ok, decision FROM decided"""

REPORT_PANELS_SQL = f"""
WITH {SCORECARD_SRM_CTE}
SELECT s.experiment_id, 'arm_size' AS panel, s.arm AS series, CAST(s.n AS DOUBLE) AS value,
       CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi, r.p_value
FROM shares s LEFT JOIN srm r ON s.experiment_id = r.experiment_id
UNION ALL
SELECT s.experiment_id, m.metric, s.arm, CAST(c.s AS DOUBLE) / nullif(c.n, 0), NULL, NULL, sc.p_value
FROM shares s
CROSS JOIN (SELECT unnest(['retention_1', 'retention_7', 'sum_gamerounds']) AS metric) m
LEFT JOIN counts c ON c.experiment_id = s.experiment_id AND c.arm = s.arm AND c.metric = m.metric
LEFT JOIN scorecard sc ON sc.experiment_id = s.experiment_id AND sc.arm = s.arm AND sc.metric = m.metric
UNION ALL
SELECT experiment_id, 'primary_interval', arm, diff, ci_lo, ci_hi, p_value FROM scorecard WHERE role = 'primary'"""

EXPERIMENT_READOUT_SQL = f"""
WITH {DECISION_CTE},
pw AS (
  SELECT experiment_id, arm, CAST(s_ctrl AS DOUBLE) / nullif(n_ctrl, 0) AS p0, n_ctrl, n_treat
  FROM pairs WHERE role = 'primary')
SELECT d.experiment_id, d.arm, d.srm_p, d.srm_status, d.primary_metric, d.primary_diff, d.primary_p_value,
       (SELECT {_power_sql('0.01', 'n_treat')} FROM pw WHERE pw.experiment_id = d.experiment_id AND pw.arm = d.arm)
         AS power,
       d.primary_ok, d.guardrail_ok, d.decision
FROM decided d"""
