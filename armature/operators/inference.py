"""Comparisons of control with each treatment arm, on paired counts.

Input is a ``pairs`` frame (one row per experiment, treatment arm and
metric with ``n_ctrl, s_ctrl, n_treat, s_treat``), so every statistic here is
column arithmetic on a handful of aggregated rows. Conventions:

* ``diff`` is control minus treatment and ``rel_diff`` is relative to
  treatment (so a positive ``diff`` means control is higher); ``lift`` is
  the usual (treatment - control) / control.
* The z-test uses the pooled standard error, the interval the unpooled one,
  so near the threshold they can disagree.
* Anything undefined (an empty arm, zero variance, a zero divisor) is NULL,
  never an error, infinity or NaN, so one bad group cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions import norm_ppf, safe_div, two_sided_p

KEY = ["experiment_id", "arm", "metric"]


def _rates(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "value_ctrl": safe_div("s_ctrl", "n_ctrl"),
            "value_treat": safe_div("s_treat", "n_treat"),
        }
    ).withColumn("diff", F.col("value_ctrl") - F.col("value_treat"))


def _pooled_z() -> Column:
    n_c, n_t = F.col("n_ctrl").cast("double"), F.col("n_treat").cast("double")
    pooled = safe_div(F.col("s_ctrl") + F.col("s_treat"), n_c + n_t)
    var = pooled * (1 - pooled) * (safe_div(F.lit(1), n_c) + safe_div(F.lit(1), n_t))
    return safe_div(F.col("diff"), F.sqrt(F.when(var > 0, var)))


def _unpooled_half(alpha: float) -> Column:
    za = norm_ppf(1 - alpha / 2)
    v_c, v_t = F.col("value_ctrl"), F.col("value_treat")
    var = safe_div(v_c * (1 - v_c), F.col("n_ctrl")) + safe_div(v_t * (1 - v_t), F.col("n_treat"))
    return za * F.sqrt(var)


def proportion_ztest(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled two-proportion z-test; positive z means control is higher."""
    out = _rates(pairs).withColumn("z", _pooled_z())
    out = out.withColumn("p_value", two_sided_p("z"))
    return out.withColumn("significant", F.col("p_value") < alpha)


def proportion_diff_ci(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Unpooled Wald interval for control minus treatment, not clipped."""
    half = _unpooled_half(alpha)
    return _rates(pairs).withColumns(
        {"ci_lo": F.col("diff") - half, "ci_hi": F.col("diff") + half}
    )


def effect_columns(df: DataFrame) -> DataFrame:
    """Add value_ctrl, value_treat, diff, rel_diff and lift."""
    return _rates(df).withColumns(
        {
            "rel_diff": safe_div(F.col("diff"), F.col("value_treat")),
            "lift": safe_div(F.col("value_treat") - F.col("value_ctrl"), F.col("value_ctrl")),
        }
    )


def proportion_effect(pairs: DataFrame) -> DataFrame:
    """Both rates with absolute and relative difference (binary metrics)."""
    return effect_columns(pairs)


def mean_difference(pairs: DataFrame) -> DataFrame:
    """Descriptive difference of arm means (mean metrics); no test."""
    return effect_columns(pairs)


def metric_scorecard(pairs: DataFrame, alpha: float = 0.05, by: tuple[str, ...] = ()) -> DataFrame:
    """Effect, test, interval and winner for every paired metric.

    Binary metrics get the pooled z-test and the unpooled interval; mean
    metrics only the descriptive effect (their z, p-value and interval are
    NULL). The winner is the arm that is significantly higher. ``by`` names
    extra grouping columns (such as a segment) carried after the experiment.
    """
    binary = F.col("kind") == "binary"
    out = effect_columns(pairs).withColumn("z", F.when(binary, _pooled_z()))
    half = _unpooled_half(alpha)
    out = out.withColumns(
        {
            "p_value": two_sided_p("z"),
            "ci_lo": F.when(binary, F.col("diff") - half),
            "ci_hi": F.when(binary, F.col("diff") + half),
        }
    )
    out = out.withColumn("significant", F.col("p_value") < alpha)
    winner = F.when(F.col("significant") & (F.col("diff") > 0), F.lit("control")).when(
        F.col("significant") & (F.col("diff") < 0), F.lit("treatment")
    )
    return out.withColumn("winner", winner).select(
        "experiment_id",
        *by,
        "arm",
        "metric",
        "kind",
        "role",
        "n_ctrl",
        F.col("s_ctrl").cast("double").alias("s_ctrl"),
        "n_treat",
        F.col("s_treat").cast("double").alias("s_treat"),
        "value_ctrl",
        "value_treat",
        "diff",
        "rel_diff",
        "lift",
        "z",
        "p_value",
        "ci_lo",
        "ci_hi",
        "significant",
        "winner",
    )


def bonferroni_alpha(scorecard: DataFrame, alpha: float = 0.05, family=("experiment_id", "arm")) -> DataFrame:
    """Primary metric at full alpha, every other metric at alpha / m.

    ``m`` counts every row of the family (primary and untested metrics too).
    The window runs over scorecard rows, a few per experiment and arm.
    """
    m = F.count(F.lit(1)).over(Window.partitionBy(*family))
    out = scorecard.withColumn("m", m)
    out = out.withColumn(
        "alpha_adj", F.when(F.col("role") == "primary", F.lit(alpha)).otherwise(alpha / F.col("m"))
    )
    return out.withColumn("significant_adj", F.col("p_value") < F.col("alpha_adj"))


def bh_adjust(results: DataFrame, p: str = "p_value", alpha: float = 0.05, family=("experiment_id",)) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each family.

    ``p_adj(i) = min(1, min_{j >= i} m p(j) / j)`` over the family's non-NULL
    p-values sorted ascending; tied p-values share the adjustment of the last
    of them. NULL p-values stay NULL and do not count in ``m``. The windows
    run over test results (a few rows per experiment), never over units.
    """
    tested = results.where(F.col(p).isNotNull())
    fam = Window.partitionBy(*family)
    # rank j of the last position among ties: count of p-values <= p.
    j = F.count(F.lit(1)).over(fam.orderBy(F.col(p)).rangeBetween(Window.unboundedPreceding, 0))
    ranked = tested.withColumns({"_m": F.count(F.lit(1)).over(fam), "_j": j})
    ranked = ranked.withColumn("_raw", F.col("_m") * F.col(p) / F.col("_j"))
    suffix = fam.orderBy(F.col(p).desc()).rangeBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("p_adj", F.least(F.lit(1.0), F.min("_raw").over(suffix)))
    adjusted = ranked.select(*family, *[c for c in ("arm", "metric") if c in results.columns], "p_adj")
    keys = [*family, *[c for c in ("arm", "metric") if c in results.columns]]
    out = results.join(adjusted, on=keys, how="left")
    return out.withColumn("rejected", F.col("p_adj") <= alpha)


def practical_significance(scorecard: DataFrame, mde: float = 0.01) -> DataFrame:
    """Whether the absolute effect reaches ``mde`` in the metric's own unit."""
    return scorecard.withColumn("practical", F.abs(F.col("diff")) >= mde)


def business_impact(scorecard: DataFrame, monthly_units: float = 1_000_000, unit_value: float = 5.0) -> DataFrame:
    """Scale the primary effect to users and value per month (negative is a gain)."""
    primary = scorecard.where(F.col("role") == "primary")
    return primary.withColumns(
        {
            "users_lost": F.lit(float(monthly_units)) * F.col("diff"),
        }
    ).withColumn("value_at_risk", F.col("users_lost") * float(unit_value))
