"""Sample-ratio and power checks.

``arm_shares`` and ``srm_test`` compare observed arm sizes with the designed
split; the power family sizes the primary comparison. All of them work on
per-arm counts (a few rows per experiment), with the distribution tails as
JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions import chi2_sf, norm_ppf, norm_sf, safe_div


def arm_shares(arm_sizes: DataFrame, arms: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Observed size, share and expected size of every designed arm.

    ``arm_sizes`` holds ``by`` + ``arm`` + ``n`` (units per arm, already
    aggregated). Designed arms without units get n 0.
    """
    designed = arms.select(*by, "arm", "weight")
    out = designed.join(arm_sizes.select(*by, "arm", "n"), [*by, "arm"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    total = F.sum("n").over(Window.partitionBy(*by))
    out = out.withColumn("total", total)
    return out.withColumns(
        {
            "share": safe_div("n", "total"),
            "expected": F.col("total").cast("double") * F.col("weight"),
        }
    )


def srm_grade(p: Column, fail: float = 0.001, warn: float = 0.05) -> Column:
    """'srm' below ``fail``, 'marginal' below ``warn``, else 'ok'; NULL stays NULL."""
    return F.when(p < fail, F.lit("srm")).when(p < warn, F.lit("marginal")).when(p.isNotNull(), F.lit("ok"))


def srm_test(shares: DataFrame, by: Sequence[str] = ("experiment_id",), fail: float = 0.001, warn: float = 0.05) -> DataFrame:
    """Chi-square fit of arm sizes to the designed split, per group.

    ``shares`` is the output of ``arm_shares`` (one row per designed arm).
    Degrees of freedom are the number of designed arms minus one; no
    continuity correction. NULL statistics when the group has no units.
    """
    term = safe_div((F.col("n") - F.col("expected")) ** 2, F.col("expected"))
    g = shares.groupBy(*by).agg(
        F.sum("n").alias("_total"), F.sum(term).alias("_chi2"), F.count(F.lit(1)).alias("_arms")
    )
    chi2 = F.when(F.col("_total") > 0, F.col("_chi2"))
    g = g.withColumn("chi2", chi2).withColumn("p_value", chi2_sf(F.col("chi2"), F.col("_arms") - 1))
    return g.select(
        *by,
        "chi2",
        "p_value",
        srm_grade(F.col("p_value"), fail, warn).alias("status"),
        (F.col("p_value") >= fail).alias("passed"),
    )


def _power(p0: Column, mde, n_c: Column, n_t: Column, alpha: float) -> Column:
    za = norm_ppf(1 - alpha / 2)
    m = mde if isinstance(mde, Column) else F.lit(float(mde))
    p1 = p0 + m
    var = safe_div(p0 * (1 - p0), n_c) + safe_div(p1 * (1 - p1), n_t)
    root = F.sqrt(var)
    power = norm_sf(za - safe_div(m, root))
    return F.when((p1 <= 1) & (root > 0), power)


def required_sample_size(pairs: DataFrame, mde: float = 0.01, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Units per arm needed to detect a rise of ``mde`` over the control rate."""
    za, zb = norm_ppf(1 - alpha / 2), norm_ppf(power)
    p0 = safe_div("s_ctrl", "n_ctrl")
    p1 = p0 + mde
    n = F.ceil((za + zb) ** 2 * (p0 * (1 - p0) + p1 * (1 - p1)) / (mde**2))
    return pairs.withColumns(
        {"baseline": p0, "n_required": F.when(p1 <= 1, n).cast("long")}
    )


def achieved_power(pairs: DataFrame, mde: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Power for a rise of ``mde`` at the actual sizes, and with control's size twice."""
    p0 = safe_div("s_ctrl", "n_ctrl")
    ok = (F.col("n_ctrl") > 0) & (F.col("n_treat") > 0)
    return pairs.withColumns(
        {
            "power": F.when(ok, _power(p0, mde, F.col("n_ctrl"), F.col("n_treat"), alpha)),
            "power_equal_n": F.when(ok, _power(p0, mde, F.col("n_ctrl"), F.col("n_ctrl"), alpha)),
        }
    )


def power_adequacy(pairs: DataFrame, mde: float = 0.01, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Whether the smaller arm reaches the required size."""
    out = required_sample_size(pairs, mde, alpha, power)
    out = out.withColumn("n_min", F.least("n_ctrl", "n_treat"))
    return out.withColumn("adequate", F.col("n_min") >= F.col("n_required"))


def power_curve(pairs: DataFrame, mdes: Sequence[float], alpha: float = 0.05) -> DataFrame:
    """Power on a grid of effect sizes: one row per pair and ``mde``."""
    grid = F.explode(F.array(*[F.lit(float(m)) for m in mdes]))
    out = pairs.select("*", grid.alias("mde"))
    p0 = safe_div("s_ctrl", "n_ctrl")
    ok = (F.col("n_ctrl") > 0) & (F.col("n_treat") > 0)
    return out.withColumn(
        "power", F.when(ok, _power(p0, F.col("mde"), F.col("n_ctrl"), F.col("n_treat"), alpha))
    )


def minimum_detectable_effect(pairs: DataFrame, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Smallest rise over the control rate detectable with ``power``.

    ``power(m) >= target`` is equivalent to ``m >= K sigma(m)`` with
    ``K = z_(1-alpha/2) + z_power`` and
    ``sigma(m)^2 = p0(1-p0)/n_c + (p0+m)(1-p0-m)/n_t``. Squaring gives a
    quadratic in m whose positive root is the exact answer (the power is
    increasing in m), so no search is needed. NULL when the root lies past
    ``1 - p0`` or an arm is empty.
    """
    k2 = (norm_ppf(1 - alpha / 2) + norm_ppf(power)) ** 2
    n_c = F.col("n_ctrl").cast("double")
    n_t = F.col("n_treat").cast("double")
    p0 = safe_div("s_ctrl", "n_ctrl")
    a = 1 + safe_div(F.lit(k2), n_t)
    b = safe_div(k2 * (1 - 2 * p0), n_t)
    c = k2 * (safe_div(p0 * (1 - p0), n_c) + safe_div(p0 * (1 - p0), n_t))
    root = (b + F.sqrt(b * b + 4 * a * c)) / (2 * a)
    # a relative nudge of 1e-12 keeps power(mde) >= target despite rounding
    m = root * (1 + 1e-12)
    ok = (n_c > 0) & (n_t > 0) & (m > 0) & (m <= 1 - p0)
    out = pairs.withColumns({"baseline": p0, "mde": F.when(ok, m)})
    return out.withColumn(
        "power_at_mde", _power(F.col("baseline"), F.col("mde"), F.col("n_ctrl"), F.col("n_treat"), alpha)
    )


def grouped_srm(arm_counts: DataFrame, arms: DataFrame, by: Sequence[str]) -> DataFrame:
    """SRM per experiment and extra grouping (segment, day) from per-arm counts.

    ``arm_counts`` holds ``experiment_id``, ``by``, ``arm`` and ``n``. Every
    designed arm of the experiment takes part in each group (with n 0 when it
    has no units there). Inputs are per-arm aggregates, so the frame of
    groups times designed arms stays small.
    """
    groups = arm_counts.select("experiment_id", *by).distinct()
    designed = arms.select("experiment_id", "arm", "weight")
    frame = groups.join(designed, "experiment_id")
    # NULL is a group of its own (a missing platform), so match null-safely.
    keyed = arm_counts.select(*[F.col(c).alias(f"_k_{c}") for c in ("experiment_id", *by, "arm")], "n")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in ("experiment_id", *by, "arm")]
    full = frame.join(keyed, cond, "left").drop(*[c for c in keyed.columns if c.startswith("_k_")])
    full = full.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    keys = ["experiment_id", *by]
    total = F.sum("n").over(Window.partitionBy(*keys))
    full = full.withColumn("n_total", total).withColumn("expected", F.col("n_total") * F.col("weight"))
    return full


def srm_from_expected(full: DataFrame, keys: Sequence[str], fail: float = 0.001, warn: float = 0.05) -> DataFrame:
    """Chi-square statistic, p-value and grade per group of ``grouped_srm`` rows."""
    term = safe_div((F.col("n") - F.col("expected")) ** 2, F.col("expected"))
    g = full.groupBy(*keys).agg(
        F.first("n_total").alias("n_total"), F.sum(term).alias("_chi2"), F.count(F.lit(1)).alias("_arms")
    )
    g = g.withColumn("chi2", F.when(F.col("n_total") > 0, F.col("_chi2")))
    g = g.withColumn("p_value", chi2_sf(F.col("chi2"), F.col("_arms") - 1))
    return g.select(*keys, "n_total", "chi2", "p_value", srm_grade(F.col("p_value"), fail, warn).alias("status"))
