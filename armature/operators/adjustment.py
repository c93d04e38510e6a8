"""Covariate-adjusted comparisons (CUPED) from pre-exposure activity.

CUPED (Deng, Xu, Kohavi and Walker, 2013) replaces each unit's value ``y``
with ``y - theta * (x - mean(x))``, where ``x`` is measured before the unit
could have been treated and ``theta = cov(x, y) / var(x)`` is pooled over all
arms of the experiment. The adjusted difference keeps its expectation and
loses the share of variance that ``x`` explains.

Everything below aggregates: the unit rows are reduced once to per-arm
moments (count, means, variances, covariance) with a map-side partial
aggregate, and the pooled slope is combined exactly from those few rows, so
no step holds more than one group's moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions import safe_div, two_sided_p
from armature.functions.stats import norm_ppf

KEY = ["experiment_id", "userid"]


def with_pre_period_activity(units: DataFrame, per_day: DataFrame, days: int = 14) -> DataFrame:
    """Adds ``pre_rounds``: rounds on the ``days`` UTC days before each unit's ``anchor_day``.

    ``units`` has one row per (experiment_id, userid) and an ``anchor_day``;
    ``per_day`` holds (userid, day, rounds), already reduced per user and
    day, so a heavy user brings one row per calendar day. The anchor day
    itself is excluded, so nothing after exposure can leak into the
    covariate; units without activity in the window get 0. The unit's own
    columns ride through the join and the regrouping (they depend on the key
    alone, so grouping on them is grouping on the key), and the unit table is
    read once.
    """
    cols = list(units.columns)
    rounds = per_day.select("userid", F.col("day").alias("_day"), F.col("rounds").alias("_rounds"))
    cond = (
        (units["userid"] == rounds["userid"])
        & (rounds["_day"] < units["anchor_day"])
        & (rounds["_day"] >= F.date_sub(units["anchor_day"], days))
    )
    j = units.join(rounds, cond, "left").drop(rounds["userid"])
    return j.groupBy(*cols).agg(F.coalesce(F.sum("_rounds"), F.lit(0)).cast("long").alias("pre_rounds"))


def arm_moments(values: DataFrame, by=("experiment_id", "metric")) -> DataFrame:
    """Per group and arm: n, means of y and x, their sample variances and covariance."""
    return values.groupBy(*by, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("mean_y"),
        F.avg("x").alias("mean_x"),
        F.coalesce(F.var_samp("y"), F.lit(0.0)).alias("var_y"),
        F.coalesce(F.var_samp("x"), F.lit(0.0)).alias("var_x"),
        F.coalesce(F.covar_samp("x", "y"), F.lit(0.0)).alias("cov_xy"),
    )


def pooled_theta(moments: DataFrame, by=("experiment_id", "metric")) -> DataFrame:
    """Adds the group's pooled slope ``theta`` and pooled mean of x to each arm row.

    The pooled sums of squares are combined exactly from the arm moments:
    ``Sxx = sum((n_a - 1) var_a + n_a (mean_a - mean)^2)``, and likewise for
    the cross products, so no second pass over the units is needed.
    """
    g = Window.partitionBy(*by)
    n = F.col("n").cast("double")
    m = moments.withColumns(
        {
            "_N": F.sum("n").over(g).cast("double"),
            "_sx": F.sum(n * F.col("mean_x")).over(g),
            "_sy": F.sum(n * F.col("mean_y")).over(g),
        }
    )
    m = m.withColumns({"pooled_x": F.col("_sx") / F.col("_N"), "_py": F.col("_sy") / F.col("_N")})
    dx = F.col("mean_x") - F.col("pooled_x")
    dy = F.col("mean_y") - F.col("_py")
    m = m.withColumns(
        {
            "_sxx": F.sum((n - 1) * F.col("var_x") + n * dx * dx).over(g),
            "_sxy": F.sum((n - 1) * F.col("cov_xy") + n * dx * dy).over(g),
        }
    )
    m = m.withColumn("theta", F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx")).otherwise(F.lit(0.0)))
    return m.drop("_N", "_sx", "_sy", "_py", "_sxx", "_sxy")


def adjusted_arms(moments: DataFrame) -> DataFrame:
    """Adjusted mean and variance of ``y - theta (x - pooled mean of x)`` per arm."""
    t = F.col("theta")
    return moments.withColumns(
        {
            "mean_adj": F.col("mean_y") - t * (F.col("mean_x") - F.col("pooled_x")),
            "var_adj": F.greatest(
                F.col("var_y") - 2 * t * F.col("cov_xy") + t * t * F.col("var_x"), F.lit(0.0)
            ),
        }
    )


def adjusted_comparison(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Control minus treatment, plain and CUPED-adjusted, from paired arm rows.

    Input columns: ``n, mean_y, var_y, mean_adj, var_adj`` with ``_ctrl`` and
    ``_treat`` suffixes. Statistics are NULL when an arm has fewer than two
    units or a standard error is 0.
    """
    za = norm_ppf(1 - alpha / 2)
    ok = (F.col("n_ctrl") >= 2) & (F.col("n_treat") >= 2)
    n_c, n_t = F.col("n_ctrl").cast("double"), F.col("n_treat").cast("double")
    se = F.sqrt(F.col("var_y_ctrl") / n_c + F.col("var_y_treat") / n_t)
    se_adj = F.sqrt(F.col("var_adj_ctrl") / n_c + F.col("var_adj_treat") / n_t)
    out = pairs.withColumns(
        {
            "diff": F.when(ok, F.col("mean_y_ctrl") - F.col("mean_y_treat")),
            "se": F.when(ok & (se > 0), se),
            "diff_adj": F.when(ok, F.col("mean_adj_ctrl") - F.col("mean_adj_treat")),
            "se_adj": F.when(ok & (se_adj > 0), se_adj),
        }
    )
    out = out.withColumns(
        {
            "p_value": two_sided_p(safe_div(F.col("diff"), F.col("se"))),
            "z_adj": safe_div(F.col("diff_adj"), F.col("se_adj")),
        }
    )
    return out.withColumns(
        {
            "p_value_adj": two_sided_p("z_adj"),
            "ci_lo_adj": F.col("diff_adj") - za * F.col("se_adj"),
            "ci_hi_adj": F.col("diff_adj") + za * F.col("se_adj"),
            "variance_reduction": F.when(
                F.col("se") > 0, 1 - (F.col("se_adj") * F.col("se_adj")) / (F.col("se") * F.col("se"))
            ),
            "significant_adj": two_sided_p("z_adj") < alpha,
        }
    )
