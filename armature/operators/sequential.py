"""Always-valid sequential testing of a binary metric over daily batches.

The mixture sequential probability ratio test (Robbins, 1970; Johari,
Pekelis and Walsh, 2017) compares the two arms' rates after every batch.
With the difference estimate ``d``, its variance ``V`` and a normal mixing
distribution of scale ``tau`` on the true difference, the likelihood ratio is
``sqrt(V / (V + tau^2)) * exp(d^2 tau^2 / (2 V (V + tau^2)))``; the running
minimum of ``1 / ratio`` is a p-value that stays valid however often the
test is looked at.

The unit table as it stood at the end of each load day is never
materialised: each (unit, day with rows) yields the change of that unit's
contribution to its arm, and running sums of those changes give every day's
arm totals. Work and state grow with the rows, not with rows times days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions import two_sided_p, utc_date

KEY = ["experiment_id", "userid"]


def daily_unit_deltas(rows: DataFrame, metric: DataFrame) -> DataFrame:
    """Changes of (n, s) per experiment, arm and load day, with one marker row per day.

    ``rows`` are encoded result rows (``experiment_id, userid, loaded_at,
    arm, retention_1_flag, retention_7_flag, seen``); ``metric`` names the
    flag column (``retention_1`` or ``retention_7``) tested per experiment.
    A unit's state after a day follows the unit table's rule: its latest row
    wins (ties take the largest value), and it drops out once it has been
    seen under two arm labels. Marker rows (``arm`` NULL, zero change) keep
    every load day of the experiment in the grid.
    """
    m = rows.join(metric, "experiment_id").select(
        *KEY,
        "loaded_at",
        "seen",
        F.when(F.col("metric") == "retention_1", F.col("retention_1_flag"))
        .when(F.col("metric") == "retention_7", F.col("retention_7_flag"))
        .cast("long")
        .alias("y"),
        utc_date("loaded_at").alias("day"),
    )
    per_day = m.groupBy(*KEY, "day").agg(
        F.max(F.struct("loaded_at", "y")).alias("_last"),
        F.min("seen").alias("_lo"),
        F.max("seen").alias("_hi"),
    )
    running = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_day.select(
        *KEY,
        "day",
        F.col("_last.y").alias("y"),
        F.min("_lo").over(running).alias("lo"),
        F.max("_hi").over(running).alias("hi"),
    )
    clean = (F.col("lo") == F.col("hi")) & F.col("y").isNotNull()
    state = state.withColumns({"arm": F.when(clean, F.col("lo")), "y": F.when(clean, F.col("y"))})
    prev = Window.partitionBy(*KEY).orderBy("day")
    state = state.withColumns({"_parm": F.lag("arm").over(prev), "_py": F.lag("y").over(prev)})
    changes = F.array(
        F.struct(F.lit(None).cast("string").alias("arm"), F.lit(0).alias("dn"), F.lit(0).cast("long").alias("ds")),
        F.struct(F.col("arm"), F.lit(1).alias("dn"), F.col("y").alias("ds")),
        F.struct(F.col("_parm").alias("arm"), F.lit(-1).alias("dn"), (-F.col("_py")).alias("ds")),
    )
    d = state.select("experiment_id", "day", F.inline(changes)).where(
        F.col("arm").isNotNull() | (F.col("dn") == 0)
    )
    return d.groupBy("experiment_id", "arm", "day").agg(
        F.sum("dn").cast("long").alias("dn"), F.sum("ds").cast("long").alias("ds")
    )


def cumulative_arm_totals(deltas: DataFrame, arms: DataFrame) -> DataFrame:
    """``n`` and ``s`` per experiment, designed arm and load day, as they stood after that day."""
    days = deltas.select("experiment_id", "day").distinct()
    grid = days.join(arms.select("experiment_id", "arm").distinct(), "experiment_id")
    g = grid.join(deltas.where(F.col("arm").isNotNull()), ["experiment_id", "arm", "day"], "left")
    running = Window.partitionBy("experiment_id", "arm").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.select(
        "experiment_id",
        "arm",
        "day",
        F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("long").alias("n"),
        F.sum(F.coalesce("ds", F.lit(0))).over(running).cast("long").alias("s"),
    )


def msprt(totals: DataFrame, frame: DataFrame, tau: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Daily fixed-horizon z and always-valid p-value, control minus treatment.

    ``frame`` lists (experiment_id, arm, control_arm, metric); ``totals`` comes
    from :func:`cumulative_arm_totals`. Statistics are NULL while an arm has
    no units or the variance is 0; on such days the always-valid p-value
    keeps its previous value (1 before any evidence).
    """
    tau2 = float(tau) ** 2
    t = totals.select("experiment_id", "arm", "day", F.col("n").alias("n_treat"), F.col("s").alias("s_treat"))
    c = totals.select(
        "experiment_id", F.col("arm").alias("control_arm"), "day", F.col("n").alias("n_ctrl"), F.col("s").alias("s_ctrl")
    )
    j = frame.select("experiment_id", "arm", "control_arm", "metric").join(t, ["experiment_id", "arm"]).join(
        c, ["experiment_id", "control_arm", "day"], "left"
    )
    j = j.withColumn("n_ctrl", F.coalesce("n_ctrl", F.lit(0)))
    rc = F.when(F.col("n_ctrl") > 0, F.col("s_ctrl") / F.col("n_ctrl"))
    rt = F.when(F.col("n_treat") > 0, F.col("s_treat") / F.col("n_treat"))
    j = j.withColumns({"rate_ctrl": rc, "rate_treat": rt})
    var = (
        F.col("rate_ctrl") * (1 - F.col("rate_ctrl")) / F.col("n_ctrl")
        + F.col("rate_treat") * (1 - F.col("rate_treat")) / F.col("n_treat")
    )
    j = j.withColumns({"diff": F.col("rate_ctrl") - F.col("rate_treat"), "_v": F.when(var > 0, var)})
    v = F.col("_v")
    j = j.withColumns(
        {
            "z": F.col("diff") / F.sqrt(v),
            "log_lr": 0.5 * F.log(v / (v + tau2)) + F.col("diff") * F.col("diff") * tau2 / (2 * v * (v + tau2)),
        }
    )
    # before both arms have data there is no evidence: the p-value starts at 1
    j = j.withColumn(
        "_p", F.when(F.col("log_lr").isNull(), F.lit(1.0)).otherwise(F.exp(-F.greatest(F.col("log_lr"), F.lit(0.0))))
    )
    running = Window.partitionBy("experiment_id", "arm").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    j = j.withColumn("p_always_valid", F.min("_p").over(running))
    return j.select(
        "experiment_id",
        "arm",
        "metric",
        "day",
        "n_ctrl",
        "n_treat",
        "rate_ctrl",
        "rate_treat",
        "diff",
        "z",
        two_sided_p("z").alias("p_fixed"),
        "log_lr",
        "p_always_valid",
        (F.col("p_always_valid") < alpha).alias("stop"),
    )


def msprt_p_value(diff: float, var: float, tau: float) -> float:
    """One day's mixture-SPRT p-value (before the running minimum), for checks and notebooks."""
    tau2 = tau * tau
    log_lr = 0.5 * math.log(var / (var + tau2)) + diff * diff * tau2 / (2 * var * (var + tau2))
    return math.exp(-max(log_lr, 0.0))
