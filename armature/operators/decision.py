"""Launch decisions and the report tables built from a scorecard.

The rule, per experiment and treatment arm: the result is ``invalid`` when
the sample ratio fails (or cannot be computed) or the primary test is
undefined; otherwise the arm launches only if the primary metric is not
significantly worse than control and no guardrail loses more than the
tolerated share. Higher is better for every metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.functions import safe_div

PAIR = ["experiment_id", "arm"]


def launch_decision(scorecard: DataFrame, srm: DataFrame, guardrail_tolerance: float = 0.05) -> DataFrame:
    """One decision row per experiment and treatment arm.

    ``srm`` has ``experiment_id`` and ``status``. The scorecard is small (a
    few rows per arm), so the aggregation and the join run on tiny frames.
    """
    role = F.col("role")
    sig = F.coalesce(F.col("significant"), F.lit(False))
    g = scorecard.groupBy(*PAIR).agg(
        F.max(F.when(role == "primary", F.col("metric"))).alias("primary_metric"),
        F.max(F.when(role == "primary", F.col("diff"))).alias("primary_diff"),
        F.max(F.when(role == "primary", F.col("p_value"))).alias("primary_p_value"),
        F.bool_and(F.when(role == "primary", ~(sig & (F.col("diff") > 0)))).alias("primary_ok"),
        F.coalesce(
            F.bool_and(
                F.when(
                    role == "guardrail",
                    F.coalesce(F.col("lift") >= -guardrail_tolerance, F.lit(False)),
                )
            ),
            F.lit(True),
        ).alias("guardrail_ok"),
    )
    s = srm.select("experiment_id", F.col("status").alias("srm_status"), F.col("p_value").alias("srm_p"))
    out = g.join(s, "experiment_id", "left")
    decision = (
        F.when(
            F.col("srm_status").isNull()
            | (F.col("srm_status") == "srm")
            | F.col("primary_p_value").isNull(),
            F.lit("invalid"),
        )
        .when(F.col("primary_ok") & F.col("guardrail_ok"), F.lit("launch"))
        .otherwise(F.lit("keep_control"))
    )
    return out.withColumn("decision", decision)


def report_panels(shares: DataFrame, counts: DataFrame, srm: DataFrame, scorecard: DataFrame) -> DataFrame:
    """The numbers behind the readout charts, as tidy rows.

    Panels: ``arm_size`` (units per designed arm, with the SRM p-value), one
    panel per metric (arm means, with each treatment's p-value) and
    ``primary_interval`` (the primary difference with its interval).
    """
    sizes = shares.join(srm.select("experiment_id", F.col("p_value").alias("_srm_p")), "experiment_id", "left")
    arm_size = sizes.select(
        "experiment_id",
        F.lit("arm_size").alias("panel"),
        F.col("arm").alias("series"),
        F.col("n").cast("double").alias("value"),
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
        F.col("_srm_p").alias("p_value"),
    )
    metrics = F.explode(F.array(*[F.lit(m) for m in ("retention_1", "retention_7", "sum_gamerounds")]))
    frame = shares.select("experiment_id", "arm", metrics.alias("metric"))
    means = frame.join(counts, ["experiment_id", "arm", "metric"], "left").join(
        scorecard.select("experiment_id", "arm", "metric", F.col("p_value").alias("_p")),
        ["experiment_id", "arm", "metric"],
        "left",
    )
    metric_rows = means.select(
        "experiment_id",
        F.col("metric").alias("panel"),
        F.col("arm").alias("series"),
        safe_div("s", "n").alias("value"),
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
        F.col("_p").alias("p_value"),
    )
    interval = scorecard.where(F.col("role") == "primary").select(
        "experiment_id",
        F.lit("primary_interval").alias("panel"),
        F.col("arm").alias("series"),
        F.col("diff").alias("value"),
        F.col("ci_lo").alias("lo"),
        F.col("ci_hi").alias("hi"),
        "p_value",
    )
    return arm_size.unionByName(metric_rows).unionByName(interval)


def _num(x: Column, decimals: int, signed: bool) -> Column:
    pattern = f"%{'+' if signed else ''}.{decimals}f"
    return F.when(x.isNull(), F.lit("NULL")).otherwise(F.format_string(pattern, F.bround(x, decimals)))


def decision_summary(experiments: DataFrame, scorecard: DataFrame, srm: DataFrame, decisions: DataFrame) -> DataFrame:
    """Eight text lines per experiment and treatment arm.

    Experiment key, test type, primary metric, SRM verdict, day-7 and day-1
    retention deltas in percentage points with p-values, the rounds delta and
    the decision. Numbers round half to even; a NULL prints as 'NULL'.
    """
    sc = scorecard
    wide = sc.groupBy(*PAIR).agg(
        F.max(F.when(F.col("role") == "primary", F.col("metric"))).alias("_primary"),
        *[
            F.max(F.when(F.col("metric") == m, F.struct(F.col("diff").alias("d"), F.col("p_value").alias("p")))).alias(
                f"_{m}"
            )
            for m in ("retention_7", "retention_1", "sum_gamerounds")
        ],
    )
    wide = (
        wide.join(experiments.select("experiment_id", "exp_key"), "experiment_id", "left")
        .join(srm.select("experiment_id", F.col("p_value").alias("_srm_p")), "experiment_id", "left")
        .join(decisions.select(*PAIR, "decision"), PAIR, "left")
    )
    srm_text = F.concat(
        F.when(F.col("_srm_p") >= 0.001, F.lit("PASS")).otherwise(F.lit("FAIL")),
        F.lit(" (p="),
        _num(F.col("_srm_p"), 4, False),
        F.lit(")"),
    )

    def delta(m: str, p_dec: int) -> Column:
        return F.concat(
            _num(F.col(f"_{m}")["d"] * 100, 3, True),
            F.lit(" pp (p="),
            _num(F.col(f"_{m}")["p"], p_dec, False),
            F.lit(")"),
        )

    lines = [
        ("Experiment", F.coalesce(F.col("exp_key"), F.lit("NULL"))),
        ("Test type", F.lit("Two-sided, alpha = 0.05")),
        ("Primary metric", F.coalesce(F.col("_primary"), F.lit("NULL"))),
        ("SRM check", srm_text),
        ("retention_7 delta", delta("retention_7", 6)),
        ("retention_1 delta", delta("retention_1", 4)),
        ("Rounds delta", F.concat(_num(F.col("_sum_gamerounds")["d"], 2, True), F.lit(" (no significance test)"))),
        ("Decision", F.coalesce(F.col("decision"), F.lit("NULL"))),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(item).alias("item"), text.alias("text"))
            for i, (item, text) in enumerate(lines)
        ]
    )
    return wide.select(*PAIR, F.inline(rows))
