"""From raw result exports to the unit table, and from units to counts.

``units`` has one row per (experiment, user): the user's arm, rounds played
and 0/1 retention flags. It is the input of every test. The reduction from
raw rows is a single hash aggregation keyed on (experiment, user) whose
aggregates are all decomposable maxima and a bounded set of arm labels, so
map-side partial aggregation absorbs repeated rows and hot keys before the
shuffle. The same reduction merges daily batches into an existing unit
table (see ``plans.upsert``): it is associative, commutative and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions import encode_flag, ratio_half_up
from armature.sources.schemas import UNITS as UNITS_SCHEMA

KEY = ("experiment_id", "userid")
METRIC_COLUMNS = {
    "retention_1": "retention_1_flag",
    "retention_7": "retention_7_flag",
    "sum_gamerounds": "sum_gamerounds",
}
UNIT_COLUMNS = ["experiment_id", "userid", "arm", "sum_gamerounds", "retention_1_flag", "retention_7_flag"]


def valid_result_rows(results: DataFrame, arms: DataFrame) -> DataFrame:
    """Raw rows whose ``version`` is exactly a designed arm label of the experiment."""
    designed = arms.select("experiment_id", F.col("arm").alias("version")).distinct()
    return results.join(designed, on=["experiment_id", "version"], how="left_semi")


def unknown_arm_rows(results: DataFrame, arms: DataFrame) -> DataFrame:
    """Raw rows whose label matches no designed arm (NULL included): the quarantine."""
    designed = arms.select("experiment_id", F.col("arm").alias("version")).distinct()
    cond = (results["experiment_id"] == designed["experiment_id"]) & (
        results["version"] == designed["version"]
    )
    return results.join(designed, on=cond, how="left_anti")


def encoded_rows(valid: DataFrame) -> DataFrame:
    """Encode valid raw rows into the mergeable row form.

    Columns: key, ``loaded_at``, unit values, and ``seen`` (the arm label the
    row testifies to). Negative rounds are treated as missing.
    """
    return valid.select(
        "experiment_id",
        "userid",
        "loaded_at",
        F.col("version").alias("arm"),
        F.when(F.col("sum_gamerounds") >= 0, F.col("sum_gamerounds")).alias("sum_gamerounds"),
        encode_flag("retention_1").alias("retention_1_flag"),
        encode_flag("retention_7").alias("retention_7_flag"),
        F.col("version").alias("seen"),
    )


def reduce_unit_rows(rows: DataFrame) -> DataFrame:
    """Reduce mergeable rows to one state row per (experiment, user).

    The latest ``loaded_at`` wins; among rows sharing it each column takes
    its largest non-NULL value (``max(struct(loaded_at, col))``). ``arms_seen``
    collects every arm label the key was ever seen under, so a contaminated
    key stays recognisable after later merges.
    """
    values = ["arm", "sum_gamerounds", "retention_1_flag", "retention_7_flag"]
    agg = rows.groupBy(*KEY).agg(
        F.max("loaded_at").alias("loaded_at"),
        *[F.max(F.struct("loaded_at", c)).alias(f"_{c}") for c in values],
        F.array_sort(F.collect_set("seen")).alias("arms_seen"),
    )
    return agg.select(
        *KEY, "loaded_at", *[F.col(f"_{c}")[c].alias(c) for c in values], "arms_seen"
    )


def state_as_rows(state: DataFrame) -> DataFrame:
    """Turn reduced state rows back into mergeable rows (one per seen label)."""
    return state.select(
        *KEY,
        "loaded_at",
        "arm",
        "sum_gamerounds",
        "retention_1_flag",
        "retention_7_flag",
        F.explode("arms_seen").alias("seen"),
    )


def units_from_state(state: DataFrame) -> DataFrame:
    """Clean units: keys seen under exactly one arm label."""
    return state.where(F.size("arms_seen") == 1).select(
        "experiment_id",
        "userid",
        "arm",
        F.col("sum_gamerounds").cast("long"),
        F.col("retention_1_flag").cast("tinyint"),
        F.col("retention_7_flag").cast("tinyint"),
    )


def contaminated_from_state(state: DataFrame) -> DataFrame:
    """Keys seen under several arm labels, with the labels."""
    return state.where(F.size("arms_seen") > 1).select(
        *KEY, F.array_join("arms_seen", ",").alias("belong_groups"), F.size("arms_seen").cast("long").alias("group_cnt"))


def clean_units(results: DataFrame, arms: DataFrame) -> DataFrame:
    """One clean unit row per (experiment, user) from a raw result export."""
    return units_from_state(reduce_unit_rows(encoded_rows(valid_result_rows(results, arms))))


def metric_counts(
    units: DataFrame,
    metrics: dict[str, str] | None = None,
    arm: str = "arm",
    by: Sequence[str] = ("experiment_id",),
) -> DataFrame:
    """Long-form ``n`` (non-NULL observations) and ``s`` (their sum) per group, arm and metric.

    One wide aggregation over the units (a partial aggregate per task, then a
    shuffle of a few rows per arm), reshaped afterwards with ``inline``.
    """
    metrics = metrics or METRIC_COLUMNS
    aggs = []
    for name, col in metrics.items():
        aggs += [F.count(col).alias(f"n__{name}"), F.sum(col).alias(f"s__{name}")]
    wide = units.groupBy(*by, arm).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(f"n__{name}").alias("n"),
                F.coalesce(F.col(f"s__{name}"), F.lit(0)).cast("long").alias("s"),
            )
            for name in metrics
        ]
    )
    return wide.select(*by, F.col(arm).alias("arm"), F.inline(rows))


def comparison_frame(arms: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Every (experiment, treatment arm[, metric]) with the experiment's control label.

    Built from the catalogue alone, so arms without units still get a row.
    """
    arm_cat = arms
    control = arm_cat.where(F.col("is_control")).select("experiment_id", F.col("arm").alias("control_arm"))
    treat = arm_cat.where(~F.col("is_control")).select("experiment_id", "arm")
    frame = treat.join(control, "experiment_id", "left")
    if metrics is not None:
        frame = frame.join(metrics.select("experiment_id", "metric", "kind", "role"), "experiment_id")
    return frame


def single_control_frame(arms: DataFrame) -> DataFrame:
    """Every (experiment, treatment arm) with its control, of experiments that have exactly one control."""
    controls = arms.where("is_control").groupBy("experiment_id").agg(
        F.count_distinct("arm").alias("_controls"), F.max("arm").alias("control_arm")).where("_controls = 1")
    return arms.where("not is_control").select("experiment_id", "arm").distinct().join(controls.drop("_controls"), "experiment_id")


def long_values(units: DataFrame, metrics: dict[str, str] | None = None) -> DataFrame:
    """Unit values in long form: experiment_id, arm, userid, metric, x (non-NULL)."""
    metrics = metrics or METRIC_COLUMNS
    rows = F.array(
        *[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("x")) for name, col in metrics.items()]
    )
    return units.select("experiment_id", "arm", "userid", F.inline(rows)).where(F.col("x").isNotNull())


def pair_arms(counts: DataFrame, arms: DataFrame, metrics: DataFrame) -> DataFrame:
    """Control beside each treatment arm, per experiment and configured metric.

    The frame of rows comes from the catalogue (every non-control arm times
    every metric of the experiment); counts are attached by key, and an arm
    without units gets n 0 and s 0. All inputs are small (one row per
    experiment, arm and metric), so the joins here never touch unit rows.
    """
    frame = comparison_frame(arms, metrics)
    c = counts.select(
        "experiment_id", F.col("arm").alias("_arm"), "metric", F.col("n").alias("_n"), F.col("s").alias("_s")
    )
    cc = c.withColumnsRenamed({"_arm": "control_arm", "_n": "n_ctrl", "_s": "s_ctrl"})
    ct = c.withColumnsRenamed({"_arm": "arm", "_n": "n_treat", "_s": "s_treat"})
    out = frame.join(cc, ["experiment_id", "control_arm", "metric"], "left").join(
        ct, ["experiment_id", "arm", "metric"], "left"
    )
    return out.select(
        "experiment_id",
        "arm",
        "metric",
        "kind",
        "role",
        "control_arm",
        F.coalesce("n_ctrl", F.lit(0)).cast("long").alias("n_ctrl"),
        F.coalesce("s_ctrl", F.lit(0)).cast("long").alias("s_ctrl"),
        F.coalesce("n_treat", F.lit(0)).cast("long").alias("n_treat"),
        F.coalesce("s_treat", F.lit(0)).cast("long").alias("s_treat"),
    )


def arm_summary(units: DataFrame, arm: str = "arm", by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Per-arm summary in the export format, ordered by group then arm.

    Rates are the mean of non-NULL flags rounded half up to 4 places and the
    mean rounds to 2 places, each rounded once from exact integers. ``units``
    has one row per key, so the user count is a plain count.
    """
    g = units.groupBy(*by, arm).agg(
        F.count("userid").alias("total_user_cnt"),
        F.sum("retention_1_flag").alias("_s1"),
        F.count("retention_1_flag").alias("_n1"),
        F.sum("retention_7_flag").alias("_s7"),
        F.count("retention_7_flag").alias("_n7"),
        F.sum("sum_gamerounds").alias("_sr"),
        F.count("sum_gamerounds").alias("_nr"),
    )
    return g.select(
        *by,
        F.col(arm).alias("experiment_group"),
        "total_user_cnt",
        ratio_half_up("_s1", "_n1", 4).alias("retention_1_rate"),
        ratio_half_up("_s7", "_n7", 4).alias("retention_7_rate"),
        ratio_half_up("_sr", "_nr", 2).alias("avg_gamerounds"),
        F.coalesce("_sr", F.lit(0)).cast("long").alias("total_gamerounds"),
    ).orderBy(*by, "experiment_group")
