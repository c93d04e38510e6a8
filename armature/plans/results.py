"""Jobs over the raw per-user result export: audits, the unit table, counts.

Each public function takes a Spark session and the folder holding the input
tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import quality as Q
from armature.operators import units as U
from armature.plans import common
from armature.plans.sqlparts import COUNTS_CTE, PAIRS_CTE, UNITS_CTE, flag_sql, half_up_sql
from armature.plans.workspace import run_dir, stored
from armature.sources import replace_table, write_summary


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """(experiment, user) keys that occur more than once in the raw export."""
    return Q.key_violations(common.tables(spark, root).player_results)


def value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per experiment and exact pair of raw retention texts."""
    return Q.value_profile(common.tables(spark, root).player_results)


def encode_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its two 0/1/NULL retention flags."""
    return Q.encode_flags(common.tables(spark, root).player_results)


def conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per experiment whose retention text fails to encode."""
    return Q.conversion_audit(common.tables(spark, root).player_results)


def contaminated_units(spark: SparkSession, root: str) -> DataFrame:
    """Users exported under two or more exact arm labels of one experiment."""
    return Q.contaminated_units(common.tables(spark, root).player_results)


def contamination_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of contaminated users per experiment (0 when clean)."""
    return Q.contamination_count(common.tables(spark, root).player_results)


def total_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per experiment in the raw export."""
    return Q.total_units(common.tables(spark, root).player_results)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per experiment, retention flag and flag value."""
    return Q.label_distribution(common.tables(spark, root).player_results)


def metric_range(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean rounds per experiment in the raw export."""
    return Q.metric_range(common.tables(spark, root).player_results)


def arm_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per experiment and label that match no designed arm."""
    t = common.tables(spark, root)
    return Q.arm_label_audit(t.player_results, t.experiment_arms)


def experiment_config_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue designs the analysis cannot use (weights, controls, primaries)."""
    t = common.tables(spark, root)
    arms = t.experiment_arms.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_arms"),
        F.sum("weight").alias("weight_sum"),
        F.count_if(F.col("is_control")).alias("n_controls"),
    )
    metrics = t.experiment_metrics.groupBy("experiment_id").agg(
        F.count_if(F.col("role") == "primary").alias("n_primary")
    )
    out = (
        t.experiments.select("experiment_id")
        .join(arms, "experiment_id", "left")
        .join(metrics, "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce("n_arms", F.lit(0)).cast("long").alias("n_arms"),
            F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
            F.coalesce("n_controls", F.lit(0)).cast("long").alias("n_controls"),
            F.coalesce("n_primary", F.lit(0)).cast("long").alias("n_primary"),
        )
    )
    valid = (
        (F.col("n_arms") >= 2)
        & (F.abs(F.col("weight_sum") - 1) <= 1e-9)
        & (F.col("n_controls") == 1)
        & (F.col("n_primary") == 1)
    )
    return out.withColumn("valid", valid)


def ingest_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load, validate and encode the raw export; publish one clean unit per key.

    Steps: read under the declared schema (flags as text); profile the raw
    flag values; count rows that fail to encode; quarantine rows with an
    unknown arm label; write the contaminated-user detail; replace the unit
    table, so a rerun over the same input leaves the same table. The returned
    frame reads the written unit table, which cuts the lineage. The export is
    reduced to one row per user once, for the contaminated users and the units alike.
    """
    out_dir = out_dir or run_dir(spark, "ingest_results")
    t = common.tables(spark, root)
    raw = t.player_results
    arms = t.experiment_arms
    profile_path = os.path.join(out_dir, "flag_profile")
    replace_table(Q.value_profile(raw), profile_path)
    replace_table(Q.failed_in_profile(spark.read.parquet(profile_path)), os.path.join(out_dir, "conversion_audit"))
    replace_table(U.unknown_arm_rows(raw, arms), os.path.join(out_dir, "quarantine_unknown_arm"))
    state = stored(U.reduce_unit_rows(U.encoded_rows(U.valid_result_rows(raw, arms))), "unit-state")
    replace_table(U.contaminated_from_state(state), os.path.join(out_dir, "contaminated_units"))
    units_path = os.path.join(out_dir, "units")
    replace_table(U.units_from_state(state), units_path, partition_by=("experiment_id",))
    return spark.read.schema(U.UNITS_SCHEMA).parquet(units_path).select(*U.UNIT_COLUMNS)


def metric_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long-form n and s per experiment, arm and metric over clean units."""
    return common.counts(spark, root)


def pair_arms(spark: SparkSession, root: str) -> DataFrame:
    """Control and each treatment arm side by side per metric."""
    return common.pairs(spark, root).select(
        "experiment_id", "arm", "metric", "n_ctrl", "s_ctrl", "n_treat", "s_treat"
    )


def arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-arm summary in the export format over clean units."""
    return U.arm_summary(common.clean_units(spark, root))


def daily_experiment_review(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily per-arm review: audits of the units, then the summary export.

    Writes the contaminated-user detail and count, distinct users, the label
    distribution, the rounds range and the arm summary as a CSV with a header,
    and returns the summary.
    """
    out_dir = out_dir or run_dir(spark, "daily_experiment_review")
    t = common.tables(spark, root)
    state = stored(U.reduce_unit_rows(U.encoded_rows(U.valid_result_rows(t.player_results, t.experiment_arms))), "unit-state")
    replace_table(U.contaminated_from_state(state), os.path.join(out_dir, "contaminated_units"))
    several = F.count_if(F.size("arms_seen") > 1).alias("cross_group_error_user_count")
    replace_table(state.groupBy("experiment_id").agg(several), os.path.join(out_dir, "contamination_count"))
    units_path = os.path.join(out_dir, "units")
    replace_table(U.units_from_state(state), units_path)
    units = spark.read.parquet(units_path)
    replace_table(Q.total_units(units), os.path.join(out_dir, "total_units"))
    labels = units.select(
        "experiment_id",
        "userid",
        F.inline(
            F.array(
                F.struct(F.lit("retention_1").alias("retention_type"), F.col("retention_1_flag").alias("retain_label")),
                F.struct(F.lit("retention_7").alias("retention_type"), F.col("retention_7_flag").alias("retain_label")),
            )
        ),
    )
    replace_table(
        labels.groupBy("experiment_id", "retention_type", "retain_label").agg(F.count_distinct("userid").alias("user_count")),
        os.path.join(out_dir, "label_distribution"),
    )
    replace_table(Q.metric_range(units), os.path.join(out_dir, "rounds_range"))
    summary = U.arm_summary(units)
    write_summary(summary, os.path.join(out_dir, "arm_summary_csv"))
    return summary


def results_batch_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate each daily batch of the export and count rows per reason.

    Reasons, first failing wins: unknown_experiment, null_userid,
    unknown_arm, bad_flag, bad_rounds, then 'repeat' for the second and later
    copies of an identical row within one batch; 'ok' otherwise. Rows without a
    designed arm label are quarantined with their reason. All others are merged into
    the unit table, which keeps an unusable flag or number of rounds as NULL; those
    that are not 'ok' are recorded in a table of their own.
    """
    from armature.plans.upsert import apply_batches, batch_counts, classify_batches

    out_dir = out_dir or run_dir(spark, "results_batch_validation")
    t = common.tables(spark, root)
    classified = classify_batches(t.player_results, t.experiments, t.experiment_arms)
    path = os.path.join(out_dir, "classified")
    replace_table(classified, path, partition_by=("reason",))
    rows = spark.read.parquet(path)
    rejected = F.col("reason").isin("unknown_experiment", "null_userid", "unknown_arm")
    replace_table(rows.where(rejected), os.path.join(out_dir, "quarantine"))
    replace_table(rows.where(~rejected & (F.col("reason") != "ok")), os.path.join(out_dir, "flawed"))
    # A repeated row has its first copy among those that are ok.
    merged = rows.where(~rejected & (F.col("reason") != "repeat")).drop("reason", "copies")
    snapshot = apply_batches(spark, merged, out_dir, at_once=True)
    if snapshot:
        replace_table(U.units_from_state(spark.read.parquet(snapshot)), os.path.join(out_dir, "units"))
    return batch_counts(rows)


# Reference SQL (DuckDB, tables visible under their own names): an independent
# statement of each job's result, compared with the Spark jobs in the tests.

KEY_VIOLATIONS_SQL = """
SELECT experiment_id, userid, count(*) AS row_count FROM player_results
GROUP BY experiment_id, userid HAVING count(*) > 1 OR userid IS NULL"""

VALUE_PROFILE_SQL = """
SELECT experiment_id, retention_1, retention_7, count(*) AS row_count FROM player_results
GROUP BY experiment_id, retention_1, retention_7"""

ENCODE_FLAGS_SQL = f"""
SELECT *, CAST({flag_sql('retention_1')} AS TINYINT) AS retention_1_flag,
       CAST({flag_sql('retention_7')} AS TINYINT) AS retention_7_flag
FROM player_results"""

CONVERSION_AUDIT_SQL = f"""
SELECT experiment_id,
       count(*) FILTER (WHERE {flag_sql('retention_1')} IS NULL OR {flag_sql('retention_7')} IS NULL) AS failed_rows
FROM player_results GROUP BY experiment_id"""

CONTAMINATED_UNITS_SQL = """
SELECT experiment_id, userid, string_agg(DISTINCT version, ',' ORDER BY version) AS belong_groups,
       count(DISTINCT version) AS group_cnt
FROM player_results WHERE version IS NOT NULL AND userid IS NOT NULL
GROUP BY experiment_id, userid HAVING count(DISTINCT version) > 1"""

CONTAMINATION_COUNT_SQL = """
WITH per_user AS (
  SELECT experiment_id, userid,
         count(DISTINCT CASE WHEN userid IS NOT NULL THEN version END) AS n_arms
  FROM player_results GROUP BY experiment_id, userid)
SELECT experiment_id, count(*) FILTER (WHERE n_arms > 1) AS cross_group_error_user_count
FROM per_user GROUP BY experiment_id"""

TOTAL_UNITS_SQL = """
SELECT experiment_id, count(DISTINCT userid) AS all_total_user FROM player_results GROUP BY experiment_id"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT experiment_id, 'retention_1' AS retention_type, CAST({flag_sql('retention_1')} AS TINYINT) AS retain_label,
       count(DISTINCT userid) AS user_count
FROM player_results GROUP BY ALL
UNION ALL
SELECT experiment_id, 'retention_7', CAST({flag_sql('retention_7')} AS TINYINT), count(DISTINCT userid)
FROM player_results GROUP BY ALL"""

METRIC_RANGE_SQL = """
SELECT experiment_id, min(sum_gamerounds) AS min_rounds, max(sum_gamerounds) AS max_rounds,
       CASE WHEN count(sum_gamerounds) > 0 THEN
         sign(sum(sum_gamerounds)) * CAST((2 * abs(CAST(sum(sum_gamerounds) AS HUGEINT)) * 100 + count(sum_gamerounds))
           // (2 * count(sum_gamerounds)) AS DOUBLE) / 100 END AS mean_rounds
FROM player_results GROUP BY experiment_id"""

ARM_LABEL_AUDIT_SQL = """
SELECT r.experiment_id, r.version, count(*) AS row_count
FROM player_results r
WHERE NOT EXISTS (SELECT 1 FROM experiment_arms a WHERE a.experiment_id = r.experiment_id AND a.arm = r.version)
GROUP BY r.experiment_id, r.version"""

EXPERIMENT_CONFIG_CHECK_SQL = """
WITH a AS (SELECT experiment_id, count(*) AS n_arms, sum(weight) AS weight_sum,
                  count(*) FILTER (WHERE is_control) AS n_controls
           FROM experiment_arms GROUP BY experiment_id),
     m AS (SELECT experiment_id, count(*) FILTER (WHERE role = 'primary') AS n_primary
           FROM experiment_metrics GROUP BY experiment_id)
SELECT e.experiment_id, coalesce(a.n_arms, 0) AS n_arms, coalesce(a.weight_sum, 0.0) AS weight_sum,
       coalesce(a.n_controls, 0) AS n_controls, coalesce(m.n_primary, 0) AS n_primary,
       coalesce(a.n_arms, 0) >= 2 AND abs(coalesce(a.weight_sum, 0.0) - 1) <= 1e-9
         AND coalesce(a.n_controls, 0) = 1 AND coalesce(m.n_primary, 0) = 1 AS valid
FROM experiments e LEFT JOIN a USING (experiment_id) LEFT JOIN m USING (experiment_id)"""

INGEST_RESULTS_SQL = f"""
WITH {UNITS_CTE}
SELECT experiment_id, userid, arm, sum_gamerounds, retention_1_flag, retention_7_flag FROM units"""

METRIC_COUNTS_SQL = f"""
WITH {COUNTS_CTE}
SELECT experiment_id, arm, metric, n, s FROM counts"""

PAIR_ARMS_SQL = f"""
WITH {PAIRS_CTE}
SELECT experiment_id, arm, metric, n_ctrl, s_ctrl, n_treat, s_treat FROM pairs"""

ARM_SUMMARY_SQL = f"""
WITH {UNITS_CTE}
SELECT experiment_id, arm AS experiment_group, count(DISTINCT userid) AS total_user_cnt,
       {half_up_sql('sum(retention_1_flag)', 'count(retention_1_flag)', 4)} AS retention_1_rate,
       {half_up_sql('sum(retention_7_flag)', 'count(retention_7_flag)', 4)} AS retention_7_rate,
       {half_up_sql('sum(sum_gamerounds)', 'count(sum_gamerounds)', 2)} AS avg_gamerounds,
       coalesce(sum(sum_gamerounds), 0) AS total_gamerounds
FROM units GROUP BY experiment_id, arm"""

RESULTS_BATCH_VALIDATION_SQL = f"""
WITH b AS (
  SELECT r.*, CAST(r.loaded_at AT TIME ZONE 'UTC' AS DATE) AS batch_day,
    CASE WHEN NOT EXISTS (SELECT 1 FROM experiments x WHERE x.experiment_id = r.experiment_id) THEN 'unknown_experiment'
         WHEN r.userid IS NULL THEN 'null_userid'
         WHEN NOT EXISTS (SELECT 1 FROM experiment_arms a WHERE a.experiment_id = r.experiment_id AND a.arm = r.version)
           THEN 'unknown_arm'
         WHEN {flag_sql('r.retention_1')} IS NULL OR {flag_sql('r.retention_7')} IS NULL THEN 'bad_flag'
         WHEN r.sum_gamerounds IS NULL OR r.sum_gamerounds < 0 THEN 'bad_rounds' END AS fail
  FROM player_results r),
n AS (
  SELECT *, row_number() OVER (PARTITION BY batch_day, experiment_id, userid, version, sum_gamerounds,
                                            retention_1, retention_7, loaded_at ORDER BY loaded_at) AS copy
  FROM b)
SELECT batch_day, coalesce(fail, CASE WHEN copy = 1 THEN 'ok' ELSE 'repeat' END) AS reason, count(*) AS rows
FROM n GROUP BY ALL"""

# The daily review returns the arm summary of the clean units.
DAILY_EXPERIMENT_REVIEW_SQL = ARM_SUMMARY_SQL
