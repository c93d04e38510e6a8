"""Player profile cleaning and per-segment scorecards and sample-ratio checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import inference as I
from armature.operators import units as U
from armature.plans import common
from armature.plans.sqlparts import UNITS_CTE, two_sided_p_sql

BAD_COUNTRY = ("XX", "??")


def clean_country(c) -> F.Column:
    """Trimmed upper-case two-letter code; NULL for blanks, placeholders and other shapes."""
    v = F.upper(F.trim(c))
    return F.when(v.rlike("^[A-Z]{2}$") & ~v.isin(*BAD_COUNTRY), v)


def clean_platform(c) -> F.Column:
    """'android' or 'ios' (trimmed, lower-cased); NULL otherwise."""
    v = F.lower(F.trim(c))
    return F.when(v.isin("android", "ios"), v)


def player_profile_clean(spark: SparkSession, root: str) -> DataFrame:
    """One tidy profile row per player with standard country and platform codes."""
    p = common.tables(spark, root).players
    return p.withColumns({"country": clean_country(F.col("country")), "platform": clean_platform(F.col("platform"))})


def segment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard within each platform and each country segment.

    Units are joined to profiles once (a shuffle join on the user id; both
    sides have one row per user and experiment or user) and each unit is
    emitted once per segment type, so one aggregation counts every segment.
    """
    t = common.tables(spark, root)
    units = common.clean_units(spark, root)
    prof = t.players.select(
        "userid",
        F.lower(F.trim("platform")).alias("_platform"),
        F.upper(F.trim("country")).alias("_country"),
    )
    seg = units.join(prof, "userid", "left").select(
        *U.UNIT_COLUMNS,
        F.inline(
            F.array(
                F.struct(F.lit("platform").alias("segment_type"), F.col("_platform").alias("segment")),
                F.struct(F.lit("country").alias("segment_type"), F.col("_country").alias("segment")),
            )
        ),
    )
    by = ("experiment_id", "segment_type", "segment")
    counts = U.metric_counts(seg, by=by)
    present = counts.select(*by).distinct()
    frame = U.comparison_frame(t.experiment_arms, t.experiment_metrics).join(present, "experiment_id")
    # NULL segments are segments of their own: join with null-safe equality
    # on renamed copies of the keys.
    def side(prefix: str, arm_name: str, n: str, s_: str) -> DataFrame:
        return counts.select(
            *[F.col(b).alias(f"{prefix}{b}") for b in by],
            F.col("arm").alias(f"{prefix}{arm_name}"),
            F.col("metric").alias(f"{prefix}metric"),
            F.col("n").alias(n),
            F.col("s").alias(s_),
        )

    def match(prefix: str, arm_name: str):
        cols = [*by, "metric"]
        cond = [F.col(b).eqNullSafe(F.col(f"{prefix}{b}")) for b in cols]
        return cond + [F.col(arm_name) == F.col(f"{prefix}{arm_name}")]

    c = side("_c_", "control_arm", "n_ctrl", "s_ctrl")
    tr = side("_t_", "arm", "n_treat", "s_treat")
    j = frame.join(c, match("_c_", "control_arm"), "left").drop(*[x for x in c.columns if x.startswith("_c_")])
    j = j.join(tr, match("_t_", "arm"), "left").drop(*[x for x in tr.columns if x.startswith("_t_")])
    j = j.withColumns({k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in ("n_ctrl", "s_ctrl", "n_treat", "s_treat")})
    out = I.metric_scorecard(j, by=by[1:])
    return out.select(
        "experiment_id", "segment_type", "segment", "arm", "metric", "n_ctrl", "n_treat",
        "value_ctrl", "value_treat", "diff", "z", "p_value", "significant",
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

PLAYER_PROFILE_CLEAN_SQL = """
SELECT userid, install_ts,
       CASE WHEN regexp_full_match(upper(trim(country)), '[A-Z]{2}') AND upper(trim(country)) NOT IN ('XX', '??')
            THEN upper(trim(country)) END AS country,
       CASE WHEN lower(trim(platform)) IN ('android', 'ios') THEN lower(trim(platform)) END AS platform,
       device_model, acquisition_channel, language, marketing_opt_in, user_agent
FROM players"""

SEGMENT_SCORECARD_SQL = f"""
WITH {UNITS_CTE},
seg AS (
  SELECT u.*, 'platform' AS segment_type, lower(trim(p.platform)) AS segment
  FROM units u LEFT JOIN players p ON u.userid = p.userid
  UNION ALL
  SELECT u.*, 'country', upper(trim(p.country)) FROM units u LEFT JOIN players p ON u.userid = p.userid),
cnt AS (
  SELECT experiment_id, segment_type, segment, arm, 'retention_1' AS metric, count(retention_1_flag) AS n,
         coalesce(sum(retention_1_flag), 0) AS s FROM seg GROUP BY ALL
  UNION ALL
  SELECT experiment_id, segment_type, segment, arm, 'retention_7', count(retention_7_flag),
         coalesce(sum(retention_7_flag), 0) FROM seg GROUP BY ALL
  UNION ALL
  SELECT experiment_id, segment_type, segment, arm, 'sum_gamerounds', count(sum_gamerounds),
         coalesce(sum(sum_gamerounds), 0) FROM seg GROUP BY ALL),
present AS (SELECT DISTINCT experiment_id, segment_type, segment FROM seg),
frame AS (
  SELECT p.*, t.arm, c.arm AS carm, m.metric, m.kind
  FROM present p JOIN experiment_arms t ON t.experiment_id = p.experiment_id AND NOT t.is_control
  JOIN experiment_arms c ON c.experiment_id = p.experiment_id AND c.is_control
  JOIN experiment_metrics m ON m.experiment_id = p.experiment_id),
j AS (
  SELECT f.*, coalesce(cc.n, 0) AS n_ctrl, coalesce(cc.s, 0) AS s_ctrl, coalesce(ct.n, 0) AS n_treat,
         coalesce(ct.s, 0) AS s_treat
  FROM frame f
  LEFT JOIN cnt cc ON cc.experiment_id = f.experiment_id AND cc.segment_type = f.segment_type
    AND cc.segment IS NOT DISTINCT FROM f.segment AND cc.arm = f.carm AND cc.metric = f.metric
  LEFT JOIN cnt ct ON ct.experiment_id = f.experiment_id AND ct.segment_type = f.segment_type
    AND ct.segment IS NOT DISTINCT FROM f.segment AND ct.arm = f.arm AND ct.metric = f.metric),
v AS (SELECT *, s_ctrl / nullif(n_ctrl, 0) AS value_ctrl, s_treat / nullif(n_treat, 0) AS value_treat,
             (s_ctrl + s_treat) / nullif(n_ctrl + n_treat, 0) AS pooled FROM j),
z AS (SELECT *, value_ctrl - value_treat AS diff,
             CASE WHEN kind = 'binary' AND n_ctrl > 0 AND n_treat > 0 AND pooled > 0 AND pooled < 1
                  THEN (value_ctrl - value_treat) / sqrt(pooled * (1 - pooled) * (1 / n_ctrl + 1 / n_treat)) END AS z
      FROM v)
SELECT experiment_id, segment_type, segment, arm, metric, n_ctrl, n_treat, value_ctrl, value_treat, diff, z,
       {two_sided_p_sql('z')} AS p_value, {two_sided_p_sql('z')} < 0.05 AS significant
FROM z"""
