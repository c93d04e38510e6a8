"""Shared fragments of the reference SQL that restates each job in DuckDB.

The reference SQL is an independent statement of what a job returns, written
directly from the definitions (not from the Spark plans), and the tests
compare the two. Tables are visible under their own names. Fragments:

* ``units_cte``: the clean unit table (valid labels, latest load wins, ties
  take the column maximum, contaminated users left out);
* ``erfc_sql``: the complementary error function as a DuckDB ``list_reduce``
  fold (DuckDB has no ``erf``);
* ``counted_exposures_cte`` and ``first_exposures_cte``: the exposure population;
* ``clean_events_cte``: telemetry with one row per event id.
"""

from __future__ import annotations


def flag_sql(col: str) -> str:
    return f"(CASE {col} WHEN 'True' THEN 1 WHEN 'False' THEN 0 END)"


UNITS_CTE = f"""
designed AS (SELECT DISTINCT experiment_id, arm FROM experiment_arms),
valid AS (
  SELECT r.* FROM player_results r
  JOIN designed d ON r.experiment_id = d.experiment_id AND r.version = d.arm),
keyed AS (
  SELECT experiment_id, userid, max(loaded_at) AS last_at, count(DISTINCT version) AS n_arms
  FROM valid GROUP BY experiment_id, userid),
units AS (
  SELECT v.experiment_id, v.userid, max(v.version) AS arm,
         max(CASE WHEN v.sum_gamerounds >= 0 THEN v.sum_gamerounds END) AS sum_gamerounds,
         CAST(max({flag_sql('v.retention_1')}) AS TINYINT) AS retention_1_flag,
         CAST(max({flag_sql('v.retention_7')}) AS TINYINT) AS retention_7_flag
  FROM valid v JOIN keyed k
    ON v.experiment_id = k.experiment_id AND v.userid = k.userid AND v.loaded_at = k.last_at
  WHERE k.n_arms = 1
  GROUP BY v.experiment_id, v.userid)"""


def erfc_sql(x: str) -> str:
    """erfc of a SQL expression (keep ``x`` a plain column to avoid recomputing it)."""
    t = f"abs({x})"
    series = f"list_reduce(range(60, 0, -1), lambda a, k: 1 + 2 * {t} * {t} * a / (2 * k + 1), CAST(1.0 AS DOUBLE))"
    fraction = f"list_reduce(range(60, 0, -1), lambda a, k: {t} + (k / 2) / a, CAST({t} AS DOUBLE))"
    upper = (
        f"(CASE WHEN {t} < 2 THEN 1 - 2 / sqrt(pi()) * {t} * exp(-{t} * {t}) * {series} "
        f"ELSE exp(-{t} * {t}) / (sqrt(pi()) * {fraction}) END)"
    )
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0 THEN {upper} ELSE 2 - {upper} END)"


def two_sided_p_sql(z: str) -> str:
    return erfc_sql(f"(abs({z}) / sqrt(2))")


def norm_sf_sql(z: str) -> str:
    return f"(0.5 * {erfc_sql(f'(({z}) / sqrt(2))')})"


def chi2_sf_sql(x: str, df: str) -> str:
    """Chi-square upper tail for 1 to 3 degrees of freedom (2 to 4 arms)."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {df} = 1 THEN {erfc_sql(f'sqrt({x} / 2)')} "
        f"WHEN {df} = 2 THEN exp(-{x} / 2) "
        f"WHEN {df} = 3 THEN {erfc_sql(f'sqrt({x} / 2)')} + sqrt(2 * {x} / pi()) * exp(-{x} / 2) END)"
    )


Z_975 = "1.959963984540054"
Z_80 = "0.8416212335729143"

COUNTED_EXPOSURES_CTE = """
counted AS (
  SELECT DISTINCT e.exposure_id, e.experiment_id, e.userid, e.arm, e.exposed_ts, e.platform
  FROM exposures e
  JOIN experiments x ON e.experiment_id = x.experiment_id
  WHERE e.userid IS NOT NULL AND e.exposed_ts >= x.start_ts
    AND EXISTS (SELECT 1 FROM experiment_arms a WHERE a.experiment_id = e.experiment_id AND a.arm = e.arm))"""

FIRST_EXPOSURES_CTE = COUNTED_EXPOSURES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, userid ORDER BY exposed_ts, exposure_id) AS rn,
         count(*) OVER (PARTITION BY experiment_id, userid) AS n_exposures
  FROM counted),
arm_counts AS (
  SELECT experiment_id, userid, count(DISTINCT arm) AS n_arms FROM counted GROUP BY experiment_id, userid),
first_exp AS (
  SELECT r.experiment_id, r.userid, r.arm, r.exposed_ts AS first_exposed_ts, r.exposure_id, r.platform,
         r.n_exposures, c.n_arms
  FROM ranked r JOIN arm_counts c ON r.experiment_id = c.experiment_id AND r.userid = c.userid
  WHERE r.rn = 1)"""

CLEAN_EVENTS_CTE = """
clean_events AS (
  SELECT event_id, userid, lower(trim(event_type)) AS event_type, event_ts, received_ts, session_id, level,
         revenue_usd, active_experiments,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn
        FROM game_events WHERE event_ts IS NOT NULL)
  WHERE rn = 1)"""


def half_up_sql(s: str, n: str, places: int) -> str:
    """Exact half-up rounding of a non-negative integer ratio."""
    k = 10**places
    return f"(CASE WHEN {n} > 0 THEN CAST(((2 * CAST({s} AS HUGEINT) * {k} + {n}) // (2 * {n})) AS DOUBLE) / {k} END)"


COUNTS_CTE = UNITS_CTE + """,
counts AS (
  SELECT experiment_id, arm, 'retention_1' AS metric, count(retention_1_flag) AS n,
         coalesce(sum(retention_1_flag), 0) AS s FROM units GROUP BY experiment_id, arm
  UNION ALL
  SELECT experiment_id, arm, 'retention_7', count(retention_7_flag), coalesce(sum(retention_7_flag), 0)
  FROM units GROUP BY experiment_id, arm
  UNION ALL
  SELECT experiment_id, arm, 'sum_gamerounds', count(sum_gamerounds), coalesce(sum(sum_gamerounds), 0)
  FROM units GROUP BY experiment_id, arm)"""

PAIRS_CTE = COUNTS_CTE + """,
frame AS (
  SELECT t.experiment_id, t.arm, c.arm AS control_arm, m.metric, m.kind, m.role
  FROM experiment_arms t
  JOIN experiment_metrics m ON t.experiment_id = m.experiment_id
  LEFT JOIN experiment_arms c ON c.experiment_id = t.experiment_id AND c.is_control
  WHERE NOT t.is_control),
pairs AS (
  SELECT f.*, coalesce(cc.n, 0) AS n_ctrl, coalesce(cc.s, 0) AS s_ctrl,
         coalesce(ct.n, 0) AS n_treat, coalesce(ct.s, 0) AS s_treat
  FROM frame f
  LEFT JOIN counts cc ON cc.experiment_id = f.experiment_id AND cc.arm = f.control_arm AND cc.metric = f.metric
  LEFT JOIN counts ct ON ct.experiment_id = f.experiment_id AND ct.arm = f.arm AND ct.metric = f.metric)"""

SCORECARD_CTE = PAIRS_CTE + f""",
sc0 AS (
  SELECT *, CAST(s_ctrl AS DOUBLE) / nullif(n_ctrl, 0) AS value_ctrl,
         CAST(s_treat AS DOUBLE) / nullif(n_treat, 0) AS value_treat,
         CAST(s_ctrl + s_treat AS DOUBLE) / nullif(n_ctrl + n_treat, 0) AS pooled
  FROM pairs),
sc1 AS (
  SELECT *, value_ctrl - value_treat AS diff,
         CASE WHEN kind = 'binary' AND n_ctrl > 0 AND n_treat > 0 AND pooled > 0 AND pooled < 1
              THEN (value_ctrl - value_treat) / sqrt(pooled * (1 - pooled) * (1.0 / n_ctrl + 1.0 / n_treat)) END AS z,
         CASE WHEN kind = 'binary' AND n_ctrl > 0 AND n_treat > 0
              THEN {Z_975} * sqrt(value_ctrl * (1 - value_ctrl) / n_ctrl + value_treat * (1 - value_treat) / n_treat)
              END AS half
  FROM sc0),
sc AS (
  SELECT experiment_id, arm, metric, kind, role, n_ctrl, CAST(s_ctrl AS DOUBLE) AS s_ctrl, n_treat,
         CAST(s_treat AS DOUBLE) AS s_treat, value_ctrl, value_treat, diff,
         diff / nullif(value_treat, 0) AS rel_diff, (value_treat - value_ctrl) / nullif(value_ctrl, 0) AS lift,
         z, {two_sided_p_sql('z')} AS p_value, diff - half AS ci_lo, diff + half AS ci_hi
  FROM sc1),
scorecard AS (
  SELECT *, p_value < 0.05 AS significant,
         CASE WHEN p_value < 0.05 AND diff > 0 THEN 'control'
              WHEN p_value < 0.05 AND diff < 0 THEN 'treatment' END AS winner
  FROM sc)"""

SHARES_PART = """,
sizes AS (SELECT experiment_id, arm, count(*) AS n FROM units GROUP BY experiment_id, arm),
shares AS (
  SELECT a.experiment_id, a.arm, a.weight, coalesce(s.n, 0) AS n,
         sum(coalesce(s.n, 0)) OVER (PARTITION BY a.experiment_id) AS total
  FROM experiment_arms a LEFT JOIN sizes s ON a.experiment_id = s.experiment_id AND a.arm = s.arm)"""

SRM_PART = f""",
srm0 AS (
  SELECT experiment_id, sum(total) / count(*) AS total, count(*) AS k,
         sum(power(n - total * weight, 2) / nullif(total * weight, 0)) AS chi2s
  FROM shares GROUP BY experiment_id),
srm AS (
  SELECT experiment_id, CASE WHEN total > 0 THEN chi2s END AS chi2,
         {chi2_sf_sql('(CASE WHEN total > 0 THEN chi2s END)', 'k - 1')} AS p_value
  FROM srm0)"""

SHARES_CTE = UNITS_CTE + SHARES_PART
SRM_CTE = SHARES_CTE + SRM_PART
SCORECARD_SRM_CTE = SCORECARD_CTE + SHARES_PART + SRM_PART

DECISION_CTE = SCORECARD_SRM_CTE + """,
dec0 AS (
  SELECT experiment_id, arm,
         max(metric) FILTER (WHERE role = 'primary') AS primary_metric,
         max(diff) FILTER (WHERE role = 'primary') AS primary_diff,
         max(p_value) FILTER (WHERE role = 'primary') AS primary_p_value,
         bool_and(NOT (coalesce(significant, false) AND diff > 0)) FILTER (WHERE role = 'primary') AS primary_ok,
         coalesce(bool_and(coalesce(lift >= -0.05, false)) FILTER (WHERE role = 'guardrail'), true) AS guardrail_ok
  FROM scorecard GROUP BY experiment_id, arm),
decisions AS (
  SELECT d.*, s.p_value AS srm_p,
         CASE WHEN s.p_value < 0.001 THEN 'srm' WHEN s.p_value < 0.05 THEN 'marginal'
              WHEN s.p_value IS NOT NULL THEN 'ok' END AS srm_status
  FROM dec0 d LEFT JOIN srm s ON d.experiment_id = s.experiment_id),
decided AS (
  SELECT *, CASE WHEN srm_status IS NULL OR srm_status = 'srm' OR primary_p_value IS NULL THEN 'invalid'
                 WHEN primary_ok AND guardrail_ok THEN 'launch' ELSE 'keep_control' END AS decision
  FROM decisions)"""
