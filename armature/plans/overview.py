"""Figures across experiments and player groups: the dashboard cube and interacting experiments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import chi2_sf, safe_div, two_sided_p
from armature.operators import units as U
from armature.plans import common
from armature.plans.segments import PLAYER_PROFILE_CLEAN_SQL, clean_country, clean_platform
from armature.plans.sqlparts import UNITS_CTE, chi2_sf_sql, two_sided_p_sql
from armature.plans.workspace import run_dir
from armature.sources import replace_table

DIMENSIONS = ["platform", "country", "acquisition_channel"]
MEASURES = ["users", "known_1", "retained_1", "known_7", "retained_7", "known_rounds", "rounds"]


def dashboard_cube(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Additive figures per experiment and arm for every subset of platform, country and channel.

    Units are first added up per full combination of the dimensions; the
    subtotals come from those few rows. The result is written as a table, which
    is what the dashboard tool loads, and read back.
    """
    out_dir = out_dir or run_dir(spark, "dashboard_cube")
    profile = common.tables(spark, root).players.select(
        "userid", clean_platform(F.col("platform")).alias("platform"), clean_country(F.col("country")).alias("country"),
        "acquisition_channel",
    )

    def total(flag: str):
        return F.coalesce(F.sum(flag), F.lit(0)).cast("long")

    finest = common.clean_units(spark, root).join(profile, "userid", "left").groupBy("experiment_id", "arm", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("retention_1_flag").alias("known_1"),
        total("retention_1_flag").alias("retained_1"),
        F.count("retention_7_flag").alias("known_7"),
        total("retention_7_flag").alias("retained_7"),
        F.count("sum_gamerounds").alias("known_rounds"),
        total("sum_gamerounds").alias("rounds"),
    )
    subsets = [[d for i, d in enumerate(DIMENSIONS) if mask >> i & 1] for mask in range(8)]
    keys = ["experiment_id", "arm"]
    cube = finest.groupingSets([[F.col(c) for c in keys + s] for s in subsets], *keys, *DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("dims"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )
    path = os.path.join(out_dir, "cube")
    replace_table(cube.select(*keys, "dims", *DIMENSIONS, *MEASURES), path)
    return spark.read.parquet(path)


def experiment_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Whether an arm's effect on day-7 retention depends on the user's arm in another experiment.

    A user has one unit per experiment, so listing a user's units is bounded by
    the number of experiments. Pairs of units are counted per combination of
    arms at once; the tests run on those counts.
    """
    arms = common.tables(spark, root).experiment_arms
    one = arms.groupBy("experiment_id").agg(F.count_if("is_control").alias("n")).where("n = 1").select("experiment_id")
    roles = arms.join(one, "experiment_id").select("experiment_id", "arm", "is_control")
    units = common.clean_units(spark, root).where(F.col("userid").isNotNull()).join(roles, ["experiment_id", "arm"])
    unit = F.struct("experiment_id", "arm", "is_control", F.col("retention_7_flag").alias("flag"))
    users = units.groupBy("userid").agg(F.collect_list(unit).alias("units")).where(F.size("units") > 1)
    pairs = users.select("units", F.explode("units").alias("a")).select("a", F.explode("units").alias("b"))
    counts = pairs.where((F.col("a.experiment_id") != F.col("b.experiment_id")) & F.col("a.flag").isNotNull()).groupBy(
        F.col("a.experiment_id").alias("experiment_id"), F.col("a.arm").alias("arm"), F.col("a.is_control").alias("c"),
        F.col("b.experiment_id").alias("other_id"), F.col("b.arm").alias("other_arm"), F.col("b.is_control").alias("other_c"),
    ).agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("a.flag").alias("p"))

    # The counts of one pair of experiments are a handful: each treated cell finds its three controls among them.
    cell = F.struct("arm", "c", "other_arm", "other_c", "n", "p")
    grids = counts.groupBy("experiment_id", "other_id").agg(F.collect_list(cell).alias("cells"))
    treated = grids.select("*", F.explode("cells").alias("tt")).where("not tt.c and not tt.other_c")
    found = treated.select(
        "experiment_id", F.col("tt.arm").alias("arm"), "other_id", F.col("tt.other_arm").alias("other_arm"), "tt",
        F.expr("get(filter(cells, x -> x.c and x.other_c), 0)").alias("cc"),
        F.expr("get(filter(cells, x -> x.c and x.other_arm = tt.other_arm), 0)").alias("ct"),
        F.expr("get(filter(cells, x -> x.arm = tt.arm and x.other_c), 0)").alias("tc"),
    ).where("cc is not null and ct is not null and tc is not null")
    cells = ["cc", "ct", "tc", "tt"]
    n = {c: F.col(f"{c}.n") for c in cells}
    p = {c: F.col(f"{c}.p") for c in cells}
    users_n = sum(n.values())
    margins = (n["cc"] + n["ct"]) * (n["tc"] + n["tt"]) * (n["cc"] + n["tc"]) * (n["ct"] + n["tt"])
    out = found.withColumns({
        "users": users_n.cast("long"),
        "diff_in_ctrl": p["cc"] - p["tc"],
        "diff_in_treat": p["ct"] - p["tt"],
        "_se": F.sqrt(sum(p[c] * (1 - p[c]) / n[c] for c in cells)),
        "split_p": chi2_sf(safe_div(users_n * (n["cc"] * n["tt"] - n["ct"] * n["tc"]) ** 2, margins), F.lit(1)),
    })
    out = out.withColumn("interaction", F.col("diff_in_treat") - F.col("diff_in_ctrl"))
    out = out.withColumn("z", safe_div("interaction", "_se")).withColumn("p_value", two_sided_p("z"))
    # One family of tests: a few rows per pair of arms in the catalogue, whatever the number of users.
    tests, upward = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("p_value")
    downward = Window.partitionBy(F.lit(0)).orderBy(F.col("p_value").desc())
    up_to = F.count("p_value").over(upward.rangeBetween(Window.unboundedPreceding, 0))
    out = out.withColumn("_raw", F.count("p_value").over(tests) * F.col("p_value") / F.when(up_to > 0, up_to))
    least = F.min("_raw").over(downward.rangeBetween(Window.unboundedPreceding, 0))
    return out.withColumn("p_adj", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), least))).select(
        "experiment_id", "arm", "other_id", "other_arm", "users", "diff_in_ctrl", "diff_in_treat", "interaction",
        "z", "p_value", "p_adj", "split_p",
    )


# Reference SQL (DuckDB): independent statements of the results, used by the tests.

DASHBOARD_CUBE_SQL = f"""
WITH {UNITS_CTE},
profile AS ({PLAYER_PROFILE_CLEAN_SQL}),
u AS (SELECT u.*, p.platform, p.country, p.acquisition_channel FROM units u LEFT JOIN profile p ON u.userid = p.userid)
SELECT experiment_id, arm,
       concat_ws(',', CASE WHEN grouping(platform) = 0 THEN 'platform' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END) AS dims,
       platform, country, acquisition_channel, count(*) AS users,
       count(retention_1_flag) AS known_1, coalesce(sum(retention_1_flag), 0) AS retained_1,
       count(retention_7_flag) AS known_7, coalesce(sum(retention_7_flag), 0) AS retained_7,
       count(sum_gamerounds) AS known_rounds, coalesce(sum(sum_gamerounds), 0) AS rounds
FROM u GROUP BY experiment_id, arm, CUBE (platform, country, acquisition_channel)"""

EXPERIMENT_INTERACTIONS_SQL = f"""
WITH {UNITS_CTE},
one AS (SELECT experiment_id FROM experiment_arms GROUP BY 1 HAVING count(*) FILTER (WHERE is_control) = 1),
a AS (SELECT * FROM experiment_arms WHERE experiment_id IN (SELECT experiment_id FROM one)),
frame AS (
  SELECT t.experiment_id, t.arm, c.arm AS ctrl, o.experiment_id AS other_id, o.arm AS other_arm, oc.arm AS other_ctrl
  FROM a t JOIN a c ON c.experiment_id = t.experiment_id AND c.is_control AND NOT t.is_control
  JOIN a o ON o.experiment_id <> t.experiment_id AND NOT o.is_control
  JOIN a oc ON oc.experiment_id = o.experiment_id AND oc.is_control),
u AS (
  SELECT f.*, x.arm = f.arm AS i, y.arm = f.other_arm AS j, x.retention_7_flag AS flag
  FROM frame f JOIN units x ON x.experiment_id = f.experiment_id AND x.arm IN (f.arm, f.ctrl) AND x.retention_7_flag IS NOT NULL
  JOIN units y ON y.experiment_id = f.other_id AND y.userid = x.userid AND y.arm IN (f.other_arm, f.other_ctrl)),
g AS (
  SELECT experiment_id, arm, other_id, other_arm, count(*) AS users,
         count(*) FILTER (WHERE NOT i AND NOT j) AS n00, avg(flag) FILTER (WHERE NOT i AND NOT j) AS p00,
         count(*) FILTER (WHERE NOT i AND j) AS n01, avg(flag) FILTER (WHERE NOT i AND j) AS p01,
         count(*) FILTER (WHERE i AND NOT j) AS n10, avg(flag) FILTER (WHERE i AND NOT j) AS p10,
         count(*) FILTER (WHERE i AND j) AS n11, avg(flag) FILTER (WHERE i AND j) AS p11
  FROM u GROUP BY ALL HAVING n00 > 0 AND n01 > 0 AND n10 > 0 AND n11 > 0),
t AS (
  SELECT *, p00 - p10 AS diff_in_ctrl, p01 - p11 AS diff_in_treat, p01 - p11 - p00 + p10 AS interaction,
         sqrt(p00 * (1 - p00) / n00 + p01 * (1 - p01) / n01 + p10 * (1 - p10) / n10 + p11 * (1 - p11) / n11) AS se,
         power(CAST(n00 AS DOUBLE) * n11 - CAST(n01 AS DOUBLE) * n10, 2) * users
           / (CAST(n00 + n01 AS DOUBLE) * (n10 + n11) * (n00 + n10) * (n01 + n11)) AS chi2 FROM g),
z AS (SELECT *, interaction / nullif(se, 0) AS z FROM t),
p AS (SELECT *, {two_sided_p_sql('z')} AS p_value FROM z),
r AS (SELECT *, count(p_value) OVER () * p_value / (SELECT count(*) FROM p q WHERE q.p_value <= p.p_value) AS raw FROM p)
SELECT experiment_id, arm, other_id, other_arm, users, diff_in_ctrl, diff_in_treat, interaction, z, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, (SELECT min(raw) FROM r q WHERE q.p_value >= r.p_value)) END AS p_adj,
       {chi2_sf_sql('chi2', '1')} AS split_p
FROM r"""
