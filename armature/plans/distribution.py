"""What the mean and the p-value hide: the risk of a launch, and effects across the distribution of rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.functions import safe_div
from armature.operators.units import single_control_frame
from armature.plans import common
from armature.plans.sqlparts import UNITS_CTE
from armature.plans.workspace import stored

Z = 1.959964
MONTHLY_USERS = 1_000_000
STEPS = 2_000


def posterior_risk(pairs: DataFrame, steps: int = STEPS) -> DataFrame:
    """``pairs`` with ``prob_worse`` and ``expected_loss`` of launching the treatment.

    With a flat prior an arm's true rate has a Beta distribution. Both densities are
    evaluated at the same points, ``steps`` within ten standard deviations of either arm,
    and integrated by trapezoids: the probability that treatment is below control,
    and the mean of control minus treatment where that is positive. Each pair has a few
    thousand points, whatever the number of users.
    """
    key = ["experiment_id", "arm", "metric"]

    def mean(s: str, n: str) -> Column:
        return (F.col(s) + 1) / (F.col(n) + 2)

    def spread(s: str, n: str) -> Column:
        return 10 * F.sqrt(mean(s, n) * (1 - mean(s, n)) / (F.col(n) + 3))

    def points(s: str, n: str) -> Column:
        low, high = F.greatest(mean(s, n) - spread(s, n), F.lit(0.0)), F.least(mean(s, n) + spread(s, n), F.lit(1.0))
        return F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: low + (high - low) * k / steps)

    def density(s: str, n: str) -> Column:
        """In proportion to the Beta density, 1 at its peak; 0 log 0 counts as 0."""
        def part(count: Column, at: Column) -> Column:
            peak = F.when(count > 0, count * F.log(count / F.col(n))).otherwise(0.0)
            return F.when(count > 0, F.when(at > 0, count * F.log(at)).otherwise(float("-inf"))).otherwise(0.0) - peak

        return F.exp(part(F.col(s), F.col("x")) + part(F.col(n) - F.col(s), 1 - F.col("x")))

    grid = pairs.withColumn("x", F.explode(F.array_distinct(F.concat(points("s_ctrl", "n_ctrl"), points("s_treat", "n_treat")))))
    grid = grid.withColumns({"_c": density("s_ctrl", "n_ctrl"), "_t": density("s_treat", "n_treat")})
    order = Window.partitionBy(*key).orderBy("x")
    step = F.col("x") - F.lag("x").over(order)
    areas = grid.withColumns({"_dx": step, **{f"{c}_area": F.coalesce(step * (F.col(c) + F.lag(c).over(order)) / 2, F.lit(0.0)) for c in ("_c", "_t")}})
    whole = Window.partitionBy(*key)
    below = areas.withColumns({f"{c}_below": F.sum(f"{c}_area").over(order) / F.sum(f"{c}_area").over(whole) for c in ("_c", "_t")})

    def middle(value: Column) -> Column:
        return (value + F.lag(value).over(order)) / 2

    share = F.col("_c_below") - F.lag("_c_below").over(order)
    terms = below.withColumns({
        "_worse": share * middle(F.col("_t_below")),
        "_loss": F.col("_dx") * middle(F.col("_t_below") * (1 - F.col("_c_below"))),
    })
    risk = terms.groupBy(*key).agg(F.sum("_worse").alias("prob_worse"), F.sum("_loss").alias("expected_loss"))
    return pairs.join(risk, key)


def launch_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each treatment is worse than control, and how many retained users a launch costs on average.

    A p-value does not say either. The expected loss is small both when the
    treatment is hardly worse and when it is hardly ever worse.
    """
    arms = common.tables(spark, root).experiment_arms
    pairs = (
        common.primary_pairs(spark, root).where(F.col("metric").isin("retention_1", "retention_7"))
        .join(single_control_frame(arms).select("experiment_id", "arm"), ["experiment_id", "arm"], "left_semi")
        .select("experiment_id", "arm", "metric", *(F.col(c).cast("long").alias(c) for c in ("n_ctrl", "s_ctrl", "n_treat", "s_treat")))
    )
    return posterior_risk(stored(pairs, "primary-pairs")).withColumn("users_at_risk", MONTHLY_USERS * F.col("expected_loss"))


def decile_values(values: DataFrame, value: str) -> DataFrame:
    """Deciles 1 to 9 of ``value`` per experiment and arm, each with its standard error: ``value`` and ``se``.

    Rows are counted per distinct value, and a running count finds the value at any
    rank, so no task sorts users. The error comes from the two values
    that enclose the decile with 95% confidence, which needs no assumption
    about the distribution and does not notice extreme players.
    """
    arm = ["experiment_id", "arm"]
    counts = values.where(F.col(value).isNotNull()).groupBy(*arm, F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_k"))
    upto = F.sum("_k").over(Window.partitionBy(*arm).orderBy("_x"))
    counts = counts.withColumns({"_to": upto, "_n": F.sum("_k").over(Window.partitionBy(*arm))})

    def ranks(decile: int) -> list[Column]:
        n, q = F.col("_n"), decile / 10
        whole, spread = F.floor((n - 1) * decile / 10), Z * F.sqrt(n * (q * (1 - q)))
        found = {"below": 1 + whole, "above": F.least(2 + whole, n), "low": F.greatest(F.floor(n * decile / 10 - spread), F.lit(1)),
                 "high": F.least(F.ceil(n * decile / 10 + spread), n)}
        return [F.struct(F.lit(decile).alias("decile"), F.lit(name).alias("at"), rank.cast("long").alias("rank")) for name, rank in found.items()]

    wanted = F.filter(F.array(*[r for d in range(1, 10) for r in ranks(d)]),
                      lambda r: (r["rank"] <= F.col("_to")) & (r["rank"] > F.col("_to") - F.col("_k")))
    at = counts.select(*arm, "_n", "_x", F.inline(wanted)).groupBy(*arm, "_n", "decile").agg(
        *[F.max(F.when(F.col("at") == name, F.col("_x"))).alias(f"_{name}") for name in ("below", "above", "low", "high")])
    part = F.pmod((F.col("_n") - 1) * F.col("decile"), F.lit(10)) / 10
    return at.select(*arm, "decile", (F.col("_below") + part * (F.col("_above") - F.col("_below"))).alias("value"),
                     ((F.col("_high") - F.col("_low")) / (2 * Z)).alias("se"))


def rounds_quantile_effects(spark: SparkSession, root: str) -> DataFrame:
    """The difference in rounds played at each decile, with an interval.

    Shows whether a treatment acts on casual or on keen players, where the mean
    follows a few extreme ones.
    """
    deciles = stored(decile_values(common.clean_units(spark, root), "sum_gamerounds"), "deciles")
    control = deciles.select("experiment_id", F.col("arm").alias("control_arm"), "decile", F.col("value").alias("value_ctrl"), F.col("se").alias("_se"))
    half = Z * F.sqrt(F.pow("_se", F.lit(2)) + F.pow("se", F.lit(2)))
    diff = F.col("value_ctrl") - F.col("value_treat")
    return (
        deciles.withColumnRenamed("value", "value_treat")
        .join(single_control_frame(common.tables(spark, root).experiment_arms), ["experiment_id", "arm"])
        .join(control, ["experiment_id", "control_arm", "decile"])
        .select("experiment_id", "arm", "decile", "value_ctrl", "value_treat", diff.alias("diff"), (diff - half).alias("ci_lo"), (diff + half).alias("ci_hi"))
    )


# Reference SQL (DuckDB): an independent statement of the result, used by the tests.

ROUNDS_QUANTILE_EFFECTS_SQL = f"""
WITH {UNITS_CTE},
v AS (
  SELECT experiment_id, arm, list_sort(list(sum_gamerounds)) AS x, count(*) AS n,
         quantile_cont(CAST(sum_gamerounds AS DOUBLE), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
  FROM units WHERE sum_gamerounds IS NOT NULL GROUP BY ALL),
d AS (SELECT *, unnest(range(1, 10)) AS decile FROM v),
q AS (
  SELECT *, n * decile / 10 AS nq, {Z} * sqrt(n * (decile / 10) * (1 - decile / 10)) AS h, deciles[decile] AS value FROM d),
s AS (
  SELECT *, (x[least(n, CAST(ceil(nq + h) AS BIGINT))] - x[greatest(1, CAST(floor(nq - h) AS BIGINT))]) / (2 * {Z}) AS se FROM q)
SELECT t.experiment_id, t.arm, CAST(t.decile AS INT) AS decile, c.value AS value_ctrl, t.value AS value_treat, c.value - t.value AS diff,
       c.value - t.value - {Z} * sqrt(c.se ^ 2 + t.se ^ 2) AS ci_lo, c.value - t.value + {Z} * sqrt(c.se ^ 2 + t.se ^ 2) AS ci_hi
FROM s t JOIN experiment_arms a ON a.experiment_id = t.experiment_id AND a.arm = t.arm AND NOT a.is_control
JOIN experiment_arms k ON k.experiment_id = t.experiment_id AND k.is_control
JOIN s c ON c.experiment_id = k.experiment_id AND c.arm = k.arm AND c.decile = t.decile
WHERE (SELECT count(*) FROM experiment_arms o WHERE o.experiment_id = t.experiment_id AND o.is_control) = 1"""
