"""Models of day-7 retention trained with Spark MLlib.

Both models are distributed logistic regressions over unit rows joined to
player profiles: features are built with ``StringIndexer``/``OneHotEncoder``
and ``VectorAssembler`` and the fit runs as Spark jobs, so training scales
with the executors rather than with one machine.

* ``retention7_predictor``: probability of day-7 retention from rounds,
  day-1 retention, arm and profile, for covariate adjustment and targeting.
  A hash-based 20% holdout (MD5 of the user id) is never used for fitting.
  Of the profile, platform and acquisition channel are used; country,
  language and opt-in added noise without lifting holdout accuracy.
* ``heterogeneous_effect_model``: per-user treatment effect on day-7
  retention of established players. Activity before the assignment and the
  platform enter the model, alone and times the treatment, so predicting the
  same user with and without it gives a conditional effect.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions import encode_flag, hash_uniform
from armature.operators import units as U
from armature.plans import common
from armature.plans.segments import clean_country, clean_platform

CATEGORICAL = ["experiment", "arm_key", "platform", "channel"]
PRIOR = ["rounds_before", "active_days_before", "purchases_before", "days_unseen"]
#: Columns of the effect model: an intercept, each fact and whether it is missing, and the platform; then all times treatment.
FACTS = [f"fact_{i}" for i in range(2 * (2 * len(PRIOR) + 2))]
NUMERIC = ["log_rounds", "zero_rounds", "r1", "r1_missing", "rounds_missing"]


def unit_features(units: DataFrame, players: DataFrame) -> DataFrame:
    """Model features per unit: activity, day-1 retention, arm and profile."""
    prof = players.select(
        "userid",
        clean_platform(F.col("platform")).alias("platform"),
        clean_country(F.col("country")).alias("country"),
        F.col("acquisition_channel").alias("channel"),
        "language",
        F.col("marketing_opt_in").cast("string").alias("opt_in"),
    )
    u = units.join(prof, "userid", "left")
    rounds = F.col("sum_gamerounds")
    return u.select(
        *U.UNIT_COLUMNS,
        F.col("experiment_id").cast("string").alias("experiment"),
        F.concat_ws(":", F.col("experiment_id").cast("string"), F.col("arm")).alias("arm_key"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ("platform", "country", "channel", "language", "opt_in")],
        F.log1p(F.coalesce(rounds, F.lit(0)).cast("double")).alias("log_rounds"),
        (F.coalesce(rounds, F.lit(0)) == 0).cast("double").alias("zero_rounds"),
        F.coalesce(F.col("retention_1_flag"), F.lit(0)).cast("double").alias("r1"),
        F.col("retention_1_flag").isNull().cast("double").alias("r1_missing"),
        rounds.isNull().cast("double").alias("rounds_missing"),
    )


def _pipeline(categorical: list[str], numeric: list[str], reg: float = 0.05) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    idx = StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep")  # one pass for all columns
    enc = OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in categorical])
    cols = [f"{c}_vec" for c in categorical] + numeric
    asm = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    return Pipeline(stages=[idx, enc, asm, lr])


def holdout_flag(userid_col="userid"):
    """Units whose MD5-of-id draw is below 0.2 form the holdout."""
    return hash_uniform(F.col(userid_col).cast("string")) < 0.2


def retention7_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Probability of day-7 retention per unit, with the holdout flag."""
    t = common.tables(spark, root)
    units = common.stored_units(spark, root).where(F.col("retention_7_flag").isNotNull())
    feats = unit_features(units, t.players).withColumn("holdout", holdout_flag()).withColumn(
        "label", F.col("retention_7_flag").cast("double")
    )
    model = _pipeline(CATEGORICAL, NUMERIC).fit(feats.where(~F.col("holdout")))
    scored = model.transform(feats)
    return scored.select(
        "experiment_id", "userid", "holdout", vector_to_array("probability")[1].alias("p_retained")
    )


def _design(rows: DataFrame, treated: Column) -> DataFrame:
    """Facts known before assignment, then the same facts times the treatment: the second half is its effect."""
    known = [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")) for c in PRIOR]
    facts = [F.lit(1.0), *known, *[F.col(c).isNull().cast("double") for c in PRIOR], F.col("ios")]
    columns = dict(zip(FACTS, [*facts, *[x * treated.cast("double") for x in facts]], strict=True))
    return rows.withColumns(columns)


def retention_effects(results: DataFrame, platforms: DataFrame, reg: float = 0.002) -> DataFrame:
    """Day-7 retention with and without treatment for every row of ``results``.

    One logistic regression covers all experiments, each with coefficients of
    its own. Rows with a NULL flag and the holdout take no part in the fit but
    get a prediction. ``platforms`` has ``userid`` and ``platform``.
    """
    rows = results.join(platforms, "userid", "left").select(
        "experiment_id", "userid", "version", "holdout", *PRIOR,
        encode_flag("retention_7").alias("retained"),
        F.coalesce((F.col("platform") == "ios"), F.lit(False)).cast("double").alias("ios"),
        F.col("experiment_id").cast("string").alias("experiment"),
    )
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="experiment", outputCol="experiment_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="experiment_idx", outputCol="experiment_vec"),
        VectorAssembler(inputCols=FACTS, outputCol="facts"),
        Interaction(inputCols=["experiment_vec", "facts"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=reg, maxIter=100),
    ])
    known = rows.where("not holdout and retained is not null").withColumn("label", F.col("retained").cast("double"))
    model = pipeline.fit(_design(known, F.col("version") != "control"))
    keep = list(rows.columns)
    for name, treated in (("p_ctrl", False), ("p_treat", True)):
        scored = model.transform(_design(rows, F.lit(treated)))
        keep.append(name)
        rows = scored.withColumn(name, vector_to_array("probability")[1]).select(*keep)
    return rows.withColumn("effect", F.col("p_treat") - F.col("p_ctrl"))


def heterogeneous_effect_model(spark: SparkSession, root: str) -> DataFrame:
    """Each established player's expected gain in day-7 retention from the treatment.

    Only facts from before the assignment enter the model, as the treatment
    can't have changed those. ``holdout`` marks the fifth of users that the fit
    never saw, on which a launch rule such as "effect > 0" can be judged.
    """
    t = common.tables(spark, root)
    results = t.established_results.withColumn("holdout", holdout_flag())
    platforms = t.players.select("userid", clean_platform(F.col("platform")).alias("platform"))
    return retention_effects(results, platforms).select(
        "experiment_id", "userid", F.col("version").alias("arm"), "holdout", "p_ctrl", "p_treat", "effect"
    )
