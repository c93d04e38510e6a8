"""Shared building blocks of the jobs: catalogue, units, counts, pairs, scorecard.

Each function takes a Spark session and the folder of input tables and
returns a lazy DataFrame; only ``stored_units`` runs a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import inference, units as U, validity
from armature.plans.workspace import stored
from armature.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def clean_units(spark: SparkSession, root: str) -> DataFrame:
    """One clean unit per (experiment, user) from the raw result export."""
    t = tables(spark, root)
    return U.clean_units(t.player_results, t.experiment_arms)


def stored_units(spark: SparkSession, root: str) -> DataFrame:
    """The clean units written once, for jobs that need them more than once."""
    return stored(clean_units(spark, root), "units")


def counts(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    units = units if units is not None else clean_units(spark, root)
    return U.metric_counts(units)


def pairs(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    t = tables(spark, root)
    return U.pair_arms(counts(spark, root, units), t.experiment_arms, t.experiment_metrics)


def scorecard(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    return inference.metric_scorecard(pairs(spark, root, units))


def primary_pairs(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    return pairs(spark, root, units).where(F.col("role") == "primary")


def arm_sizes(units: DataFrame) -> DataFrame:
    return units.groupBy("experiment_id", "arm").agg(F.count(F.lit(1)).alias("n"))


def shares(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    units = units if units is not None else clean_units(spark, root)
    return validity.arm_shares(arm_sizes(units), tables(spark, root).experiment_arms)


def srm(spark: SparkSession, root: str, units: DataFrame | None = None) -> DataFrame:
    return validity.srm_test(shares(spark, root, units))
