"""Readers for the input tables.

Catalogue tables (experiments, arms, metrics) carry no broadcast hint: Spark
broadcasts a join side when its measured size allows and shuffles it otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from armature.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).exposures``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` over all shuffle partitions before a row expansion.

    Adaptive execution sizes post-shuffle partitions by their bytes, so a
    compact frame of units can land in a single task; an expansion that
    follows (bootstrap replicates, A/A salts) would then multiply its rows
    inside that one task. A repartition to a fixed count is never coalesced,
    so the expanded work runs on every core of the cluster.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
