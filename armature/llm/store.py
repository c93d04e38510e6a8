"""Intermediate tables of a job, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from armature.plans.workspace import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and the result no longer depends on row order or on task
    retries upstream.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
