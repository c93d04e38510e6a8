"""Where jobs write intermediate and output tables.

Jobs that persist tables (quarantines, unit tables, streaming state) write
under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared by all executors. Only a local-mode session without that setting
(a laptop or a test) falls back to a fresh temporary folder, and records it
in the session so later jobs reuse it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions if missing)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="armature-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "armature", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that several readers share the work.

    It also cuts the lineage, and Spark plans later joins from the size on disk.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
