"""Physical plans: built-in expressions only, pruned scans, one pass over the export."""

import os
import re

import pytest

from armature.plans import adjusted, analysis, results


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scorecard_reads_the_export_once_and_prunes(spark, data_root):
    df = analysis.experiment_scorecard(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    # the counts feed both the control and the treatment side: one scan, one reused exchange
    assert final.count("player_results.parquet") == 1
    assert "ReusedExchange" in final


def test_audit_reads_only_needed_columns(spark, data_root):
    plan = _formatted(results.total_units(spark, os.path.join(data_root, "sf0.01")))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read == "experiment_id:bigint,userid:bigint"


@pytest.mark.parametrize("job", [adjusted.cuped_scorecard, adjusted.sequential_test], ids=lambda f: f.__name__)
def test_adjusted_jobs_read_each_large_table_once(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("player_results.parquet") == 1
    assert final.count("game_events.parquet") <= 1
    assert "CartesianProduct" not in final and "BroadcastNestedLoopJoin" not in final


@pytest.fixture
def low_skew_limits(spark):
    """Settings under which the heavy user of a small folder counts as skew, as at full size."""
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    }
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
