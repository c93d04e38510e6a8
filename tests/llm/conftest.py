"""Python workers find the package wherever the tests are started."""

import os

import pytest
from pyspark import SparkContext

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    SparkContext._active_spark_context.environment["PYTHONPATH"] = ROOT
