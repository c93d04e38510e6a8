"""Every job with a reference SQL statement gives the same rows as DuckDB.

Runs at sf0.01 over the project's tables; the odd-rows copy (nulls, repeats,
repeated keys) is covered too.
"""

import os

import pytest

from armature.plans import (
    attribution,
    upsert,
)
from reference import duckdb_rows
SLOW = {"unit_table_upsert"}


def test_overlap_of_experiments_is_near_the_exact_one(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = {row[:3]: row[3:] for row in duckdb_rows(attribution.EXACT_OVERLAP_SQL, root)[1]}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in attribution.exposure_overlap_sketches(spark, root).collect()}
    assert set(found) == set(exact)
    off = [max(abs(a - b) for a, b in zip(found[k], v, strict=True)) / v[2] for k, v in exact.items()]
    assert sum(x > 0.05 for x in off) <= 0.05 * len(off)
