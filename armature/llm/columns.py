"""Names for helper columns next to a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes to begin no column of ``df``, whatever its case."""
    taken = [c.lower() for c in df.columns]
    name = f"_{name}"
    while any(c.startswith(name) for c in taken):
        name = f"_{name}"
    return name
