"""Compare a Spark result with the rows of a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "experiments", "experiment_arms", "experiment_metrics", "player_results", "exposures",
    "game_events", "players", "arm_reports",
]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=True).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ in ("int", "float")), round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, root: str, rel: float = 1e-7) -> list[str]:
    """Differences between a Spark DataFrame and the reference rows (empty when equal)."""
    cols, ref = duckdb_rows(sql, root)
    mine_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in mine_cols]:
        return [f"columns differ: {mine_cols} vs {cols}"]
    mine = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    if len(mine) != len(ref):
        problems.append(f"row count {len(mine)} vs {len(ref)}")
    mine.sort(key=_key)
    ref.sort(key=_key)
    for a, b in zip(mine, ref):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {a}\n  ref   {b}")
            if len(problems) > 5:
                break
    return problems
