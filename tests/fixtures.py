"""Small hand-made inputs with known answers.

All rows here are made up for the tests: a dirty one-experiment export, a
tiny unit table with ties and one extreme player, and the published two-arm
summary of the original analysis (44,700 / 45,489 players).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DIRTY_EXPORT = [
    (1, "control", 3, "False", "False"),
    (2, "control", 38, "True", "False"),
    (3, "treatment", 165, "True", "True"),
    (4, "treatment", 0, "true", "False"),
    (5, "control", 7, "True", None),
    (6, "control", 10, "True", "True"),
    (6, "treatment", 12, "False", "False"),
    (7, "treatment", 1, "False", "False"),
    (7, "treatment", 1, "False", "False"),
    (8, "control", 4, " True", "False"),
]


def dirty_export(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        DIRTY_EXPORT, "userid long, version string, sum_gamerounds long, retention_1 string, retention_7 string"
    )


def tiny_units(spark: SparkSession) -> DataFrame:
    """Control users 1-6 (one extreme at 5000 rounds), treatment users 7-12."""
    ctrl = zip(range(1, 7), [0, 3, 3, 10, 25, 5000], [0, 0, 1, 1, 1, 1], [0, 0, 0, 1, 1, 1])
    treat = zip(range(7, 13), [0, 1, 3, 8, 8, 12], [0, 0, 0, 1, 1, 1], [0, 0, 0, 0, 0, 1])
    rows = [(1, u, "control", r, f1, f7) for u, r, f1, f7 in ctrl] + [
        (1, u, "treatment", r, f1, f7) for u, r, f1, f7 in treat
    ]
    return spark.createDataFrame(
        rows,
        "experiment_id long, userid long, arm string, sum_gamerounds long, retention_1_flag tinyint, "
        "retention_7_flag tinyint",
    )


def two_arm_catalogue(spark: SparkSession, control: str = "control", treatment: str = "treatment"):
    arms = spark.createDataFrame(
        [(1, control, 0.5, True), (1, treatment, 0.5, False)],
        "experiment_id long, arm string, weight double, is_control boolean",
    )
    metrics = spark.createDataFrame(
        [(1, "retention_7", "binary", "primary"), (1, "retention_1", "binary", "secondary"),
         (1, "sum_gamerounds", "mean", "guardrail")],
        "experiment_id long, metric string, kind string, role string",
    )
    return arms, metrics


# The published per-arm summary: group, users, day-1 and day-7 rates, mean and total rounds.
PUBLISHED_SUMMARY = [
    ("gate_30", 44700, 0.4482, 0.1902, 52.46, 2344795),
    ("gate_40", 45489, 0.4423, 0.1820, 51.30, 2333530),
]


def pairs_frame(spark: SparkSession, rows) -> DataFrame:
    """rows: (metric, kind, role, n_ctrl, s_ctrl, n_treat, s_treat)."""
    data = [(1, "treatment", m, k, r, "control", nc, sc, nt, st) for m, k, r, nc, sc, nt, st in rows]
    return spark.createDataFrame(
        data,
        "experiment_id long, arm string, metric string, kind string, role string, control_arm string, "
        "n_ctrl long, s_ctrl long, n_treat long, s_treat long",
    )
