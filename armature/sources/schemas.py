"""Declared schemas of the input tables.

Reading under a declared schema (rather than inferring one) keeps a job
stable when a file is empty or a column is entirely NULL, and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from pyspark.sql import types as T

_L, _S, _D, _TS, _B, _I = (
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
    T.IntegerType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXPERIMENTS = _schema(
    ("experiment_id", _L), ("exp_key", _S), ("description", _S), ("start_ts", _TS),
    ("end_ts", _TS), ("status", _S), ("salt", _S),
)
EXPERIMENT_ARMS = _schema(("experiment_id", _L), ("arm", _S), ("weight", _D), ("is_control", _B))
EXPERIMENT_METRICS = _schema(("experiment_id", _L), ("metric", _S), ("kind", _S), ("role", _S))
PLAYER_RESULTS = _schema(
    ("experiment_id", _L), ("userid", _L), ("version", _S), ("sum_gamerounds", _L),
    ("retention_1", _S), ("retention_7", _S), ("loaded_at", _TS),
)
EXPOSURES = _schema(
    ("exposure_id", _L), ("experiment_id", _L), ("userid", _L), ("arm", _S), ("exposed_ts", _TS),
    ("received_ts", _TS), ("source", _S), ("platform", _S), ("app_version", _S),
)
DEVICE = T.StructType(
    [T.StructField("os", _S, True), T.StructField("os_version", _S, True), T.StructField("model", _S, True)]
)
GAME_EVENTS = _schema(
    ("event_id", _L), ("userid", _L), ("event_type", _S), ("event_ts", _TS), ("received_ts", _TS),
    ("session_id", _L), ("level", _I), ("revenue_usd", _D), ("app_version", _S), ("device", DEVICE),
    ("active_experiments", T.ArrayType(_L, True)),
)
PLAYERS = _schema(
    ("userid", _L), ("install_ts", _TS), ("country", _S), ("platform", _S), ("device_model", _S),
    ("acquisition_channel", _S), ("language", _S), ("marketing_opt_in", _B), ("user_agent", _S),
)
ARM_REPORTS = _schema(
    ("experiment_key", _S), ("experiment_group", _S), ("total_user_cnt", _L),
    ("retention_1_rate", _D), ("retention_7_rate", _D), ("avg_gamerounds", _D),
    ("total_gamerounds", _L), ("exported_at", _TS),
)
ESTABLISHED_RESULTS = _schema(
    ("experiment_id", _L), ("userid", _L), ("version", _S), ("assigned_ts", _TS), ("rounds_before", _L),
    ("active_days_before", _I), ("purchases_before", _L), ("days_unseen", _I), ("retention_7", _S),
)
# The per-arm summary file: the arm summary columns without a catalogue key.
SUMMARY = _schema(
    ("experiment_group", _S), ("total_user_cnt", _L), ("retention_1_rate", _D),
    ("retention_7_rate", _D), ("avg_gamerounds", _D), ("total_gamerounds", _L),
)
# A single-experiment per-user export as CSV, flags kept as text.
UNIT_CSV = _schema(
    ("userid", _L), ("version", _S), ("sum_gamerounds", _L), ("retention_1", _S), ("retention_7", _S),
)
UNITS = _schema(
    ("experiment_id", _L), ("userid", _L), ("arm", _S), ("sum_gamerounds", _L),
    ("retention_1_flag", T.ByteType()), ("retention_7_flag", T.ByteType()),
)

TABLES = {
    "experiments": EXPERIMENTS,
    "experiment_arms": EXPERIMENT_ARMS,
    "experiment_metrics": EXPERIMENT_METRICS,
    "player_results": PLAYER_RESULTS,
    "exposures": EXPOSURES,
    "game_events": GAME_EVENTS,
    "players": PLAYERS,
    "arm_reports": ARM_REPORTS,
    "established_results": ESTABLISHED_RESULTS,
}
