"""armature: A/B experiment analytics on Spark DataFrames.

The package turns per-user experiment exports, exposure logs and client
telemetry into audited unit tables, per-arm metrics, sample-ratio and power
checks, significance tests, robust guardrail comparisons and launch decisions.
Every operator is a DataFrame-to-DataFrame transformation built from Spark's
own expressions, so one job analyses all experiments, arms, metrics and
segments at once and scales with the cluster.

Layout:

- ``functions``: Column expressions (normal and chi-square tails, exact
  rounding, hash-based uniform draws, flag encoding, UTC dates).
- ``sources``: declared schemas, table readers, CSV and table sinks.
- ``operators``: the analytical building blocks.
- ``plans``: whole jobs over a folder of input tables, one per query.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
