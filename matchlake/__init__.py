"""Match telemetry analytics on Spark.

The package turns replay files and their decoded event logs into clean typed
tables and computes per-match and career statistics (scoreboards, weapon
breakdowns, damage, half scores, reports) for many matches at once.

Subpackages:
    sources    reading the input tables, demo files, CSV and JSON exchange formats
    functions  column expressions (fingerprints, name parsing, JSON field access)
    operators  DataFrame -> DataFrame building blocks (events, combat, rounds, ...)
    plans      composed jobs over a folder of tables, the entry points users run
    streaming  Structured Streaming versions of ingest and live statistics
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
