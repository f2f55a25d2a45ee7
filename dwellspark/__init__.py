"""Dwell-time analytics for process telemetry on Apache Spark.

Reads per-tag sensor day files and archives, aligns them on a one-second grid, evaluates
JSON threshold rules per run and day, and reports each condition's episodes and dwell time.
"""

__version__ = "0.1.0"
