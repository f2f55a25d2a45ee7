"""Named input tables.

The job reads eight tables. Each is a Parquet dataset `<folder>/<name>.parquet`; any other
source (JDBC, Hive) can be passed to the operators as a DataFrame with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES: tuple[str, ...] = (
    "sample_lines",    # path, seq, line: one row per line of a per-tag day file
    "day_archives",    # path, content: one zip of tag files per equipment-day
    "tag_catalog",     # code, tag_id, tag_desc
    "equipment",       # code, plant_id
    "op_runs",         # run_id, code, op_start, op_end, op_hour
    "rule_sets",       # set_id, plant_id, purpose, doc, issued_at
    "prior_episodes",  # run_id, rule_id, start_time, end_time: stored episode rows
    "prior_summary",   # run_id, rule_id, duration, occur_pct: stored summary rows
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, name))
