"""Column helpers for zone-less timestamps.

Inside operators time is whole epoch seconds (bigint), which keeps interval arithmetic
(`end - start + 1`, `t + 1`) exact and inside whole-stage codegen. Timestamps are
`timestamp_ntz` at the edges only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a `timestamp_ntz`, floored."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def epoch_seconds_ceil(ts: Column | str) -> Column:
    """Like `epoch_seconds` but rounds a fractional second up (for inclusive lower bounds)."""
    return F.timestamp_diff("SECOND", _epoch(), F.timestamp_add("MICROSECOND", F.lit(999999), _col(ts)))


def to_timestamp_ntz(seconds: Column | str) -> Column:
    """Epoch seconds back to a `timestamp_ntz`."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch())


def day_start_seconds(day: Column | str) -> Column:
    """Epoch seconds of midnight at the start of a `date`."""
    return F.timestamp_diff("SECOND", _epoch(), _col(day).cast("timestamp_ntz"))
