"""Episodes: maximal runs of consecutive flagged seconds, and dwell summaries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.functions.timecols import to_timestamp_ntz


def merge_intervals(intervals: DataFrame, keys: list[str], s: str = "s", e: str = "e") -> DataFrame:
    """Merge intervals of whole seconds that touch or overlap into maximal intervals.

    Input intervals of one key may overlap; a new island starts where an interval begins
    after every earlier one has ended. The window sorts each key once; the following
    aggregation reuses its partitioning, so the whole merge is a single shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(s, e)
    reach = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col(s) > reach + 1), 1).otherwise(0)
    island = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = intervals.withColumn("_new", starts).withColumn("_island", island)
    return (marked.groupBy(*keys, "_island")
            .agg(F.min(s).alias(s), F.max(e).alias(e))
            .drop("_island"))


def with_episode_columns(merged: DataFrame, keys: list[str]) -> DataFrame:
    """start_time, end_time (inclusive) and duration = end - start + 1 seconds."""
    return merged.select(*keys, to_timestamp_ntz("s").alias("start_time"),
                         to_timestamp_ntz("e").alias("end_time"),
                         (F.col("e") - F.col("s") + 1).cast("bigint").alias("duration"))


def episodes_by_row_order(flags: DataFrame, keys: list[str], order: str, flag: str,
                          time: str = "ts") -> DataFrame:
    """Episodes of an arbitrary flagged frame, where adjacency is row order, not time.

    This is the form for frames that are not gap-free: consecutive flagged rows in `order`
    form one episode, and duration is end - start + 1 seconds of the `time` column.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    rn_all = F.row_number().over(w)
    on = flags.withColumn("_rn", rn_all).where(F.col(flag))
    w_on = Window.partitionBy(*keys).orderBy(order)
    grouped = on.withColumn("_grp", F.col("_rn") - F.row_number().over(w_on))
    agg = grouped.groupBy(*keys, "_grp").agg(F.min(time).alias("start_time"),
                                             F.max(time).alias("end_time"))
    return agg.select(*keys, "start_time", "end_time",
                      (F.timestamp_diff("SECOND", "start_time", "end_time") + 1).cast("bigint")
                      .alias("duration"))


def occur_pct(duration: str, op_hour: str) -> F.Column:
    """Share of stored operating time: duration / (op_hour * 3600) * 100; NULL for 0 or NULL hours."""
    return F.try_divide(F.col(duration).cast("double"), F.col(op_hour) * 3600.0) * 100.0


def dwell_summary(episodes: DataFrame, runs: DataFrame, keys: tuple[str, ...] = ("run_id", "rule_id")) -> DataFrame:
    """Per run and rule: summed duration of distinct episodes and its share of op_hour."""
    distinct = episodes.select(*keys, "start_time", "end_time", "duration").distinct()
    sums = distinct.groupBy(*keys).agg(F.sum("duration").cast("bigint").alias("duration"))
    hours = runs.select("run_id", "op_hour")
    return (sums.join(hours, "run_id", "left")
            .select(*keys, "duration", occur_pct("duration", "op_hour").alias("occur_pct")))
