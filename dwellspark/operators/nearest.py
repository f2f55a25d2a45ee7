"""Nearest as-of join: for each row of one table, the row of another that is nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(left: DataFrame, right: DataFrame, keys: list[str], time: str, value: str, reach: int) -> DataFrame:
    """`left` with `value` of the nearest row of `right` (same keys, at most `reach` away), or NULL.

    `time` holds whole numbers. On a tie the earlier row counts. `right` has one row at most for the same
    keys and time, none of them NULL; rows of `left` with a NULL key or time find nothing.

    Both tables are put in one order and filled from either side, so that no pairs are formed. Time is
    cut into spans, and rows of `right` near a cut go to both sides of it: one busy key is spread over
    many tasks.
    """
    span = max(86_400, reach + 1)
    part, near, at = "_span", "_near", F.col(time)
    copies = F.array_distinct(F.array(*[F.floor((at + shift) / span) for shift in (-reach, 0, reach)]))
    found = right.select(*keys, time, F.explode(copies).alias(part), F.struct(at.alias("t"), F.col(value).alias("v")).alias(near))
    rows = left.withColumn(part, F.floor(at / span)).withColumn("_left", F.lit(True)).unionByName(found, allowMissingColumns=True)
    order = Window.partitionBy(*keys, part).orderBy(time, F.col(near).asc_nulls_last())
    before = F.last(near, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(near, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = rows.withColumn("_before", before).withColumn("_after", after).where("_left")
    back, ahead = at - F.col("_before.t"), F.col("_after.t") - at
    chosen = F.when(ahead.isNull() | (back <= ahead), F.struct(back.alias("far"), F.col("_before.v").alias("v"))) \
        .otherwise(F.struct(ahead.alias("far"), F.col("_after.v").alias("v")))
    return filled.withColumn(near, chosen).withColumn(value, F.when(F.col(f"{near}.far") <= reach, F.col(f"{near}.v"))) \
        .select(*left.columns, value)
