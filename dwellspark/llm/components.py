"""Connected components of a large graph, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, stage_cut


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with the lowest node it is connected to.

    Alternates two steps until nothing changes: every node links its higher neighbours to its
    lowest neighbour, then its lower neighbours. Each pass about halves the longest chain and
    never adds links. Returns node, component for every node that is linked to a lower one; all
    others are their own lowest.
    """
    pairs = stage_cut(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                      .where("high > low").distinct())
    state = None
    while (now := _digest(pairs)) != state:
        state = now
        both = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        pairs = both.where("other > node").join(dealt_anew(lowest), "node") \
            .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()
        lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = pairs.join(dealt_anew(lowest), "high").where("low > lowest").select("low", "lowest")
        pairs = stage_cut(lower.union(lowest).toDF("high", "low").distinct())
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _digest(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
