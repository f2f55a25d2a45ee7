"""Episode building: interval merging and the row-order form for frames with gaps."""

from __future__ import annotations

from dwellspark.operators import episodes as ep
from helpers import at, secs


def test_merge_touching_and_overlapping(spark):
    df = spark.createDataFrame([(1, "R", 0, 4), (1, "R", 5, 6), (1, "R", 3, 9), (1, "R", 11, 11),
                                (1, "S", 0, 0), (2, "R", 1, 2)],
                               "run_id bigint, rule_id string, s bigint, e bigint")
    got = sorted(tuple(r) for r in ep.merge_intervals(df, ["run_id", "rule_id"]).collect())
    assert got == [(1, "R", 0, 9), (1, "R", 11, 11), (1, "S", 0, 0), (2, "R", 1, 2)]


def test_row_order_episodes(spark):
    # Rows 0, 1, 5 and 6 seconds; adjacency is by row order, so 1 and 5 join one episode.
    rows = [(1, "R", at(0), True), (1, "R", at(1), True), (1, "R", at(5), True),
            (1, "R", at(6), False), (1, "R", at(7), True)]
    df = spark.createDataFrame(rows, "run_id bigint, rule_id string, ts timestamp_ntz, flag boolean")
    got = sorted((secs(r.start_time), secs(r.end_time), r.duration)
                 for r in ep.episodes_by_row_order(df, ["run_id", "rule_id"], "ts", "flag").collect())
    assert got == [(0, 5, 6), (7, 7, 1)]
