"""Given frames, day-wise results and the analyses against plain loops."""

from __future__ import annotations

import random
from datetime import date
from statistics import mean

import pytest

import bruteforce as bf
from dwellspark.operators.nearest import nearest_in_time
from dwellspark.operators.sweeps import threshold_sweep
from dwellspark.sources.rule_sets import Rule, load_rule_set
from dwellspark.sources.tables import read_table
from helpers import at, secs

FRAME = ("run_id long, ts timestamp_ntz, amp_sum double, current double, valve string, temp1 double, temp2 double, "
         "cw_cv double, level_l string, level_ll string, dp_level double, signals array<string>")


def touched(folder, code, day):
    return {(r["run_id"], day) for r in bf.runs_meta(folder)
            if r["code"] == code and r["op_end"] and r["op_start"].date() <= day <= r["op_end"].date()}


def test_sweep_of_missing_and_exact_readings(spark):
    """Four seconds: both readings missing, one missing, equal to a threshold, beyond all thresholds."""
    rules = [Rule("S", name, {"pv": "ON", "amp1": "0", "amp2": "9", "tz1": "1", "tz2": "1"}) for name in ("D_TD-1", "D_TI-1")]
    readings = [(None, None), (0.3, None), (0.7, 0.7), (1e9, 1e9)]
    rows = [(1, date(2024, 1, 1), t, t, 5.0, 5.0, "ON", a, b, ["temp1", "temp2"]) for t, (a, b) in enumerate(readings)]
    segments = spark.createDataFrame(rows, "run_id long, day date, s long, e long, amp_sum double, current double, valve string, "
                                           "temp1 double, temp2 double, signals array<string>")
    found = {(r.rule_id, r.k): (r.runs, r.episodes, r.seconds) for r in threshold_sweep(segments, rules, 10, 10).collect()}
    assert [found["D_TD-1", k] for k in (3, 4, 7, 8, 9)] == [(0, 0, 0), (1, 1, 1), (1, 1, 1), (1, 1, 2), (1, 1, 2)]
    assert [found["D_TI-1", k] for k in (2, 3, 6, 7, 9)] == [(1, 1, 3), (1, 1, 2), (1, 1, 2), (1, 1, 1), (1, 1, 1)]


@pytest.mark.parametrize("reach", [0, 100, 200_000])
def test_nearest_row_in_time(spark, reach):
    draw = random.Random(reach)
    left = [(draw.randrange(3), draw.randrange(500_000), n) for n in range(400)] + [(7, 5, -1), (0, 86_399, -2), (0, 86_400, -3)]
    values = {(draw.randrange(3), draw.randrange(500_000)): float(n) for n in range(400)} | {(0, 86_400): 1.0, (8, 5): 0.0}
    right = [(*key, v) for key, v in (values | {(k, t): 5.0 for k, t, _ in left[:30]}).items()]
    left += [(None, 5, -4), (0, None, -5), left[0]]
    expected = []
    for key, t, n in left:
        near = [(abs(u - t), u, v) for k, u, v in right if k == key and t is not None and abs(u - t) <= reach]
        expected.append((key, t, n, min(near)[2] if near else None))
    found = nearest_in_time(spark.createDataFrame(left, "k int, t long, n int"), spark.createDataFrame(right, "k int, t long, v double"),
                            ["k"], "t", "v", reach)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
