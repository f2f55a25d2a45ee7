"""The Spark jobs against the straightforward per-second version on whole test tables."""

from __future__ import annotations

import pytest

import bruteforce as bf
from dwellspark.plans import jobs


def spark_episodes(df, rule_col="rule_id", start="start_time", end="end_time"):
    return sorted((r.run_id, r.day, r[rule_col], int((r[start] - bf.EPOCH).total_seconds()),
                   int((r[end] - bf.EPOCH).total_seconds())) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_category_episodes(spark, request, which):
    folder = request.getfixturevalue(which)
    got = spark_episodes(jobs.category_episodes(spark, folder))
    assert got == bf.episodes(folder, "RS-MAIN")
    assert len(got) > 0


def test_ruleset_episodes_without_gate(spark, sf0001):
    df = jobs.ruleset_episodes(spark, sf0001)
    got = spark_episodes(df, rule_col="ctgr", start="start", end="end")
    expected = sorted(bf.episodes(sf0001, "RS-INIT", gated=False) + bf.episodes(sf0001, "RS-OP", gated=False))
    assert got == expected
    assert {r.ruleset for r in df.collect()} == {"init", "op"}


def test_episode_invariants(spark, sf0001):
    rows = jobs.dwell_episodes(spark, sf0001).collect()
    by_pair = {}
    for r in rows:
        assert r.duration == (r.end_time - r.start_time).total_seconds() + 1
        by_pair.setdefault((r.run_id, r.rule_id), []).append((r.start_time, r.end_time))
    for spans in by_pair.values():
        spans.sort()
        for (a0, a1), (b0, b1) in zip(spans, spans[1:]):
            assert a1 < b0, "episodes of one run and rule never overlap"


def test_result_ignores_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = spark_episodes(jobs.category_episodes(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == bf.episodes(sf0001, "RS-MAIN")


def test_prepare_frames(spark, sf0001):
    from dwellspark.plans import reports

    def num(v):
        return None if v is None else round(float(v), 9)

    got = set()
    for r in reports.prepare_frames(spark, sf0001).collect():
        got.add((r.run_id, r.day, int((r.ts - bf.EPOCH).total_seconds()),
                 *[num(r[s]) if s not in bf.TEXT else r[s] for s in bf.SIGNALS], tuple(r.signals)))
    expected = set()
    for (run_id, day), (seconds, values, signals) in bf.frames(sf0001).items():
        for i, t in enumerate(seconds):
            expected.add((run_id, day, t, *[num(values[s][i]) if s not in bf.TEXT else values[s][i]
                                            for s in bf.SIGNALS], tuple(signals)))
    assert len(got) > 100_000
    assert got == expected
