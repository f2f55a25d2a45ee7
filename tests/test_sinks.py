"""Upsert-by-skip sinks: idempotent appends, first-episode mode and recovery after a stop."""

from __future__ import annotations

from collections import Counter

import pytest

from dwellspark.plans import jobs
from helpers import at


def table_rows(table):
    return Counter((r.run_id, r.rule_id, r.start_time, r.end_time) for r in table.read().collect())


@pytest.mark.parametrize("stop_at", ["episodes_staged", "episodes_committed", "summary_staged"])
def test_rerun_after_stop_equals_one_run(spark, sf0001, stop_at):
    targets = jobs.DwellTargets.seeded(spark, sf0001)
    jobs.run_dwell_job(spark, sf0001, targets)
    once = table_rows(targets.episodes)
    once_summary = Counter(tuple(r) for r in targets.summary.read().collect())
    again = jobs.rerun_after_stop(spark, sf0001, stop_at=stop_at)
    assert Counter((r.run_id, r.rule_id, r.start_time, r.end_time) for r in again.collect()) == once
    # A second uninterrupted run adds nothing to either table.
    jobs.run_dwell_job(spark, sf0001, targets)
    assert table_rows(targets.episodes) == once
    assert Counter(tuple(r) for r in targets.summary.read().collect()) == once_summary
