"""Hand-derived cases for the fill, the threshold rules, hunting and the file sources."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellspark.operators import hunting
from dwellspark.plans.context import DwellPlan
from dwellspark.sources import day_sources, metadata
from helpers import at, plan_for, samples_df, secs, zip_bytes


def frame_rows(plan: DwellPlan):
    return sorted(plan.frame().collect(), key=lambda r: r.ts)


class TestFill:
    """Dedupe, forward fill, zero before the first sample, bad readings, day end."""

    ROWS = [("current", 0, 0, "10"), ("current", 1, 2, "20"), ("current", 2, 2, "25"),
            ("current", 3, 6, "30"), ("temp1", 0, 1, "70"), ("temp1", 1, 3, "System.__error"),
            ("temp1", 2, 5, "73")]

    def test_frame(self, spark):
        plan = plan_for(spark, samples_df(spark, self.ROWS), [(1, 0, 100, 1.0)])
        got = [(secs(r.ts), r.current, r.temp1) for r in frame_rows(plan)]
        assert got == [(0, 10.0, 0.0), (1, 10.0, 70.0), (2, 25.0, 70.0), (3, 25.0, None),
                       (4, 25.0, None), (5, 25.0, 73.0)]

    def test_trim_keeps_opening_values(self, spark):
        plan = plan_for(spark, samples_df(spark, self.ROWS), [(1, 1, 4, 1.0)])
        got = [(secs(r.ts), r.current) for r in frame_rows(plan)]
        assert got == [(1, 10.0), (2, 25.0), (3, 25.0), (4, 25.0)]

    def test_absent_signal_is_null_and_not_listed(self, spark):
        plan = plan_for(spark, samples_df(spark, self.ROWS), [(1, 0, 100, 1.0)])
        rows = frame_rows(plan)
        assert all(r.amp_sum is None for r in rows)
        assert rows[0].signals == ["current", "temp1"]

    def test_nan_and_text_readings(self, spark):
        rows = [("current", 0, 0, "NaN"), ("current", 1, 1, "abc"), ("current", 2, 2, "7"),
                ("valve", 0, 0, "OPEN"), ("valve", 1, 1, "CLOSE"), ("valve", 2, 2, "ON"),
                ("level_l", 0, 0, "1.0"), ("level_l", 1, 2, "")]
        plan = plan_for(spark, samples_df(spark, rows), [(1, 0, 100, 1.0)])
        got = [(r.current, r.valve, r.level_l) for r in frame_rows(plan)]
        assert got == [(None, "ON", "1.0"), (None, "OFF", "1.0"), (7.0, "ON", None)]


# Threshold case: one row per second t = 0..9 of every rule signal.
F2 = [
    # t, amp_sum, current, valve, temp1, temp2, cw_cv, level_l, level_ll
    (0, 0, 5, "ON", 55, 70, 60, 0, 0),
    (1, 0, 5, "ON", 55, None, 50, 1, 0),
    (2, 0, 5, "OFF", 55, 70, 60, 1, 0),
    (3, 999, 5, "ON", None, 95, 0, 0, 0),
    (4, 999, 50, "ON", 55, 95, 0, 0, 0),
    (5, 1000, 100, "ON", 55, 70, 0, 0, 0),
    (6, 1000, 10, "ON", 55, 95, 0, 1, 1),
    (7, 1000, 5, "ON", 55, 95, 60, 0, 0),
    (8, 1000, 5, "OFF", 55, 70, 0, 0, 1),
    (9, 1000, 5, "ON", 55, 90, 0, 0, 1),
]
F2_COLS = ["amp_sum", "current", "valve", "temp1", "temp2", "cw_cv", "level_l", "level_ll"]
BASE = {"pv": "ON", "ampsum": 1000, "amp": 10}
F2_RULES = {
    "B_CWO-1": {**BASE, "cw": 50},
    "B_LLU-1": {**BASE, "lv1": 1, "lv2": 1},
    "B_TD-1": {**BASE, "tz1": 60, "tz2": 60},
    "B_TI-1": {**BASE, "tz1": 90, "tz2": 90},
    "D_TD-1": {"pv": "ON", "amp1": 50, "amp2": 100, "tz1": "60", "tz2": "60"},
    "D_TI-1": {"pv": "ON", "amp1": 50, "amp2": 100, "tz1": 90, "tz2": 90},
    "E_LLU-1": {"ampsum": 1000, "amp": 10, "lv1": 1, "lv2": 1},
    "E_TD-1": {**BASE, "tz1": 60, "tz2": 60},
    "E_TI-1": {**BASE, "tz1": 90, "tz2": 90},
    "X_FLOW-1": {"q": 3},
}
F2_EXPECTED = {
    "B_CWO-1": [(0, 0)], "B_LLU-1": [(1, 1)], "B_TD-1": [(0, 1)], "B_TI-1": [(3, 3)],
    "D_TD-1": [(4, 5)], "D_TI-1": [(4, 4)], "E_LLU-1": [(8, 9)], "E_TD-1": [(7, 7), (9, 9)],
    "E_TI-1": [(7, 7)],
}


def f2_samples(spark, drop=(), shift=0):
    rows = []
    for t, *vals in F2:
        for name, v in zip(F2_COLS, vals):
            if name in drop:
                continue
            raw = "" if v is None else str(v)
            rows.append((name, t, t + shift, raw))
    return samples_df(spark, rows)


def episodes_by_rule(plan, set_id="TEST"):
    out = {}
    for r in plan.episodes(plan.rules(set_id)).collect():
        out.setdefault(r.rule_id, []).append((secs(r.start_time), secs(r.end_time)))
    return {k: sorted(v) for k, v in out.items()}


class TestThresholdRules:
    def test_episodes(self, spark):
        plan = plan_for(spark, f2_samples(spark), [(1, 0, 9, 0.5)], F2_RULES,
                        signals=F2_COLS)
        assert episodes_by_rule(plan) == F2_EXPECTED

    def test_dwell(self, spark):
        from dwellspark.plans.jobs import summarize

        plan = plan_for(spark, f2_samples(spark), [(1, 0, 9, 0.5)], F2_RULES, signals=F2_COLS)
        _, summary = summarize(plan, plan.rules("TEST"))
        got = {r.rule_id: (r.duration, round(r.occur_pct, 6)) for r in summary.collect()}
        expected = {k: (sum(b - a + 1 for a, b in v), round(sum(b - a + 1 for a, b in v) / 1800 * 100, 6))
                    for k, v in F2_EXPECTED.items()}
        assert got == expected

    def test_missing_temp2_tag_disables_temperature_rules(self, spark):
        plan = plan_for(spark, f2_samples(spark, drop=("temp2",)), [(1, 0, 9, 0.5)], F2_RULES,
                        signals=F2_COLS)
        got = episodes_by_rule(plan)
        assert not any(k.endswith(("TD-1", "TI-1")) for k in got)
        assert got["E_LLU-1"] == [(8, 9)]

    def test_missing_valve_tag_fails_the_gate(self, spark):
        plan = plan_for(spark, f2_samples(spark, drop=("valve",)), [(1, 0, 9, 0.5)], F2_RULES,
                        signals=F2_COLS)
        assert episodes_by_rule(plan) == {}
        gate = plan.gate.collect()
        assert [(g.seconds, g.passes) for g in gate] == [(10, False)]

    def test_midnight_splits_episode(self, spark):
        # Shift so that midnight falls between t=4 and t=5.
        shift = 86400 - 5
        plan = plan_for(spark, f2_samples(spark, shift=shift), [(1, shift, shift + 9, 0.5)],
                        {"D_TD-1": F2_RULES["D_TD-1"]}, signals=F2_COLS)
        got = episodes_by_rule(plan)
        assert got["D_TD-1"] == [(shift + 4, shift + 4), (shift + 5, shift + 5)]


F3_T = [0, 30, 60, 90, 120, 150, 300, 330, 360]
F3_V = [10, 11, 20, 12, 30, 31, 32, 20, 40]


def kernel_hits(t, v, window, dpl2):
    pdf = pd.DataFrame({"run_id": 1, "day": [at(0).date()] * len(t), "set_id": "S", "rule_id": "R",
                        "t": t, "dp_level": v, "window_s": float(window), "dpl2": float(dpl2)})
    return list(hunting.hunting_hits_kernel(pdf)["t"])


class TestHunting:
    def test_hits(self):
        assert kernel_hits(F3_T, F3_V, 60, 5) == [60, 90, 120, 330]

    def test_constant_and_empty(self):
        assert kernel_hits([0, 10, 20], [5.0, 5.0, 5.0], 60, 1) == []
        assert kernel_hits([], [], 60, 1) == []
        assert kernel_hits([0], [1.0], 60, 1) == []

    def test_null_levels_are_skipped_in_the_baseline(self):
        assert kernel_hits([0, 10, 20, 30], [None, 1.0, 9.0, 0.0], 100, 5) == [20]

    def test_episodes_and_phase_split(self, spark):
        rows = []
        for i, (t, v) in enumerate(zip(F3_T, F3_V)):
            rows.append(("dp_level", i, t, str(v)))
        rows += [("amp_sum", 0, 0, "0"), ("current", 0, 0, "0"), ("valve", 0, 0, "ON")]
        rows += [("amp_sum", 1, 400, "0"), ("current", 1, 400, "0"), ("valve", 1, 400, "ON")]
        rules = {"B_PLH-1": {"ampsum": 100, "amp": 10, "dpl1": 1, "dpl2": 5}}
        plan = plan_for(spark, samples_df(spark, rows), [(1, 0, 400, 1.0)], rules)
        assert episodes_by_rule(plan) == {"B_PLH-1": [(60, 120), (330, 330)]}
        # Seconds 70 to 79 out of phase split the first episode.
        rows += [("current", 2, 70, "50"), ("current", 3, 80, "0")]
        plan = plan_for(spark, samples_df(spark, rows), [(1, 0, 400, 1.0)], rules)
        assert episodes_by_rule(plan) == {"B_PLH-1": [(60, 69), (80, 120), (330, 330)]}

    def test_sections(self, spark):
        hits = spark.createDataFrame([(1, at(0).date(), "S", "R", t) for t in (0, 100, 201)],
                                     hunting.HIT_SCHEMA)
        got = sorted((r.start_t, r.end_t, r.hits) for r in hunting.hunting_sections(hits).collect())
        assert got == [(0, 100, 2), (201, 201, 1)]


class TestSources:
    """Folders win over archives; archives use CRLF and may lack the final line end."""

    def test_folder_wins_and_missing_day(self, spark):
        lines = spark.createDataFrame([
            ("p03/101/20240101/T1.dat", 0, "2024-01-01 00:00:02,25"),
            ("p03/101/20240101/T1.dat", 1, "DATE,VALUE"),
        ], "path string, seq bigint, line string")
        archives = spark.createDataFrame([
            ("p03/101/20240101.zip", zip_bytes({"T1.dat": "2024-01-01 00:00:09,99\r\n"})),
            ("p03/101/20240102.zip", zip_bytes({"T1.dat": "2024-01-02 00:00:01,5\r\n\r\n"
                                                          "2024-01-02 00:00:03,6",
                                                "notes.txt": "x"})),
        ], "path string, content binary")
        got = sorted((str(r.day), r.seq, secs(r.ts) % 86400, r.raw, r.source)
                     for r in day_sources.resolve_day_sources(lines, archives).collect())
        assert got == [("2024-01-01", 0, 2, "25", "dir"),
                       ("2024-01-02", 0, 1, "5", "zip"), ("2024-01-02", 2, 3, "6", "zip")]

    def test_catalog(self, spark):
        # Tag names as an operator would type them, made up for the test.
        cat = spark.createDataFrame([
            ("101", "T1", "Cell 전류"), ("101", "T2", "액온도 1"), ("101", "T3", "양극 온도"),
            ("201", "T4", "전류"), ("101", "T5", "AmpSumm"), ("101", "T5", "CW_CV"),
            ("101", "T6", "액온도1"), ("101", "T2", "액온도 1"),
        ], "code string, tag_id string, tag_desc string")
        got = sorted((r.tag_id, r.signal) for r in metadata.tag_signal_map(cat).collect())
        assert got == [("T1", "current"), ("T6", "temp1")]
        issues = sorted((r.tag_id, r.tag_desc, r.copies, r.issue)
                        for r in metadata.catalog_issues(cat).collect())
        assert issues == [("T2", "액온도 1", 2, "shadowed"), ("T3", "양극 온도", 1, "excluded"),
                          ("T4", "전류", 1, "other_site"), ("T5", "AmpSumm", 1, "ambiguous"),
                          ("T5", "CW_CV", 1, "ambiguous")]

    def test_bad_archive_is_reported(self, spark):
        from dwellspark.sources import archives as arch

        df = spark.createDataFrame([("p03/101/20240101.zip", b"not a zip")], "path string, content binary")
        assert [r.path for r in arch.archive_failures(df).collect()] == ["p03/101/20240101.zip"]
        assert arch.ingest_tag_archives(df).count() == 0


@pytest.mark.parametrize("line,ok", [
    ("2024-03-04 00:01:20,0", True), ("2024-03-04 00:01:20.999,0", True),
    ("2024-02-30 10:00:00,1", False), ("2024-3-4 1:2:3,1", False), ("DATE,VALUE", False),
    ("#####", False), ("2024-03-04 00:01:20", False), ("2024-03-04T00:01:20,1", False),
])
def test_line_parsing(spark, line, ok):
    from dwellspark.sources.tag_files import ingest_tag_files

    df = spark.createDataFrame([("p03/101/20240304/T1.dat", 0, line)], "path string, seq bigint, line string")
    assert (ingest_tag_files(df).count() == 1) == ok


def test_raw_keeps_commas_and_blank(spark):
    from dwellspark.sources.tag_files import ingest_tag_files

    df = spark.createDataFrame([("p04/7/20240304/A.dat", 3, "2024-03-04 00:00:01,a,b"),
                                ("p04/7/20240304/A.dat", 4, "2024-03-04 00:00:02,")],
                               "path string, seq bigint, line string")
    got = sorted((r.plant_no, r.code, r.tag_id, r.seq, r.raw) for r in ingest_tag_files(df).collect())
    assert got == [(4, 7, "A", 3, "a,b"), (4, 7, "A", 4, "")]
    assert F is not None
