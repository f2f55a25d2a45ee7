"""Reports over the job's results against plain loops over whole test tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from dwellspark.plans import jobs, reports


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def same(found, expected) -> None:
    """Equal rows; numbers that are not whole may differ by rounding."""
    expected = sorted(expected, key=lambda r: str(tuple(x for x in r if not isinstance(x, float))))
    found = sorted(map(tuple, found.collect()), key=lambda r: str(tuple(x for x in r if not isinstance(x, float))))
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected):
        assert a == tuple(pytest.approx(x) if isinstance(x, float) else x for x in b)


def documents(folder):
    """Rule sets that parse, with the rules that have all they need."""
    needed = {"TD": {"tz1", "tz2", "pv"}, "TI": {"tz1", "tz2", "pv"}, "CWO": {"cw", "pv"}, "LLU": {"lv1", "lv2"}, "PLH": {"dpl1", "dpl2"}}
    for row in bf.read(folder, "rule_sets"):
        try:
            parsed = json.loads(row["doc"])
        except ValueError:
            continue
        if isinstance(parsed, dict) and all(isinstance(p, dict) for p in parsed.values()):
            rules = {}
            for rule, params in bf.rules_of(folder, row["set_id"]).items():
                phase, kind = rule.split("-")[0].split("_")
                must = needed[kind] | ({"amp1", "amp2"} if phase == "D" else {"ampsum", "amp"}) | ({"pv"} if rule.startswith("B_LLU") else set())
                if must <= {k for k, v in params.items() if v is not None}:
                    rules[rule] = params
            yield row, rules


def dwell(folder, rules):
    """{(run_id, rule_id): (episodes, seconds, share of the run's hours)}."""
    hours = {r["run_id"]: r["op_hour"] for r in bf.runs_meta(folder)}
    spans = defaultdict(set)
    for run_id, _, rule_id, start, end in bf.episodes(folder, "", rules=rules):
        spans[run_id, rule_id].add((start, end))
    out = {}
    for (run_id, rule_id), own in spans.items():
        seconds = sum(e - s + 1 for s, e in own)
        out[run_id, rule_id] = len(own), seconds, seconds / (hours[run_id] * 3600) * 100 if hours[run_id] else None
    return out


def test_comparison_and_routing_of_rule_sets(spark, sf0001):
    mains = [(row, dwell(sf0001, rules)) for row, rules in documents(sf0001) if row["purpose"] == "main"]
    same(jobs.ruleset_comparison(spark, sf0001),
         [(row["set_id"], *pair, *result) for row, found in mains for pair, result in found.items()])
    latest = {}
    for row, found in sorted(mains, key=lambda m: m[0]["issued_at"]):
        latest[row["plant_id"]] = row["set_id"], found
    routed = []
    for run in bf.runs_meta(sf0001):
        own = latest.get(run["plant_id"]) if run["plant_id"] else None
        set_id, found = own or (latest["P03"] if run["plant_no"] == 3 else (None, {}))
        routed += [(set_id, *pair, *result[1:]) for pair, result in found.items() if pair[0] == run["run_id"]]
    same(jobs.plant_routed_dwell(spark, sf0001), routed)
    plant4 = {r["run_id"] for r in bf.runs_meta(sf0001) if r["plant_no"] == 4}
    rules = next(rules for row, rules in documents(sf0001) if row["set_id"] == latest["P04"][0])
    found = [(r.run_id, r.day, r.rule_id, bf.secs(r.start_time), bf.secs(r.end_time)) for r in jobs.plant4_category_rules(spark, sf0001).collect()]
    assert sorted(found) == [e for e in bf.episodes(sf0001, "", rules=rules) if e[0] in plant4]


def test_flags_and_totals(spark, sf0001):
    flags = bf.flags(sf0001, "RS-MAIN")
    assert {(r.run_id, r.day, r.rule_id, bf.secs(r.ts)) for r in reports.flag_seconds(spark, sf0001).collect()} == {
        (*key, t) for key, times in flags.items() for t in times}
    assert rows(reports.active_rules(spark, sf0001)) == sorted(((*key, len(times)) for key, times in flags.items()), key=str)
    runs = {r["run_id"]: r for r in bf.runs_meta(sf0001)}
    days = defaultdict(list)
    for run_id, day, rule_id, start, end in bf.episodes(sf0001, "RS-MAIN"):
        days[runs[run_id]["plant_no"], day, rule_id.split("-")[0]].append((run_id, end - start + 1))
    same(jobs.daily_category_dwell(spark, sf0001), [
        (*key, len(own), sum(s for _, s in own), len({r for r, _ in own}), len({runs[r]["code"] for r, _ in own}))
        for key, own in days.items()])
    hours, totals = Counter(), defaultdict(list)
    for run in runs.values():
        hours[run["code"]] += (run["op_hour"] or 0.0) if run["op_end"] else 0.0
    for (run_id, rule_id), (_, seconds, _) in dwell(sf0001, bf.rules_of(sf0001, "RS-MAIN")).items():
        totals[runs[run_id]["code"], rule_id].append(seconds)
    same(jobs.equipment_rule_dwell(spark, sf0001), [
        (code, rule, len(own), sum(own), hours[code], sum(own) / (hours[code] * 3600) * 100 if hours[code] else None)
        for (code, rule), own in totals.items()])


def test_samples_and_their_quality(spark, sf0001):
    last, files, lines = {}, defaultdict(list), Counter()
    for plant, code, day, tag, seq, ts, raw, source in bf.resolved_samples(sf0001):
        files[plant, code, day, tag, source].append((seq, ts, raw))
    for row in bf.read(sf0001, "sample_lines"):
        lines[row["path"], bf.parse_line(row["line"]) is None] += 1
    paths = {path for path, _ in lines}
    assert rows(reports.dropped_lines(spark, sf0001)) == sorted(((p, lines[p, True] + lines[p, False], lines[p, True]) for p in paths), key=str)
    quality = {tuple(r)[:5]: tuple(r)[5:] for r in reports.sample_quality_report(spark, sf0001).collect()}
    for key, own in files.items():
        own.sort()
        for seq, ts, raw in own:
            last[*key[:4], ts] = raw, seq
        total, bad, kept, *rest = quality[key]
        assert total - bad == kept == len(own)
        assert rest == [len(own) - len({ts for _, ts, _ in own}), sum(r.startswith("System.__error") for _, _, r in own),
                        sum(r == "" for _, _, r in own), sum(b[1] < a[1] for a, b in zip(own, own[1:]))]
    assert all(quality[key][2] == 0 for key in quality.keys() - files.keys())
    found = {(r.plant_no, r.code, r.day, r.tag_id, r.ts): r.raw for r in reports.dedupe_samples(spark, sf0001).collect()}
    assert found == {key: raw for key, (raw, _) in last.items()}


def test_run_coverage(spark, sf0001):
    frames, missing = bf.frames(sf0001), Counter(r.run_id for r in reports.missing_days(spark, sf0001).collect())
    expected = []
    for run in bf.runs_meta(sf0001):
        if run["op_end"] and run["op_end"] >= run["op_start"]:
            own = [f for (run_id, _), f in frames.items() if run_id == run["run_id"]]
            seconds = int((run["op_end"] - run["op_start"]).total_seconds()) + 1
            covered = sum(len(times) for times, _, _ in own)
            gated = sum(not {"amp_sum", "valve", "current"} <= set(signals) for _, _, signals in own)
            expected.append((run["run_id"], run["code"], seconds, (run["op_end"].date() - run["op_start"].date()).days + 1,
                             missing[run["run_id"]], gated, covered, covered / seconds * 100))
    same(reports.run_coverage(spark, sf0001), expected)
