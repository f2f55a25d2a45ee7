"""Straightforward single-process version of the job, written from the definitions.

It parses lines and unzips archives in plain Python, fills a literal one-second frame per
run-day, evaluates each rule second by second and runs the quadratic nearest-point hunting
search. It is slow and only meant for small test tables, as an independent check of the
Spark jobs.
"""

from __future__ import annotations

import io
import json
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache

import pyarrow.parquet as pq

TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")
EPOCH = datetime(1970, 1, 1)
NAME_TO_SIGNAL = {"AmpSumm": "amp_sum", "전류": "current", "ProcValve": "valve", "액온도1": "temp1",
                  "액온도2": "temp2", "CW_CV": "cw_cv", "높이L": "level_l", "높이LL": "level_ll",
                  "차압식": "dp_level"}
SIGNALS = list(NAME_TO_SIGNAL.values())
TEXT = {"valve", "level_l", "level_ll"}
CATS = {"D_TD", "D_TI", "B_CWO", "B_LLU", "B_TD", "B_TI", "B_PLH", "E_TD", "E_TI", "E_LLU", "E_PLH"}


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def secs(ts: datetime) -> int:
    return int((ts - EPOCH).total_seconds() // 1)


def parse_line(line):
    if "," not in line:
        return None
    ts_text, raw = line.split(",", 1)
    if not TS_RE.match(ts_text):
        return None
    try:
        ts = datetime.strptime(ts_text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return ts, raw


def resolved_samples(folder):
    """(plant_no, code, day, tag_id, seq, ts, raw, source) rows."""
    out = []
    folder_days = set()
    for r in read(folder, "sample_lines"):
        parts = r["path"].split("/")
        key = (int(parts[0][2:]), int(parts[1]), datetime.strptime(parts[2], "%Y%m%d").date())
        folder_days.add(key)
        parsed = parse_line(r["line"])
        if parsed:
            out.append((*key, parts[3][:-4], r["seq"], parsed[0], parsed[1], "dir"))
    for r in read(folder, "day_archives"):
        parts = r["path"].split("/")
        key = (int(parts[0][2:]), int(parts[1]), datetime.strptime(parts[2][:8], "%Y%m%d").date())
        if key in folder_days:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]))
        except zipfile.BadZipFile:
            continue
        for name in zf.namelist():
            if not name.endswith(".dat"):
                continue
            text = zf.read(name).decode("utf-8", errors="replace")
            for seq, line in enumerate(re.split(r"\r?\n", text)):
                if line == "":
                    continue
                parsed = parse_line(line)
                if parsed:
                    out.append((*key, name[:-4], seq, parsed[0], parsed[1], "zip"))
    return out


def signal_map(folder):
    rows = set()
    for r in read(folder, "tag_catalog"):
        if not r["code"].startswith("1") or r["tag_desc"] is None:
            continue
        name = r["tag_desc"].replace(" ", "")
        if name.startswith("양극") or name in ("col1", "col2"):
            continue
        name = "ProcValve" if name == "col3" else name
        name = name.replace("Cell", "")
        if name == "전압''전압":
            continue
        rows.add((r["code"], r["tag_id"], name))
    per_tag = defaultdict(set)
    for code, tag, name in rows:
        per_tag[tag].add((code, name))
    unique = {tag: min(v) for tag, v in per_tag.items() if len({name for _, name in v}) == 1}
    best = {}
    for tag, (code, name) in unique.items():
        sig = NAME_TO_SIGNAL.get(name, name)
        key = (int(code), sig)
        if key not in best or tag > best[key]:
            best[key] = tag
    return {tag: sig for (code, sig), tag in best.items()}


def runs_meta(folder):
    eq = {r["code"]: r["plant_id"] for r in read(folder, "equipment")}
    out = []
    for r in read(folder, "op_runs"):
        if str(r["code"]) not in eq:
            continue
        plant = eq[str(r["code"])]
        out.append({**r, "plant_id": plant, "plant_no": 4 if plant == "P04" else 3})
    return out


def rules_of(folder, set_id):
    doc = next(r["doc"] for r in read(folder, "rule_sets") if r["set_id"] == set_id)
    rules = json.loads(doc)
    return {rid: {k: (None if v is None else str(v)) for k, v in p.items()}
            for rid, p in rules.items() if rid.split("-")[0] in CATS}


def typed(sig, raw):
    if raw in ("System.__error", ""):
        return None
    if sig == "valve":
        return {"OPEN": "ON", "CLOSE": "OFF"}.get(raw, raw)
    if sig in TEXT:
        return raw
    try:
        v = float(raw)
    except ValueError:
        return None
    return None if math.isnan(v) else v


@cache
def frames(folder, zero_fill=True):
    """{(run_id, day): (list of seconds, {signal: list of values}, sorted signals)}."""
    smap = signal_map(folder)
    dedup = {}
    for plant, code, day, tag, seq, ts, raw, _ in resolved_samples(folder):
        if tag not in smap:
            continue
        key = (plant, code, day, tag, secs(ts))
        if key not in dedup or seq > dedup[key][0]:
            dedup[key] = (seq, raw)
    per_day = defaultdict(lambda: defaultdict(dict))
    for (plant, code, day, tag, t), (seq, raw) in dedup.items():
        per_day[(plant, code, day)][tag][t] = raw
    out = {}
    runs = runs_meta(folder)
    for (plant, code, day), tags in per_day.items():
        start = min(min(v) for v in tags.values())
        end = min(max(v) for v in tags.values())
        by_signal = {smap[tag]: v for tag, v in tags.items() if smap[tag] in SIGNALS}
        for run in runs:
            if run["code"] != code or run["plant_no"] != plant or run["op_end"] is None:
                continue
            if not (run["op_start"].date() <= day <= run["op_end"].date()):
                continue
            lo = max(start, secs(run["op_start"]) + (1 if run["op_start"].microsecond else 0))
            hi = min(end, secs(run["op_end"]))
            if lo > hi:
                continue
            seconds = list(range(lo, hi + 1))
            values = {}
            for sig in SIGNALS:
                if sig not in by_signal:
                    values[sig] = [None] * len(seconds)
                    continue
                samples = sorted(by_signal[sig].items())
                zero = None if not zero_fill else "0" if sig in TEXT else 0.0
                col, j, cur = [], 0, zero
                first = True
                for t in seconds:
                    while j < len(samples) and samples[j][0] <= t:
                        cur = typed(sig, samples[j][1])
                        first = False
                        j += 1
                    col.append(cur if not first else zero)
                values[sig] = col
            out[(run["run_id"], day)] = (seconds, values, sorted(by_signal))
    return out


def _num(p, k):
    try:
        return float(p.get(k))
    except (TypeError, ValueError):
        return None


def _lt(a, b):
    return a is not None and b is not None and a < b


def _gt(a, b):
    return a is not None and b is not None and a > b


def _level(v, p):
    if v is None or p is None:
        return False
    try:
        x = float(v)
    except ValueError:
        return False
    return not math.isnan(x) and x == float(p)


def phase_of(cat, p, amp_sum, current):
    if cat.startswith("D"):
        return (current is not None and _num(p, "amp1") is not None and _num(p, "amp2") is not None
                and _num(p, "amp1") <= current <= _num(p, "amp2"))
    low = _lt(current, _num(p, "amp"))
    if cat.startswith("B"):
        return _lt(amp_sum, _num(p, "ampsum")) and low
    return amp_sum is not None and _num(p, "ampsum") is not None and amp_sum >= _num(p, "ampsum") and low


def near(ts, x):
    best = min(range(len(ts)), key=lambda i: (abs(ts[i] - x), i))
    return best


def hunting_hits(ts, vs, window, dpl2):
    n = len(ts)
    if n < 2:
        return []
    hits = []
    first = max(near(ts, ts[0] + window), 1)
    for e in range(first, n):
        s = near(ts, ts[e] - window)
        probe = vs[e - 1]
        base = [v for v in vs[s:e - 1] if v is not None]
        if probe is not None and base and abs(probe - min(base)) > dpl2:
            hits.append(ts[e - 1])
    return hits


def flagged(rid, p, seconds, v, signals):
    """The flagged times of one frame (any ascending times) under one rule."""
    cat = rid.split("-")[0]
    need = {"TD": ("temp1", "temp2"), "TI": ("temp1", "temp2"), "CWO": ("cw_cv",),
            "LLU": ("level_l", "level_ll"), "PLH": ("dp_level",)}[cat.split("_")[1]]
    if not all(s in signals for s in need):
        return set()
    got = set()
    phase_rows = []
    for i, t in enumerate(seconds):
        ph = phase_of(cat, p, v["amp_sum"][i], v["current"][i])
        if cat.endswith("PLH"):
            if ph:
                phase_rows.append(i)
            continue
        valve_ok = v["valve"][i] is not None and v["valve"][i] == p.get("pv")
        if cat in ("E_LLU",):
            valve_ok = True
        if cat.endswith("TD"):
            test = _lt(v["temp1"][i], _num(p, "tz1")) or _lt(v["temp2"][i], _num(p, "tz2"))
        elif cat.endswith("TI"):
            test = _gt(v["temp1"][i], _num(p, "tz1")) or _gt(v["temp2"][i], _num(p, "tz2"))
        elif cat.endswith("CWO"):
            test = _gt(v["cw_cv"][i], _num(p, "cw"))
        else:
            test = _level(v["level_l"][i], p.get("lv1")) or _level(v["level_ll"][i], p.get("lv2"))
        if ph and valve_ok and test:
            got.add(t)
    if cat.endswith("PLH") and phase_rows:
        cps, prev, first = [], None, True
        for i in phase_rows:
            val = v["dp_level"][i]
            if first or prev is None or val is None or val != prev:
                cps.append((seconds[i], val))
            prev, first = val, False
        hits = hunting_hits([c[0] for c in cps], [c[1] for c in cps],
                            _num(p, "dpl1") * 60, _num(p, "dpl2"))
        phase_set = {seconds[i] for i in phase_rows}
        sections, cur = [], None
        for h in hits:
            if cur and h - cur[1] <= 100:
                cur[1] = h
            else:
                cur = [h, h]
                sections.append(cur)
        for a, b in sections:
            got |= {t for t in phase_set if a <= t <= b}
    return got


def flags(folder, set_id, gated=True, rules=None):
    """{(run_id, day, rule_id): set of flagged seconds}."""
    rules = rules_of(folder, set_id) if rules is None else rules
    out = {}
    for (run_id, day), (seconds, v, signals) in frames(folder).items():
        if gated and not all(s in signals for s in ("amp_sum", "valve", "current")):
            continue
        for rid, p in rules.items():
            if got := flagged(rid, p, seconds, v, signals):
                out[(run_id, day, rid)] = got
    return out


def episodes(folder, set_id, gated=True, rules=None):
    """Sorted (run_id, day, rule_id, start_s, end_s) tuples."""
    out = []
    for (run_id, day, rid), got in flags(folder, set_id, gated, rules).items():
        ts = sorted(got)
        start = prev = ts[0]
        for t in ts[1:]:
            if t != prev + 1:
                out.append((run_id, day, rid, start, prev))
                start = t
            prev = t
        out.append((run_id, day, rid, start, prev))
    return sorted(out)


def to_ts(s: int) -> datetime:
    return EPOCH + timedelta(seconds=s)


def as_day(d) -> date:
    return d if isinstance(d, date) else d.date()
