"""Inputs that are easy to lose: damaged archives, odd paths, shared tags, stored tables, part files."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from dwellspark.operators import frames
from dwellspark.plans import reports
from dwellspark.sources import archives, metadata, rule_sets
from dwellspark.sources.tables import TABLE_NAMES, read_table
from dwellspark.sources.tag_files import ingest_tag_files
from helpers import at, plan_for, samples_df, zip_bytes

LINE = "path string, seq bigint, line string"


def damaged_zip() -> bytes:
    """Three members, the second of which is made unreadable for the test."""
    data = bytearray(zip_bytes({f"T{i}.dat": f"2024-01-01 00:00:0{i},{i}77" for i in range(3)}))
    place = data.index(b"177")
    data[place:place + 3] = b"xxx"
    return bytes(data)


@pytest.mark.parametrize("text", ["2024-01-01 10:00:1Z", "2024-01-01 10:00:1 ", "2024-01-01 10:00:5.", "2024-1-01 10:00:05"])
def test_every_digit_of_a_timestamp_counts(spark, text):
    lines = spark.createDataFrame([("p03/1/20240101/T.dat", 0, f"{text},5")], LINE)
    assert ingest_tag_files(lines).count() == 0


def test_members_after_a_damaged_one_are_read(spark):
    df = spark.createDataFrame([("p03/1/20240101.zip", damaged_zip()), ("p03/1/20240102.zip", b"junk")],
                               "path string, content binary")
    assert {r.tag_id for r in archives.ingest_tag_archives(df).collect()} == {"T0", "T2"}
    assert {(r.path[-6:], r.tag_id) for r in archives.archive_failures(df).collect()} == {("01.zip", "T1"), ("02.zip", None)}


def test_a_tag_shared_by_two_codes_is_kept_once(spark):
    catalog = spark.createDataFrame([("102", "A", "AmpSumm"), ("101", "A", "Amp Summ"), ("101", "B", "전류"), ("102", "B", "CW_CV")],
                                    "code string, tag_id string, tag_desc string")
    assert [(r.tag_id, r.code, r.signal) for r in metadata.tag_signal_map(catalog).collect()] == [("A", 101, "amp_sum")]
    assert {r.tag_id for r in metadata.catalog_issues(catalog).collect()} == {"B"}


@pytest.mark.parametrize("doc", ["{'A': {}}", '{"A": {}} {"B": {}}', '{"A": {}}}', '{"A": null}', '{"A": {"x": NaN}}', None])
def test_documents_that_are_not_json_objects_of_objects(doc):
    assert rule_sets.parse_document(doc) is None


def test_numbers_stay_as_written():
    assert rule_sets.parse_document('{"A": {"x": 1.50, "y": 1e3, "z": "7", "n": null}}') == {
        "A": {"x": "1.50", "y": "1e3", "z": "7", "n": None}}


def test_a_run_within_one_second_has_no_frame(spark):
    plan = plan_for(spark, samples_df(spark, [("amp_sum", 0, 0, "1"), ("amp_sum", 1, 9, "1")]), [(1, 3, 5, 1.0)])
    runs = plan.runs_meta.withColumns({"op_start": F.lit("2024-01-01 00:00:03.2").cast("timestamp_ntz"),
                                       "op_end": F.lit("2024-01-01 00:00:03.7").cast("timestamp_ntz")})
    assert frames.run_day_windows(runs, plan.run_days).count() == 0


def folder_copy(spark, source, parts):
    """The same tables, with the lines and archives in folders of several files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in TABLE_NAMES:
        if name in ("sample_lines", "day_archives"):
            read_table(spark, source, name).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
        else:
            shutil.copy(f"{source}/{name}.parquet", folder)
    return folder


def test_gaps_and_overlaps_equal_the_frame(spark, sf0001):
    """Both reports against plain loops over the per-second frame and flags."""
    required = ("amp_sum", "valve", "current")
    empty = {}
    for r in reports.prepare_frames(spark, sf0001).select("run_id", "day", "ts", *required).collect():
        for s in required:
            if r[s] is None:
                empty.setdefault((r.run_id, r.day, s), []).append(r.ts)
    want = set()
    for key, times in empty.items():
        start = before = None
        for t in [*sorted(times), None]:
            if before is None or t is None or (t - before).total_seconds() != 1:
                if before is not None and (before - start).total_seconds() + 1 > 100:
                    want.add((*key, start, before, int((before - start).total_seconds()) + 1))
                start = t
            before = t
    assert {tuple(r) for r in reports.frame_gaps(spark, sf0001).collect()} == want
    held = {}
    for r in reports.flag_seconds(spark, sf0001).collect():
        held.setdefault((r.run_id, r.rule_id.split("-")[0], r.ts), set()).add(r.rule_id)
    pairs = {}
    for (run, category, _), rules in held.items():
        for a in rules:
            for b in rules:
                if a < b:
                    pairs[run, category, a, b] = pairs.get((run, category, a, b), 0) + 1
    assert {tuple(r)[:4]: r.seconds for r in reports.rule_overlap(spark, sf0001).collect()} == pairs
