"""Samples in packs give the same frames as samples one by one, whatever their lines look like."""

from __future__ import annotations

from pyspark.sql import functions as F

from dwellspark.plans.context import DwellPlan
from dwellspark.sources import day_sources
from dwellspark.sources.line_packs import pack_lines
from helpers import NAMES, plan_for, zip_bytes

# Made up for the test: usual lines, and others that are damaged or unusual on purpose.
READINGS = ["1", "2.5", "-3", "", "System.__error", "System.__error 12", "OPEN", "CLOSE", "ON", "007", "1e2", " 4 ", "5d", "NaN",
            "Infinity", "1,5", "+6", ".5", "7.", "12345678901234567890", "높음"]
LINES = [f"2024-01-01 00:{n:02}:00,{r}" for n, r in enumerate(READINGS)] + [
    "2024-01-01 01:00:00.999,8", "2024-01-01 01:00:00.1,9", "2024-01-01 01:00:00,10", "2024-01-01 01:00:05.,11",
    "2024-02-30 01:00:06,12", "2024-01-01 24:00:00,13", "2024-01-01 01:00:60,14", "2024-13-01 01:00:00,15", "time,value", "", "2024-01-01",
    "2024-01-01 01:10:00", "2024-01-01 01:10:01,16\r", "2024-01-01 00:59:00,17", "2024-01-01 01:20:00,18"]


def tables(spark):
    base = plan_for(spark, None, [(1, 0, 2 * 86_400 - 1, 48.0)]).tables
    lines = [(f"p03/101/20240101/{tag}.dat", n, line) for tag in (*NAMES, "other") for n, line in enumerate(LINES)]
    content = "\n".join(line.replace("2024-01-01", "2024-01-02") for line in LINES)
    archives = [(f"p03/101/2024010{d}.zip", bytearray(zip_bytes({f"{tag}.dat": content for tag in NAMES}))) for d in (1, 2)]
    return base | {"sample_lines": spark.createDataFrame(lines, "path string, seq bigint, line string").coalesce(1),
                   "day_archives": spark.createDataFrame(archives, "path string, content binary")}


def test_packed_frames_equal_frames_of_single_samples(spark):
    given = tables(spark)
    single = day_sources.resolve_day_sources(given["sample_lines"], given["day_archives"])
    for latest_end, zero_fill in ((False, True), (True, False)):
        plans = [DwellPlan(spark, given, samples, latest_end, zero_fill) for samples in (None, single)]
        packed, expected = [sorted(map(str, plan.segments.collect())) for plan in plans]
        for plan in plans:
            plan.release()
        assert packed == expected and len({row.split("day=")[1][:25] for row in packed}) == 2


def test_a_file_is_joined_and_shuffled_as_few_rows(spark):
    lines = spark.range(0, 6000, 1, 1).select(
        F.concat(F.lit("p03/101/20240101/"), (F.col("id") / 3000).cast("int").cast("string"), F.lit(".dat")).alias("path"),
        F.col("id").alias("seq"), F.concat(F.lit("2024-01-01 00:00:00,"), F.col("id").cast("string")).alias("line"))
    packs = pack_lines(lines, ["path"]).collect()
    assert [(p["path"][-5:], len(p["times"]), p["seqs"][-1], p["readings"]) for p in packs] == [
        ("0.dat", 1, 2999, "2999"), ("1.dat", 1, 5999, "5999")]
