"""Builders for small in-memory inputs shared by the tests."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dwellspark.plans.context import DwellPlan

T0 = datetime(2024, 1, 1)

SAMPLE_SCHEMA = ("plant_no int, code int, day date, tag_id string, seq bigint, "
                 "ts timestamp_ntz, raw string, source string")

# Catalog names of the nine rule signals, as typed in a tag catalog.
NAMES = {"amp_sum": "AmpSumm", "current": "전류", "valve": "ProcValve", "temp1": "액온도1",
         "temp2": "액온도2", "cw_cv": "CW_CV", "level_l": "높이L", "level_ll": "높이LL",
         "dp_level": "차압식"}


def at(t: int) -> datetime:
    return T0 + timedelta(seconds=t)


def samples_df(spark: SparkSession, rows: list[tuple[str, int, int, str]], code: int = 101,
               plant_no: int = 3) -> DataFrame:
    """Samples from (signal, seq, t, raw) rows; the tag id is the signal name."""
    data = [(plant_no, code, at(t).date(), sig, seq, at(t), raw, "dir") for sig, seq, t, raw in rows]
    return spark.createDataFrame(data, SAMPLE_SCHEMA)


def plan_for(spark: SparkSession, samples: DataFrame, runs: list[tuple[int, int, int, float]],
             rules: dict | None = None, code: int = 101, plant_id: str = "P03",
             signals=tuple(NAMES)) -> DwellPlan:
    """A plan over given samples, one equipment, runs (run_id, start t, end t, op_hour)."""
    catalog = spark.createDataFrame([(str(code), s, NAMES[s]) for s in signals],
                                    "code string, tag_id string, tag_desc string")
    equipment = spark.createDataFrame([(str(code), plant_id)], "code string, plant_id string")
    op_runs = spark.createDataFrame([(rid, code, at(a), at(b), h) for rid, a, b, h in runs],
                                    "run_id bigint, code int, op_start timestamp_ntz, "
                                    "op_end timestamp_ntz, op_hour double")
    docs = [("TEST", None, "main", json.dumps(rules or {}), T0)]
    rule_sets = spark.createDataFrame(docs, "set_id string, plant_id string, purpose string, "
                                            "doc string, issued_at timestamp_ntz")
    tables = {"tag_catalog": catalog, "equipment": equipment, "op_runs": op_runs,
              "rule_sets": rule_sets}
    return DwellPlan(spark, tables, samples=samples)


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def secs(ts: datetime) -> int:
    return int((ts - T0).total_seconds())
