"""Packs: the samples of one tag file as arrays in a single row.

A day file has thousands of lines and few keys. Packed, its samples are joined, shuffled and grouped as a
handful of rows. Only lines of the usual form are packed, a timestamp and a plain decimal number or a known
word. All others leave as they came, for the column expressions of `tag_files`, which
decide what such a line means.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dwellspark import config

# Python workers get this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = (*config.VALVE_CODES, *config.VALVE_CODES.values())
PACK_SCHEMA = "times array<bigint>, seqs array<bigint>, readings string, seq bigint, line string"

_DIGITS = [0, 1, 2, 3, 5, 6, 8, 9, 11, 12, 14, 15, 17, 18]
_MARKS = {4: "-", 7: "-", 10: " ", 13: ":", 16: ":"}


def _seconds(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Epoch seconds of lines that start with 'yyyy-MM-dd HH:mm:ss', and which lines do."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    good = np.diff(offsets) >= 19
    t, rows = np.zeros(len(lines), np.int64), np.flatnonzero(good)
    if not len(rows):
        return t, good
    head = data[offsets[rows][:, None] + np.arange(19)]
    digits = head[:, _DIGITS] - ord("0")        # unsigned, so that lower characters become large
    fine = (digits <= 9).all(axis=1)
    for place, mark in _MARKS.items():
        fine &= head[:, place] == ord(mark)
    d = np.where(fine[:, None], digits, 0).astype(np.int64)
    year = d[:, 0] * 1000 + d[:, 1] * 100 + d[:, 2] * 10 + d[:, 3]
    month, day, hour, minute, second = (d[:, k] * 10 + d[:, k + 1] for k in (4, 6, 8, 10, 12))
    fine &= (year > 0) & (month >= 1) & (month <= 12) & (hour < 24) & (minute < 60) & (second < 60)
    months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    start, end = (m.astype("datetime64[D]").astype(np.int64) for m in (months, months + 1))
    fine &= (day >= 1) & (day <= end - start)
    t[rows] = (start + day - 1) * 86_400 + hour * 3600 + minute * 60 + second
    good[rows] = fine
    return t, good


def _packer(keys: list[str], words: tuple[str, ...], bad: tuple[str, ...]):
    known = "|".join(re.escape(w) for w in (*words, *bad))
    usual = rf"^(?:\.[0-9]+)?,(?:-?[0-9]{{1,15}}(?:\.[0-9]{{1,15}})?|{known})$"      # all after the whole second

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("line").cast(pa.string())
            t, good = _seconds(lines)
            tail = pc.utf8_slice_codeunits(lines, 19)
            plain = pc.and_(pc.and_(pa.array(good), batch.column("seq").is_valid()), pc.match_substring_regex(tail, usual))
            plain = plain.fill_null(False)
            rest = batch.filter(pc.invert(plain))
            if len(rest):
                none = [pa.nulls(len(rest), k) for k in (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*(rest.column(k) for k in keys), *none, rest.column("seq"), rest.column("line")],
                    [*keys, "times", "seqs", "readings", "seq", "line"])
            rows = batch.filter(plain)
            if not len(rows):
                continue
            # Such a tail has one comma, so every second part is a reading.
            raw = pc.list_flatten(pc.split_pattern(tail.filter(plain), ",")).take(pa.array(np.arange(1, 2 * len(rows), 2)))
            t = t[plain.to_numpy(zero_copy_only=False)]
            # A pack ends where any key changes; a missing key equals none.
            new = np.zeros(len(rows), dtype=bool)
            new[0] = True
            for k in keys:
                column = rows.column(k)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
            # Of neighbours within one second only the one with the greatest seq counts.
            seq = rows.column("seq").to_numpy()
            stays = np.ones(len(rows), dtype=bool)
            stays[:-1] = new[1:] | (t[1:] != t[:-1]) | (seq[1:] < seq[:-1])
            if not stays.all():
                pack_of = np.cumsum(new)[stays]
                rows, raw, t, seq = rows.filter(pa.array(stays)), raw.filter(pa.array(stays)), t[stays], seq[stays]
                new = np.append(True, pack_of[1:] != pack_of[:-1])
            first = np.flatnonzero(new)
            ends = pa.array(np.append(first, len(rows)).astype(np.int32))
            raw = pc.if_else(pc.is_in(raw, pa.array(bad)), "", raw)
            texts = pc.binary_join(pa.ListArray.from_arrays(ends, raw), ",")
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(k).take(pa.array(first)) for k in keys),
                 pa.ListArray.from_arrays(ends, pa.array(t)), pa.ListArray.from_arrays(ends, pa.array(seq)),
                 texts, pa.nulls(len(first), pa.int64()), pa.nulls(len(first), rows.column("line").type)],
                [*keys, "times", "seqs", "readings", "seq", "line"])

    return pack


def pack_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Pack neighbouring lines (`seq`, `line`) that are equal in `keys`.

    A pack has the epoch seconds `times`, `seqs` and the comma-joined `readings` of its lines, with bad
    readings empty. A line that is not packed keeps its `seq` and `line`.
    """
    schema = T.StructType([lines.schema[k] for k in keys] + T.StructType.fromDDL(PACK_SCHEMA).fields)
    return lines.select(*keys, "seq", "line").mapInArrow(_packer(keys, WORDS, config.BAD_READINGS), schema)
