"""Fill the samples of one equipment-day to segments and clip these to the day's runs.

The kernel below gets the rows of one day in small batches. Of tags that feed no rule it keeps only the
last time, and of rule signals the latest sample of each second, so a day with many fast tags or with
repeated lines needs no more memory than its seconds do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Python workers get this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPACT_ROWS = 1 << 20      # samples of a day held before repeated seconds are dropped


def _latest_of_seconds(rows: pa.Table) -> pa.Table:
    """Samples by signal, t and seq, only the last of each signal's second."""
    sig, t, seq = (rows.column(c).to_numpy() for c in ("sig", "t", "seq"))
    order = np.lexsort((seq, t, sig))
    sig, t = sig[order], t[order]
    last = np.ones(len(order), dtype=bool)
    last[:-1] = (sig[1:] != sig[:-1]) | (t[1:] != t[:-1])
    return rows.take(pa.array(order[last]))


def _unpacked(packs: pa.Table, text_codes: list[int]) -> pa.Table:
    """The samples of packs of rule signals, one per row. Readings that fit no number are NULL for numeric signals."""
    times = packs.column("times").combine_chunks()
    sig = packs.column("sig").combine_chunks().take(pc.list_parent_indices(times))
    value = pc.list_flatten(pc.split_pattern(packs.column("readings").combine_chunks(), ","))
    value = pc.if_else(pc.equal(value, ""), None, value)
    is_text = pc.is_in(sig, pa.array(text_codes, sig.type))
    is_word = pc.match_substring_regex(value, "^[A-Za-z]")
    return pa.table({
        "sig": sig, "t": pc.list_flatten(times), "seq": pc.list_flatten(packs.column("seqs").combine_chunks()),
        "number": pc.if_else(pc.or_(is_text, is_word), None, value).cast(pa.float64()), "text": pc.if_else(is_text, value, None)})


def segment_filler(signals: list[str], text_signals: list[str], zero_fill: bool, latest_end: bool):
    """The function that turns one day's rows into segments of its runs.

    A row with `run_id` is a run, from second t to second seq; any other is a sample, with `sig` as the
    position of its signal in `signals`, or NULL for other tags. A row with `times` is a pack of samples.
    """

    types = {"run_id": pa.int64(), "plant_no": pa.int32(), "code": pa.int32(), "day": pa.date32(), "present": pa.int32()}
    text_codes = [n for n, s in enumerate(signals) if s in text_signals]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last_of, runs, held, size, day = None, {}, [], [], 0, None

        def hold(rows: pa.Table) -> None:
            nonlocal held, size
            held.append(rows)
            size += len(rows)
            if size > COMPACT_ROWS:
                held = [_latest_of_seconds(pa.concat_tables(held))]
                size = min(len(held[0]), COMPACT_ROWS // 2)

        for batch in batches:
            day = day or {k: batch.column(k)[0] for k in ("plant_no", "code", "day")}
            if "times" in batch.schema.names and batch.column("times").null_count < len(batch):
                packs = pa.Table.from_batches([batch.filter(batch.column("times").is_valid())])
                for tag, times in zip(packs.column("tag_id").to_pylist(), packs.column("times"), strict=True):
                    t = times.values.to_numpy()
                    first = int(t.min()) if first is None else min(first, int(t.min()))
                    last_of[tag] = max(int(t.max()), last_of.get(tag, int(t.max())))
                hold(_unpacked(packs.filter(packs.column("sig").is_valid()), text_codes))
            table = pa.Table.from_batches([batch.select(["run_id", "tag_id", "sig", "t", "seq", "number", "text"])])
            if table.column("run_id").null_count < len(table):
                own = table.filter(table.column("run_id").is_valid())
                runs += zip(*(own.column(c).to_pylist() for c in ("run_id", "t", "seq")), strict=True)
                table = table.filter(table.column("run_id").is_null())
            if table.column("t").null_count:
                table = table.filter(table.column("t").is_valid())
            if not len(table):
                continue
            tags = table.column("tag_id").combine_chunks().dictionary_encode()
            t = table.column("t").to_numpy()
            first = int(t.min()) if first is None else min(first, int(t.min()))
            latest = np.full(len(tags.dictionary), t.min())
            np.maximum.at(latest, tags.indices.to_numpy(), t)
            for tag, end in zip(tags.dictionary.to_pylist(), latest.tolist(), strict=True):
                last_of[tag] = max(end, last_of.get(tag, end))
            hold(table.select(["sig", "t", "seq", "number", "text"]).filter(table.column("sig").is_valid()))
        if first is None or not runs or any(not k.is_valid for k in day.values()):
            return
        end = (max if latest_end else min)(last_of.values())
        rows = _latest_of_seconds(pa.concat_tables(held))
        sig, t = (rows.column(c).to_numpy() for c in ("sig", "t"))
        # Rows are sorted by signal, so each signal's samples are one slice.
        edges = np.searchsorted(sig, np.arange(len(signals) + 1))
        slices = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
        ends = [t[hi - 1] + 1 for lo, hi in slices if hi > lo] if latest_end else []
        s = np.unique(np.concatenate([[first], t, ends]).astype(np.int64))
        s = s[s <= end]
        e = np.append(s[1:] - 1, end)
        values, present = {}, 0
        for n, (signal, (lo, hi)) in enumerate(zip(signals, slices, strict=True)):
            is_text = signal in text_signals
            column = rows.column("text" if is_text else "number").combine_chunks()
            if lo == hi:
                values[signal] = pa.nulls(len(s), column.type)
                continue
            present |= 1 << n
            at = np.searchsorted(t[lo:hi], s, side="right") - 1
            outside = at < 0
            if latest_end:
                outside |= s > t[hi - 1]
            value = column.slice(lo, hi - lo).take(pa.array(at, mask=outside))
            if zero_fill and outside.any():
                zero = pa.scalar("0" if is_text else 0.0, column.type)
                value = pc.if_else(pa.array(outside), zero, value)
            values[signal] = value
        for run_id, low, high in runs:
            lo, hi = int(np.searchsorted(e, low)), int(np.searchsorted(s, high, side="right"))
            if lo >= hi:
                continue
            same = {"run_id": run_id, "present": present, **{k: v.as_py() for k, v in day.items()}}
            out = {k: pa.repeat(pa.scalar(v, types[k]), hi - lo) for k, v in same.items()}
            out |= {"s": pa.array(np.maximum(s[lo:hi], low)), "e": pa.array(np.minimum(e[lo:hi], high))}
            out |= {k: v.slice(lo, hi - lo) for k, v in values.items()}
            yield pa.RecordBatch.from_pydict(out)

    return fill


def one_row_a_run(fill, keys: list[str]):
    """`fill` with each batch as one row: `keys`, which are equal in all its rows, and every other column as an array.

    Spark keeps and reads a few arrays much faster than as many rows of single values.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fill(batches):
            whole = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_pydict({
                k: batch.column(k)[:1] if k in keys else pa.ListArray.from_arrays(whole, batch.column(k)) for k in batch.schema.names})

    return packed
