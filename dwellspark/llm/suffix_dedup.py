"""Passages that repeat across the corpus, by a sparse suffix array.

Suffixes are kept at minimisers only: the word whose short run of words has the lowest hash within each
window of `WINDOW` words. Every run of `min_words` words holds one near its start, and two copies of a run
hold the same one, followed by the same `min_words - WINDOW + 1` words. All suffixes are sorted across the
cluster by these first words (by their hash, which brings the same ones together), so that copies become
neighbours, and matches are extended to the left and right, up to the runs of `min_words` words around them.
Where all neighbours with the same first words also have the same words around, all runs there repeat. Around
the others, mostly at the ends of copied passages, the runs are compared one by one.

The sort deals the places of one frequent passage to several tasks. A task does not see how its first and last
group go on elsewhere, so their runs are compared one by one too.

Defined results: words are lower-cased and punctuation is ignored; null and short texts have no
passages; a passage repeated within one document counts; passages that overlap become one; repeated
rows count as one document; rows without a doc_id are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, rolling_hashes, stage_cut, word_hashes

MIN_WORDS = 50
WINDOW = 16              # neighbouring words of which one suffix at least is kept
SEED = 4                 # words hashed to choose it
AT_ONCE = 100_000        # sorted suffixes compared at once
BASE = 0x9E3779B97F4A7C15
SUFFIX = ["key", "around", "doc_id", "place"]


def minimisers(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the suffixes kept, and the first and last start of the runs of `min_words` words
    that each stands for; every run has exactly one."""
    starts = len(words) - min_words + 1
    if starts <= 0:
        return (np.empty(0, np.int64),) * 3
    hashes = rolling_hashes(words[:starts + WINDOW + SEED - 2], SEED)
    at = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).argmin(axis=1) + np.arange(starts)
    ends = np.append(np.flatnonzero(np.diff(at)), starts - 1)
    return at[ends], np.append(0, ends[:-1] + 1), ends


def span_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from each start up to each end, wherever they stand."""
    up, down = (np.full(len(words) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    total = np.append(np.uint64(0), np.cumsum(words * np.cumprod(up)[:-1], dtype=np.uint64))
    down = np.cumprod(down)
    return lambda start, end: ((total[end] - total[start]) * down[start]).view(np.int64)


def _suffixes(min_words: int):
    """Every suffix kept: the hash of its first words (key) and of all runs it stands for (around), and the
    first of these runs with the number of further ones (place)."""
    head = min_words - WINDOW + 1

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((4, 0), np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                at, first, last = minimisers(words, min_words)
                if len(at):
                    hashed = span_hashes(words)
                    found.append(np.stack([hashed(at, at + head), hashed(first, last + min_words),
                                           np.full(len(at), doc_id), first * WINDOW + last - first]))
            yield pd.DataFrame(dict(zip(SUFFIX, np.concatenate(found, axis=1), strict=True)))
    return apply


def _matches(rows: np.ndarray, opening: bool, closing: bool) -> pa.RecordBatch:
    """Sorted suffixes that share their first words with a neighbour, with the lowest document of these, and
    whether all have the same words around; not known of a group that may go on before or after the rows."""
    key, around, doc_id, place = rows[:, np.append(True, (np.diff(rows) != 0).any(axis=0))]
    starts = np.append(0, np.flatnonzero(np.diff(key)) + 1)
    ends = np.append(starts[1:], len(key))
    alike = around[starts] == around[ends - 1]
    alike[0] &= not opening
    alike[-1] &= not closing
    group = np.repeat(np.arange(len(starts)), ends - starts)
    kept = np.flatnonzero(((ends - starts > 1) | ~alike)[group])
    first, group = place[kept] // WINDOW, group[kept]
    columns = [doc_id[kept], first.astype(np.int32), (first + place[kept] % WINDOW).astype(np.int32),
               np.minimum.reduceat(doc_id, starts)[group], alike[group]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      ["doc_id", "first", "last", "first_doc_id", "alike"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the sorted suffixes of one task; the last group waits for the rows that follow."""
    held, bound, opening = [np.empty((4, 0), np.int64)], AT_ONCE, True
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(part.shape[1] for part in held) >= bound:
            rows = np.concatenate(held, axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            held, bound = [rows[:, last:]], AT_ONCE + 2 * (rows.shape[1] - last)
            if last:
                yield _matches(rows[:, :last], opening, False)
                opening = False
    rows = np.concatenate(held, axis=1)
    if rows.shape[1]:
        yield _matches(rows, opening, True)


def _single_runs(min_words: int):
    """Every run of `min_words` words that starts within the given stretches of a text."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((3, 0), np.int64)]
            for doc_id, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"], strict=True):
                words = word_hashes(text)
                start = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in stretches])
                start = start[start + min_words <= len(words)]    # another row of this doc_id may be longer
                found.append(np.stack([np.full(len(start), doc_id), start,
                                       span_hashes(words)(start, start + min_words)]))
            yield pd.DataFrame(dict(zip(["doc_id", "first", "key"], np.concatenate(found, axis=1), strict=True)))
    return apply


def merged(stretches: list[tuple[int, int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and first_doc_id of the passages that overlapping runs form, from the first and last
    start of stretches of runs and the lowest document that has them."""
    out: list[list[int]] = []
    for first, last, first_doc_id in sorted(stretches):
        if out and first < out[-1][1]:
            out[-1][1] = max(out[-1][1], last + min_words)
        else:
            out.append([first, last + min_words, first_doc_id])
    return [(start, end - start, first_doc_id) for start, end, first_doc_id in out]


def _passages(min_words: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *passage) for doc_id, found in zip(batch["doc_id"], batch["found"], strict=True)
                    for passage in merged([(f["first"], f["last"], f["first_doc_id"]) for f in found], min_words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "words", "first_doc_id"])
    return apply


def _repeated(runs: DataFrame) -> DataFrame:
    """The keys of runs found at more than one place, with the lowest document that has them."""
    return runs.groupBy("key").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
                                   F.min("first").alias("low"), F.max("first").alias("high")) \
        .where("first_doc_id < last_doc_id or low < high").drop("last_doc_id", "low", "high")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of at least `min_words` words that also occurs elsewhere: doc_id, start and
    words (counted in words), and first_doc_id, the lowest document that has its beginning."""
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    suffixes = docs.mapInPandas(_suffixes(min_words), ", ".join(f"{name} long" for name in SUFFIX))
    found = stage_cut(suffixes.repartitionByRange(*SUFFIX).sortWithinPartitions(*SUFFIX).mapInArrow(
        _neighbours, "doc_id long, first int, last int, first_doc_id long, alike boolean"))
    unlike = found.where("not alike").groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))
    single = stage_cut(docs.join(unlike, "doc_id").mapInPandas(_single_runs(min_words), "doc_id long, first int, key long"))
    single = single.join(dealt_anew(_repeated(single)), "key").withColumn("last", F.col("first"))
    columns = ["doc_id", "first", "last", "first_doc_id"]
    return found.where("alike").select(columns).union(single.select(columns)) \
        .groupBy("doc_id").agg(F.collect_list(F.struct(*columns[1:])).alias("found")) \
        .mapInPandas(_passages(min_words), "doc_id long, start int, words int, first_doc_id long")
