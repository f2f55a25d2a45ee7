"""Helpers shared by the text operators."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from dwellspark.session import checkpoint_root

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000        # texts handed to a Python worker at once while a stage is kept


def stage_cut(df: DataFrame) -> DataFrame:
    """Compute `df` now and keep it in the shared checkpoint folder, so that later steps reread
    it instead of computing it again, also after executors were lost.

    Meanwhile Python workers get fewer rows at once, as texts may be long; the session's own setting
    holds again afterwards.
    """
    checkpoint_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        return df.checkpoint()
    finally:
        conf.set(BATCH_SETTING, before)


def dealt_anew(df: DataFrame) -> DataFrame:
    """`df` without a known partitioning.

    A join on the key that `df` was just grouped by would otherwise reuse that partitioning, and
    adaptive execution could then not split a hot key of the other side.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def worker_value(name: str, make: Callable[[], Any]) -> Any:
    """A value that a Python worker builds once and keeps for its later tasks."""
    kept = sys.modules.setdefault("dwellspark_worker_values", ModuleType("dwellspark_worker_values"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text; punctuation separates words."""
    words = _WORD.findall(text.lower()) if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes (Karp-Rabin polynomial modulo 2**64)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += hashes[k:k + n]
    return out


def runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of true values, end excluded."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
