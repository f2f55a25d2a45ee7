"""Removal of repeated passages, found as windows of three consecutive lines.

Every run of three non-blank lines is hashed. Where a hash occurs more than once in the whole
corpus, the occurrence with the lowest (doc_id, line) stays and the lines of all others go;
overlapping windows merge, so a long repeated passage goes as a whole.

Defined results: lines are compared without surrounding white space; blank lines between removed
lines go too; texts with fewer than three non-blank lines, and null texts, stay as they are. Rows
that share a doc_id count as one document. Rows without a doc_id are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, stage_cut, unused_name

WINDOW = 3


def _solid_lines(lines: list[str]) -> list[int]:
    return [i for i, line in enumerate(lines) if line and not line.isspace()]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, lines, keys = [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            solid = [s for line in text.split("\n") if (s := line.strip())]
            n = len(solid) - WINDOW + 1
            ids += [doc_id] * n
            lines += range(n)
            keys += [xxhash.xxh3_128_digest("\n".join(solid[i:i + WINDOW])) for i in range(n)]
        yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "line": np.array(lines, np.int64), "key": keys})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Lines that occur earlier in the corpus: doc_id, windows, a list of [first, last] non-blank lines.

    A window that overlaps its own first occurrence covers only what lies behind that.
    """
    windows = stage_cut(docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
                        .select("doc_id", "text").mapInPandas(_windows, "doc_id long, line long, key binary"))
    place = F.struct("doc_id", "line")
    first = windows.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select("key", "first")
    start = F.when(F.col("first.doc_id") == F.col("doc_id"), F.greatest("line", F.col("first.line") + WINDOW)) \
        .otherwise(F.col("line"))
    return windows.join(dealt_anew(first), "key").where(place != F.col("first")) \
        .groupBy("doc_id").agg(F.collect_set(F.array(start, F.col("line") + WINDOW - 1)).alias("windows"))


def cut_lines(text: str, windows: np.ndarray) -> tuple[str, int]:
    """The text without the lines that the windows cover, and how many non-blank lines went."""
    lines = text.split("\n")
    solid = _solid_lines(lines)
    gone = np.zeros(len(lines), bool)
    for first, last in windows:
        if last < len(solid):
            gone[solid[first]:solid[last] + 1] = True
    return "\n".join(line for line, out in zip(lines, gone, strict=True) if not out), int(gone[solid].sum())


def remove_repeated_lines(docs: DataFrame, removed: str = "lines_removed") -> DataFrame:
    """`docs` with repeated passages cut from text, and a column that counts the lines removed."""
    covered, result = unused_name(docs, "covered"), unused_name(docs, "cut")

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(text, 0) if text is None or w is None else cut_lines(text, w)
                             for text, w in zip(texts, windows, strict=True)], columns=["text", "removed"])

    repeats = repeated_windows(docs).withColumnRenamed("windows", covered)
    out = docs.join(repeats, "doc_id", "left").withColumn(result, cut("text", covered))
    keep = [F.col(f"{result}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    return out.select(*keep, F.col(f"{result}.removed").alias(removed))
