"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases of an LZ78 dictionary: each is the longest phrase seen before plus
one character. Texts that would compress well together share many phrases. The set of phrases is
kept as a signature of `HASHES` minimum hashes, 16 bits each; the share of equal places in two
signatures estimates how much of their phrase sets is common.

`compare_edited` also fingerprints each text with its last quarter overwritten by the start of the
next document, a check of how the likeness follows an edit.

Defined results: null is an empty text; an empty text has no phrase, and a signature of its own that
only empty texts share. Among rows that share a doc_id any order may hold; rows without one are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 64
CHUNK = 4096             # phrases hashed at once
FACTORS = np.random.default_rng(78).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def parse(text: str, start: int, known: set[str], stop: int | None = None) -> int:
    """Add the phrases of text[start:] to `known`; returns where the last phrase begun before `stop` ends.

    A phrase that would reach beyond `stop` is not taken.
    """
    size = len(text) if stop is None else stop
    while start < size:
        end = start + 1
        while (phrase := text[start:end]) in known and end < size:
            end += 1
        if stop is not None and phrase in known:
            return start
        known.add(phrase)
        start = end
    return start


def signature(phrases: set[str]) -> np.ndarray:
    """The low 16 bits of the minimum of each hash over a set of phrases."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases))
    for at in range(0, len(hashes), CHUNK):
        mixed = hashes[at:at + CHUNK, None] * FACTORS
        np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=0), out=least)
    return least.astype(np.uint16)


def fingerprint(text: str | None) -> np.ndarray:
    phrases: set[str] = set()
    parse(text or "", 0, phrases)
    return signature(phrases)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1."""
    return float((a == b).mean())


def text_of(mark: np.ndarray) -> str:
    return mark.astype(">u2").tobytes().hex()


class Parsed:
    """A text with its fingerprint, ready for the edit of its last quarter.

    The phrases before that quarter are the same in both versions and are parsed once.
    """

    def __init__(self, doc_id: int, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.edit_size = len(self.text) // 4
        keep, phrases = len(self.text) - self.edit_size, set()
        self.at = parse(self.text, 0, phrases, keep)
        self.common = phrases.copy()
        parse(self.text, self.at, phrases)
        self.mark = signature(phrases)

    def row(self, after: Parsed) -> tuple:
        """The result for this document, given the next one."""
        edited = self.text[:len(self.text) - self.edit_size] + after.text[:self.edit_size]
        parse(edited, self.at, self.common)
        mark = signature(self.common)
        return (self.doc_id, len(self.text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                text_of(self.mark), text_of(mark), likeness(self.mark, mark), likeness(self.mark, after.mark))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come part by part in order of doc_id; each part ends with the first document after it."""
    part, last = None, None
    for batch in batches:
        rows = []
        for now, after, doc_id, text in zip(batch["part"], batch["after"], batch["doc_id"], batch["text"], strict=True):
            if now != part:
                part, last = now, None
            elif last is None:       # a repeated row of the document after the part
                continue
            document = Parsed(doc_id, text)
            if last is not None:
                rows.append(last.row(document))
            last = None if after else document
        yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"])


def compare_edited(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next of
    every document; the last document's next one is the first.

    Documents are dealt out by ranges of doc_id. The first document of each range also goes to the
    range before, so that every task has the next text at hand.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, cuts = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()
    bounds = np.array(sorted(set(cuts or ()) - {first}), np.int64)
    # A bound is the doc_id that its range starts with; it also ends the range before.
    ends = {int(b): i for i, b in enumerate(bounds)} | {first: len(bounds)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.assign(part=np.searchsorted(bounds, batch["doc_id"], "right"), after=False)
            guests = batch[batch["doc_id"].isin(ends)]
            yield own
            yield guests.assign(part=guests["doc_id"].map(ends).astype("int64"), after=True)

    return docs.mapInPandas(deal, "doc_id long, text string, part long, after boolean") \
        .repartition("part").sortWithinPartitions("part", "after", "doc_id") \
        .mapInPandas(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                               "edited_fingerprint string, near_edited double, near_next double")
