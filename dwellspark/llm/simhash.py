"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

Ball hashing meets in the middle: every distinct fingerprint is sent out with all its variants
that differ in at most half the allowed bits, so two fingerprints within the full distance meet
at a common variant. The fingerprints met at one variant are tied to the lowest of them, which
keeps every group together without listing its pairs; each tie is verified by its bit distance.

Defined results: a text without a word (null, empty, blank) has fingerprint zero and is linked
like any other; one with fewer words than a shingle is hashed as a whole. Equal texts share a
fingerprint, which is sent out once. Rows without a doc_id are left out; repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, stage_cut
from dwellspark.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 2
CHUNK = 1 << 15          # shingles whose bits are counted at once


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """64-bit SimHash over word shingles; a bit is set if more than half the shingle hashes set it."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    digest, seed = xxhash.xxh64_digest, 42
    hashes = np.frombuffer(b"".join([digest(s, seed) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at:at + CHUNK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(text, size) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        apply, "doc_id long, fingerprint long")


def flips(bits: int) -> list[int]:
    """Masks, as signed longs, of every way to flip at most `bits` of 64 bits."""
    masks = [sum(1 << i for i in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (node, fingerprint) within `max_bits` of each other.

    One of two fingerprints that meet has flipped at most the smaller half of the bits. So each
    variant's group hangs on its lowest member of that kind: all others are within reach of it.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    ball = F.explode(F.array(*[F.lit(mask).cast("long") for mask in flips(far)])).alias("flip")
    met = marks.select("node", "fingerprint", ball).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "node", "fingerprint")
    met = met.repartition("variant")    # both uses below read these columns, so they share one shuffle
    inner = F.when(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= near, F.col("node"))
    hub = met.groupBy("variant").agg(F.min(inner).alias("hub"), F.min_by("fingerprint", inner).alias("hub_mark"),
                                     F.count("*").alias("n")).where("n > 1 and hub is not null").drop("n")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub_mark")))
    return met.join(hub, "variant").where(F.col("node") != F.col("hub")) \
        .where(distance <= max_bits).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the lowest doc_id of the group."""
    marks = stage_cut(fingerprints(docs, size))
    distinct = stage_cut(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(link_fingerprints(distinct, max_bits))
    lowest = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(dealt_anew(lowest), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
