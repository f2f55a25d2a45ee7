"""Documents that contain benchmark items, by greedy string tiling.

Runs of `MIN_MATCH` words that a document shares with an item seed the search. For each document
and item, the longest matching run not yet covered is marked as a tile, again and again, until none
of `MIN_MATCH` words is left. The share of the item's words under tiles tells contamination, so an
item is found as well when its sentences stand in another order or far apart. An item of fewer words
has one seed of its whole length, so only whole copies of it are found.

A document's seeds are first looked up in a bit table of fixed size, so that few others reach the
join. Defined results: words are lower-cased and punctuation is ignored; in scripts written without
spaces each character is a word; items and texts that are null or have no words match nothing; equal
items are reported each; repeated documents count once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import rolling_hashes, runs, stage_cut, word_hashes

MIN_MATCH = 5
MIN_COVERAGE = 0.5
TABLE_BITS = 22          # the table of known seeds has 2**22 bits whatever the benchmark's size
# Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters
_SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")


def matched_words(text: str) -> np.ndarray:
    """Hashes of the words of a text, with a word for each character of scripts written without spaces."""
    return word_hashes(text if text.isascii() else _SPACELESS.sub(r" \g<0> ", text))


def _item_seeds(size: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = matched_words(text)
                seeds = rolling_hashes(words, min(size, len(words))) if len(words) else words
                rows += [(item_id, len(words), at, seed) for at, seed in enumerate(seeds.view(np.int64).tolist())]
            yield pd.DataFrame(rows, columns=["item_id", "words", "place", "seed"])
    return apply


def _known_seeds(sizes: list[int], table: np.ndarray):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, places, seeds = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = matched_words(text)
                for size in sizes:
                    found = rolling_hashes(words, size)
                    bucket = (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    hit = np.flatnonzero(table[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1)
                    if len(hit):
                        ids.append(np.full(len(hit), doc_id, np.int64))
                        places.append(hit)
                        seeds.append(found[hit].view(np.int64))
            if ids:
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "at": np.concatenate(places),
                                    "seed": np.concatenate(seeds)})
    return apply


def tile(at: np.ndarray, places: list[np.ndarray], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the document, start in the item, words) from shared seeds.

    `at` holds the document's seed positions, `places` the item's positions of each of them.
    """
    doc = np.repeat(at, [len(p) for p in places]).astype(np.int64)
    item = np.concatenate(places).astype(np.int64)
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    breaks = np.flatnonzero((np.diff(doc - item) != 0) | (np.diff(doc) != 1)) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(doc))
    heap = [(-int(e - s + size - 1), int(doc[s]), int(item[s])) for s, e in zip(starts, ends, strict=True)]
    heapq.heapify(heap)
    doc_free = np.ones(int(doc.max()) + size - int(doc.min()), bool)
    item_free, first, tiles = np.ones(int(item.max()) + size, bool), int(doc.min()), []
    while heap:
        length, d, i = heapq.heappop(heap)
        free = doc_free[d - first:d - first - length] & item_free[i:i - length]
        if free.all():
            free[:] = False
            doc_free[d - first:d - first - length] = False
            item_free[i:i - length] = False
            tiles.append((d, i, -length))
        else:
            for s, e in runs(free):
                if e - s >= size:
                    heapq.heappush(heap, (s - e, d + s, i + s))
    return tiles


def _tiles(size: int):
    """A column function from shared seeds to tiles."""

    @F.pandas_udf("array<struct<start:int,item_start:int,words:int>>")
    def tiles(hits: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([[{"start": d, "item_start": i, "words": n} for d, i, n in
                           tile(np.array([h["at"] for h in row]), [np.asarray(h["places"]) for h in row],
                                min(size, item_words))]
                          for row, item_words in zip(hits, words, strict=True)])

    return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                 min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, coverage, tiles."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct() \
        .mapInPandas(_item_seeds(min_match), "item_id long, words int, place int, seed long") \
        .groupBy("seed", "item_id", "words").agg(F.collect_set("place").alias("places"))
    used = items.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS).cast("int").alias("bit"),
                        F.least("words", F.lit(min_match)).alias("size")) \
        .groupBy((F.col("bit") / 8).cast("int").alias("byte")) \
        .agg(F.bit_or(F.expr("shiftleft(1, bit % 8)")).alias("bits"), F.collect_set("size").alias("sizes")).collect()
    sizes = sorted({size for row in used for size in row["sizes"]})
    table = np.zeros(1 << TABLE_BITS >> 3, np.uint8)
    for row in used:
        table[row["byte"]] = row["bits"]
    hits = docs.where("doc_id is not null and text is not null").select("doc_id", "text") \
        .mapInPandas(_known_seeds(sizes, table), "doc_id long, at int, seed long")
    tiles = hits.join(items, "seed").groupBy("doc_id", "item_id", "words") \
        .agg(F.collect_set(F.struct("at", "places")).alias("hits")) \
        .select("doc_id", "item_id", "words", _tiles(min_match)("hits", "words").alias("tiles"))
    covered = F.aggregate("tiles", F.lit(0), lambda total, t: total + t["words"])
    return stage_cut(tiles.select("doc_id", "item_id", (covered / F.col("words")).alias("coverage"), "tiles")
                     .where(F.col("coverage") >= min_coverage))
