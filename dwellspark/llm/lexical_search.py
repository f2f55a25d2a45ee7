"""The best matching documents for each of a set of search texts, ranked by shared words (BM25).

Scores are whole numbers: a word's weight, which falls with the number of documents that hold it,
times its impact on a document, which grows with its occurrences there and falls with the document's
length. A tile of search texts becomes a dense matrix of weights over just the words that it holds, a
tile of documents the matrix of their impacts on the same words, and one BLAS product gives all their
scores. Products are float64; a tile takes so few words that its sums stay below 2**53 and so exact,
and tiles of words are added up as 64-bit integers. Each task keeps the best documents per search text
over its tiles, ties by doc_id, and a window ranks what the tasks kept.

Search texts are taken in blocks of a bounded size, and each block reads all documents.

Defined results: null and empty texts match nothing; rows without a doc_id or item_id are left out;
rows that share an item_id are one search for all their words; repeated documents are ranked each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000      # search texts taken at once, in characters
ITEM_TILE, DOC_TILE = 256, 512
WORD_TILE = 4096
MAX_IMPACT = 1_000_000
# Runs of ASCII letters, digits and all characters beyond ASCII are words; only A-Z change case.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(SIGNS).split() if text else []


def word_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Postings:
    """How often each known word occurs in each text of a batch: arrays doc, word, times and lengths."""

    def __init__(self, texts: pd.Series, known: dict[bytes, int]):
        numbers = []
        for text in texts:
            words = words_of(text)
            numbers.append(np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words)))
        self.lengths = np.array(list(map(len, numbers)), np.int64)
        flat = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        pairs = (np.repeat(np.arange(len(numbers)), self.lengths) * len(known) + flat)[flat >= 0]
        pairs, self.times = np.unique(pairs, return_counts=True)
        self.doc, self.word = np.divmod(pairs, max(1, len(known)))


class ItemTile:
    """Some search texts, each an array of word numbers, and their `limit` best documents so far."""

    def __init__(self, items: list[np.ndarray], ids: np.ndarray, weights: np.ndarray, limit: int):
        self.ids, self.weights, self.limit = ids, weights, limit
        self.word = np.concatenate(items)
        self.row = np.repeat(np.arange(len(items)), list(map(len, items)))
        self.words = np.unique(self.word)
        self.width = min(WORD_TILE, (1 << 53) // (MAX_IMPACT * max(1, int(weights.max(initial=0)))))
        self.least = np.ones(len(items), np.int64)       # a document below this score is not among the best
        self.item = self.doc_id = self.score = np.empty(0, np.int64)

    def scores(self, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores of each search text for a tile of documents, given the impacts of words on them."""
        total = np.zeros((len(self.ids), docs), np.int64)
        for at in range(0, len(self.words), self.width):
            tile = self.words[at:at + self.width]
            place = np.full(len(self.weights), -1)
            place[tile] = np.arange(len(tile))
            by_item, by_doc = np.zeros((len(self.ids), len(tile))), np.zeros((len(tile), docs))
            own = place[self.word] >= 0
            by_item[self.row[own], place[self.word[own]]] = self.weights[self.word[own]]
            own = place[word] >= 0
            by_doc[place[word[own]], doc[own]] = impact[own]
            total += (by_item @ by_doc).astype(np.int64)
        return total

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in the scores of a tile of documents; equal scores by ascending doc_id."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, doc_id, score = (np.concatenate(pair) for pair in (
            (self.item, item), (self.doc_id, doc_ids[doc]), (self.score, scores[item, doc])))
        order = np.lexsort((doc_id, -score, item))
        place = np.arange(len(item)) - np.searchsorted(item[order], item[order])
        order, place = order[place < self.limit], place[place < self.limit]
        self.item, self.doc_id, self.score = item[order], doc_id[order], score[order]
        last = place == self.limit - 1
        self.least[self.item[last]] = self.score[last]


def _search_block(docs: DataFrame, items: list[tuple[int, list[str]]], limit: int) -> DataFrame:
    """item_id, doc_id and score of candidates that hold the best `limit` documents of each item."""
    words = [sorted({w for text in texts for w in words_of(text)}) for _, texts in items]
    known = {word: n for n, word in enumerate(sorted({w for own in words for w in own}))}
    numbers = [np.array([known[w] for w in own], np.int64) for own in words]
    ids = np.array([item_id for item_id, _ in items], np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, documents, length = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            found = Postings(batch["text"], known)
            holders += np.bincount(found.word, minlength=len(known))
            documents += int((found.lengths > 0).sum())
            length += int(found.lengths.sum())
        yield pd.DataFrame({"word": np.arange(-2, len(known)), "n": np.concatenate(([documents, length], holders))})

    # One row for each word of the block, whatever the number of documents.
    counts = {row.word: row.n for row in docs.select("text").mapInPandas(count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    documents, length = counts.get(-2, 0), counts.get(-1, 0)
    weights = np.array([word_weight(documents, counts.get(n, 0)) for n in range(len(known))], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles = [ItemTile(numbers[at:at + ITEM_TILE], ids[at:at + ITEM_TILE], weights, limit)
                 for at in range(0, len(ids), ITEM_TILE)]
        for batch in batches:
            found, doc_ids = Postings(batch["text"], known), batch["doc_id"].to_numpy()
            size = 50 + 50 * found.lengths * documents // max(1, length)
            impacts = 1_000_000_000 * found.times // (1000 * found.times + 20 * size[found.doc])
            for start in range(0, len(batch), DOC_TILE):
                near = doc_ids[start:start + DOC_TILE]
                own = slice(*np.searchsorted(found.doc, (start, start + len(near))))
                for tile in tiles:
                    tile.add(tile.scores(found.doc[own] - start, found.word[own], impacts[own], len(near)), near)
        for tile in tiles:
            yield pd.DataFrame({"item_id": tile.ids[tile.item], "doc_id": tile.doc_id, "score": tile.score})

    return docs.select("doc_id", "text").mapInPandas(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `limit` best documents for each item.

    Documents without a shared word have no rank, so an item may have fewer, or none.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id") \
            .agg(F.collect_set("text").alias("texts")).orderBy("item_id").collect()
        found.append(_search_block(docs, [(r.item_id, r.texts) for r in rows], limit))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
