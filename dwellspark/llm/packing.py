"""Packing of token pieces into as few sequences of fixed length as possible.

Pieces are dealt at random into shards of about `SHARD` pieces. Within a shard they are packed best
fit first, then a local search empties sequences: it takes the least filled one and moves its pieces
to others, or exchanges one or two of them for a shorter one there, so that each step raises the sum
of squared fills, until every sequence with room was tried or the fewest possible are reached.
A shard wastes less than one sequence or two, however large the corpus is.

Defined results: a null or empty text is one piece that holds only the end token. A document longer
than a sequence is cut into full pieces, the first of which may be shorter. Repeated rows are packed
each; rows without a doc_id are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import stage_cut
from dwellspark.llm.tokens import vocabulary_path, word_ids

CAPACITY = 1024
END_ID = 2
SHARD = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of `total` tokens."""
    first = (total - 1) % capacity + 1
    return [first] + [capacity] * ((total - first) // capacity)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    end = np.array([end_id], "<u4").tobytes()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids, start = encoder.encode(text) + end, 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    row = (doc_id, piece, start, length, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        apply, PIECES + ", ids array<int>" * with_ids)


class Bins:
    """Sequences of one shard; `owner` tells the sequence of each piece."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.owner = np.zeros(len(lengths), np.int64)
        self.free = self._best_fit()
        self.fewest = -(-int(lengths.sum()) // capacity)

    def _best_fit(self) -> np.ndarray:
        """Each piece, longest first, goes to the sequence it fills best."""
        by_free: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        free: list[int] = []
        open_at = np.zeros(self.capacity + 1, bool)
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[i])
            room = length + int(open_at[length:].argmax())
            if open_at[room]:
                b = by_free[room].pop()
                open_at[room] = bool(by_free[room])
            else:
                room, b = self.capacity, len(free)
                free.append(0)
            self.owner[i], free[b] = b, room - length
            by_free[free[b]].append(b)
            open_at[free[b]] = True
        return np.array(free, np.int64)

    def search(self) -> None:
        """Empty sequences until the fewest possible are left or each with room was tried."""
        left, tried = int((self.free < self.capacity).sum()), np.zeros(len(self.free), bool)
        while left > self.fewest:
            rest = np.where(tried | (self.free == self.capacity), -1, self.free)
            source = int(rest.argmax())
            if rest[source] <= 0:
                return
            while self.free[source] < self.capacity and self._give_away(source):
                pass
            tried[source] = True
            left -= int(self.free[source] == self.capacity)

    def _give_away(self, source: int) -> bool:
        """One move or exchange out of `source` that raises the sum of squared fills."""
        own = np.flatnonzero(self.owner == source)
        own = own[np.argsort(-self.lengths[own], kind="stable")]
        others = (self.free > 0) & (self.free < self.capacity)
        others[source] = False
        fill = self.capacity - self.free[source]
        for i in own:
            fits = others & (self.free >= self.lengths[i]) & (self.capacity - self.free + self.lengths[i] > fill)
            room = np.where(fits, self.free, self.capacity + 1)
            if room[best := int(room.argmin())] <= self.capacity:
                self._shift([i], source, best)
                return True
        theirs = np.flatnonzero(others[self.owner])
        space = self.free[self.owner[theirs]]
        sizes = self.lengths[own]
        own = own[np.append(np.ones(len(own[:2]), bool), sizes[2:] != sizes[:-2])]    # two of each length will do
        pairs = {int(self.lengths[i] + self.lengths[j]): [i, j] for n, i in enumerate(own) for j in own[n + 1:]}
        best = None
        for size, give in (pairs | {int(self.lengths[i]): [i] for i in own}).items():
            gain = size - self.lengths[theirs]
            rises = (gain > 0) & (gain <= space) & (self.capacity - space + gain > fill)
            if rises.any():
                left_over = np.where(rises, space - gain, self.capacity)
                k = int(left_over.argmin())
                if best is None or left_over[k] < best[0]:
                    best = (left_over[k], give, int(theirs[k]))
        if best is None:
            return False
        target = int(self.owner[best[2]])
        self._shift(best[1], source, target)
        self._shift([best[2]], target, source)
        return True

    def _shift(self, pieces: list[int], source: int, target: int) -> None:
        size = int(self.lengths[pieces].sum())
        self.owner[pieces] = target
        self.free[source] += size
        self.free[target] -= size


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (with a column length): all their columns, sequence_id and offset.

    `pieces` is read twice, so it should be stored or cheap to compute.
    """
    shards = 1 + pieces.count() // SHARD
    names = [*pieces.columns, "sequence_id", "offset"]

    def pack(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        bins = Bins(frame["length"].to_numpy(), capacity)
        bins.search()
        order = np.argsort(bins.owner, kind="stable")
        out = frame.iloc[order].reset_index(drop=True)
        owner, before = bins.owner[order], np.cumsum(out["length"].to_numpy()) - out["length"].to_numpy()
        starts = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.empty(0, bool)
        out["sequence_id"] = (key[0] << 32) + owner
        out["offset"] = before - np.maximum.accumulate(np.where(starts, before, 0))
        return out[names]

    columns = [F.col(f"`{c}`") for c in pieces.columns]
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.select(*columns).groupBy(shard.alias("shard")).applyInPandas(
        pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(stage_cut(token_pieces(docs, vocabulary or vocabulary_path(), capacity, end_id)), capacity)


def packed_sequences(docs: DataFrame, places: DataFrame, vocabulary: str | None = None,
                     capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every sequence, given the places that `pack_documents` returned."""
    pieces = token_pieces(docs, vocabulary or vocabulary_path(), capacity, end_id, with_ids=True)
    parts = places.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")) \
        .select("sequence_id", F.flatten("parts.ids").alias("ids"))
