"""An adaptive context-mixing range coder for blocks of token ids.

Blocks are independent: each has its own list of ids in use, its own models, which start afresh, and
its own checksum. Many blocks are coded side by side, one id of each at a time, as NumPy arrays.

Three predictions share the coder's range for every id. Order 2 and order 1 name the id that last
followed the same two or one ids; each gets a share that follows how often it was right lately at
the same confidence. The rest goes to order 0, the counts of all ids of the block so far.

Layout of a coded batch, little endian: magic `TCM1`, number of ids, ids per block (both 64 bits),
then for each block: CRC-32 of its ids, bytes of its id list and bytes of its code (32 bits each),
the id list (gaps between the sorted ids, in bytes of which 255 means "and more"), and the code.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
MAGIC = b"TCM1"
TOTAL = 20               # bits of the shared range; also the size of an output word
WORD = (1 << TOTAL) - 1
REBUILD = 128            # ids between updates of the order-0 intervals
ORDER0_LEAST = 1 << 16   # share that order 0 always keeps; more than the sum of its counts
SLOTS = 1 << 12          # order-2 contexts kept per block


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a // b for whole numbers whose products stay below 2**53, where floating point is exact enough."""
    return (a / b).astype(np.int64)


class Mixer:
    """The three models of every block in a batch. Ids are numbers within the block's own list."""

    def __init__(self, blocks: int, symbols: np.ndarray):
        self.blocks, self.width = blocks, int(symbols.max()) + 1
        self.row = np.arange(blocks, dtype=np.int64)
        self.counts = (np.arange(self.width - 1) < symbols[:, None]).astype(np.int32)
        self.below = np.zeros((blocks, self.width), np.int64)
        # A context's entry is the id that last followed it, times 4, plus how sure it is (0 to 3).
        self.last1 = np.zeros(blocks * self.width, np.int32)
        self.last2 = np.zeros(blocks * SLOTS, np.int32)
        # Share of right predictions out of 2**16, by block and sureness.
        self.right1 = np.tile(np.array([2000, 9000, 18000, 30000]), blocks)
        self.right2 = np.tile(np.array([4000, 20000, 35000, 50000]), blocks)
        self.before = np.zeros((2, blocks), np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Set the predicted ids and their shares of the range."""
        if self.steps % REBUILD == 0:
            np.cumsum(self.counts, axis=1, out=self.below[:, 1:])
            self.sum0 = self.below[:, -1].copy()
        self.steps += 1
        one, two = self.before
        self.at1 = self.row * self.width + one
        self.at2 = self.row * SLOTS + ((one * 40503 + two * 30011) & (SLOTS - 1))
        self.entry1, self.entry2 = self.last1[self.at1], self.last2[self.at2]
        self.guess1, self.guess2 = self.entry1 >> 2, self.entry2 >> 2
        self.rate1, self.rate2 = self.row * 4 + (self.entry1 & 3), self.row * 4 + (self.entry2 & 3)
        free = (1 << TOTAL) - ORDER0_LEAST
        self.share2 = (self.right2[self.rate2] * free >> 16) + 1
        self.share1 = (self.right1[self.rate1] * (free - self.share2) >> 16) + 1
        self.share1[self.guess1 == self.guess2] = 0
        self.start0 = self.share2 + self.share1
        self.share0 = (1 << TOTAL) - self.start0

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the range."""
        at = self.row * self.width + ids
        below = self.below.reshape(-1)
        low = _quotient(below[at] * self.share0, self.sum0)
        size = _quotient(below[at + 1] * self.share0, self.sum0) - low
        is2, is1 = ids == self.guess2, ids == self.guess1
        start = np.where(is2, 0, np.where(is1, self.share2, self.start0 + low))
        return start, np.where(is2, self.share2, np.where(is1, self.share1, size))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose part of the range holds each value."""
        want = _quotient((value - self.start0 + 1) * self.sum0 - 1, self.share0)
        below, at = self.below.reshape(-1), self.row * self.width
        found, step = np.zeros(self.blocks, np.int64), 1 << (self.width - 1).bit_length()
        while step := step >> 1:
            next_ = np.minimum(found + step, self.width - 2)
            found = np.where(below[at + next_] <= want, next_, found)
        return np.where(value < self.share2, self.guess2, np.where(value < self.start0, self.guess1, found))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came."""
        for last, at, entry, guess, right, rate in (
                (self.last1, self.at1, self.entry1, self.guess1, self.right1, self.rate1),
                (self.last2, self.at2, self.entry2, self.guess2, self.right2, self.rate2)):
            hit = guess == ids
            sure = entry & 3
            last[at] = np.where(hit, entry + (sure < 3), np.where(sure > 1, entry - 1, ids << 2 | 1))
            right[rate] += ((hit * 65535) - right[rate]) >> 5
        self.counts.reshape(-1)[self.row * (self.width - 1) + ids] += 2
        self.before[1] = self.before[0]
        self.before[0] = ids


def _gaps(ids: np.ndarray) -> bytes:
    gaps = np.diff(ids, prepend=0)
    ends = np.cumsum(gaps // 255 + 1)
    out = np.full(int(ends[-1]), 255, np.uint8)
    out[ends - 1] = gaps % 255
    return out.tobytes()


def _from_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """Code an array of ids."""
    blocks = -(-len(ids) // block)
    if not blocks:
        return MAGIC + struct.pack("<QQ", 0, 0)
    block = -(-len(ids) // blocks)
    blocks = -(-len(ids) // block)
    parts = [ids[i * block:(i + 1) * block].astype("<u4") for i in range(blocks)]
    lists = [np.unique(p) for p in parts]
    local = np.zeros((block, blocks), np.int32)      # the last block is filled up with its first id
    for i, (part, known) in enumerate(zip(parts, lists, strict=True)):
        local[:len(part), i] = np.searchsorted(known, part)
    mixer = Mixer(blocks, np.array([len(k) for k in lists]))
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << 3 * TOTAL, np.int64)
    words, used = np.zeros((blocks, block + 3), np.int32), np.zeros(blocks, np.int64)
    flat, row = words.reshape(-1), np.arange(blocks) * (block + 3)
    for step in local:
        step = step.astype(np.int64)
        mixer.predict()
        start, size = mixer.interval(step)
        unit = width >> TOTAL
        low += start * unit
        width = size * unit
        flat[row + used] = low >> 2 * TOTAL          # counts only if the range is small enough
        full = width < 1 << 2 * TOTAL
        low = np.where(full, (low & ((1 << 2 * TOTAL) - 1)) << TOTAL, low)
        width = np.where(full, width << TOTAL, width)
        used += full
        mixer.learn(step)
    for _ in range(3):
        flat[row + used] = low >> 2 * TOTAL
        low = (low & ((1 << 2 * TOTAL) - 1)) << TOTAL
        used += 1
    for k in range(int(used.max()) - 1, 0, -1):      # sums may have carried into the word before
        inside = k < used
        words[inside, k - 1] += words[inside, k] >> TOTAL
    words &= WORD
    out = [MAGIC, struct.pack("<QQ", len(ids), block)]
    for i, part in enumerate(parts):
        pairs = np.append(words[i, :used[i]], 0)[:(used[i] + 1) // 2 * 2].reshape(-1, 2).astype(np.int64)
        code = (pairs[:, 0] << TOTAL | pairs[:, 1]).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()
        known = _gaps(lists[i].astype(np.int64))
        out += [struct.pack("<III", zlib.crc32(part.tobytes()), len(known), len(code)), known, code]
    return b"".join(out)


def decode(data: bytes) -> np.ndarray:
    """The ids of a coded array; an error if a block's checksum does not match."""
    if data[:4] != MAGIC:
        raise ValueError("not a coded token batch")
    total, block = struct.unpack_from("<QQ", data, 4)
    if not total:
        return np.empty(0, "<u4")
    at, sums, lists, codes = 20, [], [], []
    for _ in range(-(-total // block)):
        checksum, known, code = struct.unpack_from("<III", data, at)
        at += 12
        sums.append(checksum)
        lists.append(_from_gaps(data[at:at + known]))
        raw = np.zeros((code // 5, 8), np.uint8)
        raw[:, 3:] = np.frombuffer(data, np.uint8, code, at + known).reshape(-1, 5)
        pairs = raw.view(">u8").reshape(-1).astype(np.int64)
        codes.append(np.stack([pairs >> TOTAL, pairs & WORD], axis=1).reshape(-1))
        at += known + code
    blocks = len(lists)
    words = np.zeros((blocks, max(map(len, codes)) + 1), np.int32)
    for i, code in enumerate(codes):
        words[i, :len(code)] = code
    flat, next_ = words.reshape(-1), np.arange(blocks) * words.shape[1] + 3
    head = words[:, :3].astype(np.int64)
    value = head[:, 0] << 2 * TOTAL | head[:, 1] << TOTAL | head[:, 2]
    width = np.full(blocks, 1 << 3 * TOTAL, np.int64)
    mixer = Mixer(blocks, np.array([len(k) for k in lists]))
    local = np.zeros((block, blocks), np.int32)
    for step in range(block):
        mixer.predict()
        unit = width >> TOTAL
        ids = mixer.find(np.minimum(value // unit, WORD))
        start, size = mixer.interval(ids)
        value -= start * unit
        width = size * unit
        full = width < 1 << 2 * TOTAL
        value = np.where(full, value << TOTAL | flat[np.minimum(next_, len(flat) - 1)], value)
        width = np.where(full, width << TOTAL, width)
        next_ += full
        mixer.learn(ids)
        local[step] = ids
    parts = []
    for i, known in enumerate(lists):
        part = known[local[:min(block, total - i * block), i]].astype("<u4")
        if zlib.crc32(part.tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged")
        parts.append(part)
    return np.concatenate(parts)
