"""Token ids of texts by a BPE vocabulary with word ends, and back.

Each word starts as single characters. Which neighbours to join next is read from a segment tree over
the ranks of all adjacent pairs: its root names the leftmost pair of the lowest rank. Joining a pair
changes three leaves at most, each in logarithmic time, so that a word of a million characters stays
feasible. The work ends when the root holds no pair. Most words are short; the trees of all new ones of
a batch of texts are rows of one array and take their steps together.

`encode` and `decode` are column functions. Both give the results of the tokenizers library for the
same vocabulary file, which also supplies the rules that clean and split a text into words.

Defined results: a null or empty text has no ids; no ids (or null) decode to the empty text.
"""

from __future__ import annotations

import json
import os
import re
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellspark.llm.common import worker_value

VOCABULARY = "word_bpe_49k.json"
KEPT_PARTS = 500_000     # parts of texts whose ids a Python worker keeps; others are encoded for each batch
BATCH = 2500             # texts encoded together
SHORT = 64               # words up to this length are encoded together
NO_PAIR = 1 << 62


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def merge_pairs(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Join adjacent ids by `merges`, pair to (rank, joined id), lowest rank first, then leftmost."""
    n = len(ids)
    if n < 2:
        return ids
    # Leaf i holds rank * n + i of the pair that starts at i, so that the least value is the next to join.
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i, pair in enumerate(zip(ids, ids[1:])):
        if pair in merges:
            tree[leaves + i] = merges[pair][0] * n + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    ids = ids.copy()

    def put(i: int, value: int) -> None:
        node = leaves + i
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                return
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other

    def rank(i: int, j: int) -> int:
        found = merges.get((ids[i], ids[j]))
        return found[0] * n + i if found else NO_PAIR

    while (least := tree[1]) != NO_PAIR:
        at = least % n
        gone = after[at]
        ids[at] = merges[ids[at], ids[gone]][1]
        ids[gone] = -1
        put(gone, NO_PAIR)
        after[at] = right = after[gone]
        if right < n:
            before[right] = at
            put(at, rank(at, right))
        else:
            put(at, NO_PAIR)
        if (left := before[at]) >= 0:
            put(left, rank(left, at))
    return [i for i in ids if i >= 0]


def merge_short(words: np.ndarray, keys: np.ndarray, joined: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """`merge_pairs` for many words at once, each a row of ids filled up with -1 to a power of two.

    `keys` are the pairs (first id << 32 | second id) in ascending order, `ranks` their ranks; `joined`
    has the joined id of each rank. Joined rows keep -1 where ids are gone.
    """
    count, leaves = words.shape
    none = np.int64(len(ranks) * leaves)
    ids = np.hstack((words, np.full((count, 1), -1))).astype(np.int64)       # the last column is the end
    after = np.tile(np.arange(1, leaves + 2), (count, 1))
    after[:, -1] = leaves
    before = np.tile(np.arange(-1, leaves), (count, 1))
    before[:, 0] = leaves

    def rank(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        pair = left << 32 | right & 0xFFFFFFFF
        place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[place] == pair) & (left >= 0), ranks[place] * leaves + at, none)

    tree = np.full((count, 2 * leaves), none)
    tree[:, leaves:] = rank(ids[:, :-1], ids[:, 1:], np.arange(leaves))
    level = leaves // 2
    while level:
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        level //= 2
    row = np.arange(count)
    while len(row := row[tree[row, 1] < none]):
        order, at = np.divmod(tree[row, 1], leaves)
        gone = after[row, at]
        right, left = after[row, gone], before[row, at]
        ids[row, at], ids[row, gone] = joined[order], -1
        after[row, at], before[row, right] = right, at
        tree[row, leaves + gone] = none
        tree[row, leaves + at] = rank(ids[row, at], ids[row, right], at)
        inner = left < leaves
        tree[row[inner], leaves + left[inner]] = rank(ids[row, left], ids[row, at], left)[inner]
        rows, node = np.concatenate((row, row, row[inner])), np.concatenate((gone, at, left[inner])) + leaves
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    return ids[:, :-1]


class WordCodec:
    """A vocabulary with the ids of the parts of texts between spaces, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.splitter = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        ids, word_end = model["vocab"], model["end_of_word_suffix"]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        keys = np.array([a << 32 | b for a, b in self.merges])
        self.ranks = np.argsort(keys)
        self.keys, self.joined = keys[self.ranks], np.array([i for _, i in self.merges.values()])
        self.marks = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.mark = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")")
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.signs = dict(zip(sorted({*range(256)} - shown), range(256, 512)))
        # Ids of single signs, within a word and at its end.
        self.within = np.array([ids.get(chr(sign), -1) for sign in range(512)])
        self.at_end = np.array([ids.get(chr(sign) + word_end, -1) for sign in range(512)])
        names = {i: token for token, i in (ids | self.marks).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.parts: dict[str, bytes] = {}

    def words(self, part: str) -> str:
        """The words of a part, cleaned, written in the vocabulary's signs for bytes and joined by spaces."""
        clean = part.lower() if part.isascii() else normalize("NFC", part).replace("Σ", "σ").lower()
        letters = clean[:-1] if clean[-1:] in (".", ",") else clean       # letters never share a word with these
        if letters.isalpha():
            word = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.signs)
            return word if letters is clean else f"{word} {clean[-1]}"
        if len(split := self.mark.split(part)) > 1:        # special tokens stand for themselves anywhere
            return " ".join(words for piece in split if (words := piece if piece in self.marks else self.words(piece)))
        clean = self.splitter.normalizer.normalize_str(part)
        return " ".join([word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(clean)]) if clean else ""

    def merged(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word."""
        found = {mark: np.array([i], "<i4").tobytes() for mark, i in self.marks.items()}
        sizes: dict[int, list[str]] = {}
        for word in words - found.keys():
            sizes.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for size, group in sizes.items():
            lengths = np.fromiter(map(len, group), np.int64, len(group))
            signs = np.frombuffer("".join(group).encode("utf-32-le"), "<u4")
            ids = self.within[signs]
            last = np.cumsum(lengths) - 1
            ids[last] = self.at_end[signs[last]]
            if size > SHORT:
                found |= {word: np.array(merge_pairs(row.tolist(), self.merges), "<i4").tobytes()
                          for word, row in zip(group, np.split(ids, last[:-1] + 1))}
                continue
            rows = np.full((len(group), size), -1)
            rows[np.arange(size) < lengths[:, None]] = ids
            if size > 1:
                rows = merge_short(rows, self.keys, self.joined, self.ranks)
            ends = (4 * np.cumsum((rows >= 0).sum(axis=1))).tolist()
            flat = rows[rows >= 0].astype("<i4").tobytes()
            found |= {word: flat[start:end] for word, start, end in zip(group, [0, *ends], ends)}
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, four bytes each; nothing for null."""
        # Case is lost anyway; beyond Latin-1 it must go after composition, part by part.
        texts = [text.lower() if text and _is_latin(text) else text or "" for text in texts]
        # White space always parts words.
        new = set().union(*(text.split(" ") for text in texts)) - self.parts.keys()
        words = {part: self.words(part) for part in new}
        ids = self.merged(set().union(*(own.split(" ") for own in words.values())) - {""})
        ids[""] = b""
        self.parts |= {part: b"".join(map(ids.__getitem__, own.split(" "))) if " " in own else ids[own]
                       for part, own in words.items()}
        found = [b"".join(map(self.parts.__getitem__, text.split(" "))) for text in texts]
        if len(self.parts) > KEPT_PARTS:
            for part in new:
                del self.parts[part]
        return found


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def codec(path: str) -> WordCodec:
    """The worker's own codec for a vocabulary file."""
    return worker_value(f"word_codec {path}", lambda: WordCodec(path))


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column, as array<int>."""

    def apply(texts: pa.Array) -> pa.Array:
        found = [ids for at in range(0, len(texts), BATCH)
                 for ids in codec(vocabulary).encode(texts[at:at + BATCH].to_pylist())]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return F.arrow_udf(apply, "array<int>")(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of token ids: their tokens with spaces between, special ones included."""

    def apply(lists: pa.Array) -> pa.Array:
        lists = pc.fill_null(lists, [])
        tokens = codec(vocabulary).names.take(lists.flatten())
        ends = np.cumsum(np.concatenate(([0], pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")

    return F.arrow_udf(apply, "string")(ids)
