"""The word codec against the tokenizers library; search and conversation trie against plain loops."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellspark.llm import bpe_codec
from dwellspark.llm.conversation_trie import prefix_trie, turn_sequences, with_shared_start
from dwellspark.llm.lexical_search import search

DOCS = "doc_id long, text string"
TURNS = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe_codec.vocabulary_path())


def check_codec(spark, tokenizer, texts):
    path = bpe_codec.vocabulary_path()
    got = spark.createDataFrame(list(enumerate(texts)), DOCS) \
        .select("doc_id", bpe_codec.encode("text", path).alias("ids")) \
        .select("doc_id", "ids", bpe_codec.decode("ids", path).alias("text")).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.doc_id])[:200]
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_codec_equals_the_library(spark, tokenizer):
    """Made-up odd texts: no text, long words, special tokens, marks that change with case or composition."""
    draw = random.Random(5)
    signs = "aAbßçé日本語Σς0123 \n\t'sdll.,!?’́\x1c\x85😀İK"
    texts = [None, "", " ", "\n", "same text", "same text", "ab" * 30_000, "word " * 20_000, "x" * 64 + " " + "y" * 65,
             "J̌ J̌. İ. ΑΣ", "a<|endoftext|>b <|startoftext|>", "<|endoftext", "don't we'll"]
    texts += ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(3000)]
    check_codec(spark, tokenizer, texts)


def test_codec_joins_the_leftmost_pair_of_the_lowest_rank():
    merges = {(1, 1): (1, 2), (2, 1): (0, 3)}
    assert bpe_codec.merge_pairs([1, 1, 1, 1, 1], merges) == [3, 2]
    assert bpe_codec.merge_pairs([1], merges) == [1]


def test_codec_of_an_empty_table(spark):
    path = bpe_codec.vocabulary_path()
    docs = spark.createDataFrame([], DOCS + ", ids string")
    assert docs.select(bpe_codec.decode(bpe_codec.encode("text", path), path)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def ranked(docs, items, limit):
    words = [(i, Counter(WORD.findall((text or "").translate(LOWER)))) for i, text in docs if i is not None]
    count, length = sum(1 for _, c in words if c), sum(sum(c.values()) for _, c in words)
    holders = Counter(w for _, c in words for w in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        if item_id is not None:
            wanted[item_id] |= set(WORD.findall((text or "").translate(LOWER)))
    out = []
    for item_id, own in wanted.items():
        scores = []
        for doc_id, c in words:
            size = 50 + 50 * sum(c.values()) * count // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 20 * size)) for w in own & c.keys())
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [4096, 3])
def test_search_equals_a_plain_loop(spark, monkeypatch, tile):
    """Ties, repeated rows, missing values and clashing column names; also with very narrow word tiles."""
    monkeypatch.setattr("dwellspark.llm.lexical_search.WORD_TILE", tile)
    draw = random.Random(7)
    vocabulary = ["one", "Two", "três", "4", "five_six", "日本", "x"]
    docs = [(n, " ".join(draw.choices(vocabulary, k=draw.randrange(12)))) for n in range(1500)]
    docs += [(5000, None), (5001, ""), (5002, "..."), (5003, "two " * 50_000), (None, "two"), (7, docs[7][1])]
    items = [(1, "two"), (2, "Two, TWO & três"), (3, None), (4, "absent"), (5, "one 4 five 日本"), (5, "x"), (None, "x")]
    items += [(n, " ".join(draw.choices(vocabulary, k=3))) for n in range(10, 300)]
    found = search(spark.createDataFrame(docs, DOCS).withColumn("score", F.lit(1)).repartition(5),
                   spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(1)), 20)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "word")], DOCS)
    assert search(docs, items).count() == 0
    assert search(some, items).count() == 0
    assert search(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0


def trie(turns):
    """Every node by a plain loop over all beginnings."""
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    nodes = defaultdict(list)
    for c, rows in own.items():
        taken = zlib.crc32(str(c).encode()) % 9
        rebuilt = own.get(c - c % 5, [])[:taken] + rows[taken:]
        for depth in range(len(rebuilt) + 1):
            nodes[tuple(rebuilt[:depth])].append((c, len(rebuilt)))
    children = Counter(node[:-1] for node in nodes if node)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else -1, len(members), children[node],
                   leaves[node], saved[node], hashlib.sha256(",".join(
                       str(c) for c, size in sorted(members) if size == len(node)).encode()).hexdigest())
                  for node, members in nodes.items())


def test_trie_equals_a_plain_loop(spark, monkeypatch):
    """Made-up chat turns: shared starts, identical and turnless conversations, repeated and missing turns."""
    monkeypatch.setattr("dwellspark.llm.conversation_trie.IDS_AT_ONCE", 7)
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["hello", "größer", "", "no"]))
             for c in range(300) if c % 11 for t in range(draw.randrange(1, 7))]
    turns += [(c, t, "user", "the same") for c in range(1000, 1400) for t in range(9)]
    turns += [(2000, None, None, None), (2000, 3, "user", "a"), (2000, 3, "user", "a"), (2000, 3, None, "b"),
              (None, 1, "user", "lost"), (2005, 1, "user", "long " * 50_000), *((2010, t, "user", str(t)) for t in range(400))]
    data = spark.createDataFrame(turns, TURNS).withColumn("node", F.lit("x")).repartition(6)
    found = prefix_trie(with_shared_start(turn_sequences(data))).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == trie(turns)


def test_trie_of_an_empty_table(spark):
    assert prefix_trie(with_shared_start(turn_sequences(spark.createDataFrame([], TURNS)))).count() == 0
