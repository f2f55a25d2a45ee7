"""Shared beginnings of conversations, as a trie whose nodes are the distinct first d turns.

Identical conversations collapse into one weighted sequence with the list of those that end there.
Sequences that are a proper prefix of another one go in an anti-join; the others are the leaves. The
prefixes of the weighted sequences, grouped, give the nodes. What a subtree saves is summed without
walking it: each node hands its saving to the one sequence that holds its lowest conversation, and each
sequence passes on to its prefixes what it was handed below them.

Texts are hashed (MD5) where they are read; only hashes and sizes are shuffled. Turn hashes of five
conversations must fit in one task, at 100 bytes a turn.

Defined results: null roles and texts are empty ones; turns without a number come first; turns with the
same number are ordered by role, then by the text's first 100 characters, then by hash; repeated rows are
repeated turns; rows without a conv_id are left out; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, stage_cut

ROOT = bytes(16)
IDS_AT_ONCE = 10_000         # conversation ids joined in one row


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id, turns: the turns of each conversation in order, as structs with hash and size in bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 100).alias("head"),
                    F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("hash"),
                    F.octet_length(text).cast("long").alias("size"))
    return conversations.where("conv_id is not null").select("conv_id", turn.alias("turn")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size")))
                .alias("turns"))


def with_shared_start(sequences: DataFrame) -> DataFrame:
    """Give every conversation the first turns of its group's leader in place of its own.

    Conversation c belongs to the leader c - c % 5 and takes over crc32(c) % 9 turns.
    """
    leader = F.col("conv_id") - F.col("conv_id") % 5
    taken = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    first = F.first(F.struct("conv_id", F.slice("turns", 1, 8).alias("turns"))) \
        .over(Window.partitionBy("leader").orderBy("conv_id"))
    start = F.when(F.col("first.conv_id") == F.col("leader"), F.col("first.turns")).otherwise(F.slice("turns", 1, 0))
    return sequences.withColumn("leader", leader).withColumn("first", first) \
        .select("conv_id", F.concat(F.slice(start, 1, taken), F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))


def prefix_keys(hashes: pa.Array) -> pa.Array:
    """For each list of turn hashes, the hashes of its first 0, 1, 2, ... turns."""
    out = []
    for turns in hashes.to_pylist():
        keys = [ROOT]
        for turn in turns:
            keys.append(hashlib.md5(keys[-1] + turn).digest())
        out.append(keys)
    return pa.array(out, pa.list_(pa.binary()))


def _list_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node, whose rows come in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"], batch["ids"], strict=True):
            if key == node:
                state.update(b",")
            else:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if state:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def end_lists(sequences: DataFrame) -> DataFrame:
    """node, ends_sha256: the hashed list of the conversations that end at each node.

    Ids are joined in pieces of a bounded size first, so that a sequence shared by a third of all
    conversations reaches its task as few rows.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return sequences.groupBy("node", (F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_AT_ONCE))).alias("piece")).agg(ids.alias("ids")) \
        .repartition("node").sortWithinPartitions("node", "piece").select("node", "ids") \
        .mapInPandas(_list_hashes, "node binary, ends_sha256 string")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The trie over `sequences` (conv_id, turns as from `turn_sequences`), one row for each node:

    conv_id, the lowest that starts so; depth; parent_conv_id; n_convs; n_children; n_leaves, the childless
    nodes below; saved_tokens, the bytes below that repeat earlier ones; ends_sha256, the SHA-256 of the
    ids of those that end here, comma-joined.
    """
    keyed = stage_cut(sequences.select("conv_id", F.arrow_udf(prefix_keys, "array<binary>")("turns.hash").alias("nodes"), F.col("turns.size").alias("sizes"))
                      .withColumn("node", F.element_at("nodes", -1)))
    weighted = keyed.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                         F.first("nodes").alias("nodes"), F.first("sizes").alias("sizes"))
    inner = keyed.select(F.explode(F.slice("nodes", 1, F.size("nodes") - 1)).alias("node")).distinct()
    leaves = weighted.join(inner, "node", "left_anti").withColumn("leaf", F.lit(1))
    weighted = stage_cut(weighted.join(inner, "node", "left_semi").withColumn("leaf", F.lit(0)).union(leaves))

    step = F.explode(F.transform("nodes", lambda node, d: F.struct(
        node.alias("node"), d.alias("depth"), F.when(d > 0, F.get("nodes", d - 1)).alias("parent"),
        F.when(d > 0, F.get("sizes", d - 1)).otherwise(0).alias("size"))))
    steps = weighted.select("conv_id", "weight", "leaf", step.alias("step")).select("conv_id", "weight", "leaf", "step.*")
    nodes = stage_cut(steps.groupBy("node", "depth", "parent", "size").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")))

    handed = nodes.where("n_convs > 1 and size > 0") \
        .select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = steps.select("conv_id", "depth", "node", F.lit(0).cast("long").alias("saved")).union(handed) \
        .withColumn("saved", F.sum("saved").over(below)).where("node is not null and saved > 0") \
        .groupBy("node").agg(F.sum("saved").alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = dealt_anew(nodes.join(children.select("node"), "node", "left_semi")
                         .select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    return nodes.join(children, "node", "left").join(saved, "node", "left").join(end_lists(keyed), "node", "left") \
        .join(parents, "parent", "left") \
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
