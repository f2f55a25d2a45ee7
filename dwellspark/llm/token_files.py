"""Token ids of whole documents in compressed files.

`write_tokens` sorts the documents by doc_id over the cluster, encodes each text, ends it with one
more id and stores the ids in batches: rows of a Parquet table, each with the coded ids of whole
documents (see `range_coder`) and their doc_ids and lengths. Parquet gives the atomic, restartable
write on any storage Spark reaches. `read_tokens` decodes them again, each batch by itself.

Defined results: a null text is stored as an empty one; repeated rows are stored each; rows without
a doc_id are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellspark.llm.range_coder import decode, encode
from dwellspark.llm.tokens import word_ids

END_ID = 0
BATCH_IDS = 4_000_000    # a batch ends with the document that reaches this many ids
BATCH = "first long, doc_ids binary, lengths binary, n_ids long, data binary"


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Store the token ids of all documents at `path`, a new folder, in ascending order of doc_id."""
    end = np.array([end_id], "<u4").tobytes()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, first = word_ids(vocabulary), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def batch_row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pd.DataFrame({"first": [first], "doc_ids": [np.array(doc_ids, "<i8").tobytes()],
                                 "lengths": [np.array([len(t) // 4 for t in texts], "<i8").tobytes()],
                                 "n_ids": [len(ids)], "data": [encode(ids)]})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= BATCH_IDS:
                    yield batch_row()
                    first, size = first + size, 0
                    doc_ids.clear()
                    texts.clear()
        if texts:
            yield batch_row()

    docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInPandas(apply, BATCH) \
        .withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read stored tokens: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    `start` counts the ids of all documents before. Only the sizes of the parts, one row for each
    task that wrote, are summed in one place.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:4 + with_ids]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = decode(row.data)
                doc_ids, lengths = np.frombuffer(row.doc_ids, "<i8"), np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                texts = [ids[e - n:e] for e, n in zip(ends, lengths, strict=True)]
                out = {"doc_id": doc_ids, "start": row.start + ends - lengths, "n_tokens": lengths,
                       "ids_crc32": [zlib.crc32(t.tobytes()) for t in texts]}
                if with_ids:
                    out["ids"] = [t.astype(np.int32) for t in texts]
                yield pd.DataFrame(out)[names]

    return stored.join(parts, "part").select((F.col("first") + F.col("before")).alias("start"), "doc_ids",
                                             "lengths", "data") \
        .mapInPandas(apply, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
