"""A training corpus from raw documents: the filters in order, then the packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes each result as Parquet
and reads it again as the next stage's documents, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.llm.common import stage_cut, unused_name
from dwellspark.llm.decontaminate import contaminated
from dwellspark.llm.language_id import keep_identified
from dwellspark.llm.line_dedup import remove_repeated_lines
from dwellspark.llm.packing import pack_documents
from dwellspark.llm.simhash import near_duplicate_groups
from dwellspark.session import work_dir
from dwellspark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    return stage_cut(keep_identified(docs))    # whole texts pass through Python, few at once


def no_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else left go."""
    removed = unused_name(docs, "lines_removed")
    return stage_cut(remove_repeated_lines(docs, removed)
                     .where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
                     .select(*[F.col(f"`{c}`") for c in docs.columns]))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest id of every near-duplicate group."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return docs.join(contaminated(docs, read_table(spark, folder, "benchmark")), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", no_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, results = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
