"""The text operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.llm import bpe_codec
from dwellspark.llm.conversation_trie import prefix_trie, turn_sequences, with_shared_start
from dwellspark.llm.decontaminate import contaminated
from dwellspark.llm.html_text import extract_text
from dwellspark.llm.language_id import identify_languages
from dwellspark.llm.lexical_search import search
from dwellspark.llm.line_dedup import remove_repeated_lines
from dwellspark.llm.lz_fingerprint import compare_edited
from dwellspark.llm.packing import pack_documents
from dwellspark.llm.simhash import near_duplicate_groups
from dwellspark.llm.suffix_dedup import repeated_passages
from dwellspark.llm.token_files import read_tokens, write_tokens
from dwellspark.llm.tokens import vocabulary_path
from dwellspark.llm.toxicity import rate_toxicity
from dwellspark.session import work_dir
from dwellspark.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they cover."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, for every document."""
    return rate_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, places and checksums of every document, read back from new token files."""
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, vocabulary_path())
    return read_tokens(spark, path)


def packed_places(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_documents(read_table(spark, folder, "documents"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of fifty words or more that occurs elsewhere too."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of its edited text, with their likeness."""
    return compare_edited(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))


def encoded_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text that they decode to."""
    vocabulary = bpe_codec.vocabulary_path()
    return read_table(spark, folder, "documents").select("doc_id", bpe_codec.encode("text", vocabulary).alias("ids")) \
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                F.sha2(bpe_codec.decode("ids", vocabulary), 256).alias("decoded_sha256"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of what conversations share from their start on."""
    return prefix_trie(with_shared_start(turn_sequences(read_table(spark, folder, "conversations"))))
