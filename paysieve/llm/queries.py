"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import find_contamination
from paysieve.llm.exact_search import VectorIndex, quantise_vectors
from paysieve.llm.frames import utf8_or_empty
from paysieve.llm.html_extraction import ContentModel
from paysieve.llm.language_id import LanguageModel
from paysieve.llm.near_duplicates import NearDuplicates
from paysieve.llm.piece_encoding import encode_pieces
from paysieve.llm.repeated_spans import find_repeats, remove_repeated_bytes
from paysieve.llm.sharding import assign_shards, write_shards
from paysieve.llm.spans import total_span_length
from paysieve.llm.tables import read_table, read_tokenizer_file
from paysieve.llm.token_files import write_token_files
from paysieve.workspace import resolve_output_folder

__all__ = [
    "benchmark_contamination",
    "language_mixtures",
    "main_text",
    "near_duplicate_classes",
    "nearest_vectors",
    "packed_token_ids",
    "piece_ids",
    "repeated_bytes",
    "shuffled_shards",
]

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_EVERY, NEIGHBOURS = 100, 10


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content using a model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = ContentModel.fit(pages).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shard files and return each document's shard and slot."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), shards, seed)
    written_docs = write_shards(
        sharded_docs, resolve_output_folder(spark, output_dir, "shards")
    )
    return written_docs.select(
        "doc_id",
        (F.length(utf8_or_empty("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(utf8_or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write packed token ids, then read back each document's offset, token count and checksum."""
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        resolve_output_folder(spark, output_dir, "tokens"),
        read_tokenizer_file(WORD_TOKENIZER, tokenizer_dir).decode(),
        END_OF_DOCUMENT,
    )
    return token_files.documents().select(
        "doc_id",
        "start",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum ``doc_id``."""
    clustered_docs = NearDuplicates().classes(read_table(spark, data_dir, "documents"))
    return clustered_docs.select("doc_id", "class_id", "class_size")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 75% of the documents and predict languages for all of them.

    Documents with a null id belong to no fold, so they are in neither the training nor holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return (
        LanguageModel.fit(docs.filter(~is_held_out))
        .identify(docs)
        .withColumn("held_out", F.coalesce(is_held_out, F.lit(False)))
        .select("doc_id", "held_out", "lang_pred", "score", "languages")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector id, return the top 10 other vectors by integer inner product."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("id") % QUERY_EVERY == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = read_tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word overlap with benchmark passages and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 400 bytes.

    Return each document's removed byte and span counts, and a hash of its remaining content.
    """
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(utf8_or_empty("text")).cast("long").alias("n_bytes"),
        total_span_length(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_repeated_bytes(), 256).alias("kept_sha256"),
    )
