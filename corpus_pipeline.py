"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns and update
``n_chars`` for rows whose text changed. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import find_contamination, remove_contamination
from paysieve.llm.frames import freeing_shuffles
from paysieve.llm.language_id import LETTER, LanguageModel
from paysieve.llm.near_duplicates import NearDuplicates
from paysieve.llm.piece_encoding import encode_pieces
from paysieve.llm.queries import PIECE_MODEL
from paysieve.llm.secret_scan import redact_secrets
from paysieve.llm.tables import read_table, read_tokenizer_file
from paysieve.sources.tables import publish_parquet
from paysieve.workspace import resolve_output_folder

# Minimum fraction of a text that must be in known languages, summed across languages.
MIN_KNOWN_LANGUAGE_SHARE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents and filter by known-language share.

    Null texts and texts with no letters are always dropped; if no document is labelled, nothing
    else is. Missing labels on the remaining documents are filled with the predicted language.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    identified = model.identify(_nest_original_row(docs))
    known_share = F.aggregate(
        "languages.share", F.lit(0.0), lambda acc, share: acc + share
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    filtered = identified.filter(known_share >= MIN_KNOWN_LANGUAGE_SHARE)
    return _restore_row_with_text(filtered.withColumn("row", labelled_row))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return NearDuplicates().deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    annotated = find_contamination(
        _nest_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_row_with_text(remove_contamination(annotated))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return _restore_row_with_text(redact_secrets(_nest_original_row(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and flag whether they round-trip."""
    encoded = encode_pieces(docs, read_tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new Parquet table that the next one reads."""
    folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with freeing_shuffles(spark):
            docs = publish_parquet(result, folder, name)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select the text and nest the row in a struct so operators cannot overwrite its columns.

    The struct stores a hash in place of the text to avoid shuffling the text twice.
    """
    return docs.select(
        "text", F.struct("*").withField("text", F.xxhash64("text")).alias("row")
    )


def _restore_row_with_text(df: DataFrame) -> DataFrame:
    is_unchanged = F.xxhash64("text") == F.col("row.text")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("n_chars", n_chars).withField("text", F.col("text"))
    return df.select(row.alias("row")).select("row.*")
