"""Input table readers and Parquet output helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve import schema
from paysieve.errors import SourceNotFoundError
from paysieve.files import Folder

HISTORY_TABLE = "card_transactions.parquet"
FEED_TABLE = "transaction_feed.parquet"
SCORE_LOG_TABLE = "deployed_scores.parquet"
EXPORT_LINES_TABLE = "export_lines.parquet"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled payment history, including duplicates."""
    return read_parquet(spark, f"{data_dir}/{HISTORY_TABLE}", schema.TRANSACTIONS)


def read_distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history and drop exact duplicates. Distinct rows with the same ID are kept."""
    return read_history(spark, data_dir).distinct()


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed deliveries of new and corrected payments."""
    return read_parquet(spark, f"{data_dir}/{FEED_TABLE}", schema.FEED)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log of the deployed models, including duplicates."""
    return read_parquet(spark, f"{data_dir}/{SCORE_LOG_TABLE}", schema.SCORE_LOG)


def read_parquet(
    spark: SparkSession, path: str, target_schema: StructType, keep_extra: bool = False
) -> DataFrame:
    if not Folder(spark, path).exists():
        raise SourceNotFoundError(f"{path} does not exist")
    return schema.conform(spark.read.parquet(path), target_schema, keep_extra)


def publish_parquet(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write ``df`` as a new Parquet table ``name`` in ``folder`` and read it back."""
    path = f"{folder}/{name}"
    df.write.partitionBy(*partition_by).parquet(path)
    return read_back_parquet(df, path)


def read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    """Read back ``df`` with the same schema and column order, even if empty or partitioned."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
