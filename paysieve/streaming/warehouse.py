"""Incremental updates to warehouse tables from the delivery stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve import schema
from paysieve.functions import dates
from paysieve.operators import star_schema
from paysieve.operators.cleaning import latest_deliveries
from paysieve.operators.lookups import Lookup
from paysieve.operators.reshaping import melt_as_text, union_tables
from paysieve.session import run_concurrently
from paysieve.sources.runs import LogStructuredTable
from paysieve.sources.tables import FEED_TABLE
from paysieve.sources.upserts import IncrementalCountTable, signed_count
from paysieve.sources.versions import TableChange, VersionedTables
from paysieve.streaming import runtime
from paysieve.workspace import Staging, resolve_output_folder

__all__ = ["stream_fact_append", "stream_olap_summaries"]

COUNTED_VERSIONS = LogStructuredTable(
    "counted_versions", "transaction_id", combine=latest_deliveries
)


def stream_fact_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed to a fact table, dropping duplicate deliveries however late they arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_fact_append")
    feed = runtime.stream_table(spark, data_dir, FEED_TABLE, schema.FEED)
    runtime.await_queries(start_fact_append(feed, folder))
    return runtime.read_appended(spark, folder, star_schema.FACT_TABLE, schema.FACTS)


def start_fact_append(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start appending one fact row per transaction version, dropping only exact duplicates."""

    def append_facts(
        _: VersionedTables, batch_df: DataFrame, batch_id: int
    ) -> list[TableChange]:
        runtime.append_batch(
            star_schema.build_fact_rows(batch_df),
            folder,
            star_schema.FACT_TABLE,
            batch_id,
        )
        return []

    versions_df = feed.select(*schema.TRANSACTION_COLUMNS)
    return runtime.start_deduplicated_batches(
        versions_df,
        "transaction_id",
        append_facts,
        folder,
        star_schema.FACT_TABLE,
        every,
    )


def _count_by_dimension(changes: DataFrame) -> DataFrame:
    dimensions = {
        "month": dates.year_month("transaction_date"),
        "merchant": F.col("merchant_id"),
        "location": F.col("location"),
        "type": F.col("transaction_type"),
    }
    return (
        melt_as_text(
            changes, ["Sign", "is_fraud"], dimensions, "dimension", "dim_value"
        )
        .filter(F.col("dim_value").isNotNull())
        .groupBy("dimension", "dim_value")
        .agg(
            signed_count().alias("transaction_count"),
            signed_count(F.col("is_fraud") == 1).alias("fraud_count"),
        )
    )


SUMMARIES = IncrementalCountTable(
    "fraud_summaries", ["dimension", "dim_value"], _count_by_dimension
)


def stream_olap_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update counts by month, merchant, location and type, applying corrections as they arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_olap_summaries")
    feed = runtime.stream_table(spark, data_dir, FEED_TABLE, schema.FEED)
    runtime.await_queries(start_olap_summaries(feed, folder))
    return SUMMARIES.read(VersionedTables(spark, folder))


def start_olap_summaries(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start updating the summaries, retracting the counts of superseded transaction versions.

    Rows to retract are looked up in a log of counted versions sorted by ID. Each batch reads the
    key ranges around its own IDs and appends to the log in the same commit as the summaries.
    """
    spark = feed.sparkSession
    tables = VersionedTables(spark, folder)
    tables.declare(COUNTED_VERSIONS.name, feed.schema)
    SUMMARIES.declare(tables, feed.withColumn("Sign", F.lit(1)))

    def update_summaries(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_batch:
            return
        with Staging(spark) as staging:
            incoming_df = staging.table(latest_deliveries(batch_df))
            id_lookup = Lookup.measure(
                incoming_df.select("transaction_id"), ["transaction_id"]
            )
            matched_df = id_lookup.join(
                COUNTED_VERSIONS.near(tables, incoming_df), "semi"
            )
            previous_df = staging.table(latest_deliveries(matched_df))
            latest_df = latest_deliveries(previous_df.unionByName(incoming_df))
            table_changes = run_concurrently(
                spark,
                lambda: COUNTED_VERSIONS.append(tables, latest_df),
                lambda: SUMMARIES.add(
                    tables, union_tables({1: latest_df, -1: previous_df}, "Sign")
                ),
            )
            tables.commit(*table_changes, batch_id=batch_id)

    return runtime.start_foreach_batch(
        feed, update_summaries, folder, SUMMARIES.name, every
    )
