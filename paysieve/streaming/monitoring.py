"""Streaming aggregates for transaction volume and deployed model performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve import schema
from paysieve.functions import dates, metrics
from paysieve.sources.tables import FEED_TABLE, SCORE_LOG_TABLE
from paysieve.sources.upserts import IncrementalCountTable
from paysieve.sources.versions import VersionedTables
from paysieve.streaming import runtime
from paysieve.workspace import resolve_output_folder

__all__ = ["stream_hourly_volume", "stream_model_monitor"]

ON_TIME_HOURS = 24
QUARANTINE_TABLE = "set_aside"


def _count_hourly_volume(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("hour_start", "location").agg(
        F.count_if(~F.col("as_fraud")).alias("transaction_count"),
        F.count_if("as_fraud").alias("fraud_count"),
    )


def _count_daily_predictions(calls: DataFrame) -> DataFrame:
    return calls.groupBy("model_name", "score_date").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("score").isNull()).alias("failed_calls"),
        *metrics.confusion_counts(metrics.DEFAULT_THRESHOLD),
    )


HOURLY_VOLUME = IncrementalCountTable(
    "hourly_volume", ["hour_start", "location"], _count_hourly_volume
)
DAILY_METRICS = IncrementalCountTable(
    "daily_metrics", ["model_name", "score_date"], _count_daily_predictions
)


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count transactions and frauds by hour and location; quarantine late or misdated rows."""
    folder = resolve_output_folder(spark, output_dir, "stream_hourly_volume")
    feed = runtime.stream_table(spark, data_dir, FEED_TABLE, schema.FEED)
    runtime.await_queries(
        start_hourly_volume(feed, folder), start_delivery_quarantine(feed, folder)
    )
    return HOURLY_VOLUME.read(VersionedTables(spark, folder))


def start_hourly_volume(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start counting distinct transactions, total and fraudulent, per hour and location."""
    fraud_flags = F.when(F.col("is_fraud") == 1, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    events_df = feed.filter(
        _quarantine_reason().isNull() & F.col("location").isNotNull()
    ).select(
        "transaction_id",
        dates.hour_start("transaction_date").alias("hour_start"),
        "location",
        F.explode(fraud_flags).alias("as_fraud"),
    )
    return runtime.start_counting(
        events_df, "transaction_id", HOURLY_VOLUME, folder, every
    )


def start_delivery_quarantine(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start quarantining undated, future-dated and late deliveries, each with its ``reason``."""
    invalid_df = feed.withColumn("reason", _quarantine_reason()).filter(
        F.col("reason").isNotNull()
    )
    writer = invalid_df.writeStream.format("parquet").option(
        "path", f"{folder}/{QUARANTINE_TABLE}"
    )
    return runtime.start(feed.sparkSession, writer, folder, QUARANTINE_TABLE, every)


def _quarantine_reason() -> Column:
    """Return the quarantine reason, or null, based only on the row's event and arrival times."""
    event_time = F.col("transaction_date")
    arrival_time = F.col("received_at")
    return (
        F.when(event_time.isNull(), "undated")
        .when(event_time > arrival_time, "dated_ahead")
        .when(
            event_time < arrival_time - F.make_dt_interval(hours=F.lit(ON_TIME_HOURS)),
            "late",
        )
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each deployed model's daily call count, failure count and confusion matrix."""
    folder = resolve_output_folder(spark, output_dir, "stream_model_monitor")
    score_log = runtime.stream_table(spark, data_dir, SCORE_LOG_TABLE, schema.SCORE_LOG)
    runtime.await_queries(start_model_monitor(score_log, folder))
    f1_score = metrics.f1_score(F.col("tp"), F.col("fp"), F.col("fn"))
    return DAILY_METRICS.read(VersionedTables(spark, folder)).withColumn(
        "f1_score", f1_score
    )


def start_model_monitor(
    score_log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start counting each scoring call exactly once, however late it or its duplicates arrive."""
    score_date = F.to_date("scored_at").alias("score_date")
    calls_df = score_log.select(
        "score_id", "model_name", score_date, "score", "is_fraud"
    )
    return runtime.start_counting(calls_df, "score_id", DAILY_METRICS, folder, every)
