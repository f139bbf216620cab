"""Fraud reports by location, merchant and time. All reports drop exact duplicate rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions import amounts, dates
from paysieve.functions.metrics import fraud_counts, fraud_rate
from paysieve.operators.cleaning import high_value_cutoff
from paysieve.operators.ordering import top_n_per_group
from paysieve.sources.tables import read_distinct_history
from paysieve.workspace import checkpoint, stage

__all__ = [
    "daily_fraud_trend",
    "fraud_by_weekday_hour",
    "fraud_cube",
    "high_value_fraud_report",
    "top_fraud_merchants",
]

_COUNT_COLUMNS = ("transaction_count", "fraud_count")


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud counts and rates for every combination of month, location and type.

    Null in the output always means 'all'. A payment with a null dimension is counted only in
    grouping sets that roll up that dimension.
    """
    dimensions = ("year_month", "location", "transaction_type")
    counts_df = (
        read_distinct_history(spark, data_dir)
        .withColumn("year_month", dates.year_month("transaction_date"))
        .groupBy(*dimensions)
        .agg(*fraud_counts())
    )
    is_unambiguous = reduce(
        and_, ((F.grouping(d) == 1) | F.col(d).isNotNull() for d in dimensions)
    )
    return (
        counts_df.cube(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            is_unambiguous.alias("unambiguous"),
        )
        .filter("unambiguous")
        .select(*dimensions, *_COUNT_COLUMNS, fraud_rate().alias("fraud_rate"))
    )


def top_fraud_merchants(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return each month's top merchants by fraud count, with their share of the monthly total."""
    monthly_df = checkpoint(
        read_distinct_history(spark, data_dir)
        .filter(
            F.col("transaction_date").isNotNull() & F.col("merchant_id").isNotNull()
        )
        .groupBy(
            dates.year_month("transaction_date").alias("year_month"), "merchant_id"
        )
        .agg(*fraud_counts())
        .filter(F.col("fraud_count") > 0)
    )
    totals_df = monthly_df.groupBy("year_month").agg(
        F.sum("fraud_count").alias("month_frauds")
    )
    rank_order = [F.desc("fraud_count"), "merchant_id"]
    return (
        top_n_per_group(monthly_df, ["year_month"], rank_order, top, "merchant_rank")
        .join(totals_df, "year_month")
        .select(
            "year_month",
            "merchant_rank",
            "merchant_id",
            *_COUNT_COLUMNS,
            (F.col("fraud_count") / F.col("month_frauds")).alias("fraud_share"),
        )
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud counts per location, with a rolling rate over seven calendar days."""
    daily_df = (
        read_distinct_history(spark, data_dir)
        .filter(F.col("transaction_date").isNotNull() & F.col("location").isNotNull())
        .groupBy("location", F.to_date("transaction_date").alias("transaction_day"))
        .agg(*fraud_counts())
    )
    # Windowing over daily totals avoids skew: each location has at most one row per day.
    location_window = Window.partitionBy("location").orderBy(
        F.unix_date("transaction_day")
    )
    rolling_window = location_window.rangeBetween(-6, Window.currentRow)
    rolling_rate = F.sum("fraud_count").over(rolling_window) / F.sum(
        "transaction_count"
    ).over(rolling_window)
    return daily_df.withColumn("fraud_rate_7d", rolling_rate)


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud counts and rates by day of week and hour."""
    timestamp = F.col("transaction_date")
    return (
        read_distinct_history(spark, data_dir)
        .filter(timestamp.isNotNull())
        .groupBy(
            dates.day_of_week(timestamp).alias("day_of_week"),
            F.hour(timestamp).alias("hour"),
            dates.weekend_flag(timestamp).alias("is_weekend"),
        )
        .agg(*fraud_counts())
        .withColumn("fraud_rate", fraud_rate())
    )


def high_value_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud counts, rates and amounts by location, type and high-value flag."""
    payments_df = stage(
        read_distinct_history(spark, data_dir).select(
            "location", "transaction_type", "amount", "is_fraud"
        )
    )
    amount = F.col("amount")
    group_keys = ("location", "transaction_type", "high_value_transaction")
    return (
        payments_df.withColumn(
            group_keys[-1],
            amounts.high_value_flag(amount, high_value_cutoff(payments_df)),
        )
        .filter(F.col("location").isNotNull() & F.col("transaction_type").isNotNull())
        .groupBy(*group_keys)
        .agg(
            *fraud_counts(),
            amounts.total(amount, F.col("is_fraud") == 1).alias("fraud_amount"),
        )
        .select(
            *group_keys,
            *_COUNT_COLUMNS,
            fraud_rate().alias("fraud_rate"),
            "fraud_amount",
        )
    )
