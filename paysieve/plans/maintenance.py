"""Incremental warehouse updates from new and corrected transactions.

A transaction's latest delivery replaces all rows with the same ID, overwriting every column. Each
job first loads the history if its output directory is empty. Jobs are idempotent and safe to rerun
after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.star_schema import fact_month
from paysieve.sources.tables import read_distinct_history, read_feed
from paysieve.sources.upserts import (
    IncrementalCountTable,
    IncrementalFactTable,
    signed_count,
)
from paysieve.workspace import resolve_output_folder

__all__ = [
    "merge_feed_into_fact",
    "refresh_merchant_dimension",
    "restate_monthly_fraud",
]


def _count_by_merchant(changes: DataFrame) -> DataFrame:
    label = F.col("IsFraud")
    return (
        changes.filter(F.col("MerchantID").isNotNull())
        .groupBy("MerchantID")
        .agg(
            signed_count().alias("MerchantTransactionCount"),
            signed_count(label.isNotNull()).alias("LabelledCount"),
            signed_count(label == 1).alias("FraudCount"),
        )
    )


def _count_by_month(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(F.col("DateKey").isNotNull())
        .groupBy(fact_month().alias("YearMonth"))
        .agg(
            signed_count().alias("Transactions"),
            signed_count(F.col("IsFraud") == 1).alias("FraudCount"),
            signed_count(F.col("DeliveryID").isNotNull()).alias("Delivered"),
        )
    )


# The dimension stores counts instead of the fraud rate, since only counts can be retracted exactly.
MERCHANT_COUNTS = IncrementalCountTable(
    "Dim_Merchant", ["MerchantID"], _count_by_merchant
)
MONTHLY_COUNTS = IncrementalCountTable(
    "OLAP_Fraud_By_Date", ["YearMonth"], _count_by_month
)
# Baseline snapshot, computed before the first merge and never updated.
HISTORY_MONTHLY_COUNTS = IncrementalCountTable(
    "History_By_Date", ["YearMonth"], _count_by_month
)


def merge_feed_into_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored fact table, and return that table."""
    facts = _load_or_create_warehouse(spark, data_dir, output_dir, [])
    facts.merge(read_feed(spark, data_dir))
    return facts.read()


def refresh_merchant_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete the merchants that the feed affects, and return the dimension.

    The fraud rate is computed over a merchant's labelled transactions, and is null if it has none.
    """
    facts = _load_or_create_warehouse(spark, data_dir, output_dir, [MERCHANT_COUNTS])
    facts.merge(read_feed(spark, data_dir))
    rate = F.try_divide("FraudCount", "LabelledCount").alias("MerchantFraudRate")
    return MERCHANT_COUNTS.read(facts.tables).select(
        "MerchantID", "MerchantTransactionCount", rate
    )


def restate_monthly_fraud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite only the months affected by the feed, and return before/after counts for all months.

    "Before" always refers to the original history, so reruns produce the same report. A month is
    restated if it contains a delivery or one of its historical rows was removed.
    """
    facts = _load_or_create_warehouse(spark, data_dir, output_dir, [MONTHLY_COUNTS])
    facts.merge(read_feed(spark, data_dir))
    measures = ("Transactions", "FraudCount")

    def read_with_suffix(count_table: IncrementalCountTable, suffix: str) -> DataFrame:
        renames = {measure: measure + suffix for measure in (*measures, "Delivered")}
        return count_table.read(facts.tables).withColumnsRenamed(renames)

    is_restated = F.expr(
        "DeliveredAfter > 0 OR TransactionsAfter != TransactionsBefore"
    )
    count_cols = [
        measure + suffix for measure in measures for suffix in ("Before", "After")
    ]
    return (
        read_with_suffix(HISTORY_MONTHLY_COUNTS, "Before")
        .join(read_with_suffix(MONTHLY_COUNTS, "After"), "YearMonth", "full")
        .fillna(0)
        .select("YearMonth", *count_cols, is_restated.alias("Restated"))
    )


def _load_or_create_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    count_tables: Sequence[IncrementalCountTable],
) -> IncrementalFactTable:
    """Load or create the warehouse in ``output_dir``, ensuring that ``count_tables`` exist.

    Count tables written there by this module's other jobs are also kept in sync, so the jobs can
    share an output directory.
    """
    facts = IncrementalFactTable(
        spark,
        resolve_output_folder(spark, output_dir, "warehouse"),
        [MERCHANT_COUNTS, MONTHLY_COUNTS],
    )
    facts.create(read_distinct_history(spark, data_dir))
    facts.start_counting([HISTORY_MONTHLY_COUNTS, *count_tables])
    return facts
