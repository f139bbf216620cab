"""Warehouse star schema: a fact table with natural keys, four dimensions and four fraud summaries.

The dimensions' fraud rates cover all rows. They are for reporting and must never be used as model
features, which must be computed from training rows only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import dates
from paysieve.schema import EXPORT_NAMES, FACTS
from paysieve.workspace import stage

# Maps each foreign key of the fact table to its dimension table.
DIMENSIONS = {
    "DateKey": "Dim_Date",
    "MerchantID": "Dim_Merchant",
    "Location": "Dim_Location",
    "TransactionType": "Dim_TransactionType",
}
FACT_TABLE = "Fact_Transactions"
FACT_KEYS = tuple(DIMENSIONS)

# Maps each fraud summary's short name to its table and key column.
SUMMARIES = {
    "month": ("OLAP_Fraud_By_Date", "YearMonth"),
    "merchant": ("OLAP_Fraud_By_Merchant", "MerchantID"),
    "location": ("OLAP_Fraud_By_Location", "Location"),
    "type": ("OLAP_Fraud_By_TransactionType", "TransactionType"),
}
TABLES = (FACT_TABLE, *DIMENSIONS.values(), *(table for table, _ in SUMMARIES.values()))


def build_fact_rows(transactions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build one fact row per transaction, keeping nulls and appending ``extra_cols``."""
    dated = transactions.withColumn("DateKey", dates.date_key("transaction_date"))
    return dated.withColumnsRenamed(EXPORT_NAMES).select(*FACTS.names, *extra_cols)


def fact_month() -> Column:
    """Return ``DateKey`` formatted as ``yyyy-MM``."""
    return dates.year_month(dates.date_from_key(F.col("DateKey")))


def aggregate_by_key(fact: DataFrame, key: str) -> DataFrame:
    """Compute ``fact_count_aggregates`` and ``FraudRate`` per key value, including null."""
    return fact.groupBy(key).agg(*fact_count_aggregates(), _fraud_rate())


def fact_count_aggregates() -> list[Column]:
    """Return the ``TransactionCount`` and ``FraudCount`` aggregate expressions."""
    return [
        F.count("*").alias("TransactionCount"),
        F.count_if(F.col("IsFraud") == 1).alias("FraudCount"),
    ]


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build one row per non-null ``DateKey``. Attributes are derived after deduplication."""
    day = dates.date_from_key(F.col("DateKey"))
    return _drop_null_keys(df.select("DateKey").distinct(), "DateKey").select(
        "DateKey",
        day.cast("string").alias("FullDate"),
        F.dayofmonth(day).alias("Day"),
        F.month(day).alias("Month"),
        F.year(day).alias("Year"),
        dates.day_name(day).alias("DayOfWeek"),
        dates.weekend_flag(day).alias("WeekendFlag"),
    )


def build_merchant_dimension(totals: DataFrame) -> DataFrame:
    return _drop_null_keys(totals, "MerchantID").select(
        "MerchantID",
        F.col("TransactionCount").alias("MerchantTransactionCount"),
        F.col("FraudRate").alias("MerchantFraudRate"),
    )


def build_location_dimension(totals: DataFrame) -> DataFrame:
    return _drop_null_keys(totals, "Location").select(
        "Location", F.col("FraudRate").alias("LocationFraudRate")
    )


def build_type_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct transaction types. Unlike the other dimensions, this one keeps null."""
    return df.select("TransactionType").distinct()


def build_fraud_summary(partial_counts: DataFrame, key: str) -> DataFrame:
    """Sum ``FraudCount`` per non-null key, keeping keys whose count is 0."""
    return (
        _drop_null_keys(partial_counts, key)
        .groupBy(key)
        .agg(F.sum("FraudCount").alias("FraudCount"))
    )


def build_fraud_summary_from_raw(
    transactions: DataFrame, key: Column, key_name: str
) -> DataFrame:
    """Build a fraud summary directly from transactions that may contain duplicates.

    Duplicate legitimate transactions do not affect the counts, so only fraud rows are shuffled for
    deduplication. The other rows just ensure that their keys appear in the output.
    """
    frauds = transactions.filter(F.col("is_fraud") == 1).distinct()
    fraud_counts = frauds.select(key.alias(key_name), F.lit(1).alias("FraudCount"))
    zero_counts = transactions.select(key.alias(key_name), F.lit(0).alias("FraudCount"))
    return build_fraud_summary(fraud_counts.unionByName(zero_counts), key_name)


def build_warehouse_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """Build all nine tables, keyed by name. The eight aggregates share one scan of ``fact``."""
    grouped_by = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in FACT_KEYS))
    grouped = fact.groupingSets([[key] for key in FACT_KEYS], *FACT_KEYS)
    aggregated = grouped.agg(
        grouped_by.alias("grouped_by"), *fact_count_aggregates(), _fraud_rate()
    )
    staged = stage(aggregated, ["grouped_by"])

    totals = {key: staged.filter(F.col("grouped_by") == key) for key in FACT_KEYS}
    daily_totals = totals["DateKey"].withColumn("YearMonth", fact_month())
    totals["YearMonth"] = build_fraud_summary(daily_totals, "YearMonth")
    summaries = {
        table: _drop_null_keys(totals[key], key).select(key, "FraudCount")
        for table, key in SUMMARIES.values()
    }
    return {
        FACT_TABLE: fact,
        DIMENSIONS["DateKey"]: build_date_dimension(totals["DateKey"]),
        DIMENSIONS["MerchantID"]: build_merchant_dimension(totals["MerchantID"]),
        DIMENSIONS["Location"]: build_location_dimension(totals["Location"]),
        DIMENSIONS["TransactionType"]: build_type_dimension(totals["TransactionType"]),
        **summaries,
    }


def union_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four summaries into ``dimension``, ``dim_value`` and ``fraud_count`` columns."""
    summaries = (
        tables[table].select(
            F.lit(dimension).alias("dimension"),
            F.col(key).cast("string").alias("dim_value"),
            F.col("FraudCount").alias("fraud_count"),
        )
        for dimension, (table, key) in SUMMARIES.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _fraud_rate() -> Column:
    """Return an aggregate expression for the fraud rate of labelled rows; null if none exist."""
    return F.avg("IsFraud").alias("FraudRate")


def _drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull())
