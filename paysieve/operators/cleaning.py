"""Row-level transaction features and deduplication of transactions, deliveries and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import amounts, dates
from paysieve.operators.ordering import top_n_per_group
from paysieve.operators.quantiles import exact_quantiles
from paysieve.workspace import Staging

HIGH_VALUE_QUANTILE = 0.90

DERIVED_COLUMNS = (
    "hour",
    "day",
    "month",
    "day_of_week",
    "is_weekend",
    "year_month",
    "amount_log",
    "high_value_transaction",
)


def deduplicate_and_stage(df: DataFrame, staging: Staging) -> DataFrame:
    """Drop exact duplicates and stage the result, with each file sorted by transaction date.

    Sorting improves compression of the dates, and of the calendar features in downstream tables.
    """
    return staging.compact_table(df.distinct().sortWithinPartitions("transaction_date"))


def high_value_cutoff(
    df: DataFrame, quantile: float = HIGH_VALUE_QUANTILE
) -> float | None:
    """Return the minimum amount at which a transaction counts as high-value."""
    return exact_quantiles(df, {"amount": quantile})["amount"]


def with_derived_columns(df: DataFrame, cutoff: float | None) -> DataFrame:
    """Add the calendar and amount features named in ``DERIVED_COLUMNS``."""
    timestamp = F.col("transaction_date")
    amount = F.col("amount")
    return df.withColumns(
        {
            "hour": F.hour(timestamp),
            "day": F.dayofmonth(timestamp),
            "month": F.month(timestamp),
            "day_of_week": dates.day_of_week(timestamp),
            "is_weekend": dates.weekend_flag(timestamp),
            "year_month": dates.year_month(timestamp),
            "amount_log": amounts.amount_log(amount),
            "high_value_transaction": amounts.high_value_flag(amount, cutoff),
        }
    )


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per transaction, by ``received_at``, then ``delivery_id``."""
    newest_first = [F.desc("received_at"), F.desc("delivery_id")]
    return top_n_per_group(feed, ["transaction_id"], newest_first, 1, "_rank").drop(
        "_rank"
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per transaction and model, by ``scored_at``, then ``score_id``."""
    keys = ["transaction_id", "model_name"]
    newest_first = [F.desc("scored_at"), F.desc("score_id")]
    return top_n_per_group(scores, keys, newest_first, 1, "_rank").drop("_rank")
