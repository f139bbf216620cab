"""Model feature sets and the fitted statistics used to derive features from payments."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import amounts, dates
from paysieve.models.key_profiles import KeyProfiles
from paysieve.operators.cleaning import high_value_cutoff, with_derived_columns
from paysieve.schema import TRANSACTION_COLUMNS, split_columns_by_type
from paysieve.session import run_concurrently

RISK_LOOKUPS = (
    "merchant_transaction_count",
    "merchant_fraud_rate",
    "location_fraud_rate",
)

PROFILE_FEATURES = (
    "normalized_amount",
    "high_value_flag",
    "merchant_transaction_count",
    "merchant_transaction_frequency",
    "merchant_fraud_rate",
    "merchant_avg_amount",
    "merchant_amount_deviation",
    "location_transaction_count",
    "location_transaction_frequency",
    "location_fraud_rate",
    "location_avg_amount",
    "location_amount_deviation",
    "transaction_type_fraud_rate",
)

_CALENDAR = ("hour", "day", "month", "day_of_week", "is_weekend")


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns, which never include the transaction ID or the label."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    raw: bool = False

    def with_extra_columns(self, df: DataFrame) -> FeatureSet:
        """Extend the set with the numeric and string columns outside the transaction schema.

        All-null columns are skipped.
        """
        extra_df = df.drop(*TRANSACTION_COLUMNS, *self.numeric, *self.categorical)
        if not extra_df.columns:
            return self
        non_null_counts = extra_df.agg(*map(F.count, extra_df.columns)).first()
        extra_df = extra_df.select(*compress(extra_df.columns, non_null_counts))
        numeric, categorical = split_columns_by_type(extra_df)
        return FeatureSet(
            (*self.numeric, *numeric), (*self.categorical, *categorical), self.raw
        )


# For comparing models on a random hold-out of historical data.
STANDARD = FeatureSet(
    (
        "amount",
        "merchant_id",
        *_CALENDAR,
        "amount_log",
        "high_value_transaction",
        *RISK_LOOKUPS,
    ),
    ("transaction_type", "location", "year_month"),
)

# For boosted trees: STANDARD plus the date as epoch seconds, with no scaling or one-hot encoding.
BOOSTING = FeatureSet(
    (*STANDARD.numeric, "epoch_seconds"), STANDARD.categorical, raw=True
)

# For scoring future payments, where year_month is always unseen and the merchant may be too.
SERVING = FeatureSet(
    ("amount", "amount_log", *_CALENDAR, *PROFILE_FEATURES),
    ("transaction_type", "location"),
)

# The STANDARD features, grouped by the raw input they derive from.
STANDARD_INPUTS = {
    "date": (*_CALENDAR, "year_month"),
    "amount": ("amount", "amount_log", "high_value_transaction"),
    "merchant": ("merchant_id", "merchant_transaction_count", "merchant_fraud_rate"),
    "type": ("transaction_type",),
    "location": ("location", "location_fraud_rate"),
}


@dataclass(frozen=True)
class FeatureStatistics:
    profiles: KeyProfiles
    high_value_cutoff: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureStatistics:
        """Fit the statistics. ``train_df`` is scanned several times, so materialise it first."""
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: KeyProfiles.fit(train_df),
                lambda: high_value_cutoff(train_df),
            )
        )

    def derive(
        self, df: DataFrame, features: Collection[str], fall_back: Column | bool = True
    ) -> DataFrame:
        """Add at least the named features. See ``KeyProfiles.attach`` for ``fall_back``."""
        overall = self.profiles.overall
        normalized = amounts.standardize(
            F.col("amount"), overall.avg_amount, overall.amount_std
        )
        enriched_df = self.profiles.attach(df, features, fall_back)
        return with_derived_columns(enriched_df, self.high_value_cutoff).withColumns(
            {
                "high_value_flag": F.col("high_value_transaction"),
                "normalized_amount": normalized,
                "epoch_seconds": dates.epoch_seconds("transaction_date"),
            }
        )
