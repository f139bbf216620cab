"""Training-set aggregates per merchant, location and transaction type.

The aggregates are kept as lookup tables and joined in, since merchant cardinality grows with the
data. A training row's own label contributes to its fraud rates, and this target leakage overstates
those features in training; ``permutation_importance`` measures their value on unseen rows.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import Folder
from paysieve.functions.literals import number
from paysieve.functions.metrics import fraud_counts
from paysieve.models.weights import ClassCounts
from paysieve.operators.lookups import Lookup, estimate_size_bytes
from paysieve.sources.tables import publish_parquet
from paysieve.workspace import stage

# Maps each dimension to its join key and feature name prefix.
DIMENSIONS = {
    "merchant": ("merchant_id", "merchant"),
    "location": ("location", "location"),
    "type": ("transaction_type", "transaction_type"),
}
OVERALL = "all"

_KEYS = [key for key, _ in DIMENSIONS.values()]
_TABLE = "key_profiles"
_SUMMARY = "key_profiles.json"
_SCHEMA = """merchant_id bigint, location string, transaction_type string, transaction_count bigint,
    fraud_count bigint, fraud_rate double, avg_amount double, amount_std double, dimension string"""


@dataclass(frozen=True)
class GlobalStats:
    """Statistics over all training rows, used as the fallback for null or unseen keys."""

    transaction_count: int = 0
    fraud_count: int = 0
    fraud_rate: float | None = None
    avg_amount: float | None = None
    amount_std: float | None = None


@dataclass(frozen=True)
class KeyProfiles:
    table: DataFrame
    overall: GlobalStats
    size_bytes: dict[str, int]

    @classmethod
    def fit(cls, train_df: DataFrame) -> KeyProfiles:
        table = stage(build_profile_table(train_df), ["dimension"])
        stat_columns = list(asdict(GlobalStats()))
        summary = table.groupBy("dimension").agg(
            estimate_size_bytes(table), *map(F.max, stat_columns)
        )
        sizes, overall = {}, GlobalStats()
        for dimension, size, *values in summary.collect():
            sizes[dimension] = size
            if dimension == OVERALL:
                overall = GlobalStats(*values)
        return cls(table, overall, sizes)

    @property
    def classes(self) -> ClassCounts:
        """The number of training rows in each class."""
        fraud_count = self.overall.fraud_count
        return ClassCounts(self.overall.transaction_count - fraud_count, fraud_count)

    def attach(
        self, df: DataFrame, features: Collection[str], fall_back: Column | bool = True
    ) -> DataFrame:
        """Join the profile features named in ``features``, such as ``merchant_fraud_rate``.

        Where ``fall_back`` is true, null or unseen keys get count 0 and the overall fraud rate and
        mean amount. Otherwise they get null, which suits training: the preprocessor imputes them.
        """
        overall = self.overall

        def stat_or_default(statistic: str, default: Column) -> Column:
            return F.coalesce(f"_{statistic}", F.when(F.lit(fall_back), default))

        count = stat_or_default("transaction_count", F.lit(0))
        avg_amount = stat_or_default("avg_amount", number(overall.avg_amount))
        feature_exprs = {
            "transaction_count": count,
            "transaction_frequency": count / max(overall.transaction_count, 1),
            "fraud_rate": stat_or_default("fraud_rate", number(overall.fraud_rate)),
            "avg_amount": avg_amount,
            "amount_deviation": F.col("amount") - avg_amount,
        }
        aliases = {
            name: f"_{name}"
            for name in ("transaction_count", "fraud_rate", "avg_amount")
        }

        for dimension, (key, prefix) in DIMENSIONS.items():
            prefixed = {
                f"{prefix}_{name}": column for name, column in feature_exprs.items()
            }
            requested = {
                name: column for name, column in prefixed.items() if name in features
            }
            if requested:
                profile_df = self.table.filter(F.col("dimension") == dimension).select(
                    key, *aliases
                )
                size = self.size_bytes.get(dimension, 0)
                lookup = Lookup(profile_df.withColumnsRenamed(aliases), [key], size)
                df = lookup.join(df).withColumns(requested).drop(*aliases.values())
        return df

    def save(self, folder: str) -> None:
        publish_parquet(self.table, folder, _TABLE, "dimension")
        summary = {"overall": asdict(self.overall), "size_bytes": self.size_bytes}
        Folder(self.table.sparkSession, folder).write_text(
            _SUMMARY, json.dumps(summary, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeyProfiles:
        summary = json.loads(Folder(spark, folder).read_text(_SUMMARY))
        table = spark.read.schema(_SCHEMA).parquet(f"{folder}/{_TABLE}")
        return cls(table, GlobalStats(**summary["overall"]), summary["size_bytes"])

    def listing(self) -> DataFrame:
        """Return one row per dimension and key (cast to string), plus an overall row."""
        key = F.coalesce(*(F.col(key).cast("string") for key in _KEYS), F.lit(OVERALL))
        return self.table.select(
            "dimension",
            key.alias("dim_value"),
            "transaction_count",
            (F.col("transaction_count") / self.overall.transaction_count).alias(
                "frequency"
            ),
            "fraud_rate",
            "avg_amount",
        )


def build_profile_table(train_df: DataFrame) -> DataFrame:
    """Aggregate statistics per non-null key of each dimension, and overall, in a single pass."""
    dimension = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, (key, _) in DIMENSIONS.items()),
        F.lit(OVERALL),
    )
    profiles = train_df.groupingSets([*([key] for key in _KEYS), []], *_KEYS).agg(
        *fraud_counts(),
        F.avg("is_fraud").alias("fraud_rate"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_pop("amount").alias("amount_std"),
        dimension.alias("dimension"),
    )
    has_key = F.coalesce(*(F.col(key).cast("string") for key in _KEYS)).isNotNull()
    return profiles.filter(has_key | (F.col("dimension") == OVERALL))
