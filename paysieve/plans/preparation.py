"""Train/test splitting and feature engineering for transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models import features
from paysieve.models.features import FeatureSet, FeatureStatistics
from paysieve.models.key_profiles import KeyProfiles
from paysieve.models.preprocessing import FEATURES, NUMERIC_PREFIX, Preprocessor
from paysieve.models.training import HoldOut
from paysieve.models.weights import ClassCounts, count_classes_by
from paysieve.operators import risk_encoding
from paysieve.operators.splitting import SEED, TEST_SHARE, stratified_fold
from paysieve.schema import TRANSACTION_COLUMNS
from paysieve.session import create_small_dataframe
from paysieve.sources.publishing import publish_as_parquet, publishing
from paysieve.sources.tables import read_distinct_history, read_feed
from paysieve.workspace import Staging, stage

__all__ = [
    "apply_saved_preprocessor",
    "boosting_inputs",
    "bundle_features",
    "class_weights",
    "feature_matrix",
    "feature_slots",
    "key_profiles",
    "out_of_fold_encoding",
    "point_in_time_risk",
    "split_and_encode",
    "stratified_split",
]

_ROW_ID_COLUMNS = ("transaction_id", "is_fraud", "is_test")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a reproducible stratified split (default 80/20) to ``set=train`` and ``set=test``."""
    split_rows = HoldOut.of(
        read_distinct_history(spark, data_dir), test_share, seed
    ).marked_rows
    dataset = split_rows.withColumn(
        "set", F.when(F.col("is_test"), "test").otherwise("train")
    )
    return publish_as_parquet(
        dataset, output_dir, "stratified_split", "split", "set"
    ).drop("set")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's train and test row counts and its balanced and ratio training weights."""
    labelled_ids = read_distinct_history(spark, data_dir).select(
        "transaction_id", "is_fraud"
    )
    counts_by_split = count_classes_by(HoldOut.of(labelled_ids).marked_rows, "is_test")
    train, test = (
        counts_by_split.get(is_test, ClassCounts(0, 0)) for is_test in (False, True)
    )
    class_counts = create_small_dataframe(
        spark,
        [(0, train.legitimate, test.legitimate), (1, train.frauds, test.frauds)],
        "is_fraud int, train_rows bigint, test_rows bigint",
    )
    return class_counts.filter(
        F.col("train_rows") + F.col("test_rows") > 0
    ).withColumns(
        {
            "balanced_weight": train.balanced_weight(),
            "ratio_weight": train.ratio_weight(),
        }
    )


def split_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history and add merchant and location risk encodings fitted on the training set."""
    hold_out = HoldOut.of(read_distinct_history(spark, data_dir))
    profiles = KeyProfiles.fit(hold_out.train_rows)
    encoded = profiles.attach(
        hold_out.marked_rows, features.RISK_LOOKUPS, F.col("is_test")
    )
    return encoded.select(*TRANSACTION_COLUMNS, "is_test", *features.RISK_LOOKUPS)


def out_of_fold_encoding(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Target-encode merchant and location with out-of-fold fraud rates to avoid label leakage.

    Training rows use rates from the other training folds; test rows (fold -1) use rates from all
    of them. This keeps the train and test distributions similar, so a model does not overfit to
    the encoding.
    """
    hold_out = HoldOut.of(read_distinct_history(spark, data_dir))
    fold = stratified_fold(hold_out.train_rows, folds)
    rows_with_fold = hold_out.rows.withColumn(
        "fold",
        F.when(hold_out.split.is_test(), risk_encoding.TEST_FOLD).otherwise(fold),
    )
    rate_keys = {
        "merchant_fraud_rate": "merchant_id",
        "location_fraud_rate": "location",
    }
    encoded = rows_with_fold
    for name, key in rate_keys.items():
        encoded = risk_encoding.with_out_of_fold_rate(
            encoded, key, name, rows_with_fold
        )
    return encoded.select(*rows_with_fold.columns, *rate_keys)


def point_in_time_risk(
    spark: SparkSession,
    data_dir: str,
    delay_days: int = 7,
    earliest_date: str = "2001-01-01",
) -> DataFrame:
    """Add point-in-time merchant fraud statistics to each transaction, accounting for label delay.

    Transactions dated before ``earliest_date`` come from a clock reset and are excluded from the
    statistics.
    """
    rows = stage(read_distinct_history(spark, data_dir))
    earliest = date.fromisoformat(earliest_date)
    return risk_encoding.with_point_in_time_counts(
        rows, "merchant_id", delay_days, earliest
    ).withColumn("known_fraud_rate", F.try_divide("known_frauds", "known_transactions"))


def key_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save training-set statistics for each merchant, location and transaction type."""
    profiles = KeyProfiles.fit(
        HoldOut.of(read_distinct_history(spark, data_dir)).train_rows
    )
    with publishing(spark, output_dir, "key_profiles") as output:
        profiles.save(output.draft)
    return KeyProfiles.load(spark, output.current).listing()


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature vector slot with its name, fitted imputation value and scaling."""
    _, preprocessor, _ = _fit_on_split(spark, data_dir, features.STANDARD)
    return preprocessor.slots().drop("column_name", "value_rows", "category")


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction's feature vector and return its scaled values and one-hot indices."""
    rows, preprocessor, _ = _fit_on_split(spark, data_dir, features.STANDARD)
    slots = zip(
        ("type_slot", "location_slot", "month_slot"), features.STANDARD.categorical
    )
    vectors = preprocessor.transform(rows).select(
        *_ROW_ID_COLUMNS,
        *(
            F.zeroifnull(c.scaled()).alias(NUMERIC_PREFIX + c.name)
            for c in preprocessor.numeric
        ),
        *(preprocessor.slot_of(column).alias(name) for name, column in slots),
        FEATURES,
    )
    return publish_as_parquet(vectors, output_dir, "feature_matrix", "vectors").drop(
        FEATURES
    )


def boosting_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree inputs: imputed, unscaled numeric values, raw categories and weights."""
    rows, preprocessor, class_counts = _fit_on_split(spark, data_dir, features.BOOSTING)
    columns = (*preprocessor.numeric, *preprocessor.categorical)
    return rows.withColumns(
        {column.name: column.filled() for column in columns}
    ).select(
        *_ROW_ID_COLUMNS,
        *features.BOOSTING.categorical,
        "amount",
        F.col("merchant_id").alias("merchant_number"),
        "epoch_seconds",
        F.when(~F.col("is_test"), class_counts.ratio_weight()).alias("weight"),
    )


def bundle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive amount, merchant, location and type features per delivery from the full history."""
    with Staging(spark) as staging:
        history = read_distinct_history(spark, data_dir).drop(
            "transaction_id", "transaction_date"
        )
        statistics = FeatureStatistics.fit(staging.table(history))
    derived = statistics.derive(read_feed(spark, data_dir), features.PROFILE_FEATURES)
    return derived.select("delivery_id", *features.PROFILE_FEATURES)


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the history, save it, and apply the reloaded copy to the deliveries."""
    numeric = ["amount"]
    categorical = ["transaction_type", "location"]
    history = read_distinct_history(spark, data_dir).select(numeric + categorical)
    with Staging(spark) as staging:
        fitted = Preprocessor.fit(staging.table(history), numeric, categorical)
    with publishing(spark, output_dir, "apply_saved_preprocessor") as output:
        fitted.save(output.draft)

    reloaded = Preprocessor.load(spark, output.current)
    return reloaded.with_indices(read_feed(spark, data_dir)).select(
        "delivery_id",
        reloaded["amount"].filled().alias("amount_filled"),
        reloaded["amount"].scaled().alias("amount_scaled"),
        reloaded["transaction_type"].filled().alias("type_filled"),
        reloaded["location"].filled().alias("location_filled"),
        F.col("transaction_type_index").alias("type_index"),
        "location_index",
    )


def _fit_on_split(
    spark: SparkSession, data_dir: str, inputs: FeatureSet
) -> tuple[DataFrame, Preprocessor, ClassCounts]:
    """Return all rows with features, plus the training set's preprocessor and class counts."""
    hold_out = HoldOut.of(read_distinct_history(spark, data_dir))
    statistics = hold_out.statistics()
    derived = statistics.derive(hold_out.marked_rows, inputs.numeric, F.col("is_test"))
    rows = stage(derived.select(*_ROW_ID_COLUMNS, *inputs.numeric, *inputs.categorical))
    train = rows.filter(~F.col("is_test"))
    preprocessor = Preprocessor.fit(
        train, inputs.numeric, inputs.categorical, inputs.raw
    )
    return rows, preprocessor, statistics.profiles.classes
