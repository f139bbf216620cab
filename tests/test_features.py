"""Tests for key profiles, preprocessing and class weights against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysieve.models import features
from paysieve.models.key_profiles import KeyProfiles
from paysieve.models.preprocessing import FEATURES, Preprocessor
from paysieve.models.weights import ClassCounts
from paysieve.plans.preparation import feature_matrix
from paysieve.session import create_small_dataframe
from paysieve.sources.publishing import find_published_folder
from tests.made_up import make_payment, payments

TRAIN = [
    make_payment(1, 0, amount=10.0, merchant_id=1, location="NORTH"),
    make_payment(2, 1, amount=20.0, merchant_id=1, location="EAST"),
    make_payment(3, 0, amount=30.0, merchant_id=2, location="NORTH"),
    make_payment(4, 0, amount=40.0, merchant_id=2, location="EAST"),
    make_payment(5, 1, amount=None, merchant_id=1, location=None),
]
TEST = [
    make_payment(6, 1, amount=100.0, merchant_id=3, location="SOUTH"),
    make_payment(7, 0, amount=0.0, merchant_id=2, location="EAST"),
]


def collect_by_id(df, *columns):
    return {row[0]: row[1:] for row in df.select("transaction_id", *columns).collect()}


def vectors(df):
    return {
        key: vector.toArray().tolist()
        for key, (vector,) in collect_by_id(df, FEATURES).items()
    }


def test_only_test_rows_fall_back_to_global_fraud_rate(spark):
    profiles = KeyProfiles.fit(payments(spark, TRAIN))
    is_test = F.col("transaction_id") > 5
    enriched_df = profiles.attach(
        payments(spark, TRAIN + TEST), features.RISK_LOOKUPS, is_test
    )
    actual = collect_by_id(enriched_df, *features.RISK_LOOKUPS)

    assert actual[1] == (3, 2 / 3, 0.0)
    assert actual[5] == (3, 2 / 3, None)
    assert actual[6] == (0, 0.4, 0.4)
    assert actual[7] == (2, 0.0, 0.5)
    assert profiles.classes == ClassCounts(3, 2)


def test_vector_contains_scaled_numerics_then_one_hot_categories(spark, tmp_path):
    Preprocessor.fit(payments(spark, TRAIN), ["amount"], ["location"]).save(
        str(tmp_path)
    )
    reloaded = Preprocessor.load(spark, str(tmp_path))
    actual = vectors(reloaded.transform(payments(spark, TRAIN + TEST)))

    assert actual[1] == pytest.approx([-1.5, 0, 1])
    assert actual[5] == pytest.approx(
        [0, 1, 0]
    ), "nulls take the median and the smaller tied mode"
    assert actual[6] == pytest.approx([7.5, 0, 0]), "an unseen category sets no slot"


def test_raw_vector_contains_imputed_numerics_and_category_codes(spark):
    preprocessor = Preprocessor.fit(
        payments(spark, TRAIN), ["amount"], ["location"], raw=True
    )
    actual = vectors(preprocessor.transform(payments(spark, TRAIN + TEST)))

    assert (actual[1], actual[5], actual[6]) == ([10, 2], [25, 1], [100, 3])
    feature_names = [row.feature for row in preprocessor.slots().collect()]
    assert feature_names == ["num__amount", "cat__location"]


def test_constant_and_all_null_columns_become_zero(spark):
    schema = "transaction_id int, constant double, empty double, no_text string"
    train_df = create_small_dataframe(
        spark, [(n, 0.1 if n else None, None, None) for n in range(4)], schema
    )
    preprocessor = Preprocessor.fit(train_df, ["constant", "empty"], ["no_text"])
    test_df = create_small_dataframe(
        spark, [(8, 0.1, 5.0, "new"), (9, 2.1, None, None)], schema
    )
    assert vectors(preprocessor.transform(test_df)) == {8: [0, 0], 9: [2, 0]}


def test_balanced_and_ratio_weights_equalize_class_totals(spark):
    train_df = payments(spark, TRAIN)
    class_counts = ClassCounts.of(train_df)
    weights = collect_by_id(
        train_df, class_counts.balanced_weight(), class_counts.ratio_weight()
    )
    assert (weights[1], weights[2]) == ((5 / 6, 1.0), (1.25, 1.5))


@pytest.mark.parametrize(
    "inputs", [features.STANDARD, features.BOOSTING, features.SERVING]
)
def test_features_exclude_id_and_label(inputs):
    assert not {"transaction_id", "is_fraud"} & {*inputs.numeric, *inputs.categorical}


def test_stored_vectors_match_matrix_row_count_and_one_hot_slots(
    spark, odd_dir, tmp_path
):
    matrix_df = feature_matrix(spark, odd_dir, str(tmp_path))
    folder = find_published_folder(spark, str(tmp_path), "feature_matrix")
    stored_rows = spark.read.parquet(f"{folder}/vectors").collect()

    assert len(stored_rows) == matrix_df.count() > 0
    for row in stored_rows:
        slots = {row.type_slot, row.location_slot, row.month_slot} - {None}
        one_hot = {
            slot: value
            for slot, value in enumerate(row.features)
            if slot >= 12 and value
        }
        assert one_hot == dict.fromkeys(slots, 1.0)
