"""Tests for stratified train/test splits and cross-validation folds."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from paysieve.operators import splitting
from paysieve.operators.splitting import (
    StratifiedSplit,
    stable_hold_out,
    stratified_fold,
)
from paysieve.session import create_small_dataframe
from tests import brute_force

REPEATED_IDS = [
    *((i, int(i % 7 == 0)) for i in range(-20, 400)),
    *[(13, 0)] * 200,
    (13, 1),
]


def make_labelled_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "transaction_id bigint, is_fraud int")


def count_lower_digests(pairs, seed=42):
    """Map each (ID, label) to (number of rows in its class with a lower digest, class size)."""
    digests = {
        y: sorted(brute_force.digest(i, seed) for i, z in pairs if z == y)
        for y in (0, 1)
    }
    return {
        (i, y): (bisect_left(digests[y], brute_force.digest(i, seed)), len(digests[y]))
        for i, y in pairs
    }


def test_split_holds_out_exactly_twenty_percent_per_class(spark):
    df = spark.range(100_000).select(
        F.col("id").alias("transaction_id"),
        (F.col("id") < 9_910).cast("int").alias("is_fraud"),
    )
    test_counts = StratifiedSplit.fit(df).test(df).groupBy("is_fraud").count().collect()
    assert dict(test_counts) == {0: 18_018, 1: 1_982}


@pytest.mark.parametrize(("share", "seed"), [(0.2, 42), (0.5, 7)])
def test_split_holds_out_lowest_digests_including_ties(spark, share, seed):
    df = make_labelled_df(spark, REPEATED_IDS)
    ranks = count_lower_digests(REPEATED_IDS, seed)
    split_df = StratifiedSplit.fit(df, share, seed).mark(df)
    for transaction_id, label, is_test in split_df.collect():
        rank, class_size = ranks[transaction_id, label]
        assert is_test == (rank < int(class_size * share + 0.5))


def test_cutoffs_are_independent_of_pass_count(spark, monkeypatch):
    df = make_labelled_df(spark, REPEATED_IDS)
    two_pass_split = StratifiedSplit.fit(df)
    monkeypatch.setattr(splitting, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splitting, "_LISTABLE_DIGESTS", 1)
    assert StratifiedSplit.fit(df.repartition(3)) == two_pass_split


def test_class_with_two_rows_has_no_test_rows(spark):
    df = make_labelled_df(spark, [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)])
    assert [row.is_fraud for row in StratifiedSplit.fit(df).test(df).collect()] == [0]


@pytest.mark.parametrize(
    "pairs", [REPEATED_IDS, [(1, 0), (2, 0), (3, 1)]], ids=["ties", "tiny"]
)
def test_folds_are_assigned_by_digest_rank(spark, pairs):
    df = make_labelled_df(spark, pairs)
    ranks = count_lower_digests(pairs)
    for transaction_id, label, fold in df.select("*", stratified_fold(df, 5)).collect():
        rank, class_size = ranks[transaction_id, label]
        assert fold == 5 * rank // class_size


def test_stable_hold_out_selects_twenty_percent_of_each_id_range(spark):
    ids_df = spark.range(5_000_000_000, 5_000_100_000).toDF("transaction_id")
    id_ranges = ids_df.groupBy(F.floor(F.col("transaction_id") / 10_000))
    for _, share in id_ranges.agg(F.avg(stable_hold_out().cast("int"))).collect():
        assert share == pytest.approx(0.2, abs=0.02)


def test_rejects_invalid_test_share_and_fold_count(spark):
    df = make_labelled_df(spark, REPEATED_IDS)
    with pytest.raises(ValueError, match="test_share"):
        StratifiedSplit.fit(df, 1.0)
    with pytest.raises(ValueError, match="two folds"):
        stratified_fold(df, 1)
