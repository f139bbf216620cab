"""Tests for lookup joins: broadcasting within the size limit and hot-key salting above it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysieve.operators.lookups import DEFAULT_BROADCAST_LIMIT, Lookup, measure_key_skew
from tests.comparison import assert_same_rows


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key = F.when(F.col("id") < 1000, 7).when(F.col("id") >= 1500, F.col("id"))
    return spark.range(3000, numPartitions=24).withColumn("key", key)


def make_lookup_df(spark):
    keys_df = spark.range(1, 3000, 2).withColumnRenamed("id", "key")
    return keys_df.withColumn(
        "label", F.concat(F.lit("k"), F.col("key").cast("string"))
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    skewed_df = make_skewed_df(strained)
    lookup_df = make_lookup_df(strained)
    salted_df = Lookup.measure(lookup_df, ["key"]).join(skewed_df, how)
    expected_df = skewed_df.join(lookup_df, "key", how)

    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df.collect(), expected_df.collect())


def test_lookup_within_size_limit_is_broadcast(spark):
    joined_df = Lookup.measure(make_lookup_df(spark), ["key"]).join(
        make_skewed_df(spark)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "_salt" not in get_executed_plan(joined_df)


def test_only_hot_keys_are_salted_in_proportion_to_row_count(strained):
    key_count, hot_keys_df = measure_key_skew(make_skewed_df(strained), ["key"])
    assert (key_count, sorted(num_salts for _, num_salts in hot_keys_df.collect())) == (
        1502,
        [11, 22],
    )


@pytest.mark.parametrize("how", ["left", "anti"])
def test_large_lookup_is_prefiltered_by_small_batch_keys(spark, how):
    batch_df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    joined_df = Lookup(lookup_df, ["key"], size_bytes=DEFAULT_BROADCAST_LIMIT + 1).join(
        batch_df, how
    )

    assert "LeftSemi" in get_executed_plan(
        joined_df
    ) and "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), batch_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different_rows", "copies"]
)
def test_hot_key_is_spread_across_partitions(strained, columns):
    skewed_df = make_skewed_df(strained).select(columns)
    joined_df = Lookup.measure(make_lookup_df(strained), ["key"]).join(skewed_df)
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


def test_size_estimate_includes_string_length(spark):
    def measure_size(length: int) -> int:
        lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), length))
        return Lookup.measure(lookup_df, ["id"]).size_bytes

    assert measure_size(1001) - measure_size(1) == 10_000


@pytest.mark.parametrize(
    ("own", "other"), [("int", "bigint"), ("string collate utf8_lcase",) * 2]
)
def test_rejects_hash_incompatible_join_key_types(spark, own, other):
    lookup_df, df = (
        spark.range(3).selectExpr(f"cast(id AS {dtype}) AS key")
        for dtype in (own, other)
    )
    with pytest.raises(TypeError, match="key"):
        Lookup(lookup_df, ["key"], size_bytes=0).join(df)
