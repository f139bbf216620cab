"""Tests for running totals, row numbers and exact quantiles."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.operators.ordering import (
    RANGE_PARTITION_ID,
    with_range_partition_id,
    with_running_totals,
    with_row_index,
)
from paysieve.operators.permutation import BASELINE_VARIANT, build_permuted_variants
from paysieve.operators.quantiles import exact_quantiles, grouped_quantiles
from paysieve.session import create_small_dataframe
from tests.comparison import assert_same_rows


def test_running_totals_span_partitions_and_preserve_null_group(strained):
    rng = random.Random(0)
    sizes = {"hot": 400, None: 150, "one": 1, "few": 7}
    weights = {
        group: [rng.randrange(5) for _ in range(size)] for group, size in sizes.items()
    }
    expected = [
        (group, -index, weight, running_total, sum(values))
        for group, values in weights.items()
        for index, (weight, running_total) in enumerate(zip(values, accumulate(values)))
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = create_small_dataframe(
        strained, shuffled_rows, "name string, key int, weight bigint"
    )

    totals_df = with_running_totals(df, ["name"], F.desc("key"), ["weight"])

    assert totals_df.columns == [
        "name",
        "key",
        "weight",
        "weight_so_far",
        "weight_total",
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_large_group_is_spread_across_all_range_partitions(strained):
    df = strained.range(4000).withColumn("name", F.lit("only"))
    partitioned_df = with_range_partition_id(df, ["name", "id"])
    sizes = [
        size for _, size in partitioned_df.groupBy(RANGE_PARTITION_ID).count().collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 1500


def test_row_index_follows_sort_order_without_gaps(strained):
    words = [f"w{number}" for number in range(300)]
    df = create_small_dataframe(strained, [(word,) for word in words], "word string")
    indexed_rows = with_row_index(df, ["word"], "place").collect()
    assert {word: index for word, index in indexed_rows} == {
        w: i for i, w in enumerate(sorted(words))
    }


def test_each_variant_permutes_only_one_column(strained):
    df = strained.range(500).selectExpr("id", "id AS a", "if(id < 100, NULL, id) AS b")
    variants = (
        build_permuted_variants(df, ["a", "b"], seed=1)
        .toPandas()
        .fillna(-1)
        .sort_values("id")
    )
    baseline = variants[variants.variant == BASELINE_VARIANT]

    assert baseline.a.tolist() == list(range(500))
    for permuted_col, unchanged_col in (("a", "b"), ("b", "a")):
        variant = variants[variants.variant == permuted_col]
        assert variant[unchanged_col].tolist() == baseline[unchanged_col].tolist()
        assert sorted(variant[permuted_col]) == sorted(baseline[permuted_col])
        assert (
            abs(np.corrcoef(variant[permuted_col], baseline[permuted_col])[0, 1]) < 0.15
        )


def test_exact_quantiles_of_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "cents": np.round(rng.lognormal(4, 1, 5000), 2),
        "huge_offset": 1e15 + rng.integers(0, 10**7, 5000),
        "neighbouring_doubles": 0.5 + rng.integers(0, 40, 5000) * 2.0**-53,
        "all_magnitudes": rng.choice([-1, 1], 5000)
        * 10 ** rng.uniform(-300, 300, 5000),
        "mostly_zero": np.where(rng.random(5000) < 0.9, 0.0, rng.normal(size=5000)),
        "constant": np.full(5000, -7.25),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(
        spark, zip(*(values.tolist() for values in columns.values())), schema
    )

    for quantile in (0.0, 0.5, 0.9, 1.0):
        expected = {
            name: np.quantile(values, quantile) for name, values in columns.items()
        }
        actual = exact_quantiles(df, dict.fromkeys(columns, quantile))
        assert actual == pytest.approx(expected, rel=5e-16, abs=0)


@given(st.lists(st.none() | st.floats(-1e9, 1e9), max_size=30), st.floats(0, 1))
@example([float(number) for number in range(1, 11)], 0.9)
@example([None], 0.5)
def test_exact_quantile_skips_nulls_and_interpolates(spark, values, quantile):
    non_null = [value for value in values if value is not None]
    df = create_small_dataframe(spark, [(value,) for value in values], "amount double")
    expected = (
        pytest.approx(np.quantile(non_null, quantile), abs=1e-6) if non_null else None
    )
    assert exact_quantiles(df, {"amount": quantile}) == {"amount": expected}


def test_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), {"id": 90})


def test_grouped_quantiles_of_large_and_tiny_groups(strained):
    rng = np.random.default_rng(1)
    groups = dict(
        enumerate(rng.integers(-50, 400, size).tolist() for size in (2000, 1, 2, 11))
    )
    pairs = [(key, float(value)) for key, values in groups.items() for value in values]
    df = create_small_dataframe(
        strained, [*pairs, (0, None), (9, None)], "key int, amount double"
    )

    actual = grouped_quantiles(
        df, ["key"], "amount", {"p50": 0.5, "p90": 0.9}
    ).collect()

    expected = [
        (k, len(v), *np.quantile(v, [0.5, 0.9]).tolist()) for k, v in groups.items()
    ]
    assert_same_rows(actual, expected)
