from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_permutation_covers_range_and_is_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (1, 2)
    )
    for a, b in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_permutation_supports_random_access_in_large_range():
    permutation = FeistelPermutation(10**15)
    assert list(permutation.backward(permutation.forward([0, 10**15 - 1]))) == [
        0,
        10**15 - 1,
    ]
    with pytest.raises(ValueError):
        permutation.forward([10**15])


def test_shard_and_slot_depend_on_row_number_not_partitioning(strained, tmp_path):
    ids = list(range(0, 900, 3))
    docs = corpus.documents(strained, [(i, "text") for i in reversed(ids)]).repartition(
        5
    )
    sharded_df = assign_shards(
        docs.withColumn("slot", F.lit("replaced")), shards=7, seed=3
    )
    rows = corpus.collect_and_check_passthrough(
        write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    )

    positions = FeistelPermutation(len(ids), 3).forward(np.arange(len(ids))).tolist()
    expected = {i: (position % 7, position // 7) for i, position in zip(ids, positions)}
    assert {row["doc_id"]: (row["shard"], row["slot"]) for row in rows} == expected
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_edge_case_and_duplicate_rows_get_unique_positions(strained, tmp_path):
    rows = corpus.edge_case_documents() + [(7, "copy")] * 100
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    result = queries.shuffled_shards(strained, data_dir).collect()

    assert sorted(row.slot * 40 + row.shard for row in result) == list(range(len(rows)))
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = Counter(
        (i, len(text) + 16, zlib.crc32(text), "rows") for i, text in encoded
    )
    assert Counter(tuple(row[:4]) for row in result) == expected


def test_empty_input(spark, tmp_path):
    assert (
        queries.shuffled_shards(
            spark, corpus.write_tables(tmp_path, documents=[])
        ).count()
        == 0
    )
