"""Deterministically shuffle a table into shards whose row counts differ by at most one.

Rows are indexed in key order, and a keyed Feistel network maps each index to a position. The
position determines the shard and slot. The network is invertible, so the seed and the row count are
enough to map a row to its slot or a slot back to its row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import splitmix64
from paysieve.llm.frames import (
    freeing_shuffles,
    prepare_workers,
    settle,
    unique_column_name,
)
from paysieve.operators.ordering import with_row_index

_ROUNDS = 8
ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random bijection of ``range(size)`` (Black and Rogaway, CT-RSA 2002)."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Cycle-walk: re-encrypt until in range. The network's domain is at most ``4 * size``."""
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation is defined from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encrypt(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64(right + key) & mask)
        return (right << half_bits) | left


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's index in its shard. Both are contiguous from 0.

    The result depends on the rows and the seed, not on input order or partitioning. Null keys sort
    first, and ties on the key are broken by a hash of the text. Rows that match on both get
    distinct consecutive indices. With fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    prepare_workers(spark)

    # The partition id lets the range partitioner split heavily duplicated rows to avoid skew.
    packed = docs.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("task")
    )
    sort_keys = [F.col("row")[key], F.xxhash64(F.col("row")[text]), "task"]
    indexed = with_row_index(packed, sort_keys, "number", materialize=settle)
    permutation = FeistelPermutation(indexed.count(), seed)

    position_col = unique_column_name(docs, "position")
    return (
        indexed.select(
            "row.*", _apply(permutation.forward, "number").alias(position_col)
        )
        .withColumn("shard", (F.col(position_col) % shards).cast("int"))
        .withColumn("slot", F.expr(f"{position_col} DIV {shards}"))
        .drop(position_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write a new Parquet table partitioned by shard, and read it back.

    Each file holds complete, sorted ranges of ``rows_per_file`` slots, so no task has to process a
    whole shard.
    """
    slot_range = F.expr(f"slot DIV {rows_per_file}")
    sorted_df = sharded_df.repartition("shard", slot_range).sortWithinPartitions(
        "shard", "slot"
    )
    with freeing_shuffles(sharded_df.sparkSession):
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _apply(func: Callable[[np.ndarray], np.ndarray], column: str) -> Column:
    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array(func(values.to_numpy()))

    return F.arrow_udf(apply_to_batch, "bigint")(column)
