"""Encode training rows as compact blocks of bin indices (about one byte per value) for trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.models.preprocessing import Preprocessor
from paysieve.schema import TRANSACTION_COLUMNS
from paysieve.workers import map_numeric_batches, ship_library

MIN_BINS = 32
# As in MLlib, edges are fitted on a sample of max(this, bins squared) rows, then applied to all rows.
EDGE_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 250_000

_ROW_HASH = "_row_hash"


class Slot(NamedTuple):
    """The source column of a feature vector slot; ``category`` is set for a one-hot slot."""

    column: int
    category: int | None = None
    unordered: bool = False


class Block(NamedTuple):
    """Binned rows. ``codes`` has shape (columns, rows); rows from ``first_fraud`` on are frauds."""

    codes: np.ndarray
    first_fraud: int

    @property
    def size(self) -> int:
        return self.codes.shape[1]

    def bins_of(self, slot: Slot, rows: np.ndarray | None = None) -> np.ndarray:
        codes = (
            self.codes[slot.column]
            if rows is None
            else self.codes[slot.column].take(rows)
        )
        return (
            codes if slot.category is None else (codes == slot.category).view(np.uint8)
        )


@dataclass(frozen=True)
class Bins:
    """Upper bin edges of the numeric columns, followed by the categorical columns' cardinalities."""

    edges: Sequence[np.ndarray]
    category_sizes: Sequence[int]
    one_hot: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        preprocessor: Preprocessor,
        rows: int,
        class_weights: Sequence[float],
    ) -> Bins:
        """Fit weighted quantile bins on a sample of ``df``, whose total row count is ``rows``."""
        max_bins = compute_max_bins(preprocessor)
        sample_df = deterministic_sample(df, max(EDGE_SAMPLE_ROWS, max_bins**2) / rows)
        labels, *columns = preprocessor.inputs(sample_df, "is_fraud").toArrow().columns
        row_weights = np.take(class_weights, labels.to_numpy())
        numeric_columns = columns[: len(preprocessor.numeric)]
        edges = [
            _edges(values.to_numpy(), row_weights, max_bins)
            for values in numeric_columns
        ]
        return cls(edges, preprocessor.category_sizes, not preprocessor.raw)

    @cached_property
    def sizes(self) -> list[int]:
        return [*(len(edges) + 1 for edges in self.edges), *self.category_sizes]

    @cached_property
    def slots(self) -> list[Slot]:
        slots = [Slot(column) for column in range(len(self.edges))]
        for column, size in enumerate(self.category_sizes, len(self.edges)):
            if self.one_hot:
                slots += [Slot(column, category) for category in range(size)]
            else:
                slots.append(Slot(column, unordered=True))
        return slots

    @cached_property
    def width(self) -> int:
        """The maximum number of bins in any slot."""
        return max(
            [
                2,
                *(
                    self.sizes[slot.column]
                    for slot in self.slots
                    if slot.category is None
                ),
            ]
        )

    def blocks(
        self, df: DataFrame, preprocessor: Preprocessor, num_tasks: int
    ) -> RDD[Block]:
        """Bin all rows and hash-partition them into blocks across ``num_tasks`` partitions.

        Partitioning and row order depend only on the data, so training is reproducible and blocks
        are recomputed identically after an executor is lost.
        """
        dtype = np.min_scalar_type(max(self.sizes))
        num_columns = len(self.sizes) + 1

        def bin_and_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches, BLOCK_ROWS):
                task_ids, labels, *columns = (
                    column.to_numpy() for column in table.columns
                )
                numeric_codes = map(np.searchsorted, self.edges, columns)
                codes = np.array(
                    [*numeric_codes, *columns[len(self.edges) :], labels], dtype
                )
                # In a sorted columnar layout, correlated columns form runs that compress well.
                order = np.lexsort([*codes, task_ids])
                unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
                chunks = [
                    _compress(chunk)
                    for chunk in np.split(codes[:, order], starts, axis=1)[1:]
                ]
                yield pa.record_batch(
                    {"task": unique_task_ids, "codes": pa.array(chunks, pa.binary())}
                )

        def assemble_blocks(chunks: Iterable[tuple[int, bytes]]) -> Iterator[Block]:
            arrays = (
                np.frombuffer(_decompress(chunk), dtype).reshape(num_columns, -1)
                for _, chunk in chunks
            )
            codes = np.hstack([np.empty((num_columns, 0), dtype), *arrays])
            # Similar rows follow the same tree branches, so keeping them adjacent is faster.
            order = np.lexsort(codes)
            num_blocks = math.ceil(codes.shape[1] / BLOCK_ROWS)
            for block_index in range(num_blocks):
                block_codes = codes.take(order[block_index::num_blocks], axis=1)
                yield Block(
                    block_codes[:-1], int(np.count_nonzero(block_codes[-1] == 0))
                )

        ship_library(df.sparkSession)
        inputs = preprocessor.inputs(df, _row_hash(num_tasks).alias("task"), "is_fraud")
        binned = map_numeric_batches(
            inputs, bin_and_partition, "task bigint, codes binary"
        ).rdd.map(tuple)
        return binned.partitionBy(num_tasks, int).mapPartitions(assemble_blocks)


def compute_max_bins(preprocessor: Preprocessor) -> int:
    """Return the per-column bin limit, large enough to give each unordered category its own bin."""
    return max([MIN_BINS, *(preprocessor.category_sizes if preprocessor.raw else ())])


def select_training_columns(df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Select the label, the input columns and a row hash used for sampling and partitioning."""
    row_hash = F.xxhash64(*TRANSACTION_COLUMNS).alias(_ROW_HASH)
    return df.select("is_fraud", *dict.fromkeys(input_columns), row_hash)


def deterministic_sample(df: DataFrame, share: float) -> DataFrame:
    """Sample roughly the fraction ``share`` of rows by hash, independently of partitioning."""
    return df.filter(_row_hash(2**48) < share * 2**48)


def _row_hash(num_buckets: int) -> Column:
    return F.pmod(_ROW_HASH, F.lit(num_buckets))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _compress(codes: np.ndarray) -> bytes:
    return pa.compress(codes.tobytes(), "zstd", asbytes=True)


def _decompress(packed: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(packed), "zstd").read()


def _edges(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values closest to the weighted quantiles."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edge_indices = []
    for index, bin_position in enumerate(
        (cum_weights[:-1] + cum_weights[1:]) / 2 / cum_weights[-1] * max_bins
    ):
        if bin_position > len(edge_indices) + 1:
            edge_indices.append(index)
    return midpoints[edge_indices]
