"""Log-structured tables that keep I/O low for small batches, regardless of table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.sources.versions import TableChange, VersionedTables

RUNS_PER_MERGE = 8

_MAX_KEY_RANGES = 32
_NUM_KEY_BUCKETS = 4096


@dataclass(frozen=True)
class LogStructuredTable:
    """A table that appends each batch as a separate run, sorted by ``key`` if given.

    When a level reaches ``RUNS_PER_MERGE`` runs, ``combine`` compacts them into one run at the next
    level. Both the run count and write amplification therefore grow logarithmically with the
    number of batches.
    """

    name: str
    key: str | None = None
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, tables: VersionedTables, rows: DataFrame) -> TableChange:
        level, runs_to_compact = 0, []
        while len(level_runs := self._runs(tables, level)) >= RUNS_PER_MERGE - 1:
            level = level + 1
            runs_to_compact = runs_to_compact + level_runs
        if runs_to_compact:
            rows = self.combine(
                tables.read(self.name, runs_to_compact).unionByName(rows)
            )
        return tables.write(
            self.name,
            rows,
            F.lit(f"{level}-{len(level_runs)}"),
            runs_to_compact,
            self.key,
        )

    def near(self, tables: VersionedTables, batch_df: DataFrame) -> DataFrame:
        """Read the rows in the key ranges of ``batch_df``; some may not match a batch key."""
        stored_df = tables.read(self.name)
        return (
            stored_df.filter(build_key_range_filter(batch_df, self.key))
            if tables.partitions(self.name)
            else stored_df
        )

    def _runs(self, tables: VersionedTables, level: int) -> list[str]:
        return [
            run for run in tables.partitions(self.name) if run.startswith(f"{level}-")
        ]


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering null and every value of the integer ``key`` in ``batch_df``.

    Predicate pushdown lets Parquet use its statistics to skip most of a table sorted by the key.
    The ranges exclude the widest gaps between the batch's keys.
    """
    key_column = F.col(key)
    min_key, max_key = batch_df.agg(F.min(key_column), F.max(key_column)).first()
    if min_key is None:
        return key_column.isNull()
    bucket = F.expr(f"{key} DIV {(max_key - min_key) // _NUM_KEY_BUCKETS + 1}")
    bucket_bounds_df = (
        batch_df.filter(key_column.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_column), F.max(key_column))
    )
    _, lower_bounds, upper_bounds = zip(*sorted(bucket_bounds_df.collect()))

    indices_by_gap = sorted(
        range(1, len(lower_bounds)), key=lambda i: upper_bounds[i - 1] - lower_bounds[i]
    )
    split_indices = sorted(indices_by_gap[: _MAX_KEY_RANGES - 1])
    ranges = zip([0, *split_indices], [*split_indices, len(lower_bounds)])
    return reduce(
        or_,
        (
            key_column.between(lower_bounds[start], upper_bounds[end - 1])
            for start, end in ranges
        ),
        key_column.isNull(),
    )
