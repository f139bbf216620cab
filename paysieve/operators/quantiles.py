"""Exact quantiles, interpolated linearly at position q * (n - 1) of the sorted values.

Spark's ``percentile`` gives the same results but collects every distinct value in one task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordering import with_running_totals

# Doubles span 2 x 2,098 octaves (powers of two), so the first histogram has at most 134,272
# buckets per column.
_BUCKETS_PER_OCTAVE = 32
_BUCKETS_PER_REFINEMENT = 8192


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


@dataclass(frozen=True)
class _QuantileSearch:
    """Search state for one quantile within the range ``low`` to ``high``.

    The quantile lies ``fraction`` of the way from the value at ``rank`` in that range to the next.
    """

    rank: int
    fraction: float
    low: float = -math.inf
    high: float = math.inf

    def narrow(self, buckets: Sequence[_Bucket]) -> _QuantileSearch | float:
        """Return the quantile if the histogram determines it, else a search within one bucket."""
        rank, index = self.rank, 0
        while rank >= buckets[index].size:
            rank -= buckets[index].size
            index += 1
        low, high, size = buckets[index]

        if rank == size - 1:
            next_value = buckets[index + 1].low if self.fraction else high
            return high + (next_value - high) * self.fraction
        if low == high or size == 2:
            return low + (high - low) * self.fraction
        return _QuantileSearch(rank, self.fraction, low, high)


def exact_quantiles(
    rows: DataFrame, wanted: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute one quantile per numeric column, ignoring nulls; None if a column has no values.

    To avoid sorting the data, each pass builds a histogram with the min and max of every bucket,
    and the next pass refines the bucket containing the target rank. All columns share the passes,
    usually two or three, and only histograms of bounded size are collected to the driver.
    """
    if not all(0 <= quantile <= 1 for quantile in wanted.values()):
        raise ValueError(f"quantiles must lie between 0 and 1, not {dict(wanted)}")
    columns = list(wanted)
    column_index = F.col("place")
    value = F.col("value")

    def unpivot(names: Sequence[str]) -> DataFrame:
        values = F.array(*(F.col(name).cast("double") for name in names))
        return rows.select(F.posexplode(values).alias("place", "value"))

    log_bucket_keys = [
        F.signum(value),
        F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_OCTAVE),
    ]
    histograms = _compute_histograms(
        unpivot(columns).filter(value <= math.inf), columns, log_bucket_keys
    )
    searches = {}
    for column, buckets in histograms.items():
        position = wanted[column] * (sum(bucket.size for bucket in buckets) - 1)
        searches[column] = _QuantileSearch(math.floor(position), position % 1)

    results: dict[str, float | None] = dict.fromkeys(columns)
    while True:
        states = {
            column: search.narrow(histograms[column])
            for column, search in searches.items()
        }
        searches = {
            column: state
            for column, state in states.items()
            if isinstance(state, _QuantileSearch)
        }
        results |= {
            column: state for column, state in states.items() if column not in searches
        }
        if not searches:
            return results

        columns = list(searches)
        low = F.lit([search.low for search in searches.values()])[column_index]
        high = F.lit([search.high for search in searches.values()])[column_index]
        bucket_index = F.floor((value - low) / (high - low) * _BUCKETS_PER_REFINEMENT)
        in_range = unpivot(columns).filter(value.between(low, high))
        histograms = _compute_histograms(in_range, columns, [bucket_index])


def _compute_histograms(
    values: DataFrame, columns: Sequence[str], bucket_keys: Sequence[Column]
) -> dict[str, list[_Bucket]]:
    """Return each column's non-empty buckets in ascending order."""
    stats = values.groupBy("place", *bucket_keys).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for column_index, *_, low, high, size in stats.collect():
        histograms[columns[column_index]].append(_Bucket(low, high, size))
    return {column: sorted(buckets) for column, buckets in histograms.items()}


def grouped_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, wanted: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and one quantile column per entry of ``wanted`` for each group.

    Groups with only nulls are omitted. Scales to any number of groups, of any size.
    """
    counts = rows.filter(F.col(column).isNotNull()).groupBy(*by, column).count()
    ranked = with_running_totals(counts, by, F.asc(column), ["count"])

    def get_position(quantile: float) -> Column:
        return (F.col("count_total") - 1) * quantile

    def contains_rank(rank: Column) -> Column:
        return (F.col("count_so_far") - F.col("count") <= rank) & (
            rank < F.col("count_so_far")
        )

    def interpolate(quantile: float) -> Column:
        position = get_position(quantile)
        lower = F.max(F.when(contains_rank(F.floor(position)), F.col(column)))
        upper = F.max(F.when(contains_rank(F.ceil(position)), F.col(column)))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        ranked.groupBy(*by, "count_total")
        .agg(*(interpolate(quantile).alias(name) for name, quantile in wanted.items()))
        .withColumnRenamed("count_total", "value_count")
    )
