"""Fact table upserts and incrementally maintained count tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.cleaning import latest_deliveries
from paysieve.operators.lookups import Lookup
from paysieve.operators.reshaping import union_tables
from paysieve.operators.star_schema import FACT_TABLE, fact_month, build_fact_rows
from paysieve.session import run_concurrently
from paysieve.sources.runs import LogStructuredTable, build_key_range_filter
from paysieve.sources.versions import TableChange, VersionedTables, get_partition_names
from paysieve.workspace import Staging

UNDATED_PARTITION = "undated"

_ID_COLUMN = "TransactionID"


@dataclass(frozen=True)
class IncrementalCountTable:
    """A count table stored as append-only deltas that are summed on read.

    ``count`` maps input rows to the ``keys`` columns and count deltas, which may be negative.
    """

    name: str
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]

    def declare(self, tables: VersionedTables, df: DataFrame) -> None:
        """Create an empty table if none exists, deriving its schema from the input ``df``."""
        tables.declare(self.name, self.count(df).schema)

    def add(self, tables: VersionedTables, df: DataFrame) -> TableChange:
        return LogStructuredTable(self.name, combine=self._totals).append(
            tables, self.count(df)
        )

    def read(self, tables: VersionedTables) -> DataFrame:
        """Return the totals for each key, omitting keys whose counts are all 0."""
        return self._totals(tables.read(self.name))

    def _totals(self, deltas_df: DataFrame) -> DataFrame:
        measures = [name for name in deltas_df.columns if name not in self.keys]
        totals_df = deltas_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return totals_df.filter(sum(F.abs(name) for name in measures) > 0)


class IncrementalFactTable:
    """A fact table partitioned by month and sorted by ID, with count tables kept in sync.

    Each fact records its source delivery, and only a later delivery replaces it. Facts and counts
    are committed atomically. Merges are therefore idempotent: replaying deliveries in any batches
    and any order, including after an interruption, produces the same tables.

    ``counts`` must include every count table in the folder. Each receives fact rows with a
    ``Sign`` column: 1 for an inserted row and -1 for a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        counts: Sequence[IncrementalCountTable] = (),
    ) -> None:
        self.tables = VersionedTables(spark, root)
        self._spark = spark
        self._counts = counts

    def read(self) -> DataFrame:
        """Return the fact columns and ``DeliveryID``, which is null for rows from the history."""
        return self.tables.read(FACT_TABLE).drop("ReceivedAt")

    def create(self, history_df: DataFrame) -> None:
        """Initialize the fact table from the history unless the table already exists."""
        if FACT_TABLE not in self.tables:
            initial_df = history_df.withColumns(
                {
                    "delivery_id": F.lit(None).cast("long"),
                    "received_at": F.lit(None).cast("timestamp_ntz"),
                }
            )
            facts_df = _build_facts_with_delivery_metadata(initial_df)
            self.tables.commit(
                self.tables.write(
                    FACT_TABLE, facts_df, _month_partition(), sort_key=_ID_COLUMN
                )
            )

    def start_counting(self, counts: Sequence[IncrementalCountTable]) -> None:
        """Backfill any tables in ``counts`` that do not exist yet from the current facts."""
        facts_df = self.tables.read(FACT_TABLE).withColumn("Sign", F.lit(1))
        for missing_table in (
            table for table in counts if table.name not in self.tables
        ):
            self.tables.commit(missing_table.add(self.tables, facts_df))

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert the latest delivery of each payment, replacing its existing rows.

        Only affected month partitions are rewritten. In the other partitions, reads are limited to
        the Parquet pages that overlap the deliveries' ID ranges.
        """
        with Staging(self._spark) as staging:
            latest_df = staging.table(
                _build_facts_with_delivery_metadata(latest_deliveries(deliveries_df))
            )
            pruned_df = self.tables.read(FACT_TABLE).filter(
                build_key_range_filter(latest_df, _ID_COLUMN)
            )
            incoming_df = staging.table(_drop_stale_updates(latest_df, pruned_df))
            id_lookup = Lookup.measure(incoming_df.select(_ID_COLUMN), [_ID_COLUMN])

            matched_df = id_lookup.join(pruned_df.select(_ID_COLUMN, "DateKey"), "semi")
            affected_months = get_partition_names(
                matched_df.unionByName(incoming_df.select(_ID_COLUMN, "DateKey")),
                _month_partition(),
            )
            if affected_months:
                self._rewrite(affected_months, incoming_df, id_lookup)

    def _rewrite(
        self, months: set[str], incoming_df: DataFrame, id_lookup: Lookup
    ) -> None:
        stored_df = self.tables.read(FACT_TABLE, months)

        def write_facts() -> TableChange:
            facts_df = incoming_df.unionByName(id_lookup.join(stored_df, "anti"))
            return self.tables.write(
                FACT_TABLE, facts_df, _month_partition(), months, sort_key=_ID_COLUMN
            )

        def write_counts(counts: IncrementalCountTable) -> TableChange:
            replaced_df = id_lookup.join(stored_df, "semi")
            return counts.add(
                self.tables, union_tables({1: incoming_df, -1: replaced_df}, "Sign")
            )

        count_writers = (
            partial(write_counts, table)
            for table in self._counts
            if table.name in self.tables
        )
        self.tables.commit(*run_concurrently(self._spark, write_facts, *count_writers))


def _drop_stale_updates(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop updates whose payment is already stored from the same or a later delivery.

    A delivered payment has at most one row on each side, so this join has no hot key.
    """
    delivery_version = F.struct("ReceivedAt", "DeliveryID")
    stored_versions_df = stored_df.filter(F.col("DeliveryID").isNotNull()).select(
        F.col(_ID_COLUMN).alias("stored_id"), delivery_version.alias("stored_stamp")
    )
    is_stale = (F.col(_ID_COLUMN) == F.col("stored_id")) & (
        delivery_version <= F.col("stored_stamp")
    )
    return updates_df.join(stored_versions_df, is_stale, "anti")


def signed_count(condition: Column | None = None) -> Column:
    """Build an aggregate for the net row count: inserted rows minus deleted rows."""
    sign = F.col("Sign")
    return F.sum(sign if condition is None else F.when(condition, sign).otherwise(0))


def _build_facts_with_delivery_metadata(deliveries_df: DataFrame) -> DataFrame:
    return build_fact_rows(
        deliveries_df,
        F.col("delivery_id").alias("DeliveryID"),
        F.col("received_at").alias("ReceivedAt"),
    )


def _month_partition() -> Column:
    return F.coalesce(fact_month(), F.lit(UNDATED_PARTITION))
