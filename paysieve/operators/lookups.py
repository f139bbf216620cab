"""Lookup joins that handle large tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from paysieve.session import get_shuffle_partitions, create_small_dataframe
from paysieve.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.paysieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Salt buckets of hot keys hash to arbitrary shuffle partitions, so each must be much smaller than
# a partition.
_SALT_BUCKETS_PER_PARTITION = 16
_ROW_OVERHEAD_BYTES = 32
_KEY_HASH = "_key_hash"
_BYTES_PER_HASH = _ROW_OVERHEAD_BYTES + 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and estimated in-memory size.

    A table within the broadcast limit is broadcast. Otherwise both sides are shuffled and hot keys
    are salted.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``table`` and create a lookup from it."""
        return cls.measure(checkpoint(table), keys)

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from a table that is cheap to reread, estimating its size."""
        return cls(table, keys, table.agg(estimate_size_bytes(table)).first()[0])

    def join(
        self, df: DataFrame, how: str = "left", *, source: DataFrame | None = None
    ) -> DataFrame:
        """Join with ``df`` on the left; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        A lookup too large to broadcast needs an extra scan of the join keys in ``df``. If those are
        expensive to compute, pass as ``source`` a cheaper table that contains all the same keys
        with a similar distribution.
        """
        self._check_keys(df)
        if self.size_bytes <= get_broadcast_limit(self.table.sparkSession):
            return df.join(F.broadcast(self.table), list(self.keys), how)
        return self._salted_join(df, how, df if source is None else source)

    def _check_keys(self, df: DataFrame) -> None:
        """Validate the join key types. Salting requires matching keys to have equal hashes."""
        for key in self.keys:
            lookup_type = self.table.schema[key].dataType
            df_type = df.schema[key].dataType
            if lookup_type != df_type or (
                isinstance(lookup_type, StringType) and lookup_type != StringType()
            ):
                raise TypeError(
                    f"the key {key} must have one type on both sides and no collation, "
                    f"not {lookup_type.simpleString()} and {df_type.simpleString()}"
                )

    def _salted_join(self, df: DataFrame, how: str, source: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*self.keys).alias(_KEY_HASH)
        left, right = df.select("*", key_hash), self.table.select("*", key_hash)
        key_count, hot_keys = measure_key_skew(source, self.keys)
        if key_count * _BYTES_PER_HASH <= get_broadcast_limit(self.table.sparkSession):
            # A small batch matches few lookup rows, so prefilter to avoid shuffling the rest.
            right = right.join(
                F.broadcast(source.select(key_hash).distinct()), _KEY_HASH, "semi"
            )

        left, right = (
            side.join(F.broadcast(hot_keys), _KEY_HASH, "left").fillna({"_pieces": 1})
            for side in (left, right)
        )
        # The partition id spreads duplicate rows across salt buckets. Unlike a random or positional
        # salt, the partition id and the row's values stay the same when a task is retried.
        row_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_pieces")
        )
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1))
        left = left.select(*df.columns, row_salt.alias("_salt"))
        right = right.select(*self.table.columns, all_salts.alias("_salt"))
        return left.join(right.hint("merge"), [*self.keys, "_salt"], how).drop("_salt")


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size in bytes of ``df`` in a hash table."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name) + 8, F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += F.coalesce(F.array_size(field.name) * 8 + 16, F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def measure_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, DataFrame]:
    """Return the distinct key count, and each hot key's hash and salt bucket count (``_pieces``).

    A hot key has more than one salt bucket's share of all rows, so there are fewer hot keys than
    buckets. The collected result is therefore bounded by the session config, not the data size.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.xxhash64(*keys).alias(_KEY_HASH)).count()
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(
        row_fraction * (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
    )

    hot_key = F.when(F.col("_pieces") > 1, F.struct(_KEY_HASH, "_pieces"))
    summary = counts.withColumn("_pieces", num_salts).agg(
        F.count("*"), F.collect_list(hot_key)
    )
    key_count, hot_keys = summary.first()
    return key_count, create_small_dataframe(
        spark, hot_keys, f"{_KEY_HASH} bigint, _pieces bigint"
    )
