"""Shared Spark helpers for the operators: text columns, Arrow UDFs and staging tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import SLICE_BYTES, iter_slices
from paysieve.session import get_shuffle_partitions
from paysieve.workers import ship_library
from paysieve.workspace import Staging, stage

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANKING_TASKS = 8


def text_or_empty(column: str) -> Column:
    """Return valid UTF-8 text, replacing null with "" and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def utf8_or_empty(column: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    """Return a 128-bit hash key. Unlike an id, it is never null, missing or reused across texts."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``frame``, ignoring case."""
    existing_names = {name.lower() for name in frame.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of ``struct_col`` as a top-level column."""
    name = unique_column_name(frame, "record")
    struct_df = frame.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def force_eager_evaluation(*columns: Column | str) -> Column:
    """Evaluate ``columns`` before a downstream ``explode`` instead of once per exploded row.

    Spark's codegen defers an expression until it is used, unless it is the input of a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Make an aggregate eligible for skew join optimization when joined on its grouping key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. This hides the aggregate's existing partitioning so that Spark inserts one.
    """
    return aggregated_df.select(force_eager_evaluation(*aggregated_df.columns))


def attach(frame: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per ``key``, onto ``frame``.

    Results grow with the corpus, so this always uses a sort-merge join. Nothing downstream needs
    the rows partitioned by key, so AQE can split partitions skewed by heavily duplicated texts.
    """
    key_name = unique_column_name(frame, "result_key")
    struct_name = unique_column_name(frame, "result")
    fields = F.struct(*results.drop("key").columns)
    lookup_df = results.select(F.col("key").alias(key_name), fields.alias(struct_name))
    joined_df = frame.withColumn(key_name, key).join(
        lookup_df.hint("merge"), key_name, "left"
    )
    return with_struct_fields(joined_df, F.col(struct_name)).drop(key_name, struct_name)


def map_texts(
    spark: SparkSession,
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
) -> Column:
    """Apply ``transform`` to ``texts`` as an Arrow UDF, in slices of a few megabytes."""
    prepare_workers(spark)

    def transform_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(batch[chunk]) for chunk in iter_slices(batch)]
        )

    # Mark as nondeterministic so the optimizer does not repeat the UDF in filters on its result.
    return F.arrow_udf(transform_batch, return_type).asNondeterministic()(texts)


def collect_top_k(totals: DataFrame, key: str, metric: str, k: int) -> list[Row]:
    """Collect the ``k`` rows with the highest positive ``metric``; ties go to the lowest ``key``.

    A plain limit would collect ``k`` rows from every partition. Instead, a log2 histogram first
    filters out rows with low values, and a fixed number of tasks ranks the rest.
    """
    with Staging(totals.sparkSession) as staging:
        staged_df = settle(totals, staging)
        log2_bucket = F.floor(F.log2(metric))
        min_bucket, num_candidates = 0, 0
        for bucket, num_rows in sorted(
            staged_df.groupBy(log2_bucket).count().collect(), reverse=True
        ):
            if num_candidates < k:
                min_bucket, num_candidates = bucket, num_candidates + num_rows
        candidates_df = staged_df.filter(log2_bucket >= min_bucket).repartition(
            _RANKING_TASKS
        )
        return candidates_df.orderBy(F.desc(metric), key).limit(k).collect()


def compute_num_groups(spark: SparkSession, total: float, group_size: float) -> int:
    """Return the group count for a target ``group_size``, at least one per shuffle partition."""
    return max(math.ceil(total / group_size), get_shuffle_partitions(spark))


def settle(frame: DataFrame, staging: Staging | None = None) -> DataFrame:
    """Materialize ``frame`` in shared storage and clean up its upstream shuffle files.

    The table lasts as long as ``staging`` if given, otherwise until the application ends.
    """
    with freeing_shuffles(frame.sparkSession):
        return (staging.table if staging else stage)(frame, compression="zstd")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, whether or not it is installed there.

    Also cap Arrow batches at a few megabytes, unless the session already sets a limit.
    """
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, str(SLICE_BYTES)))
    ship_library(spark)
