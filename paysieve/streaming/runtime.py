"""Shared streaming utilities: sources, query startup, deduplication and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paysieve.errors import ConcurrentCommitError, LostProgressError
from paysieve.files import Folder
from paysieve.functions.rows import row_digest
from paysieve.schema import as_struct
from paysieve.session import run_concurrently, create_small_dataframe
from paysieve.sources.runs import LogStructuredTable
from paysieve.sources.tables import read_parquet
from paysieve.sources.upserts import IncrementalCountTable
from paysieve.sources.versions import TableChange, VersionedTables
from paysieve.workspace import Staging

BATCH_BYTES_SETTING = "spark.paysieve.maxBytesPerBatch"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that splits a backlog into micro-batches of bounded size."""
    default_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table's existing and newly arriving files as a stream."""
    table = Folder(spark, f"{data_dir}/{name}")
    if not table.exists() or table.any_file((".parquet",)):
        # Fail fast on a missing column; with an explicit schema it would silently read as null.
        read_parquet(spark, table.path, schema)
    # File sources require a directory or a glob, so use a glob for a single-file table.
    source = f"{{{name}}}" if table.is_file() else name
    return (
        create_file_stream_reader(spark).schema(schema).parquet(f"{data_dir}/{source}")
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start the query that writes table ``name`` in ``folder``, resuming from its checkpoint.

    ``every`` is the trigger interval, such as '1 minute'. Without it, the query processes all
    available data and stops.
    """
    output = Folder(spark, folder)
    checkpoint_dir = f"progress/{name}"
    if output.exists(name) and not output.exists(checkpoint_dir):
        # Batch IDs would restart at 0, so new batches would be mistaken for replays.
        raise LostProgressError(
            f"{folder}/{name} exists but {checkpoint_dir} does not; use a new folder"
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/{checkpoint_dir}")
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, which must be idempotent."""
    writer = stream_df.writeStream.foreachBatch(batch_handler)
    return start(stream_df.sparkSession, writer, folder, name, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_batch(
    df: DataFrame,
    folder: str,
    name: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch to a table as its own partition, atomically and idempotently."""
    table = Folder(df.sparkSession, f"{folder}/{name}")
    partition = f"batch_id={batch_id}"
    if table.exists(partition):
        return
    temp_name = table.draft_name()
    df.write.partitionBy(*partition_by).parquet(f"{table.path}/{temp_name}")
    if not table.reveal(temp_name, partition):
        raise ConcurrentCommitError(f"another query wrote {table.path}/{partition}")


def read_appended(
    spark: SparkSession, folder: str, name: str, read_schema: StructType | str
) -> DataFrame:
    """Read all appended batches with ``read_schema``; the result is empty if none exist yet."""
    schema = as_struct(read_schema)
    if not Folder(spark, folder).exists(name):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{name}").select(schema.names)


def start_deduplicated_batches(
    stream_df: DataFrame,
    key: str,
    batch_handler: Callable[[VersionedTables, DataFrame, int], Sequence[TableChange]],
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that deduplicates across batches and passes new rows to ``batch_handler``.

    Each row's integer ``key`` and digest are stored in a state table sorted by key, so a batch
    scans only the key ranges around its own keys. The changes returned by ``batch_handler`` are
    committed atomically with that state. A batch interrupted before its commit is reprocessed.
    """
    spark = stream_df.sparkSession
    tables = VersionedTables(spark, folder)
    state_table = LogStructuredTable(f"{name}_seen", key)
    digest = row_digest(stream_df).alias("_digest")
    tables.declare(state_table.name, stream_df.select(key, digest).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_batch:
            return
        with Staging(spark) as staging:
            distinct_df = staging.table(batch_df.distinct().select("*", digest))
            new_df = staging.table(
                distinct_df.join(
                    state_table.near(tables, distinct_df), "_digest", "anti"
                )
            )
            state_change, output_changes = run_concurrently(
                spark,
                lambda: state_table.append(tables, new_df.select(key, "_digest")),
                lambda: batch_handler(tables, new_df.drop("_digest"), batch_id),
            )
            tables.commit(state_change, *output_changes, batch_id=batch_id)

    return start_foreach_batch(stream_df, process_batch, folder, name, every)


def start_counting(
    stream_df: DataFrame,
    key: str,
    counts: IncrementalCountTable,
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that adds each distinct row to the stored counts exactly once."""
    counts.declare(VersionedTables(stream_df.sparkSession, folder), stream_df)

    def update_counts(
        tables: VersionedTables, batch_df: DataFrame, _: int
    ) -> list[TableChange]:
        return [counts.add(tables, batch_df)]

    return start_deduplicated_batches(
        stream_df, key, update_counts, folder, counts.name, every
    )
