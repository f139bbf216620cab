"""Incremental ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.csv_validation import ACCEPTED, QUARANTINED, judge_lines
from paysieve.plans.ingest import LINES_TABLE
from paysieve.sources.export_files import CSV_PATTERN, number_lines, scan_text
from paysieve.streaming import runtime
from paysieve.workspace import Staging, resolve_output_folder

__all__ = ["stream_csv_ingest"]

FILES_TABLE = "files"


def stream_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    pattern: str = CSV_PATTERN,
) -> DataFrame:
    """Ingest each new CSV file once and count accepted and quarantined lines per ingested file.

    As with any Spark file source, files must be placed in the landing directory atomically.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_csv_ingest")
    runtime.await_queries(start_csv_ingest(spark, landing_dir, folder, pattern=pattern))

    lines_schema = "file_name string, is_fraud int, verdict string"
    lines_df = runtime.read_appended(spark, folder, LINES_TABLE, lines_schema)
    files_df = runtime.read_appended(spark, folder, FILES_TABLE, "file_name string")
    return (
        lines_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("verdict") == ACCEPTED).alias("accepted_lines"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_lines"),
            F.count_if(F.col("verdict") == QUARANTINED).alias("rejected_lines"),
        )
    )


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    every: str | None = None,
    pattern: str = CSV_PATTERN,
) -> StreamingQuery:
    """Append typed rows and quarantined lines to ``lines``, and each file's name to ``files``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Staging(spark) as staging:
            lines_df = number_lines(batch_df, staging.table)
            validated_df = judge_lines(lines_df, staging.table)
            runtime.append_batch(
                validated_df, folder, LINES_TABLE, batch_id, ["verdict"]
            )
            files_df = lines_df.select("file_name").distinct()
            runtime.append_batch(files_df, folder, FILES_TABLE, batch_id)

    stream_df = scan_text(
        spark, runtime.create_file_stream_reader(spark), landing_dir, pattern
    )
    return runtime.start_foreach_batch(
        stream_df, ingest_batch, folder, LINES_TABLE, every
    )
