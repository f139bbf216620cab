"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is read more than once, or must not change when a task runs again, is written there. It
outlives any executor, which a cache or a local checkpoint does not.
"""

from __future__ import annotations

import gc
import logging
import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.errors import NoSharedFolderError
from paysieve.files import Folder
from paysieve.session import is_local

_LOG = logging.getLogger(__name__)
_SETUP_LOCK = threading.Lock()
_PROCESS_STAGING_AREAS: list[Staging] = []
# Parquet v2 delta-encodes integers and timestamps, which keeps sorted columns small.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not is_local(spark):
                raise NoSharedFolderError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="paysieve-")
        if not (checkpoint_dir and Folder(spark, folder).holds(checkpoint_dir)):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = _make_unique_path(spark, prefix)
    _LOG.info("no output folder was given; using %s", folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that its partitioning and row order stay stable."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to a staging table retained until application exit or ``release_staged``.

    Unlike a checkpoint, the table is columnar, so later reads benefit from column pruning.
    """
    staging = Staging(frame.sparkSession)
    staging.keep_until_exit()
    _PROCESS_STAGING_AREAS.append(staging)
    return staging.table(frame, partition_by, compression)


def release_staged() -> None:
    """Delete the tables written by ``stage`` in this process, between jobs of a long session.

    Unsaved results and model bundles cannot be used afterwards.
    """
    while _PROCESS_STAGING_AREAS:
        _PROCESS_STAGING_AREAS.pop().remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection between job steps so Spark can delete unused shuffle files.

    Spark only detects them after a JVM garbage collection, which may otherwise be 30 minutes away.
    """
    gc.collect()
    spark._jvm.System.gc()


class Staging:
    """A new, private directory for staging tables, deleted on exit from a ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = _make_unique_path(spark, "staging")
        self._folder = Folder(spark, self.path)
        self._folder.create()

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def keep_until_exit(self) -> None:
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path())

    def table(
        self,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        **options: str,
    ) -> DataFrame:
        path = f"{self.path}/{uuid.uuid4().hex}"
        writer = frame.write.options(**options)
        writer.partitionBy(*partition_by).parquet(path, compression=compression)
        return self._spark.read.schema(frame.schema).parquet(path).select(frame.columns)

    def compact_table(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame`` with higher compression, for full copies kept throughout a long job."""
        return self.table(frame, **_PARQUET_WRITE_OPTIONS)


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/paysieve/{prefix}-{uuid.uuid4().hex}"
