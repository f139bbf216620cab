"""Versioned directories with atomic commits.

New data is always written to a new subdirectory and committed by a numbered manifest once the write
completes. An interrupted job leaves orphan files that no manifest references and readers never see.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.errors import ConcurrentCommitError
from paysieve.files import Folder
from paysieve.session import create_small_dataframe

_PARTITION = "partition"


class VersionLog:
    """Reads a directory's latest manifest and commits new versions. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/manifests")
        names = [name for name in self._manifests.names() if name.endswith(".json")]
        self.version = int(names[-1].removesuffix(".json")) if names else 0
        self.manifest: dict = (
            json.loads(self._manifests.read_text(names[-1])) if names else {}
        )

    def new_subfolder(self, name: str) -> str:
        """Return a unique path, relative to ``root``, for the next version's data."""
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def commit(self, manifest: dict) -> None:
        version = self.version + 1
        if not self._manifests.publish_text(
            f"{version:012d}.json", json.dumps(manifest, indent=1)
        ):
            raise ConcurrentCommitError(
                f"version {version} of {self.root} already exists"
            )
        self.version, self.manifest = version, manifest


@dataclass(frozen=True)
class TableChange:
    """Partitions of one table that are written but not yet committed."""

    table: str
    schema: StructType
    replaced: Collection[str]
    written: dict[str, str]


class VersionedTables:
    """Partitioned Parquet tables with atomic multi-table commits.

    Used instead of dynamic partition overwrite, which can lose a partition if interrupted, cannot
    drop a partition that became empty, and cannot update multiple tables atomically.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._log = VersionLog(spark, root)

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._log.manifest.get("batch_id", -1)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def partitions(self, table: str) -> dict[str, str]:
        """Map each partition name to its path relative to the root."""
        return self._tables[table]["partitions"] if table in self else {}

    def read(
        self, table: str, partition_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows of ``table``, optionally limited to ``partition_names``."""
        paths = [
            f"{self._log.root}/{folder}"
            for name, folder in self.partitions(table).items()
            if partition_names is None or name in partition_names
        ]
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def declare(self, table: str, schema: StructType) -> None:
        """Create ``table`` as an empty table if it does not exist."""
        if table not in self:
            self.commit(TableChange(table, schema.toNullable(), (), {}))

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        replaced: Collection[str] = (),
        sort_key: str | None = None,
    ) -> TableChange:
        """Write ``df`` as a pending change that overwrites the ``replaced`` partitions on commit.

        ``partition_expr`` must yield a short, path-safe, non-null value, such as a month. With a
        ``sort_key``, each file holds one sorted key range, and each task writes few files.
        """
        folder = self._log.new_subfolder(table)
        output_df = df.withColumn(_PARTITION, partition_expr)
        if sort_key:
            # Salt with the row hash so that a skewed key can span several tasks.
            output_df = output_df.repartitionByRange(
                _PARTITION, sort_key, F.xxhash64(*df.columns)
            )
            output_df = output_df.sortWithinPartitions(_PARTITION, sort_key)
        output_df.write.partitionBy(_PARTITION).parquet(f"{self._log.root}/{folder}")
        written = {
            name.removeprefix(f"{_PARTITION}="): f"{folder}/{name}"
            for name in self._partition_folders(folder)
        }
        return TableChange(table, df.schema.toNullable(), replaced, written)

    def commit(self, *changes: TableChange, batch_id: int | None = None) -> None:
        tables = dict(self._tables)
        for change in changes:
            current = self.partitions(change.table)
            retained = {
                name: path
                for name, path in current.items()
                if name not in change.replaced
            }
            tables[change.table] = {
                "schema": change.schema.jsonValue(),
                "partitions": retained | change.written,
            }
        batch_id = self.last_batch if batch_id is None else batch_id
        self._log.commit({"batch_id": batch_id, "tables": tables})

    def superseded_folders(self) -> list[str]:
        """List partition paths the latest version does not reference, for retention cleanup.

        Call this only when no writer is active, or the result will include its uncommitted data.
        """
        root = self._log.root
        active = {
            folder
            for table in self._tables
            for folder in self.partitions(table).values()
        }
        all_folders = (
            f"{table}/{version}/{name}"
            for table in self._tables
            for version in Folder(self.spark, f"{root}/{table}").names()
            for name in self._partition_folders(f"{table}/{version}")
        )
        return [f"{root}/{folder}" for folder in all_folders if folder not in active]

    def _partition_folders(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self._log.root}/{folder}").names()
        return [name for name in names if name.startswith(f"{_PARTITION}=")]

    @property
    def _tables(self) -> dict[str, dict]:
        return self._log.manifest.get("tables", {})


def get_partition_names(df: DataFrame, partition_expr: Column) -> set[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return {
        name
        for (name,) in df.select(partition_expr.cast("string")).distinct().collect()
    }
