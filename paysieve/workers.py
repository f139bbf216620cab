"""Helpers for shipping this library and passing numeric Arrow batches to Spark's Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import Folder
from paysieve.workspace import Staging

_PACKAGE = __name__.partition(".")[0]
_SHIP_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()
_NUMPY_TYPES = {"int": "int32", "bigint": "int64", "double": "float64"}

Batches = Iterator[pa.RecordBatch]


def ship_library(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the workers, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                zip_file.writestr(path, source)

        staging = Staging(spark)
        archive_name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
        staging.keep_until_exit()
        folder = Folder(spark, staging.path)
        folder.write_bytes(archive_name, archive.getvalue())
        sc.addPyFile(folder.qualified(archive_name))
        _SHIPPED_APP_IDS.add(sc.applicationId)


def map_numeric_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to non-null columns whose values are exactly representable as doubles.

    The columns are packed into a single array because Spark recomputes the size of every column
    in a batch after each row.
    """
    names = df.columns
    dtypes = [_NUMPY_TYPES[spark_type] for _, spark_type in df.dtypes]

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = batch.column(0).flatten().to_numpy().reshape(-1, len(names)).T
        return pa.record_batch(
            [col.astype(dtype) for col, dtype in zip(columns, dtypes)], names
        )

    packed_df = df.select(F.array(*(df[i].cast("double") for i in range(len(names)))))
    return packed_df.toDF("row").mapInArrow(
        lambda batches: func(map(unpack_batch, batches)), schema
    )


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
