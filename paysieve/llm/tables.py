"""Readers for the corpus tables in a data directory and for tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paysieve.errors import SourceNotFoundError
from paysieve.schema import as_struct
from paysieve.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``, resolving columns by name and dropping extras."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", as_struct(TABLE_SCHEMAS[name])
    )


def read_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a file from the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory or not Path(directory, name).is_file():
        raise SourceNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name).read_bytes()
