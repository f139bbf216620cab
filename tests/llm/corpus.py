"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ly ed st wh".split(),
    "de": "sch ein ung ver keit ü ä ich ge be pf tz zu ß au".split(),
    "fr": "é è eau eux oi que ment ç elle ou ai tre ier le pa".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    """key Row task number position record result result_key start end size bytes copies
    block node root pieces words window count a.b""".split()
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edit_words(text: str, *positions: int, prefix: str = "changed") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(directory: Path, **rows_by_table: Iterable[Sequence]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``COLLIDING_COLUMNS``."""
    docs = spark.createDataFrame(table("documents", rows))
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def collect_and_check_passthrough(result: DataFrame) -> list[dict]:
    """Collect rows as dicts and assert that ``COLLIDING_COLUMNS`` passed through unchanged."""
    rows = result.toArrow().to_pylist()
    assert len(set(result.columns)) == len(result.columns) and set(
        COLLIDING_COLUMNS
    ) <= set(result.columns)
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, empty and long texts, a duplicate row and a duplicate ID."""
    return [
        (1, generate_text(1, 120), "en"),
        (1, generate_text(1, 120), "en"),
        (2, None, "en"),
        (3, "", None),
        (4, " \n\t ", "fr"),
        (5, generate_text(5, 90, "fr"), "fr"),
        (5, generate_text(6, 80, "de"), "de"),
        (None, generate_text(7, 70), "en"),
        (None, None, None),
        (-8, "Zoë's 😀 İstanbul ΟΔΟΣ é <|endoftext|> 12.5%\r\n\0end", None),
        (2**40, generate_text(9, 30_000), "en"),
    ]
