"""Tests for I/O: Parquet column resolution, CSV tables, export files and versioned folders."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve import schema
from paysieve.errors import (
    ConcurrentCommitError,
)
from paysieve.files import Folder
from paysieve.session import create_small_dataframe
from paysieve.sources.publishing import find_published_folder, publishing
from paysieve.sources.versions import VersionLog, VersionedTables
from tests import made_up


def test_conform_resolves_column_aliases_and_converts_nan_to_null(spark):
    source_schema = """Note string, IsFraud bigint, Amount double, TransactionID int, MerchantID int,
        TransactionDate string, location string, transaction_type string"""
    row = ("x", 1, float("nan"), 5, 6, "2024-03-10 02:30:00", "A", "b")
    source_df = create_small_dataframe(spark, [row], source_schema)
    conformed_df = schema.conform(source_df, schema.TRANSACTIONS)
    assert conformed_df.schema.simpleString() == schema.TRANSACTIONS.simpleString()
    assert conformed_df.collect() == [
        (5, datetime(2024, 3, 10, 2, 30), None, 6, "b", "A", 1)
    ]


# Generate strings from the characters that CSV readers and writers treat specially.
SPECIAL_CHARS = '",\\N#\n\r\t\0\x1a x\N{NO-BREAK SPACE}\N{NEXT LINE}\N{BYTE ORDER MARK}'
EDGE_CASE_TEXTS = st.none() | st.text(st.sampled_from(SPECIAL_CHARS), max_size=5)


def number_export_lines(exports):
    return [
        (name, n, line)
        for name, lines in exports.items()
        for n, line in enumerate(lines, 1)
    ]


def make_lines_with_dates(*dates: str) -> list[str]:
    return [
        made_up.HEADER,
        *(f"{n},{date},1,7,purchase,NORTH,0" for n, date in enumerate(dates)),
    ]


def test_only_successful_run_replaces_published_output(spark, tmp_path):
    def publish_report(text: str, divisor: int) -> None:
        with publishing(spark, str(tmp_path), "report") as output:
            Folder(spark, output.draft).write_text("report.txt", text)
            assert 1 / divisor

    def read_current_report() -> str:
        return (tmp_path / "report/current/report.txt").read_text()

    assert find_published_folder(spark, str(tmp_path), "report") is None
    publish_report("first", 1)
    with pytest.raises(ZeroDivisionError):
        publish_report("stopped", 0)
    assert read_current_report() == "first"
    publish_report("second", 1)
    assert read_current_report() == "second"
    assert [
        file.read_text() for file in tmp_path.glob("report/superseded/*/*.txt")
    ] == ["first"]


def test_publish_interrupted_between_renames_is_recovered_by_next_run(
    spark, tmp_path, monkeypatch
):
    original_reveal = Folder.reveal

    def fail_on_rename_to_current(folder: Folder, draft: str, name: str) -> bool:
        if name == "current":
            raise InterruptedError
        return original_reveal(folder, draft, name)

    def publish_report(text: str, divisor: int) -> None:
        with publishing(spark, str(tmp_path), "report") as output:
            Folder(spark, output.draft).write_text("report.txt", text)
            assert 1 / divisor

    publish_report("first", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "reveal", fail_on_rename_to_current)
        publish_report("second", 1)
    last_complete = Folder(spark, find_published_folder(spark, str(tmp_path), "report"))
    assert last_complete.read_text("report.txt") == "second"

    with pytest.raises(ZeroDivisionError):
        publish_report("unfinished", 0)
    assert (tmp_path / "report/current/report.txt").read_text() == "second"


def make_monthly_df(spark, *rows):
    return create_small_dataframe(spark, rows, "month string, frauds int")


def test_commit_replaces_drops_and_preserves_partitions(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    month = F.col("month")
    tables.commit(
        tables.write("t", make_monthly_df(spark, ("a", 1), ("b", 2), ("c", 3)), month)
    )
    unchanged_partition = tables.partitions("t")["c"]
    change = tables.write(
        "t", make_monthly_df(spark, ("a", 10), ("d", 4)), month, replaced={"a", "b"}
    )

    assert (
        len(VersionedTables(spark, str(tmp_path)).read("t", {"a", "b"}).collect()) == 2
    )
    tables.commit(change, batch_id=7)

    reopened = VersionedTables(spark, str(tmp_path))
    assert sorted(reopened.read("t").collect()) == [("a", 10), ("c", 3), ("d", 4)]
    assert (
        reopened.partitions("t")["c"] == unchanged_partition
        and reopened.last_batch == 7
    )
    assert [folder[-1] for folder in reopened.superseded_folders()] == ["a", "b"]


def test_rejects_concurrent_commit(spark, tmp_path):
    first_writer = VersionLog(spark, str(tmp_path))
    second_writer = VersionLog(spark, str(tmp_path))
    first_writer.commit({"by": "first"})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit({"by": "second"})
    assert VersionLog(spark, str(tmp_path)).manifest == {"by": "first"}
