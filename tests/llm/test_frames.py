"""Tests for shared DataFrame helpers, query plan properties that affect scaling, and the CLI."""

from __future__ import annotations

import re
import runpy
import sys

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import (
    attach,
    content_hash,
    collect_top_k,
    settle,
    allow_skew_join,
)
from paysieve.llm.queries import benchmark_contamination
from paysieve.llm.tables import read_table


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_contamination_report_does_not_shuffle_text(spark, sample_dir, capsys):
    benchmark_contamination(spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_heavily_duplicated_text_triggers_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    docs = session.range(5000, numPartitions=8).selectExpr(
        "id", "string(least(id, 9)) AS text"
    )
    join_key = content_hash(F.col("text"))

    counts_df = docs.groupBy(join_key.alias("key")).count()
    for results_df in (settle(counts_df), allow_skew_join(counts_df)):
        assert "skew=true" in get_executed_plan(attach(docs, join_key, results_df))


@pytest.mark.parametrize("count", [1, 30, 500])
def test_top_k_matches_full_sort(spark, count):
    counts_df = spark.range(200).selectExpr(
        "id", "1 + 1000 DIV (1 + id * 37 % 101) AS n"
    )
    assert collect_top_k(counts_df, "id", "n", count) == counts_df.orderBy(
        F.desc("n"), "id"
    ).take(count)


def test_cli_runs_corpus_query(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(
        sys, "argv", ["paysieve.llm", "main_text", sample_dir, "--show", "1"]
    )
    runpy.run_module("paysieve.llm", run_name="__main__")
    assert "n_chars" in capsys.readouterr().out
