"""Tests for column expressions against hand-computed values and the Python standard library."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timedelta
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.functions import amounts, csv_fields, dates, metrics
from paysieve.session import create_small_dataframe
from tests import brute_force, made_up


@given(st.lists(st.datetimes(), min_size=20, max_size=40))
@example(made_up.TIMESTAMPS[1:])
def test_date_parts_use_wall_clock_time(spark, timestamps):
    date_funcs = (
        dates.day_of_week,
        dates.day_name,
        dates.weekend_flag,
        dates.year_month,
        dates.year_quarter,
        lambda column: dates.date_from_key(dates.date_key(column)),
        dates.hour_start,
        dates.epoch_seconds,
    )
    df = create_small_dataframe(
        spark, [(ts,) for ts in timestamps], "moment timestamp_ntz"
    )
    actual = df.select(*(func("moment") for func in date_funcs)).collect()

    assert actual == [
        (
            ts.weekday(),
            ts.strftime("%A"),
            int(ts.weekday() >= 5),
            ts.isoformat()[:7],
            f"{ts.year:04d}-Q{(ts.month + 2) // 3}",
            ts.date(),
            ts.replace(minute=0, second=0, microsecond=0),
            (ts - datetime(1970, 1, 1)) // timedelta(seconds=1),
        )
        for ts in timestamps
    ]


def test_amount_features_handle_boundary_values(spark):
    df = create_small_dataframe(
        spark, [(70.0,), (69.99,), (0.0,), (-1.0,), (-2.0,), (None,)], "x double"
    )
    log_amounts, flags = zip(
        *df.select(
            amounts.amount_log(df.x), amounts.high_value_flag(df.x, 70.0)
        ).collect()
    )
    assert log_amounts == pytest.approx(
        (math.log(71), math.log(70.99), 0, None, None, None)
    )
    assert flags == (1, 0, 0, 0, 0, 0)


def test_metrics_for_populated_and_empty_confusion_matrices(spark):
    counts_df = create_small_dataframe(
        spark, [(30, 10, 20), (0, 0, 0)], "tp bigint, fp bigint, fn bigint"
    )
    metrics_df = counts_df.select(
        metrics.precision(counts_df.tp, counts_df.fp),
        metrics.recall(counts_df.tp, counts_df.fn),
        metrics.f1_score(counts_df.tp, counts_df.fp, counts_df.fn),
    )
    assert metrics_df.collect() == [(0.75, 0.6, 2 / 3), (0, 0, 0)]


def split(spark, lines):
    fields_col = F.transform(
        csv_fields.split_fields(F.col("line")), csv_fields.unescape
    )
    lines_df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    return [fields for (fields,) in lines_df.select(fields_col).collect()]


@given(
    st.lists(
        st.lists(st.text('",\\ x', max_size=4), min_size=1, max_size=4), min_size=30
    )
)
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting, records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert split(spark, buffer.getvalue().splitlines()) == records


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    # Generate all lines of up to eight characters; most have a stray or unclosed quote.
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    assert split(spark, lines) == [brute_force.parse_csv_fields(line) for line in lines]
