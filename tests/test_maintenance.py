"""Tests for incremental warehouse merges: ordering, idempotency, recovery and partition pruning."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from paysieve.operators.star_schema import FACT_TABLE
from paysieve.plans import maintenance, maintenance_sql
from paysieve.session import create_small_dataframe
from paysieve.sources.runs import build_key_range_filter
from paysieve.sources.versions import VersionedTables
from tests import made_up
from tests.comparison import assert_matches_sql

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 5) for month in (1, 2, 3, 4))


def test_out_of_order_merge_with_failure_and_rerun_matches_full_rebuild(
    spark, tmp_path, odd_dir, monkeypatch
):
    feed = sorted(made_up.odd_feed(), key=lambda delivery: delivery[1], reverse=True)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    made_up.write_tables(
        data_dir,
        card_transactions=made_up.edge_case_history(),
        transaction_feed=feed[:130],
    )
    maintenance.refresh_merchant_dimension(spark, str(data_dir), output_dir)

    made_up.write_tables(data_dir, transaction_feed=feed[130:])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTables, "commit", lambda *_: 1 / 0)
        maintenance.merge_feed_into_fact(spark, str(data_dir), output_dir)

    facts_df = maintenance.merge_feed_into_fact(spark, str(data_dir), output_dir)
    assert_matches_sql(facts_df.toArrow(), maintenance_sql.MERGED_FACTS_SQL, odd_dir)

    partitions_before = VersionedTables(spark, output_dir).partitions(FACT_TABLE)
    merchants_df = maintenance.refresh_merchant_dimension(
        spark, str(data_dir), output_dir
    )
    assert_matches_sql(
        merchants_df.toArrow(), maintenance_sql.REFRESHED_MERCHANTS_SQL, odd_dir
    )
    assert (
        VersionedTables(spark, output_dir).partitions(FACT_TABLE) == partitions_before
    )


def test_correction_drops_emptied_month_and_merchant_and_preserves_other_months(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    history = [
        made_up.make_payment(1, 1, transaction_date=JANUARY, merchant_id=10),
        made_up.make_payment(2, 1, transaction_date=FEBRUARY, merchant_id=20),
        made_up.make_payment(3, 0, transaction_date=None, merchant_id=20),
    ]
    made_up.write_tables(data_dir, card_transactions=history, transaction_feed=[])
    maintenance.refresh_merchant_dimension(spark, str(data_dir), output_dir)
    before = VersionedTables(spark, output_dir).partitions(FACT_TABLE)

    correction = made_up.make_payment(1, None, transaction_date=MARCH, merchant_id=30)
    made_up.write_tables(data_dir, transaction_feed=[(100, APRIL, *correction)])
    for _ in range(2):
        assert sorted(
            maintenance.restate_monthly_fraud(
                spark, str(data_dir), output_dir
            ).collect()
        ) == [
            ("2024-01", 1, 0, 1, 0, True),
            ("2024-02", 1, 1, 1, 1, False),
            ("2024-03", 0, 1, 0, 0, True),
        ]
    tables = VersionedTables(spark, output_dir)
    after = tables.partitions(FACT_TABLE)
    assert set(after) == {"2024-02", "2024-03", "undated"}
    assert (after["2024-02"], after["undated"]) == (
        before["2024-02"],
        before["undated"],
    )
    merchants_df = maintenance.MERCHANT_COUNTS.read(tables)
    assert sorted(merchants_df.collect()) == [(20, 2, 2, 1), (30, 1, 0, 0)]


def test_single_correction_reads_one_partition_and_appends_two_dimension_rows(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    history = [
        made_up.make_payment(
            n, transaction_date=datetime(2023, 1 + n // 100, 5), merchant_id=n
        )
        for n in range(1200)
    ]
    made_up.write_tables(data_dir, card_transactions=history, transaction_feed=[])
    maintenance.refresh_merchant_dimension(spark, str(data_dir), str(output_dir))
    existing_files = set(output_dir.rglob("*.parquet"))
    made_up.corrupt_parquet_data(
        file for file in existing_files if not file.parent.name.endswith("2023-06")
    )

    correction = made_up.make_payment(
        555, transaction_date=datetime(2023, 6, 9), merchant_id=7
    )
    made_up.write_tables(data_dir, transaction_feed=[(1, APRIL, *correction)])
    maintenance.refresh_merchant_dimension(spark, str(data_dir), str(output_dir))

    new_files = set(output_dir.rglob("*.parquet")) - existing_files
    assert sorted(pq.read_metadata(file).num_rows for file in new_files) == [2, 100]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7],
        [-(2**63), -1, 0, None, 2**63 - 1],
        [n**3 for n in range(-99, 99)],
    ],
)
def test_key_range_filter_includes_all_keys_and_excludes_widest_gaps(spark, keys):
    batch_df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint")
    stored_df = batch_df.union(
        create_small_dataframe(spark, [(930_000,)], "key bigint")
    )
    assert [
        row.key
        for row in stored_df.filter(build_key_range_filter(batch_df, "key")).collect()
    ] == keys
