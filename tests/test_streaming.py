"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from paysieve import schema
from paysieve.errors import LostProgressError, MissingColumnsError
from paysieve.plans import ingest_sql
from paysieve.sources import runs
from paysieve.sources.tables import FEED_TABLE
from paysieve.sources.versions import VersionedTables
from paysieve.streaming import (
    final_results_sql,
    ingest,
    monitoring,
    runtime,
    scoring,
    warehouse,
)
from tests import made_up
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    table_to_rows,
    run_sql,
)

FEED = ("transaction_feed", made_up.odd_feed)
LOG = ("deployed_scores", made_up.odd_score_log)
STREAMS = {
    warehouse.stream_fact_append: (*FEED, final_results_sql.APPENDED_FACTS_SQL),
    warehouse.stream_olap_summaries: (*FEED, final_results_sql.LIVE_SUMMARIES_SQL),
    monitoring.stream_hourly_volume: (*FEED, final_results_sql.HOURLY_VOLUME_SQL),
    monitoring.stream_model_monitor: (*LOG, final_results_sql.DAILY_MODEL_METRICS_SQL),
    scoring.stream_risk_features: (*FEED, final_results_sql.RISK_FEATURES_SQL),
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch writes its output but before Spark commits the checkpoint."""
    commit_dirs = list(output_dir.glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory, in_background):
    """Run each stream for two single-file batches, simulate a crash, then resume with a third file."""
    session = spark.newSession()
    session.conf.set(runtime.BATCH_BYTES_SETTING, "1")

    def run_with_restart(job, base_dir: Path):
        table, make_rows, _ = STREAMS[job]
        data_dir = base_dir / "data"
        output_dir = base_dir / "output"
        rows = make_rows()
        random.Random(5).shuffle(rows)

        made_up.write_tables(
            data_dir,
            card_transactions=made_up.edge_case_history(),
            **{table: rows[0::3]},
        )
        made_up.write_tables(data_dir, **{table: rows[1::3]})
        job(session, str(data_dir), str(output_dir))
        delete_last_commit(output_dir)
        made_up.write_tables(data_dir, **{table: rows[2::3]})
        return (
            job(session, str(data_dir), str(output_dir)).toArrow(),
            data_dir,
            output_dir,
        )

    return {
        job: in_background(run_with_restart, job, tmp_path_factory.mktemp("stream"))
        for job in STREAMS
    }


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_replayed_batch_does_not_drop_or_duplicate_rows(interrupted_runs, job):
    result, data_dir, output_dir = interrupted_runs[job].result()
    assert_matches_sql(result, STREAMS[job][-1], str(data_dir))
    assert list(output_dir.glob("progress/*/commits/2"))


def test_late_undated_and_future_dated_deliveries_are_quarantined_with_reason(
    spark, interrupted_runs
):
    _, data_dir, output_dir = interrupted_runs[monitoring.stream_hourly_volume].result()
    expected = run_sql(
        """SELECT delivery_id, CASE WHEN transaction_date IS NULL THEN 'undated'
                  WHEN transaction_date > received_at THEN 'dated_ahead'
                  WHEN transaction_date + INTERVAL 24 HOURS < received_at THEN 'late' END AS reason
           FROM transaction_feed WHERE reason IS NOT NULL""",
        str(data_dir),
    )
    quarantined_df = spark.read.parquet(str(output_dir / monitoring.QUARANTINE_TABLE))
    assert_same_rows(
        quarantined_df.select("delivery_id", "reason").collect(),
        table_to_rows(expected),
    )


def test_summaries_remain_correct_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "RUNS_PER_MERGE", 2)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    feed = made_up.odd_feed()
    for start in range(5):
        made_up.write_tables(data_dir, transaction_feed=feed[start::5])
        summaries_df = warehouse.stream_olap_summaries(spark, str(data_dir), output_dir)

    assert_matches_sql(
        summaries_df.toArrow(), final_results_sql.LIVE_SUMMARIES_SQL, str(data_dir)
    )
    for table in (warehouse.COUNTED_VERSIONS, warehouse.SUMMARIES):
        assert sorted(VersionedTables(spark, output_dir).partitions(table.name)) == [
            "0-0",
            "2-0",
        ]


@pytest.mark.parametrize(
    "start",
    [warehouse.start_fact_append, warehouse.start_olap_summaries],
    ids=["facts", "olap"],
)
def test_batch_of_new_ids_does_not_read_or_rewrite_existing_data(
    spark, tmp_path, start
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def ingest_batch(*ids: int) -> None:
        deliveries = [
            (n, datetime(2024, 4, 3, 10), *made_up.make_payment(n)) for n in ids
        ]
        made_up.write_tables(data_dir, transaction_feed=deliveries)
        feed_df = runtime.stream_table(spark, str(data_dir), FEED_TABLE, schema.FEED)
        runtime.await_queries(start(feed_df, str(output_dir)))

    ingest_batch(*range(1000, 3000))
    existing_files = set(output_dir.rglob("*.parquet"))
    made_up.corrupt_parquet_data(existing_files)
    ingest_batch(5, 9000)
    new_files = set(output_dir.rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 6


def test_export_files_are_ingested_exactly_once_across_restart(
    spark, tmp_path, odd_dir
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    exports = list(made_up.edge_case_exports().items())
    ingest.stream_csv_ingest(
        spark, made_up.write_exports(landing_dir, dict(exports[::2])), str(output_dir)
    )
    delete_last_commit(output_dir)
    made_up.write_exports(landing_dir, dict(exports[1::2]))

    counts_df = ingest.stream_csv_ingest(spark, str(landing_dir), str(output_dir))

    stored_df = spark.read.parquet(str(output_dir / "lines"))
    accepted = run_sql(ingest_sql.ACCEPTED_LINES_SQL, odd_dir).drop_columns("line_no")
    rejected = run_sql(ingest_sql.REJECTED_LINES_SQL, odd_dir).drop_columns("line_no")
    for verdict, expected in (("accepted", accepted), ("quarantined", rejected)):
        actual_df = stored_df.filter(stored_df.verdict == verdict).select(
            expected.column_names
        )
        assert_same_rows(actual_df.collect(), table_to_rows(expected))

    frauds = accepted.filter(pc.field("is_fraud") == 1)
    file_name_lists = [
        lines["file_name"].to_pylist() for lines in (accepted, frauds, rejected)
    ]
    expected_counts = [
        (name, *(names.count(name) for names in file_name_lists)) for name, _ in exports
    ]
    assert_same_rows(counts_df.collect(), expected_counts)


def test_stream_rejects_table_missing_required_columns(spark, tmp_path):
    made_up.payments(spark, [made_up.make_payment(1)]).write.parquet(
        str(tmp_path / FEED_TABLE)
    )
    with pytest.raises(MissingColumnsError, match="delivery_id, received_at"):
        warehouse.stream_fact_append(spark, str(tmp_path))


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    (tmp_path / "Fact_Transactions" / "batch_id=0").mkdir(parents=True)
    with pytest.raises(LostProgressError):
        warehouse.stream_fact_append(spark, odd_dir, str(tmp_path))


def test_stream_without_input_files_returns_no_rows(spark, tmp_path):
    (tmp_path / FEED_TABLE).mkdir()
    for job in (warehouse.stream_fact_append, warehouse.stream_olap_summaries):
        assert job(spark, str(tmp_path)).collect() == []


def test_polling_query_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    original_conf = spark.conf.getAll
    first, second = made_up.odd_feed()[:2]
    made_up.write_tables(data_dir, transaction_feed=[first])
    feed_df = runtime.stream_table(spark, str(data_dir), FEED_TABLE, schema.FEED)

    query = warehouse.start_fact_append(
        feed_df, str(output_dir), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        made_up.write_tables(data_dir, transaction_feed=[first, second])
        query.processAllAvailable()
    finally:
        query.stop()

    assert spark.read.parquet(str(output_dir / "Fact_Transactions")).count() == 2
    assert not (output_dir / "progress/Fact_Transactions/state").exists()
    assert spark.conf.getAll == original_conf
