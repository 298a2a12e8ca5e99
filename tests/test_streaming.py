"""Test that streaming jobs match the equivalent batch query regardless of batching or restarts."""

import os
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from armazem.schemas import TABLE_SCHEMAS
from armazem.sources.tables import read_tables
from armazem.storage.keyed_table import KeyedTable
from armazem.streaming import sql
from armazem.streaming.api import ContinuousLanding, FailureAlerts, Outages
from armazem.streaming.job import BATCH_BYTES_SETTING
from armazem.streaming.postal import FreshLookups, PostalLookup
from armazem.streaming.sales import (
    CustomerTotals,
    DailyProductRevenue,
    DistinctSales,
    EnrichedSales,
    HourlyUploads,
)
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_row_counts, write_tables

TABLE_ROWS = generate_edge_case_tables(seed=11)


def split_into_batches(rows, num_batches):
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def get_sorted_rows(table, column):
    return sorted(
        TABLE_ROWS[table], key=lambda row: row[list(TABLE_SCHEMAS[table]).index(column)]
    )


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a batch's output was written."""
    last_batch_id = max(
        int(file.name)
        for file in (job_dir / "checkpoint/commits").glob("[0-9]*")
        if file.name.isdigit()
    )
    for file in (job_dir / "checkpoint/commits").iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (ContinuousLanding, sql.ROUTED_CALLS),
        (FailureAlerts, sql.SLIDING_FAILURE_ALERTS),
        (Outages, sql.OUTAGE_SESSIONS),
        (PostalLookup, sql.POSTAL_LOOKUP),
        (CustomerTotals, sql.CORRECTED_CUSTOMER_TOTALS),
        (DailyProductRevenue, sql.ON_TIME_DAILY_TOTALS),
        (DistinctSales, sql.DISTINCT_SALES),
        (HourlyUploads, sql.HOURLY_UPLOADS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_with_out_of_order_input_and_batch_replay(
    spark, tmp_path, kind, expected
):
    [table] = kind.inputs
    for batch_index, batch in enumerate(
        split_into_batches(
            Random(1).sample(TABLE_ROWS[table], len(TABLE_ROWS[table])), 3
        )
    ):
        source_dir = write_tables(tmp_path / "feed", **{table: batch})
        job = kind(spark, f"{tmp_path}/job")
        job.catch_up(source_dir)
        assert_matches_sql(job.result(), expected, source_dir)
        if batch_index == 1:
            delete_last_commit(tmp_path / "job")


@pytest.mark.parametrize(
    ("kind", "expected", "second_table"),
    [
        (CustomerTotals, sql.CORRECTED_CUSTOMER_TOTALS, "versions"),
        (FailureAlerts, sql.SLIDING_FAILURE_ALERTS, "counts"),
    ],
    ids=["CustomerTotals", "FailureAlerts"],
)
def test_recovers_from_crash_between_table_commits(
    spark, tmp_path, monkeypatch, kind, expected, second_table
):
    [table], original_commit = kind.inputs, KeyedTable.commit
    first_batch, second_batch = split_into_batches(TABLE_ROWS[table], 2)
    job = kind(spark, f"{tmp_path}/job")
    job.catch_up(write_tables(tmp_path / "feed", **{table: first_batch}))
    source_dir = write_tables(tmp_path / "feed", **{table: second_batch})

    def crash_at_second_table(keyed_table, *args):
        return (
            1 / 0
            if keyed_table.path.endswith(second_table)
            else original_commit(keyed_table, *args)
        )

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "commit", crash_at_second_table)
        with pytest.raises(StreamingQueryException):
            job.catch_up(source_dir)
    job.catch_up(source_dir)
    assert_matches_sql(job.result(), expected, source_dir)


def test_deduplicates_records_across_restarts(spark, tmp_path):
    for batch_index, batch in enumerate(
        split_into_batches(get_sorted_rows("vendas", "uploaded_at"), 3)
    ):
        duplicates = [
            (*row[:-1], batch[-1][-1])
            for row in get_sorted_rows("vendas", "uploaded_at")[:5]
        ]
        source_dir = write_tables(tmp_path / "feed", vendas=batch + duplicates)
        job = DistinctSales(spark, f"{tmp_path}/job")
        job.catch_up(source_dir)
        if batch_index == 1:
            delete_last_commit(tmp_path / "job")
    assert_matches_sql(job.result(), sql.DISTINCT_SALES, source_dir)


def test_backlog_uses_bounded_batches_and_keeps_earliest_upload_time(
    spark, tmp_path, configure
):
    configure({BATCH_BYTES_SETTING: "1"})
    for day in (9, 1, 5, 1):
        source_dir = write_tables(
            tmp_path / "feed", vendas=[{"id": 1, "uploaded_at": f"2025-11-0{day}"}]
        )
    result_df = DistinctSales(spark, f"{tmp_path}/job").catch_up(source_dir)
    assert collect_row_counts(result_df, "id", "first_uploaded_at") == {
        (1, datetime(2025, 11, 1)): 1
    }
    assert len(list(tmp_path.glob("job/records/batch=*"))) == 4
    assert spark.read.parquet(f"{tmp_path}/job/records").count() == 1


def test_hourly_uploads_include_late_sales_while_polling(spark, tmp_path):
    source_dir = write_tables(tmp_path / "feed", vendas=[])
    job = HourlyUploads(spark, f"{tmp_path}/job")
    for month in (1, 6, 7, 1):
        write_tables(
            tmp_path / "feed",
            vendas=[{"valor": 5, "uploaded_at": f"2025-0{month}-01T10:30"}],
        )
    query = job.start(source_dir, every="100 milliseconds", maxFilesPerTrigger="1")
    query.processAllAvailable()
    query.stop()
    assert {row.hour_start.month: row[1:3] for row in job.result().collect()} == {
        1: (2, 10),
        6: (1, 5),
        7: (1, 5),
    }


def test_hourly_uploads_do_not_double_count_replayed_batch(spark, tmp_path):
    job = HourlyUploads(spark, f"{tmp_path}/job")
    for batch in split_into_batches(get_sorted_rows("vendas", "uploaded_at"), 2):
        source_dir = write_tables(tmp_path / "feed", vendas=batch)
        assert_matches_sql(job.catch_up(source_dir), sql.HOURLY_UPLOADS, source_dir)
        delete_last_commit(tmp_path / "job")


def test_enriched_sales_are_appended_once_across_restarts(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "feed",
        clientes=TABLE_ROWS["clientes"],
        cep_snapshots=TABLE_ROWS["cep_snapshots"],
    )
    for batch in split_into_batches(TABLE_ROWS["vendas"], 2):
        job = EnrichedSales(
            *read_tables(spark, source_dir, "clientes", "cep_snapshots"),
            f"{tmp_path}/job",
        )
        job.catch_up(write_tables(tmp_path / "feed", vendas=batch))
        delete_last_commit(tmp_path / "job")
    assert_matches_sql(job.result(), sql.ENRICHED_SALES, source_dir)


@pytest.mark.parametrize("ahead", FreshLookups.inputs)
def test_join_handles_either_stream_leading_without_state_operators(
    spark, tmp_path, ahead
):
    [behind] = set(FreshLookups.inputs) - {ahead}
    time_columns = {"vendas": "uploaded_at", "cep_snapshots": "fetched_at"}
    leading_rows, lagging_rows = (
        get_sorted_rows(table, time_columns[table]) for table in (ahead, behind)
    )
    for leading_batch, lagging_batch in zip(
        [leading_rows[:-3], [], leading_rows[-3:]], split_into_batches(lagging_rows, 3)
    ):
        source_dir = write_tables(
            tmp_path / "feed", **{ahead: leading_batch, behind: lagging_batch}
        )
        job = FreshLookups(spark, f"{tmp_path}/job")
        query = job.start(source_dir)
        query.awaitTermination()
    assert_matches_sql(job.result(), sql.FRESH_LOOKUPS, source_dir)
    assert not query.lastProgress.stateOperators


def test_late_sales_and_lookups_are_joined_exactly_once(spark, tmp_path):
    timestamps = [f"2025-01-{day:02}T10:59:00" for day in range(1, 31)]
    sales = [
        {"id": sale_id, "cep": "01234000", "uploaded_at": timestamp}
        for sale_id, timestamp in enumerate(timestamps)
    ]
    lookups = [
        {"cep": "01234000", "fetched_at": "2025-01-03T11:59:00"},
        {"cep": "22222111", "fetched_at": timestamps[-1]},
    ]
    write_tables(tmp_path / "feed", vendas=sales)
    job = FreshLookups(spark, f"{tmp_path}/job")
    job.catch_up(write_tables(tmp_path / "feed", vendas=sales, cep_snapshots=lookups))

    late_lookups = [
        {"cep": "01234000", "fetched_at": f"2025-01-{day}T11:30:00"}
        for day in ("05", "29")
    ]
    late_sale = {"id": 99, "cep": "01234000", "uploaded_at": "2025-01-03T11:00:00"}
    source_dir = write_tables(
        tmp_path / "feed", vendas=[late_sale], cep_snapshots=late_lookups
    )
    for _ in range(2):
        assert collect_row_counts(job.catch_up(source_dir), "venda_id") == {
            (2,): 2,
            (4,): 2,
            (28,): 2,
            (99,): 1,
        }
        delete_last_commit(tmp_path / "job")


def test_late_failure_merges_two_outage_sessions(spark, tmp_path):
    job = Outages(spark, f"{tmp_path}/job")

    def process_calls(minutes, status=500):
        calls = [
            (
                minute,
                "main",
                f"url-{minute % 2}",
                f"2026-01-01T10:{minute:02}",
                status,
                "{}",
            )
            for minute in minutes
        ]
        job.catch_up(write_tables(tmp_path / "feed", api_responses=calls))
        return sorted(
            (row.first_failed_at.minute, row.failures) for row in job.result().collect()
        )

    assert process_calls([1, 2, 3, 4, 12, 13, 14, 15, 30]) == [(1, 4), (12, 4)]
    assert process_calls([9], status=200) == [(1, 4), (12, 4)]
    assert process_calls([8, 4]) == [(1, 9)]


def test_daily_revenue_accounts_for_all_sales_and_catch_up_is_idempotent(
    spark, awkward, tmp_path
):
    job = DailyProductRevenue(spark, str(tmp_path))
    totals = collect_row_counts(job.catch_up(awkward, maxFilesPerTrigger="1"))
    assert job.totals.last_load() == 1
    assert collect_row_counts(job.catch_up(awkward)) == totals
    aggregated_count = sum(row.total_vendas for row in job.result().collect())
    assert (
        aggregated_count + job.set_aside().count()
        == read_tables(spark, awkward, "vendas")[0].count()
    )


def test_restored_file_is_ingested_despite_old_modification_time(spark, tmp_path):
    first_batch, restored_batch = split_into_batches(TABLE_ROWS["cep_snapshots"], 2)
    source_path = tmp_path / "feed"
    job = PostalLookup(spark, f"{tmp_path}/job")
    job.catch_up(write_tables(source_path, cep_snapshots=first_batch))
    source_dir = write_tables(source_path, cep_snapshots=restored_batch)
    os.utime(source_path / "cep_snapshots.parquet/1.parquet", (1e9, 1e9))
    assert_matches_sql(job.catch_up(source_dir), sql.POSTAL_LOOKUP, source_dir)


def test_source_dir_must_exist_and_may_contain_glob_characters(spark, tmp_path):
    job = PostalLookup(spark, f"{tmp_path}/job")
    with pytest.raises(FileNotFoundError):
        job.catch_up(f"{tmp_path}/misspelled")
    source_dir = write_tables(
        tmp_path / "shop [1] {a,b}",
        cep_snapshots=[{"cep": "01234000", "fetched_at": "2025-01-01"}],
    )
    assert job.catch_up(source_dir).count() == 1
