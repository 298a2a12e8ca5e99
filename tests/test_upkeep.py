"""Test that jobs that modify stored tables are idempotent."""

from datetime import date

import pytest

from armazem.jobs.marts import refresh_monthly_revenue
from armazem.jobs.sql import COMPACTION_REPORT_SQL
from armazem.jobs.upkeep import compact_landing_files, expire_partitions
from armazem.jobs.upserts import UpsertTable, upsert_customers, upsert_sales
from armazem.monitoring.api import api_retry_queue
from armazem.quality.raw_input import quarantine_bad_records
from armazem.schemas import CUSTOMER_PRECEDENCE, CUSTOMERS
from armazem.sources.tables import read_table
from armazem.storage import datasets
from tests.shop import RESPONSES
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    create_df,
    build_raw_file_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [refresh_monthly_revenue, quarantine_bad_records, compact_landing_files]
)
def test_job_is_idempotent(spark, awkward, tmp_path, job):
    first_result = collect_row_counts(job(spark, awkward, str(tmp_path)))
    assert collect_row_counts(job(spark, awkward, str(tmp_path))) == first_result


def test_incremental_refresh_restates_only_affected_months(spark, tmp_path):
    def append_and_refresh(*sales):
        rows = [
            {"valor": 10, "data_venda": sale_date, "uploaded_at": uploaded_at}
            for sale_date, uploaded_at in sales
        ]
        monthly_df = refresh_monthly_revenue(
            spark, write_tables(tmp_path / "data", vendas=rows), f"{tmp_path}/out"
        )
        return {
            row.mes.month: (row.receita_total, row.added_rows, row.outcome)
            for row in monthly_df.collect()
        }

    first_result = append_and_refresh(
        ("2025-03-05", "2025-03-05"), ("2025-11-02", "2025-11-02")
    )
    assert first_result == {3: (10, 0, "unchanged"), 11: (10, 1, "new")}
    assert append_and_refresh(("2025-03-06", "2025-12-01")) == {
        3: (20, 1, "restated"),
        11: (10, 0, "unchanged"),
    }
    late_data_result = append_and_refresh(
        ("2025-03-07", "2025-12-01"), ("2025-11-03", "2025-01-01")
    )
    assert late_data_result == {3: (30, 1, "restated"), 11: (20, 1, "restated")}

    (tmp_path / "data/vendas.parquet/2.parquet").unlink()
    assert {
        month: summary[0]
        for month, summary in append_and_refresh(("2025-03-07", "2025-12-01")).items()
    } == {3: 30, 11: 10}


def test_upsert_sales_is_idempotent(spark, awkward, tmp_path):
    first_result = collect_row_counts(
        upsert_sales(spark, awkward, str(tmp_path)).drop("outcome")
    )
    rerun_df = upsert_sales(spark, awkward, str(tmp_path))
    assert collect_row_counts(rerun_df.drop("outcome")) == first_result
    assert set(collect_row_counts(rerun_df, "outcome")) == {("unchanged",)}


def test_upsert_quarantines_malformed_json_and_records_without_id(spark, tmp_path):
    # The second file is intentionally truncated.
    files = build_raw_file_rows('[{"id": 1}, {"nome": "Zé"}]', '{"id": 2')
    data_dir = write_tables(tmp_path / "data", clientes=[], clientes_files=files)
    assert collect_row_counts(
        upsert_customers(spark, data_dir, str(tmp_path)), "id", "outcome"
    ) == {(1, "inserted"): 1}
    rejected_df = UpsertTable(
        spark, str(tmp_path), CUSTOMERS, CUSTOMER_PRECEDENCE
    ).rejected()
    assert dict(rejected_df.select("reason", "raw_text").collect()) == {
        "no_id": '{"nome":"Zé"}',
        "bad_json": '{"id": 2',
    }


@pytest.mark.parametrize("data", ["sample", "awkward", "no_rows"])
def test_compaction_preserves_all_file_contents(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    report_df = compact_landing_files(spark, data_dir, str(tmp_path))
    assert_matches_sql(report_df.drop("packed_files"), COMPACTION_REPORT_SQL, data_dir)
    assert all(row.packed_files == 1 for row in report_df.collect())
    assert collect_row_counts(
        read_table(spark, str(tmp_path), "cep_files")
    ) == collect_row_counts(read_table(spark, data_dir, "cep_files"))


def test_expired_partitions_are_archived_and_logged(spark, tmp_path):
    schema = {"id": "int", "processed_at": "string"}
    path = f"{tmp_path}/rows"
    archive_dir = f"{tmp_path}/archive"
    run_times = [
        "2025-11-30T23:59:59.500000",
        "2025-12-01T00:00:00",
        "2025-12-31T22:00:00",
    ]
    datasets.replace(
        create_df(spark, schema, enumerate(run_times)), path, "processed_at"
    )
    assert [expire_partitions(spark, path, archive_dir) for _ in range(2)] == [
        run_times[:1],
        [],
    ]
    assert set(collect_row_counts(datasets.read(spark, path, schema), "id")) == {
        (1,),
        (2,),
    }
    [entry] = spark.read.parquet(f"{archive_dir}/log").collect()
    assert (
        entry.processed_at,
        collect_row_counts(spark.read.parquet(entry.archived_at)),
    ) == (run_times[0], {(0,): 1})
    assert (
        expire_partitions(spark, path, archive_dir, today=date(2026, 1, 1))
        == run_times[1:2]
    )


def test_retry_queue_is_overwritten_on_rerun(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", api_responses=RESPONSES)
    assert collect_row_counts(
        api_retry_queue(spark, data_dir, str(tmp_path)), "open_failures", "last_status"
    ) == {(3, None): 1}
    write_tables(
        tmp_path / "data",
        api_responses=[(6, "other", RESPONSES[0][2], "2025-03-10", 200, "{}")],
    )
    assert api_retry_queue(spark, data_dir, str(tmp_path)).isEmpty()
