"""Tests for report sort order and query plans, which unordered row comparisons do not cover."""

import re
from datetime import datetime

import pytest

from armazem.registry import JOBS
from armazem.schemas import SALE_SCHEMA
from armazem.sources.tables import read_table
from tests.support import (
    collect_row_counts,
    get_final_plan,
    get_sample_dir,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("sales_by_product", "valor_total", True),
        ("sales_by_cep", "total_vendas", True),
        ("sales_by_month", "mes", False),
        ("sales_with_customer", "data_venda", True),
        ("customers_by_state", "total_clientes", True),
        ("list_cep_snapshots", "fetched_at", True),
        ("top_customers", "valor_total_gasto", True),
        ("last_run_metadata", "execution_time", True),
    ],
)
def test_reports_are_ordered_with_nulls_last(
    spark, awkward, as_if_large, name, column, descending
):
    values = [row[column] for row in JOBS[name](spark, awkward).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * values.count(None)


def test_preview_returns_ten_source_rows(spark, awkward):
    preview_df = JOBS["preview_sales"](spark, awkward)
    assert preview_df.columns == [*SALE_SCHEMA, "source", "processed_at"]
    assert collect_row_counts(preview_df, "source", "processed_at") == {
        ("vendas", "2026-02-01T00:00:00"): 10
    }
    assert collect_row_counts(preview_df, *SALE_SCHEMA) <= collect_row_counts(
        read_table(spark, awkward, "vendas"), *SALE_SCHEMA
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_by_product", {"produto", "valor"}),
        ("sales_by_month", {"data_venda", "valor"}),
        ("top_customers", {"id", "cliente_id", "valor", "nome", "email", "cidade"}),
        (
            "revenue_by_region",
            {"id", "cliente_id", "valor", "cidade", "estado", "uploaded_at"},
        ),
        ("cep_fetch_backlog", {"cep", "valor"}),
    ],
)
def test_reports_prune_unused_columns(spark, sample, name, columns):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(JOBS[name](spark, sample))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scanned_columns))) == columns


@pytest.mark.parametrize(
    "name", ["read_vendas_csv", "read_clientes_json", "read_cep_json"]
)
def test_readers_parse_once_without_shuffle_or_python_udfs(spark, sample, name):
    plan = get_final_plan(JOBS[name](spark, sample))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") <= 1


def test_compacted_table_is_parsed_in_multiple_partitions(spark):
    assert (
        JOBS["read_vendas_csv"](spark, get_sample_dir("sf0.1")).rdd.getNumPartitions()
        > 1
    )


@pytest.mark.parametrize("name", ["top_customers", "last_run_metadata"])
def test_top_n_reports_avoid_global_sort(spark, sample, name):
    assert "rangepartitioning" not in get_final_plan(JOBS[name](spark, sample))


def test_source_filter_on_unified_view_prunes_other_scans(spark, sample):
    JOBS["unified_source_view"](spark, sample)
    assert (
        get_final_plan(
            spark.sql("SELECT * FROM unified_sources WHERE source = 'api_cep'")
        ).count("FileScan")
        == 1
    )


def test_permanently_stopped_job_triggers_missed_run_alert(spark, tmp_path):
    start_hours = [("stopped", 0), ("stopped", 4), ("alive", 20), ("alive", 22)]
    runs = [
        {"job_name": name, "started_on": f"2025-12-31T{hour:02}:05"}
        for name, hour in start_hours
    ]
    assert collect_row_counts(
        JOBS["missed_run_alerts"](
            spark, write_tables(tmp_path, job_runs=runs), "2026-01-01T01:59:00"
        )
    ) == {
        ("stopped", datetime(2025, 12, 31, 2), datetime(2025, 12, 31, 4), 1): 1,
        ("stopped", datetime(2025, 12, 31, 6), None, 9): 1,
    }
