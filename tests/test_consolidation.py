"""Tests for the consolidation job on directories of raw CSV and JSON files."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError

from armazem.catalog.database import Database, generate_unique_database_name
from armazem.catalog.processed import register_processed
from armazem.jobs.bookmark import Bookmark
from armazem.jobs.consolidation import (
    UNDECLARED_FIELDS_SQL,
    Consolidation,
    JobConfig,
    SourceOutcome,
    audit_counts,
    compute_stored_totals,
)
from armazem.jobs.end_to_end import run_pipeline
from armazem.jobs.recovery import replay_quarantined_sales, replay_sales, roll_back
from armazem.jobs.upkeep import compact_landing_files
from armazem.monitoring.metadata import last_run_metadata
from armazem.plans.customers import (
    customers_by_state,
    sales_with_customer,
    top_customers,
)
from armazem.plans.locations import list_cep_snapshots, sales_with_location
from armazem.plans.sales import (
    preview_sales,
    sales_by_cep,
    sales_by_month,
    sales_by_product,
)
from armazem.schemas import SALES
from armazem.storage import datasets, folders
from tests.shop import CUSTOMERS_JSON, RAW_FILES, RESPONSES, SALES_CSV
from tests.support import collect_row_counts, create_df, write_files

FIRST = "2026-02-01T00:00:00"
SECOND = "2026-02-01T02:00:00"
THIRD = "2026-02-01T04:00:00.250000"


@pytest.fixture
def config(tmp_path):
    write_files(tmp_path / "raw", RAW_FILES)
    return JobConfig(
        "nightly",
        f"{tmp_path}/raw",
        f"{tmp_path}/processed",
        generate_unique_database_name(),
    )


def stored(job):
    return {
        (row.source, row.processed_at): row.row_count
        for row in compute_stored_totals(job.processed).collect()
    }


def expected_source_counts(run_time):
    return {
        ("vendas", run_time): 4,
        ("clientes", run_time): 3,
        ("api_cep", run_time): 1,
    }


def test_run_writes_timestamped_partitions_quarantines_bad_records_and_logs_metadata(
    spark, config, tmp_path
):
    job = Consolidation(spark, config)
    assert job.run(FIRST).sources["vendas"] == SourceOutcome("LOADED", 4, 1)
    for dataset in ("vendas", "clientes", "cep"):
        assert list(
            tmp_path.glob(
                f"processed/consolidated/{dataset}/processed_at=2026-02-01T00%3A00%3A00/*.parquet"
            )
        )
    assert stored(job) == expected_source_counts(FIRST)
    assert collect_row_counts(job.processed.metadata()) == {
        ("nightly", FIRST, 4, 3, 1, "SUCCESS"): 1
    }
    quarantined_df = spark.read.parquet(job.processed.quarantine_path(SALES))
    assert collect_row_counts(quarantined_df, "file_name", "line_no", "reason") == {
        ("january.csv", 6, "bad_value"): 1
    }


def test_small_raw_files_are_compacted_into_one_parquet_file(spark, config, tmp_path):
    write_files(tmp_path / "raw", {f"api_data/{i}.json": "{}" for i in range(100)})
    assert (
        Consolidation(spark, config).run(FIRST).sources["api_cep"].good_records == 101
    )
    assert len(list(tmp_path.glob("processed/consolidated/cep/*/*.parquet"))) == 1


def test_standard_reports_read_consolidated_output(spark, config):
    Consolidation(spark, config).run(FIRST)

    def run_report(job, *columns):
        return [
            tuple(row)
            for row in job(spark, config.processed_root)
            .select(*columns or "*")
            .collect()
        ]

    assert set(run_report(preview_sales, "source", "processed_at")) == {
        ("vendas", FIRST)
    }
    assert run_report(sales_by_product) == [
        ("Regador", 2, 100, 50.0),
        ("Vaso", 1, 12.5, 12.5),
        ("Pá", 1, 7.25, 7.25),
    ]
    assert run_report(sales_by_cep) == [
        ("01234000", 2, 100),
        ("1234000", 1, 7.25),
        ("22222111", 1, 12.5),
    ]
    assert run_report(sales_by_month) == [
        (date(2024, 1, 1), 2, 52.5),
        (date(2024, 2, 1), 2, 67.25),
    ]
    assert run_report(sales_with_customer, "cliente_nome") == [
        (None,),
        ("Iara Luz",),
        ("Téo Reis",),
        ("Iara Luz",),
    ]
    assert run_report(customers_by_state) == [("QA", 2), ("ZK", 1)]
    assert run_report(list_cep_snapshots) == [
        ("01234000", "São Brás", "QA", "Rua A", datetime(2024, 1, 1, 8))
    ]
    assert sorted(run_report(sales_with_location, "valor", "endereco_completo")) == [
        (40, "Rua A"),
        (60, "Rua A"),
    ]
    assert run_report(last_run_metadata) == [("nightly", FIRST, 4, 3, 1, "SUCCESS")]
    assert run_report(top_customers, "nome", "total_compras", "valor_total_gasto") == [
        ("Iara Luz", 2, Decimal("100.00")),
        ("Téo Reis", 1, Decimal("12.50")),
        ("Noé Paz", 0, None),
    ]


@pytest.mark.parametrize(
    "parameter", ["job_name", "raw_root", "processed_root", "database"]
)
def test_every_parameter_is_required(config, parameter):
    with pytest.raises(ValueError, match=parameter):
        replace(config, **{parameter: ""})


@pytest.mark.parametrize(
    "run_time",
    ["2026-02-01", "2026-02-01 00:00:00", "2026-02-01T00:00:00+01:00", "../x"],
)
def test_run_time_must_be_lexicographically_sortable(spark, config, run_time):
    with pytest.raises(ValueError):
        Consolidation(spark, config).run(run_time)


def test_dataset_is_overwritten_only_when_source_has_valid_records(
    spark, config, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    Consolidation(spark, config).run(FIRST)
    # The customer file is intentionally truncated.
    write_files(
        tmp_path / "later",
        {"vendas/one.csv": "id\n1\n", "clientes/cut.json": CUSTOMERS_JSON[:50]},
    )
    job = Consolidation(spark, replace(config, raw_root=f"{tmp_path}/later"))
    states = [outcome.state for outcome in job.run(SECOND).sources.values()]
    assert states == ["LOADED", "ALL_BAD", "MISSING"]
    assert stored(job) == {
        ("vendas", SECOND): 1,
        ("clientes", FIRST): 3,
        ("api_cep", FIRST): 1,
    }
    assert collect_row_counts(
        job.processed.metadata().drop("job_name", "status")
    ) == Counter([(FIRST, 4, 3, 1), (SECOND, 1, 0, 0)])


def test_empty_run_logs_source_states_but_writes_no_metadata(spark, config, tmp_path):
    (tmp_path / "bare" / "vendas").mkdir(parents=True)
    job = Consolidation(spark, replace(config, raw_root=f"{tmp_path}/bare"))
    job.run(FIRST)
    assert job.processed.metadata().isEmpty()
    states = dict(job.processed.source_log().select("source", "state").collect())
    assert states == {"vendas": "EMPTY", "clientes": "MISSING", "api_cep": "MISSING"}


def test_unreadable_source_fails_pipeline_before_metadata_write_or_registration(
    spark, config, tmp_path
):
    write_files(
        tmp_path / "raw",
        {"clientes_files.parquet/broken.parquet": "made-up text that is not Parquet"},
    )
    with pytest.raises(Py4JJavaError):
        run_pipeline(config, create_df(spark, "api_responses", RESPONSES), FIRST)
    assert Consolidation(spark, config).processed.metadata().isEmpty()
    assert not spark.catalog.databaseExists(config.database)


def test_keep_history_retains_all_runs_without_duplicating_reruns(spark, config):
    job = Consolidation(spark, config)
    for run_time in (FIRST, THIRD, THIRD):
        job.run(run_time, keep_history=True)
    assert stored(job) == expected_source_counts(FIRST) | expected_source_counts(THIRD)
    assert job.processed.metadata().count() == 2


def test_registered_tables_are_refreshed_by_later_runs(spark, config):
    job = Consolidation(spark, config)
    job.run(FIRST)
    database = register_processed(job.processed, config.database)
    assert database.table("metadata").count() == 1
    job.run(SECOND)
    assert database.partitions("consolidated_vendas") == [SECOND]
    assert (
        database.table("consolidated_vendas").count(),
        database.table("metadata").count(),
    ) == (4, 2)


def test_bookmark_processes_each_file_once_even_with_old_mtime(spark, config, tmp_path):
    first_result = Consolidation(spark, config).run_incremental(FIRST)
    write_files(tmp_path / "raw", {"vendas/restored/january.csv": SALES_CSV})
    os.utime(tmp_path / "raw/vendas/restored/january.csv", (1e9, 1e9))
    job = Consolidation(spark, config)
    assert job.run_incremental(FIRST) == first_result
    job.run_incremental(SECOND)
    job.run_incremental(THIRD)
    assert stored(job) == expected_source_counts(FIRST) | {("vendas", SECOND): 4}
    assert job.processed.metadata().count() == 2


@pytest.mark.parametrize("retry_time", [FIRST, SECOND])
@pytest.mark.parametrize(
    "failing", [(Consolidation, "_append_metadata"), (Bookmark, "finish")]
)
def test_retry_completes_interrupted_run_exactly_once(
    spark, config, monkeypatch, failing, retry_time
):
    with monkeypatch.context() as patch:
        patch.setattr(*failing, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            Consolidation(spark, config).run_incremental(FIRST)
    job = Consolidation(spark, config)
    job.run_incremental(retry_time)
    assert stored(job) == expected_source_counts(FIRST)
    expected_audit = {
        (FIRST, source, count, count): 1
        for (source, _), count in expected_source_counts(FIRST).items()
    }
    assert collect_row_counts(audit_counts(job.processed)) == expected_audit


@pytest.mark.parametrize(
    "kinds", list(permutations([Consolidation.run, Consolidation.run_incremental]))
)
def test_full_and_incremental_runs_cannot_share_a_target(spark, config, kinds):
    job, (initial_run, conflicting_run) = Consolidation(spark, config), kinds
    initial_run(job, FIRST)
    with pytest.raises(ValueError, match="filled"):
        conflicting_run(job, SECOND)
    assert stored(job) == expected_source_counts(FIRST)


def test_compacted_landing_files_are_not_double_counted(spark, config):
    job = Consolidation(spark, config)
    job.run_incremental(FIRST)
    compact_landing_files(spark, config.raw_root, config.raw_root)
    assert job.run_incremental(SECOND).sources["api_cep"].good_records == 0
    full_load_job = Consolidation(
        spark, replace(config, processed_root=f"{config.processed_root}-afresh")
    )
    assert full_load_job.run(SECOND).sources["api_cep"].good_records == 1


def test_pipeline_supports_incremental_reruns(spark, config):
    for run_time, responses in [(FIRST, RESPONSES[:1]), (SECOND, RESPONSES)]:
        run_pipeline(
            config,
            create_df(spark, "api_responses", responses),
            run_time,
            incremental=True,
        )
    documents_df = Database(spark, config.database).sql(
        "SELECT processed_at, cep FROM consolidated_cep"
    )
    assert collect_row_counts(documents_df) == Counter(
        [(FIRST, "01234000"), (FIRST, "22222111"), (SECOND, None)]
    )


@pytest.mark.parametrize(
    "failing_target",
    ["/incoming/processed_at", "/previous-vendas", "consolidated/vendas"],
)
def test_crash_during_overwrite_leaves_old_or_new_version_readable(
    spark, config, monkeypatch, failing_target
):
    job = Consolidation(spark, config)
    original_move = folders.move
    job.run(FIRST)

    def move_or_fail(session, path, target):
        return (
            1 / 0
            if "consolidated" in target and failing_target in target
            else original_move(session, path, target)
        )

    with monkeypatch.context() as patch:
        patch.setattr(folders, "move", move_or_fail)
        patch.setattr(datasets, "cached", None)
        with pytest.raises(ZeroDivisionError):
            job.write_source(SALES, job.raw.entries(SALES), SECOND, keep_history=False)
    expected_run_time = SECOND if failing_target == "consolidated/vendas" else FIRST
    assert collect_row_counts(job.processed.dataset(SALES), "processed_at") == {
        (expected_run_time,): 4
    }
    assert (
        register_processed(job.processed, config.database)
        .table("consolidated_vendas")
        .count()
        == 4
    )


def test_undeclared_fields_are_queryable_after_pipeline_run(spark, config, tmp_path):
    customer_json = '{"id":7, "tags": ["[a"], "Note":"[1]", "[k":"\\u007b", "none":null, "blank":"", "n":[], "n":1.50}'
    write_files(
        tmp_path / "raw",
        {
            "vendas/new.csv": "id,canal,,x\n6,loja,y,\n",
            "clientes/new.json": customer_json,
        },
    )
    run_pipeline(config, create_df(spark, "api_responses", RESPONSES), FIRST)
    database = Database(spark, config.database)
    assert collect_row_counts(
        database.sql("SELECT extra['canal'] FROM consolidated_vendas")
    ) == {("loja",): 1, (None,): 4}
    assert collect_row_counts(
        database.sql(UNDECLARED_FIELDS_SQL).drop("cep", "fetched_at")
    ) == Counter(
        [
            ("vendas", 6, "canal", "loja", None),
            ("clientes", 7, "tags", None, '["[a"]'),
            ("clientes", 7, "Note", "[1]", None),
            ("clientes", 7, "[k", "{", None),
            ("clientes", 7, "blank", "", None),
            ("clientes", 7, "n", "1.50", None),
            ("api_cep", None, "geo", None, '{"x":2.0}'),
        ]
    )


def test_run_can_be_rolled_back_and_restored(spark, config, tmp_path):
    write_files(tmp_path / "early", {"vendas/one.csv": "id,canal\n1,loja\n"})
    Consolidation(spark, replace(config, raw_root=f"{tmp_path}/early")).run(FIRST)
    job = Consolidation(spark, config)
    job.run(SECOND)
    database = register_processed(job.processed, config.database)
    for _ in range(2):
        roll_back(job.processed, FIRST, database)
    assert (
        len(folders.list_previous_versions(spark, job.processed.dataset_path(SALES)))
        == 2
    )
    assert collect_row_counts(
        database.sql("SELECT processed_at, extra['canal'] FROM consolidated_vendas")
    ) == {(FIRST, "loja"): 1}
    assert (
        database.table("consolidated_clientes").count(),
        database.table("metadata").count(),
    ) == (0, 2)
    replay_sales(job.processed)
    assert stored(job) == {("vendas", FIRST): 1}
    roll_back(job.processed, SECOND, database)
    assert stored(job) == expected_source_counts(SECOND)
    with pytest.raises(LookupError):
        roll_back(job.processed, THIRD, database)


def test_quarantine_replay_adds_repaired_records_exactly_once_after_interruption(
    spark, config, tmp_path, monkeypatch
):
    # These records are intentionally malformed; only the first can be repaired.
    write_files(
        tmp_path / "raw",
        {
            "vendas/odd.csv": "data_venda,valor,id\n31/01/2024,R$ 2.5,6\n30/02/2024,1,7\n8\n"
        },
    )
    job = Consolidation(spark, config)
    job.run(FIRST)
    with monkeypatch.context() as patch:
        patch.setattr(datasets, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay_sales(job.processed)
    for _ in range(2):
        outcomes_df = replay_quarantined_sales(
            spark, config.raw_root, config.processed_root
        )
    assert collect_row_counts(
        outcomes_df, "line_no", "outcome", "valor", "data_venda"
    ) == Counter(
        [
            (6, "recovered", 3, date(2024, 2, 11)),
            (2, "recovered", 2.5, date(2024, 1, 31)),
        ]
        + [(line_no, "still_bad", None, None) for line_no in (3, 4)]
    )
    assert stored(job) == expected_source_counts(FIRST) | {("vendas", FIRST): 6}
