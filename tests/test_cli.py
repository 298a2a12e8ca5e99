import pytest

from armazem.catalog.database import generate_unique_database_name
from armazem.cli import main
from armazem.registry import JOBS
from tests.shop import RAW_FILES, RESPONSES
from tests.support import write_files, write_tables


@pytest.fixture
def output_of(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_raw_files_to_saved_report(output_of, tmp_path):
    write_files(tmp_path / "raw", RAW_FILES)
    write_tables(tmp_path, api_responses=RESPONSES)
    database_args = ["--database", generate_unique_database_name()]
    job_args = [
        "--job-name",
        "nightly",
        "--raw-root",
        tmp_path / "raw",
        "--processed-root",
        tmp_path / "lake",
        *database_args,
    ]

    response_args = ["--responses", tmp_path / "api_responses.parquet"]
    chain_output = output_of(
        "chain", *job_args, *response_args, "--run-time", "2020-01-01T00:00:00"
    )
    assert (
        "vendas: LOADED, 4 good, 1 bad" in chain_output
        and "api_cep: LOADED, 3 good" in chain_output
    )
    query_args = [
        "--query",
        "SELECT sum(valor) AS total FROM consolidated_vendas",
        "--results-root",
        tmp_path,
    ]
    assert "119.75" in output_of("sql", *database_args, *query_args, "--format", "csv")
    [execution_id] = {file.parent.name for file in tmp_path.glob("results/*/*.csv")}
    assert execution_id in output_of("results", "--results-root", tmp_path)
    assert "119.75" in output_of(
        "results", "--results-root", tmp_path, "--execution-id", execution_id
    )

    output_of("consolidate", *job_args, "--keep-history")
    assert "partitions: 2020-01-01T00:00:00, 20" in output_of("tables", *database_args)
    expire_output = output_of(
        "expire",
        "--dataset",
        tmp_path / "lake/consolidated/vendas",
        "--archive",
        tmp_path / "old",
    )
    assert expire_output == "expired 2020-01-01T00:00:00\n"
    output_of("drop", *database_args, "--table", "metadata")
    assert "metadata" not in output_of("tables", *database_args)


def test_run_accepts_job_parameters_as_options(spark, output_of, awkward, tmp_path):
    output_of("run", "top_customers", awkward, "--count", 2, "--save", tmp_path / "top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 2


def test_restored_backup_produces_same_report(output_of, awkward, tmp_path):
    output_of("run", "back_up_tables", awkward, "--out-dir", tmp_path / "backup")
    output_of(
        "restore",
        "--backup-root",
        tmp_path / "backup",
        "--data-dir",
        tmp_path / "restored",
    )
    assert output_of("run", "top_customers", tmp_path / "restored") == output_of(
        "run", "top_customers", awkward
    )


def test_stream_processes_available_input(output_of, awkward, tmp_path):
    assert "01234000" in output_of(
        "stream", "postal-lookup", "--data-dir", awkward, "--out-dir", tmp_path
    )


def test_list_shows_every_job_with_description(output_of):
    described_jobs = {
        line.split()[0]
        for line in output_of("list").splitlines()
        if len(line.split()) > 3
    }
    assert described_jobs == JOBS.keys()


def test_consolidate_exits_on_missing_required_option(output_of, tmp_path):
    with pytest.raises(SystemExit):
        output_of(
            "consolidate",
            "--job-name",
            "nightly",
            "--raw-root",
            tmp_path,
            "--processed-root",
            tmp_path,
        )
