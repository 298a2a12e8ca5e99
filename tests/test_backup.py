from datetime import date

import pyarrow.parquet as pq
import pytest

from armazem.jobs.backup import (
    INGESTION_TIME_COLUMNS,
    Backup,
    BackupMismatchError,
    back_up_tables,
    compute_monthly_checksums,
)
from armazem.schemas import TABLE_SCHEMAS
from armazem.sources.tables import read_table
from armazem.storage import datasets
from tests.support import create_arrow_table, collect_row_counts, create_df

JANUARY, FEBRUARY = (
    {"id": month, "uploaded_at": f"2025-0{month}-10"} for month in (1, 2)
)


def test_restored_tables_match_source(spark, awkward, tmp_path):
    back_up_tables(spark, awkward, str(tmp_path))
    backup = Backup(spark, str(tmp_path))
    for table in INGESTION_TIME_COLUMNS:
        assert collect_row_counts(backup.restore(table)) == collect_row_counts(
            read_table(spark, awkward, table)
        )
    assert backup.damaged_months().isEmpty()


def test_incremental_backup_copies_only_changed_months_and_preserves_earlier_generations(
    spark, tmp_path
):
    backup = Backup(spark, str(tmp_path))
    for sales in ([JANUARY, FEBRUARY], [JANUARY, FEBRUARY, FEBRUARY]):
        backup.take({"vendas": create_df(spark, "vendas", sales)})
    assert collect_row_counts(backup.manifest(), "mes", "held_by") == {
        (date(2025, 1, 1), 1): 1,
        (date(2025, 2, 1), 2): 1,
    }
    assert collect_row_counts(backup.restore("vendas"), "id") == {(1,): 1, (2,): 2}
    assert collect_row_counts(backup.restore("vendas", generation=1), "id") == {
        (1,): 1,
        (2,): 1,
    }


def test_detects_corrupted_month_partition(spark, tmp_path):
    backup = Backup(spark, str(tmp_path))
    backup.take({"vendas": create_df(spark, "vendas", [JANUARY, FEBRUARY])})
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS["vendas"], [JANUARY]),
        tmp_path / "vendas/generation=1/mes=2025-01-01/x.parquet",
    )
    assert collect_row_counts(backup.damaged_months(), "table_name", "mes") == {
        ("vendas", date(2025, 1, 1)): 1
    }
    with pytest.raises(BackupMismatchError, match="vendas 2025-01-01"):
        backup.restore_into(f"{tmp_path}/restored")
    with pytest.raises(FileNotFoundError):
        backup.restore_into(f"{tmp_path}/restored", generation=2)


def test_backup_is_not_committed_when_copy_differs_from_source(
    spark, tmp_path, monkeypatch
):
    backup = Backup(spark, str(tmp_path))
    sales_df = create_df(spark, "vendas", [JANUARY] * 2)
    original_store = datasets.store
    with monkeypatch.context() as patch:
        patch.setattr(
            datasets,
            "store",
            lambda df, *args, **kwargs: original_store(df.limit(1), *args, **kwargs),
        )
        with pytest.raises(BackupMismatchError):
            backup.take({"vendas": sales_df})
    assert backup.last_generation() == 0
    assert backup.take({"vendas": sales_df}) == 1
    assert backup.restore("vendas").count() == 2


def test_checksum_changes_when_value_moves_between_columns(spark):
    schema = {"mes": "date", "cidade": "string", "estado": "string"}
    city_df, state_df = (
        create_df(spark, schema, [("2025-01-01", *location)])
        for location in [("QA", None), (None, "QA")]
    )
    assert (
        compute_monthly_checksums(city_df).first().checksum
        != compute_monthly_checksums(state_df).first().checksum
    )
