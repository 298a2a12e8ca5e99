"""Register the consolidated datasets and run metadata as catalog tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from armazem.catalog.database import Database
from armazem.schemas import (
    RUN_METADATA_SCHEMA,
    SOURCES,
    AUDIT_FIELDS,
    UNDECLARED_FIELDS,
    quote_name,
    quote_text,
)
from armazem.session import run_concurrently
from armazem.sources.tables import DEFAULT_RUN_TIME, read_table, add_audit_columns
from armazem.storage import datasets, folders
from armazem.storage.processed_area import PARTITION_COLUMN, ProcessedArea, write_run

METADATA_TABLE = "metadata"


def register_processed(area: ProcessedArea, database_name: str | None) -> Database:
    """Register ``consolidated_vendas``, ``consolidated_clientes``, ``consolidated_cep`` and ``metadata``.

    A source that has not delivered yet gets an empty table, so that reports over it still run. Where runs have filled
    the area from raw files, the tables also have the undeclared fields, as ``extra`` and ``extra_nested``.
    """
    database = Database.create(area.spark, database_name, area.root)
    extra_fields = (
        UNDECLARED_FIELDS | AUDIT_FIELDS
        if folders.exists(area.spark, area.source_log_path)
        else AUDIT_FIELDS
    )
    for source in SOURCES:
        database.register(
            source.catalog_table,
            area.dataset_path(source),
            source.fields | extra_fields,
            PARTITION_COLUMN,
        )
    database.register(METADATA_TABLE, area.metadata_path, RUN_METADATA_SCHEMA)
    return database


def refresh_processed(database: Database) -> None:
    """Refresh the registered processed tables so they no longer list partitions that were replaced."""
    for table in [*(source.catalog_table for source in SOURCES), METADATA_TABLE]:
        if database.has(table):
            database.refresh(table)


def describe_table(database: Database, table: str) -> DataFrame:
    """Return one row per column with its catalog metadata, row count and null count, computed in a single scan."""
    partition_columns = database.partition_columns(table)
    stats_exprs = [
        f"""named_struct(
            'table_name', {quote_text(table)}, 'column_name', {quote_text(name)},
            'data_type', {quote_text(data_type)}, 'is_partition', {name in partition_columns},
            'row_count', count(*), 'null_count', count(*) - count({quote_name(name)}))"""
        for name, data_type in database.columns(table).items()
    ]
    return database.table(table).selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def describe_tables(database: Database) -> DataFrame:
    """Return the union of :func:`describe_table` for every table in the database."""
    return reduce(
        DataFrame.unionByName,
        [describe_table(database, table) for table in database.tables()],
    )


def catalog_processed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build a processed area from the typed history tables, then register and describe its tables."""
    area = ProcessedArea(spark, out_dir or folders.work_folder(spark, "processed"))
    write_tasks = [
        partial(
            datasets.replace,
            read_table(spark, data_dir, "run_metadata"),
            area.metadata_path,
        )
    ]
    for source in SOURCES:
        source_df = add_audit_columns(
            read_table(spark, data_dir, source.history_table), source, run_time
        )
        write_tasks.append(
            partial(
                write_run,
                source_df,
                area.dataset_path(source),
                run_time,
                keep_history=False,
            )
        )
    run_concurrently(spark, *write_tasks)
    return describe_tables(register_processed(area, database))
