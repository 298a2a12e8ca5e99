"""Recover a processed area from retained data: roll back runs and replay quarantined sales."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.database import Database, generate_unique_database_name
from armazem.catalog.processed import refresh_processed
from armazem.jobs.consolidation import DEFAULT_JOB_NAME, Consolidation, JobConfig
from armazem.operators.joins import null_safe_anti_join
from armazem.schemas import FILE_KEY, SALE_SCHEMA, SALES, SOURCES, Source
from armazem.session import run_concurrently
from armazem.sources.records import cast_records, parse_untyped_records
from armazem.sources.tables import DEFAULT_RUN_TIME
from armazem.sources.undeclared import with_undeclared_fields
from armazem.storage import datasets, folders
from armazem.storage.processed_area import (
    PARTITION_COLUMN,
    ProcessedArea,
    stored_fields,
)

_LINE_KEY = [*FILE_KEY, "line_no", PARTITION_COLUMN]


def _restore_dataset(area: ProcessedArea, source: Source, newest: str | None) -> None:
    """Restore a dataset to the state when ``newest`` was its latest partition. ``None`` restores an empty dataset."""
    spark = area.spark
    path = area.dataset_path(source)
    if area.newest_partition(source) == newest:
        return
    restored = datasets.empty(spark, stored_fields(source))
    if newest:
        versions = [
            folders.current(spark, path),
            *folders.list_previous_versions(spark, path),
        ]
        version_path = next(
            (
                version
                for version in versions
                if newest
                in folders.list_partition_values(spark, version, PARTITION_COLUMN)
            ),
            None,
        )
        if not version_path:
            raise LookupError(f"no version of {path} with the run of {newest} is kept")
        restored = datasets.read(spark, version_path, stored_fields(source)).filter(
            F.col(PARTITION_COLUMN) <= newest
        )
    datasets.replace(restored, path, PARTITION_COLUMN, rebalance=False)


def roll_back(area: ProcessedArea, run_time: str, database: Database) -> None:
    """Restore every dataset to its state after the given run and refresh the registered tables.

    Rows are copied from retained versions. The replaced version is also retained, so a rolled-back run can be
    restored the same way. Raw files, metadata and quarantine are not modified. This operation is idempotent.
    """
    if area.has_bookmark():
        raise ValueError(
            f"{area.root} is filled incrementally; its bookmark would skip the files of undone runs"
        )
    partition_by_source = dict(
        area.source_log()
        .filter(F.col(PARTITION_COLUMN) == run_time)
        .select("source", "newest_partition")
        .collect()
    )
    if not partition_by_source or None in partition_by_source.values():
        raise LookupError(
            f"{area.root} has no record of what it held after a run of {run_time}"
        )
    run_concurrently(
        area.spark,
        *[
            partial(
                _restore_dataset, area, source, partition_by_source[source.name] or None
            )
            for source in SOURCES
        ],
    )
    refresh_processed(database)


def _repair_field(name: Column, text: Column) -> Column:
    amount = F.regexp_replace(text, r"^R\$ ", "")
    iso_date = F.regexp_replace(text, r"^(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return (
        F.when(name == "valor", amount)
        .when(name == "data_venda", iso_date)
        .otherwise(text)
    )


def _read_recovered_sales(area: ProcessedArea) -> DataFrame:
    """Read recovered sales. Only these have a non-null ``reason``, so Parquet statistics prune all other files."""
    return area.stored(area.dataset_path(SALES), SALES).filter("reason IS NOT NULL")


def replay_sales(area: ProcessedArea) -> None:
    """Move quarantined lines to the sales dataset if valid after stripping ``R$ `` and converting dates to ISO format.

    Each line goes to the partition of the run that quarantined it, unless that run was since replaced or rolled back.
    Lines keep their source file and line number, which are used to deduplicate repeated or interrupted replays.
    """
    spark = area.spark
    sales_path = area.dataset_path(SALES)
    quarantine_path = area.quarantine_path(SALES)
    loaded_runs = (
        area.source_log()
        .filter((F.col("source") == SALES.name) & (F.col("state") == "LOADED"))
        .select(PARTITION_COLUMN)
    )
    current_partitions = folders.list_partition_values(
        spark, folders.current(spark, sales_path), PARTITION_COLUMN
    )
    quarantined = area.stored(quarantine_path, SALES)
    replayable = null_safe_anti_join(
        quarantined,
        loaded_runs.filter(~F.col(PARTITION_COLUMN).isin(current_partitions)),
        [PARTITION_COLUMN],
    )
    untyped = parse_untyped_records(
        SALES,
        replayable.withColumnRenamed("reason", "was"),
        keep=["was", "source", PARTITION_COLUMN],
    )
    typed = cast_records(
        SALES, untyped.withColumn("texts", F.zip_with("names", "texts", _repair_field))
    )
    recovered = with_undeclared_fields(
        SALES, typed.filter("reason IS NULL")
    ).withColumns({"reason": F.col("was"), "header": F.col("names")})
    recovered = datasets.materialize(
        recovered.select(*stored_fields(SALES)), "mended-sales"
    )
    if not recovered.isEmpty():
        datasets.append(
            null_safe_anti_join(recovered, _read_recovered_sales(area), _LINE_KEY),
            sales_path,
            PARTITION_COLUMN,
        )
        datasets.replace(
            null_safe_anti_join(quarantined, recovered, _LINE_KEY),
            quarantine_path,
            PARTITION_COLUMN,
        )


def get_replay_outcomes(area: ProcessedArea) -> DataFrame:
    """Return the outcome of every sales line ever quarantined: ``recovered`` (with its values) or ``still_bad``."""
    recovered = _read_recovered_sales(area).selectExpr(
        "file_id", "line_no", "'recovered' AS outcome", *SALE_SCHEMA
    )
    quarantined = area.stored(area.quarantine_path(SALES), SALES).selectExpr(
        "file_id", "line_no", "'still_bad' AS outcome"
    )
    return recovered.unionByName(quarantined, allowMissingColumns=True)


def replay_quarantined_sales(
    spark: SparkSession,
    raw_root: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Replay quarantined sales lines with format fixes and return the outcome for each line.

    ``out_dir`` is the processed area. If it has no consolidated data yet, the raw sales are consolidated first.
    """
    root = out_dir or folders.work_folder(spark, "processed")
    database = database or generate_unique_database_name()
    job = Consolidation(spark, JobConfig(DEFAULT_JOB_NAME, raw_root, root, database))
    area = job.processed
    if not area.exists() and not folders.exists(spark, area.quarantine_path(SALES)):
        job.write_source(
            SALES, job.raw.entries(SALES), DEFAULT_RUN_TIME, keep_history=False
        )
    replay_sales(area)
    refresh_processed(Database(spark, database))
    return get_replay_outcomes(area)
