"""Data lake maintenance: partition retention and small-file compaction."""

import logging
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.times import format_midnight_timestamp
from armazem.schemas import (
    FILE_KEY,
    POSTAL,
    RAW_FILE_SCHEMA,
    SALE_SCHEMA,
    Fields,
    to_ddl,
)
from armazem.sources.raw_area import RawArea
from armazem.sources.tables import read_table, table_path
from armazem.storage import datasets, folders
from armazem.storage.processed_area import PARTITION_COLUMN

log = logging.getLogger(__name__)

RETENTION_DAYS = 30
EXPIRY_LOG_FIELDS: Fields = {
    "dataset": "string",
    PARTITION_COLUMN: "string",
    "expired_on": "date",
    "archived_at": "string",
}


def expire_partitions(
    spark: SparkSession,
    path: str,
    archive_root: str,
    days: int = RETENTION_DAYS,
    today: date | None = None,
) -> list[str]:
    """Archive a dataset's partitions older than ``days`` days and return their run times.

    ``today`` defaults to the date of the latest partition. Only folder names are inspected; no rows are read
    or rewritten. Expired partitions are moved intact to ``archive_root``, on the same file system, and recorded
    in ``<archive_root>/log``, so they can be restored if the retention policy was wrong.
    """
    run_dates = {
        run_time: datetime.fromisoformat(run_time).date()
        for run_time in folders.list_partition_values(spark, path, PARTITION_COLUMN)
    }
    today = today or max(run_dates.values(), default=None)
    expired = [
        run_time
        for run_time, run_date in run_dates.items()
        if today - run_date > timedelta(days)
    ]
    if not expired:
        return []

    archive_path = f"{archive_root}/{today}-{uuid4().hex[:8]}"
    targets = {
        run_time: folders.partition_folder(archive_path, PARTITION_COLUMN, run_time)
        for run_time in expired
    }
    log_entries = [
        (path, run_time, today, target) for run_time, target in targets.items()
    ]
    datasets.append(
        datasets.create_literal_df(spark, log_entries, EXPIRY_LOG_FIELDS),
        f"{archive_root}/log",
    )
    folders.make_dirs(spark, archive_path)
    for run_time, target in targets.items():
        folders.move(
            spark, folders.partition_folder(path, PARTITION_COLUMN, run_time), target
        )
    log.info(
        "%d partitions of %s expired, from %s to %s",
        len(expired),
        path,
        expired[0],
        expired[-1],
    )
    return expired


def compact_files(files: DataFrame, path: str) -> None:
    """Compact raw files into a table with a few large files per upload day, skipping files already compacted."""
    with_upload_day = files.withColumn("upload_day", F.col("uploaded_at").cast("date"))
    datasets.append_new(
        with_upload_day, path, ["upload_day", *FILE_KEY], partition_by="upload_day"
    )


def build_compaction_report(spark: SparkSession, path: str) -> DataFrame:
    """Return document statistics and the data file count for each upload day of a compacted table."""
    compacted = spark.read.schema(
        to_ddl(RAW_FILE_SCHEMA | {"upload_day": "date"})
    ).parquet(path)
    sizes = compacted.selectExpr(
        "upload_day",
        "file_name",
        "octet_length(file_text) AS size",
        "_metadata.file_path",
    )
    return sizes.groupBy("upload_day").agg(
        F.count("*").alias("documents"),
        F.count_distinct("file_name").alias("distinct_names"),
        F.sum("size").alias("text_bytes"),
        F.count_distinct("file_path").alias("packed_files"),
    )


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write sales partitioned by upload day, apply the retention policy and return the retained rows."""
    root = out_dir or folders.work_folder(spark, "retention")
    history_path = f"{root}/vendas_by_day"
    upload_day = format_midnight_timestamp(F.col("uploaded_at").cast("date")).alias(
        PARTITION_COLUMN
    )
    datasets.replace(
        read_table(spark, data_dir, "vendas").select(*SALE_SCHEMA, upload_day),
        history_path,
        PARTITION_COLUMN,
    )
    expire_partitions(spark, history_path, f"{root}/expired", days)
    return datasets.read(
        spark, history_path, SALE_SCHEMA | {PARTITION_COLUMN: "string"}
    )


def compact_landing_files(
    spark: SparkSession, raw_root: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the landed postal files by day and return a compaction report.

    ``out_dir`` can then be used as the raw area's root for compacted tables. The original files are left in place.
    """
    path = table_path(
        out_dir or folders.work_folder(spark, "packed"), POSTAL.packed_table
    )
    compacted = (
        datasets.read(spark, path, RAW_FILE_SCHEMA)
        if folders.exists(spark, path)
        else None
    )
    compact_files(RawArea(spark, raw_root).files(POSTAL, without=compacted), path)
    return build_compaction_report(spark, path)
