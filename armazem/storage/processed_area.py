"""Storage layout of the processed area, written by consolidation and exposed through the catalog."""

from pyspark.sql import DataFrame, SparkSession

from armazem.schemas import (
    FILE_ORIGIN_FIELDS,
    RUN_METADATA_SCHEMA,
    AUDIT_FIELDS,
    UNDECLARED_FIELDS,
    Fields,
    Source,
)
from armazem.storage import datasets, folders

PARTITION_COLUMN = "processed_at"

SOURCE_LOG_SCHEMA: Fields = {
    "job_name": "string",
    "source": "string",
    "state": "string",
    "good_records": "bigint",
    "bad_records": "bigint",
    # The dataset's latest partition after the run; empty if it had none.
    "newest_partition": "string",
    PARTITION_COLUMN: "string",
}

# Populated only for quarantined records, including those that have since been recovered.
REJECTION_FIELDS: Fields = {
    "reason": "string",
    "raw_text": "string",
    "header": "array<string>",
}


def stored_fields(source: Source) -> Fields:
    """Return the full schema of a source's dataset and quarantine, shared because one write produces both."""
    return (
        source.fields
        | UNDECLARED_FIELDS
        | FILE_ORIGIN_FIELDS
        | {"line_no": "int"}
        | REJECTION_FIELDS
        | AUDIT_FIELDS
    )


class ProcessedArea:
    """Paths and readers for the folders under a processed root.

    ``consolidated/<dataset>/``  valid records, partitioned by run time
    ``quarantine/<dataset>/``    rejected records, partitioned by run time
    ``metadata/``                one row per non-empty run
    ``source_log/``              the status of each source in every run, including sources with no data
    ``bookmark/``                files already processed by incremental runs
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.metadata_path = f"{root}/metadata"
        self.source_log_path = f"{root}/source_log"
        self.bookmark_path = f"{root}/bookmark"

    def exists(self) -> bool:
        """Return whether any dataset has been written or registered in this area."""
        return folders.exists(self.spark, f"{self.root}/consolidated")

    def has_bookmark(self) -> bool:
        """Return whether this area is loaded incrementally."""
        return folders.exists(self.spark, self.bookmark_path)

    def dataset_path(self, source: Source) -> str:
        return f"{self.root}/consolidated/{source.dataset}"

    def quarantine_path(self, source: Source) -> str:
        return f"{self.root}/quarantine/{source.dataset}"

    def dataset(self, source: Source) -> DataFrame:
        """Read a source's records with their audit columns. The result is empty if no data was ever loaded."""
        return datasets.read(
            self.spark, self.dataset_path(source), source.fields | AUDIT_FIELDS
        )

    def stored(self, path: str, source: Source) -> DataFrame:
        """Read a source's dataset or quarantine with all stored columns."""
        return datasets.read(self.spark, path, stored_fields(source))

    def newest_partition(self, source: Source) -> str | None:
        """Return the run time of the dataset's latest partition, or None if it has no partitions."""
        path = folders.current(self.spark, self.dataset_path(source))
        return max(
            folders.list_partition_values(self.spark, path, PARTITION_COLUMN),
            default=None,
        )

    def metadata(self) -> DataFrame:
        """Read the record counts logged by each non-empty run."""
        return datasets.read(self.spark, self.metadata_path, RUN_METADATA_SCHEMA)

    def source_log(self) -> DataFrame:
        """Read the state and the valid and rejected record counts for each source and run."""
        return datasets.read(self.spark, self.source_log_path, SOURCE_LOG_SCHEMA)


def write_run(rows: DataFrame, path: str, run_time: str, keep_history: bool) -> None:
    """Write a run's partition without a shuffle, replacing earlier partitions unless ``keep_history`` is set."""
    if keep_history:
        datasets.replace(
            rows.drop(PARTITION_COLUMN),
            folders.partition_folder(path, PARTITION_COLUMN, run_time),
        )
    else:
        datasets.replace(rows, path, PARTITION_COLUMN, rebalance=False)


def publish_run(
    spark: SparkSession, written: str, path: str, run_time: str, keep_history: bool
) -> None:
    """Publish a staged folder as the run's partition, replacing earlier partitions unless ``keep_history`` is set."""
    with folders.replacing(
        spark,
        (
            folders.partition_folder(path, PARTITION_COLUMN, run_time)
            if keep_history
            else path
        ),
    ) as write_path:
        target = (
            write_path
            if keep_history
            else folders.partition_folder(write_path, PARTITION_COLUMN, run_time)
        )
        folders.make_dirs(spark, target.rsplit("/", 1)[0])
        folders.move(spark, written, target)
