"""Incremental, checksum-verified backups of the history tables, for storage in another region or account.

``<table>/generation=<n>/mes=<month>/``  rows ingested in a month, written only when that month has changed
``manifests/generation=<n>/``            each month's row count, checksum and the generation that stores it

Generations are immutable, so tables can be restored as of any earlier backup.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.times import truncate_to_month
from armazem.schemas import TABLE_SCHEMAS, Fields, to_ddl
from armazem.session import run_concurrently
from armazem.sources.tables import read_table, table_path
from armazem.storage import datasets, folders

log = logging.getLogger(__name__)

# Tables to back up, mapped to their ingestion timestamp column. Past months rarely change.
INGESTION_TIME_COLUMNS = {
    "vendas": "uploaded_at",
    "clientes": "uploaded_at",
    "cep_snapshots": "fetched_at",
}

CHECKSUM_FIELDS: Fields = {"mes": "date", "row_count": "bigint", "checksum": "string"}
MANIFEST_FIELDS: Fields = (
    {"table_name": "string"} | CHECKSUM_FIELDS | {"held_by": "int"}
)


class BackupMismatchError(Exception):
    """Raised when backup data does not match the expected row counts or checksums."""


def compute_monthly_checksums(df: DataFrame) -> DataFrame:
    """Compute the row count and checksum per ``mes``. Summing row hashes ignores order but detects duplicates."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    return df.groupBy("mes").agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash).cast("string").alias("checksum"),
    )


def _with_month(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        *TABLE_SCHEMAS[table],
        truncate_to_month(F.col(INGESTION_TIME_COLUMNS[table]).cast("date")).alias(
            "mes"
        ),
    )


class Backup:
    """Manages the backups under a root path. Manifests have one row per table and month, so they are safe to collect."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def last_generation(self) -> int:
        """Return the latest completed generation number (1-based), or 0 if there is none."""
        generations = map(
            int,
            folders.list_partition_values(
                self.spark, f"{self.root}/manifests", "generation"
            ),
        )
        return max(
            (
                n
                for n in generations
                if folders.has_marker(self.spark, self._manifest_path(n))
            ),
            default=0,
        )

    def manifest(self, generation: int | None = None) -> DataFrame:
        """Read the manifest of a generation, defaulting to the latest."""
        return datasets.read(
            self.spark,
            self._manifest_path(generation or self.last_generation()),
            MANIFEST_FIELDS,
        )

    def take(self, tables: Mapping[str, DataFrame]) -> int:
        """Copy the months that changed since the latest backup and return the new generation number.

        The manifest is written last, after every copy has been read back and verified.
        """
        generation = self.last_generation() + 1
        entries_per_table = run_concurrently(
            self.spark,
            *[partial(self._copy, *item, generation) for item in tables.items()],
        )
        entries = [
            entry for table_entries in entries_per_table for entry in table_entries
        ]
        datasets.replace(
            datasets.create_literal_df(self.spark, entries, MANIFEST_FIELDS),
            self._manifest_path(generation),
        )
        folders.write_marker(self.spark, self._manifest_path(generation))
        return generation

    def restore(self, table: str, generation: int | None = None) -> DataFrame:
        """Read a table as of a backup generation, defaulting to the latest."""
        entries = (
            self.manifest(generation).filter(F.col("table_name") == table).collect()
        )
        if not entries:
            return datasets.empty(self.spark, TABLE_SCHEMAS[table])
        paths = [
            f"{self._data_path(table, entry.held_by)}/mes={entry.mes}"
            for entry in entries
        ]
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(*paths)

    def restore_into(self, data_dir: str, generation: int | None = None) -> None:
        """Verify a backup and restore its tables to ``data_dir``, where they must not already exist."""
        if not folders.has_marker(
            self.spark, self._manifest_path(generation or self.last_generation())
        ):
            raise FileNotFoundError(f"{self.root} holds no such backup")
        if corrupt_partitions := [
            f"{entry.table_name} {entry.mes}"
            for entry in self.damaged_months(generation).collect()
        ]:
            raise BackupMismatchError(
                f"damaged months: {', '.join(sorted(corrupt_partitions))}"
            )
        for table in INGESTION_TIME_COLUMNS:
            self.restore(table, generation).write.parquet(table_path(data_dir, table))

    def damaged_months(self, generation: int | None = None) -> DataFrame:
        """Recompute checksums for an entire backup and return the manifest entries that no longer match."""
        checksum_dfs = [
            compute_monthly_checksums(
                _with_month(table, self.restore(table, generation))
            ).withColumn("table_name", F.lit(table))
            for table in INGESTION_TIME_COLUMNS
        ]
        return self.manifest(generation).join(
            reduce(DataFrame.union, checksum_dfs),
            ["table_name", *CHECKSUM_FIELDS],
            "left_anti",
        )

    def _copy(self, table: str, df: DataFrame, generation: int) -> list[tuple]:
        df = _with_month(table, df)
        previous_entries = (
            self.manifest()
            .filter(F.col("table_name") == table)
            .select(*CHECKSUM_FIELDS, "held_by")
            .collect()
        )
        generation_by_fingerprint = {
            tuple(fingerprint): stored_generation
            for *fingerprint, stored_generation in previous_entries
        }
        current_checksums = compute_monthly_checksums(df).collect()
        changed_checksums = {
            row for row in current_checksums if row not in generation_by_fingerprint
        }
        if changed_checksums:
            changed_df = df.filter(
                F.col("mes").isin(
                    [F.lit(str(row.mes)).cast("date") for row in changed_checksums]
                )
            )
            copied_df = datasets.store(
                changed_df, self._data_path(table, generation), partition_by="mes"
            )
            if set(compute_monthly_checksums(copied_df).collect()) != changed_checksums:
                raise BackupMismatchError(
                    f"the copy of {table} differs from its original"
                )
        log.info(
            "%s: copied %d of %d months",
            table,
            len(changed_checksums),
            len(current_checksums),
        )
        return [
            (table, *row, generation_by_fingerprint.get(row, generation))
            for row in current_checksums
        ]

    def _data_path(self, table: str, generation: int) -> str:
        return f"{self.root}/{table}/generation={generation}"

    def _manifest_path(self, generation: int) -> str:
        return f"{self.root}/manifests/generation={generation}"


def back_up_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally back up sales, customers and snapshots, and return the manifest without checksums."""
    backup = Backup(spark, out_dir or folders.work_folder(spark, "backup"))
    generation = backup.take(
        {table: read_table(spark, data_dir, table) for table in INGESTION_TIME_COLUMNS}
    )
    return backup.manifest(generation).drop("checksum")
