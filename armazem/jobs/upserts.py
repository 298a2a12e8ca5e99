"""Upsert jobs that maintain the current version of each sale and customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.ranking import get_latest_per_key, find_superseding_rows
from armazem.schemas import (
    CUSTOMER_PRECEDENCE,
    CUSTOMERS,
    SALE_PRECEDENCE,
    SALES,
    UPLOAD_FIELDS,
    Source,
)
from armazem.session import run_concurrently
from armazem.sources.raw_area import RawArea
from armazem.sources.records import (
    BAD_RECORD_SCHEMA,
    bad_records,
    good_records,
    parse_records,
)
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders
from armazem.storage.keyed_table import KeyedTable


class UpsertTable:
    """A table with one row per id: the merged version that ranks highest by the ``precedence`` columns.

    Ranking does not depend on arrival order, so merges are order-independent and idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: Source, precedence: Sequence[str]
    ):
        self.spark = spark
        self.source = source
        self.precedence = precedence
        fields = (
            source.fields | UPLOAD_FIELDS | {"merged_by": "bigint", "outcome": "string"}
        )
        self.table = KeyedTable(
            spark, f"{root}/current_{source.dataset}", fields, ["id"]
        )
        self.rejected_path = f"{root}/rejected_{source.dataset}"

    def merge(self, records: DataFrame) -> None:
        """Upsert typed records with an ``uploaded_at`` column. Only new or superseding rows are written."""
        load_id = self.table.last_load() + 1
        latest_records = get_latest_per_key(
            records.filter("id IS NOT NULL"), ["id"], self.precedence
        )
        self.table.merge(
            load_id,
            latest_records.withColumn("merged_by", F.lit(load_id)),
            self._changes,
        )

    def merge_uploads(self, entries: DataFrame) -> None:
        """Parse and upsert raw file entries, quarantining invalid input and records without an id."""
        is_missing_id = F.col("reason").isNull() & F.col("id").isNull()
        raw_text = F.coalesce("raw_text", F.to_json(F.struct(*self.source.fields)))
        parsed = (
            parse_records(self.source, entries)
            .withColumn(
                "reason", F.when(is_missing_id, "no_id").otherwise(F.col("reason"))
            )
            .withColumn("raw_text", F.when(F.col("reason").isNotNull(), raw_text))
            .drop("names", "texts", "nested")
        )
        rejected_folder = f"{self.rejected_path}/load={self.table.last_load() + 1}"
        records = datasets.materialize(parsed, "uploads")
        run_concurrently(
            self.spark,
            lambda: datasets.replace(
                bad_records(records).hint("rebalance"), rejected_folder
            ),
            lambda: self.merge(good_records(records)),
        )

    def read(self) -> DataFrame:
        """Return the current rows with their outcome in the latest merge: inserted, updated or unchanged."""
        is_latest_load = F.col("merged_by") == self.table.last_load()
        outcome = F.when(is_latest_load, F.col("outcome")).otherwise("unchanged")
        return self.table.read().select(
            *self.source.fields, *UPLOAD_FIELDS, outcome.alias("outcome")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records from every load with their lineage and rejection reason."""
        return datasets.read(
            self.spark, self.rejected_path, BAD_RECORD_SCHEMA | {"load": "bigint"}
        )

    def _changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        existing_row = F.col("held")
        compare_cols = [name for name in self.precedence if name in self.source.fields]
        is_unchanged = F.struct(*compare_cols) == F.struct(
            *[existing_row[name].alias(name) for name in compare_cols]
        )
        outcome = (
            F.when(existing_row.isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        return find_superseding_rows(
            incoming, existing, ["id"], self.precedence
        ).withColumn("outcome", outcome)


def _upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    source: Source,
    precedence: Sequence[str],
) -> DataFrame:
    target = UpsertTable(
        spark, out_dir or folders.work_folder(spark, "current"), source, precedence
    )
    if target.table.last_load() < 0:
        target.merge(read_table(spark, data_dir, source.history_table))
    target.merge_uploads(RawArea(spark, data_dir).entries(source))
    return target.read()


def upsert_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded sales files into the current sales table, initialized from the history table."""
    return _upsert(spark, data_dir, out_dir, SALES, SALE_PRECEDENCE)


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded customer files into the current customers table, initialized from the history table."""
    return _upsert(spark, data_dir, out_dir, CUSTOMERS, CUSTOMER_PRECEDENCE)
