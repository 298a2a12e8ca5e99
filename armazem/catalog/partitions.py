"""Partition discovery for data written directly to storage, which the catalog does not detect on its own."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.database import Database
from armazem.functions.times import (
    format_midnight_timestamp,
    truncate_to_month,
    build_period_filters,
)
from armazem.functions.values import money_sum
from armazem.schemas import SALE_SCHEMA, Fields
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders
from armazem.storage.processed_area import PARTITION_COLUMN

DISCOVERY_LOG_FIELDS: Fields = {PARTITION_COLUMN: "string", "found_by": "int"}
MONTHLY_HISTORY_TABLE = "vendas_by_month"


class PartitionCrawler:
    """Refreshes a registered table partitioned by run time and logs the partitions each refresh discovers."""

    def __init__(self, database: Database, table: str, root: str):
        self.spark = database.spark
        self.database = database
        self.table = table
        self.log_path = f"{root}/discoveries/{table}"

    def refresh(self) -> list[str]:
        """Register new partitions in the catalog and return their run times, without reading any data files."""
        refresh_no = 1 + max(
            map(
                int,
                folders.list_partition_values(self.spark, self.log_path, "found_by"),
            ),
            default=0,
        )
        new_partitions = self.database.refresh(self.table)
        log_df = datasets.create_literal_df(
            self.spark, zip(new_partitions), {PARTITION_COLUMN: "string"}
        )
        datasets.replace(log_df, f"{self.log_path}/found_by={refresh_no}")
        return new_partitions

    def report(self, *aggregates: Column) -> DataFrame:
        """Return the aggregates of each non-empty registered partition and the refresh that first discovered it."""
        log_df = datasets.read(self.spark, self.log_path, DISCOVERY_LOG_FIELDS)
        discoveries_df = log_df.groupBy(PARTITION_COLUMN).agg(
            F.min("found_by").alias("found_by")
        )
        return discoveries_df.join(
            self.database.table(self.table).groupBy(PARTITION_COLUMN).agg(*aggregates),
            PARTITION_COLUMN,
            "right",
        )


def discover_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    stage_ends: Sequence[str] = ("2025-07-01",),
) -> DataFrame:
    """Backfill the sales history by upload month, registering new partitions after each stage.

    Monthly partitions are written directly to the table location, and the table is refreshed after every stage.
    Returns each registered partition, the refresh that discovered it, and its totals.
    """
    root = out_dir or folders.work_folder(spark, "sales-by-upload-month")
    path = f"{root}/{MONTHLY_HISTORY_TABLE}"
    if folders.list_partition_values(spark, path, PARTITION_COLUMN):
        raise FileExistsError(f"{path} already holds a history")
    catalog = Database.create(spark, database, root)
    catalog.register(
        MONTHLY_HISTORY_TABLE,
        path,
        SALE_SCHEMA | {PARTITION_COLUMN: "string"},
        PARTITION_COLUMN,
    )
    crawler = PartitionCrawler(catalog, MONTHLY_HISTORY_TABLE, root)

    sales_df = read_table(spark, data_dir, "vendas")
    month = format_midnight_timestamp(
        truncate_to_month(F.col("uploaded_at").cast("date"))
    ).alias(PARTITION_COLUMN)
    for period_filter in build_period_filters(F.col("uploaded_at"), stage_ends):
        datasets.append(
            sales_df.filter(period_filter).select(*SALE_SCHEMA, month),
            path,
            PARTITION_COLUMN,
        )
        crawler.refresh()
    return crawler.report(
        F.count("*").alias("row_count"), money_sum("valor").alias("valor_total")
    )
