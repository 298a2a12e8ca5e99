"""Additive schema evolution for the sales table: columns from new files are added and none are dropped."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.column_names import map_fields_to_columns
from armazem.catalog.database import Database
from armazem.functions.times import build_period_filters
from armazem.schemas import SALE_SCHEMA, SALES, Fields, quote_name
from armazem.sources.raw_area import RawArea
from armazem.sources.records import field_text_sql, good_records, parse_records
from armazem.storage import datasets, folders

LOAD_COLUMN = "load_no"
SCHEMA_CHANGE_FIELDS: Fields = {
    "column_name": "string",
    "header_name": "string",
    "change": "string",
    "files": "bigint",
}

# Optional columns requested by consumers of the table: sales channel and number of instalments.
OPTIONAL_COLUMNS = ("canal", "parcelas")


def _count_headers(entries: DataFrame) -> tuple[int, Counter[str], set[str]]:
    """Return the total file count, the file count per header name, and the names found in files with data rows."""
    headers_df = entries.groupBy("header").agg(
        F.count_if(F.col("line_no") == 1).alias("files"),
        F.expr("some(line_no > 1 AND raw_text <> '')").alias("used"),
    )
    # Field names are never empty, so the empty string serves as a sentinel key for the total file count.
    names_df = headers_df.selectExpr(
        "explode(array_union(coalesce(header, array()), array(''))) AS name",
        "files",
        "used",
    )
    name_stats = names_df.groupBy("name").agg(F.sum("files"), F.some("used")).collect()
    file_counts = Counter({name: file_count for name, file_count, _ in name_stats})
    return (
        file_counts.pop("", 0),
        file_counts,
        {name for name, _, has_data in name_stats if has_data},
    )


class EvolvingSalesTable:
    """Manages the ``vendas_evolving`` table, partitioned by load, and its schema change log.

    Adding a column is a metadata-only change: it reads as null from the Parquet files of earlier loads.
    """

    table = "vendas_evolving"

    def __init__(self, database: Database, root: str):
        self.database = database
        self.spark = database.spark
        self.path = f"{root}/{self.table}"
        self.log_path = f"{root}/schema_changes"
        database.register(
            self.table, self.path, SALE_SCHEMA | {LOAD_COLUMN: "int"}, LOAD_COLUMN
        )

    def load(self, load_no: int, entries: DataFrame) -> None:
        """Write the valid records in the CSV entries as one load. Rerunning a load overwrites its partition.

        A file without line endings parses as one huge header. Its names also become catalog columns, but add no
        per-row cost.
        """
        total_files, file_counts, used_fields = _count_headers(entries)
        columns = map_fields_to_columns(
            sorted(file_counts),
            self.database.columns(self.table),
            reserved=[LOAD_COLUMN],
        )
        extras = {
            name: column for name, column in columns.items() if name not in SALE_SCHEMA
        }

        self._log_changes(load_no, columns, file_counts, total_files)
        self.database.add_columns(self.table, dict.fromkeys(extras.values(), "string"))
        extra_exprs = [
            f"{field_text_sql(SALES, name)} AS {quote_name(extras[name])}"
            for name in extras
            if name in used_fields
        ]
        valid_df = good_records(parse_records(SALES, entries)).selectExpr(
            *SALE_SCHEMA, *extra_exprs
        )
        datasets.replace(
            valid_df, folders.partition_folder(self.path, LOAD_COLUMN, str(load_no))
        )
        self.database.refresh(self.table)

    def read(self, *optional_fields: str) -> DataFrame:
        """Read the load number, declared fields and given optional fields, which are null if not in the table."""
        df = self.database.table(self.table)
        optional_columns = [
            (df[column] if column in df.columns else F.lit(None).cast("string")).alias(
                name
            )
            for name, column in map_fields_to_columns(
                optional_fields, df.columns, reserved=[LOAD_COLUMN]
            ).items()
        ]
        return df.select(LOAD_COLUMN, *SALE_SCHEMA, *optional_columns)

    def changes(self) -> DataFrame:
        """Return the schema change log: columns ``added`` or ``lacking`` from some files per load, with file counts."""
        return datasets.read(
            self.spark, self.log_path, {LOAD_COLUMN: "int"} | SCHEMA_CHANGE_FIELDS
        )

    def _log_changes(
        self,
        load_no: int,
        columns: dict[str, str],
        file_counts: Counter[str],
        total_files: int,
    ) -> None:
        """Log schema changes once per load, before altering the table, as a retry would see the columns as existing."""
        partition_path = folders.partition_folder(
            self.log_path, LOAD_COLUMN, str(load_no)
        )
        if folders.has_marker(self.spark, partition_path):
            return
        existing_columns = [
            column
            for column in self.database.columns(self.table)
            if column != LOAD_COLUMN
        ]
        headers = {column: column for column in existing_columns} | {
            column: name for name, column in columns.items()
        }
        changes = []
        for column, header in headers.items():
            file_count = file_counts[header]
            if column not in existing_columns:
                changes.append((column, header, "added", file_count))
            if file_count < total_files:
                changes.append((column, header, "lacking", total_files - file_count))
        datasets.replace(
            datasets.create_literal_df(self.spark, changes, SCHEMA_CHANGE_FIELDS),
            partition_path,
        )
        folders.write_marker(self.spark, partition_path)


def evolve_sales_schema(
    spark: SparkSession,
    raw_root: str,
    out_dir: str | None = None,
    database: str | None = None,
    load_ends: Sequence[str] = ("2026-01-16",),
) -> DataFrame:
    """Load the sales files by upload period, evolving the table schema as new header names appear."""
    root = out_dir or folders.work_folder(spark, "evolving-sales")
    sales_table = EvolvingSalesTable(Database.create(spark, database, root), root)
    entries = RawArea(spark, raw_root).entries(SALES)
    for load_no, period_filter in enumerate(
        build_period_filters(F.col("uploaded_at"), load_ends), start=1
    ):
        sales_table.load(load_no, entries.filter(period_filter))
    return sales_table.read(*OPTIONAL_COLUMNS)
