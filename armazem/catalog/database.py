"""Manage a catalog database. Its tables are external, so dropping one never deletes its data files."""

import json
import logging
from collections.abc import Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from armazem.schemas import Fields, to_ddl, quote_name, quote_text
from armazem.storage import folders

log = logging.getLogger(__name__)


def generate_unique_database_name() -> str:
    """Generate a unique database name to isolate a trial run's tables from other runs."""
    return f"armazem_{uuid4().hex}"


class Database:
    """Registers, inspects and queries the tables of one catalog database."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @classmethod
    def create(cls, spark: SparkSession, name: str | None, root: str) -> "Database":
        """Create the database under ``root`` if it does not exist, generating a name if none is given."""
        name = name or generate_unique_database_name()
        location = quote_text(folders.qualify_path(spark, f"{root}/databases/{name}"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {location}"
        )
        return cls(spark, name)

    def full_name(self, table: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists, or False if the database does not exist."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def table(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.full_name(table))

    def sql(self, text: str) -> DataFrame:
        """Run SQL, resolving unqualified table names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.sql(f"USE {quote_name(self.name)}")
        try:
            return self.spark.sql(text)
        finally:
            self.spark.sql(f"USE {quote_name(previous_database)}")

    def tables(self) -> list[str]:
        """Return the sorted names of the tables and permanent views."""
        rows = self.spark.sql(f"SHOW TABLES IN {quote_name(self.name)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def columns(self, table: str) -> Fields:
        """Return a table's column names mapped to their data types."""
        return dict(self.table(table).dtypes)

    def partition_columns(self, table: str) -> list[str]:
        """Return the names of a table's partition columns."""
        return self._details(table).get("partition_columns", [])

    def partitions(self, table: str) -> list[str]:
        """Return the sorted partition values registered in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}").collect()
        return sorted(unquote(row.partition.split("=", 1)[1]) for row in rows)

    def register(
        self,
        table: str,
        path: str,
        fields: Fields,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register a folder as an external table, or update the existing table with new columns and partitions.

        Raises ValueError if the name is already registered and does not point to this location.
        """
        location = folders.qualify_path(self.spark, path)
        folders.recover_interrupted_swap(self.spark, location)
        if not folders.exists(self.spark, location):
            folders.make_dirs(self.spark, location)
        if self.has(table):
            existing_location = self._details(table).get("location")
            if (
                not existing_location
                or folders.qualify_path(self.spark, existing_location) != location
            ):
                raise ValueError(
                    f"{self.full_name(table)} exists and does not describe {location}"
                )
            self.add_columns(table, fields)
        else:
            clauses = [
                f"CREATE TABLE {self.full_name(table)} ({to_ddl(fields)}) USING {file_format}"
            ]
            if options:
                option_pairs = (
                    f"{quote_text(key)} {quote_text(value)}"
                    for key, value in options.items()
                )
                clauses.append(f"OPTIONS ({', '.join(option_pairs)})")
            if partition_by:
                clauses.append(f"PARTITIONED BY ({quote_name(partition_by)})")
            self.spark.sql(" ".join([*clauses, f"LOCATION {quote_text(location)}"]))
        self.refresh(table)

    def register_view(self, view: str, query: str) -> None:
        """Create or replace a permanent view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def add_columns(self, table: str, fields: Fields) -> Fields:
        """Add the fields missing from the table and return them. Existing columns are never dropped or retyped."""
        existing_columns = self.columns(table)
        new_columns = {
            name: data_type
            for name, data_type in fields.items()
            if name not in existing_columns
        }
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({to_ddl(new_columns)})"
            )
            log.info(
                "%s gained the columns %s", self.full_name(table), list(new_columns)
            )
        return new_columns

    def refresh(self, table: str) -> list[str]:
        """Sync the catalog with data written directly to the table location and return the new partition values."""
        if not self.partition_columns(table):
            self.spark.catalog.refreshTable(self.full_name(table))
            return []
        existing_partitions = set(self.partitions(table))
        self.spark.sql(f"MSCK REPAIR TABLE {self.full_name(table)} SYNC PARTITIONS")
        return [
            value
            for value in self.partitions(table)
            if value not in existing_partitions
        ]

    def drop(self, table: str) -> None:
        """Drop a table or view. Managed tables are rejected because dropping them would delete their files."""
        table_type = self._details(table)["type"]
        if table_type == "MANAGED":
            raise ValueError(f"{self.full_name(table)} owns its files")
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.full_name(table)}"
        )

    def _details(self, table: str) -> dict:
        [[details_json]] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        ).collect()
        return json.loads(details_json)
