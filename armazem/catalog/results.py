"""Run SQL reports and save their results."""

import json
import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from armazem.catalog.database import Database
from armazem.catalog.processed import METADATA_TABLE, register_processed
from armazem.schemas import RUN_METADATA_SCHEMA, SOURCES, Fields
from armazem.sources.tables import table_path
from armazem.storage import datasets, folders
from armazem.storage.processed_area import ProcessedArea

log = logging.getLogger(__name__)

PURCHASES_WITH_BUYER_SQL = """
    SELECT sale.produto, sale.valor, buyer.nome, buyer.cidade
    FROM consolidated_vendas AS sale
    LEFT JOIN consolidated_clientes AS buyer ON buyer.id = sale.cliente_id"""

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Parquet and JSON round-trip every value. So does CSV, except for the exact string \N, which is the null marker.
RESULT_FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "json": _FULL_PRECISION_OPTIONS,
    "csv": {
        **_FULL_PRECISION_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

EXECUTION_LOG_FIELDS: Fields = {
    "execution_id": "string",
    "submitted_at": "timestamp_ntz",
    "database": "string",
    "sql": "string",
    "file_format": "string",
    "state": "string",
    "error": "string",
    "result_schema": "string",
}


class ResultStore:
    """Stores results in ``<root>/results/<execution id>/`` and logs executions so any session can fetch them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log_path = f"{root}/executions"

    def run(self, database: Database, sql: str, file_format: str = "parquet") -> str:
        """Run a query against the database, save its full result and return the execution ID.

        Failures are recorded in the execution log and re-raised.
        """
        options = RESULT_FORMATS[file_format]
        execution_id = str(uuid4())
        submission = (
            execution_id,
            datetime.now(UTC).replace(tzinfo=None).isoformat(),
            database.name,
            sql,
            file_format,
        )
        try:
            result_df = database.sql(sql)
            result_df.write.save(self.path(execution_id), file_format, **options)
        except Exception as error:
            self._log(*submission, "FAILED", str(error).partition("\n")[0], None)
            raise
        self._log(*submission, "SUCCEEDED", None, result_df.schema.json())
        log.info("saved the result in %s", self.path(execution_id))
        return execution_id

    def fetch(self, execution_id: str) -> DataFrame:
        """Read the result of a successful execution using the schema it was saved with."""
        execution = datasets.read(
            self.spark, self._entry(execution_id), EXECUTION_LOG_FIELDS
        ).first()
        if not execution or execution.state != "SUCCEEDED":
            raise LookupError(
                f"no execution {execution_id} has left a result in {self.root}"
            )
        schema = StructType.fromJson(json.loads(execution.result_schema))
        file_format = execution.file_format
        return self.spark.read.load(
            self.path(execution_id), file_format, schema, **RESULT_FORMATS[file_format]
        )

    def executions(self) -> DataFrame:
        """Return the execution log, newest first, including each query's SQL and final state."""
        return datasets.read(self.spark, self.log_path, EXECUTION_LOG_FIELDS).orderBy(
            F.desc("submitted_at")
        )

    def path(self, execution_id: str) -> str:
        """Return the path of an execution's result folder."""
        return f"{self.root}/results/{execution_id}"

    def _entry(self, execution_id: str) -> str:
        return folders.partition_folder(self.log_path, "execution_id", execution_id)

    def _log(self, execution_id: str, *details: str | None) -> None:
        # Use a folder per execution to allow concurrent reports; appends to one folder would share a staging directory.
        log_df = datasets.create_literal_df(
            self.spark, [(execution_id, *details)], EXECUTION_LOG_FIELDS
        )
        datasets.append(log_df.drop("execution_id"), self._entry(execution_id))


def register_data_folder(database: Database, data_dir: str) -> None:
    """Register a data folder's tables under the consolidated table names, without copying data."""
    area = ProcessedArea(database.spark, data_dir)
    if area.exists():
        register_processed(area, database.name)
        return
    tables = [
        (source.catalog_table, source.history_table, source.fields)
        for source in SOURCES
    ]
    for catalog_table, history_table, fields in [
        *tables,
        (METADATA_TABLE, "run_metadata", RUN_METADATA_SCHEMA),
    ]:
        if folders.exists(database.spark, table_path(data_dir, history_table)):
            database.register(
                catalog_table, table_path(data_dir, history_table), fields
            )


def save_report_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    sql: str = PURCHASES_WITH_BUYER_SQL,
    file_format: str = "parquet",
) -> DataFrame:
    """Run an SQL report over a data folder, save its result and read it back."""
    root = out_dir or folders.work_folder(spark, "reports")
    catalog = Database.create(spark, database, root)
    register_data_folder(catalog, data_dir)
    store = ResultStore(spark, root)
    return store.fetch(store.run(catalog, sql, file_format))
