"""Read the typed tables used by reports and jobs from a *data folder*.

A data folder stores each table as ``<name>.parquet``, either a single file or a directory. The consolidation
job's processed root can also serve as a data folder: its datasets map to ``vendas``, ``clientes``,
``cep_snapshots`` and ``run_metadata``, and each record's processing time is used as its upload time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.schemas import SOURCES, TABLE_SCHEMAS, Source, to_ddl
from armazem.storage.processed_area import PARTITION_COLUMN, ProcessedArea

# Run timestamp assigned to a data folder's records when the caller does not provide one.
DEFAULT_RUN_TIME = "2026-02-01T00:00:00"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    processed_area = ProcessedArea(spark, data_dir)
    if processed_area.exists():
        if name == "run_metadata":
            return processed_area.metadata()
        for source in SOURCES:
            if name == source.history_table:
                uploaded_at = F.col(PARTITION_COLUMN).cast("timestamp_ntz")
                return (
                    processed_area.dataset(source)
                    .withColumn("uploaded_at", uploaded_at)
                    .select(*TABLE_SCHEMAS[name])
                )
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(table_path(data_dir, name))
        .select(*TABLE_SCHEMAS[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]


def add_audit_columns(records: DataFrame, source: Source, run_time: str) -> DataFrame:
    """Select the source's declared fields and add audit columns for the source name and run timestamp."""
    return records.select(
        *source.fields,
        F.lit(source.name).alias("source"),
        F.lit(run_time).alias(PARTITION_COLUMN),
    )


def read_with_audit_columns(
    spark: SparkSession, data_dir: str, source: Source, run_time: str
) -> DataFrame:
    """Read a source in its consolidated schema. Records not yet processed by a run are assigned ``run_time``."""
    processed_area = ProcessedArea(spark, data_dir)
    if processed_area.exists():
        return processed_area.dataset(source)
    return add_audit_columns(
        read_table(spark, data_dir, source.history_table), source, run_time
    )
