"""Union all sources into a single view."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from armazem.schemas import SOURCES, AUDIT_FIELDS
from armazem.sources.tables import DEFAULT_RUN_TIME, read_with_audit_columns

# Maps postal API field names to the column names used by the other two sources.
_COLUMN_MAPPING = {"city": "cidade", "state": "estado", "address": "endereco"}


def union_sources(source_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the sources by name, with audit columns first and missing columns filled with null."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    return combined.select(
        *AUDIT_FIELDS, *[name for name in combined.columns if name not in AUDIT_FIELDS]
    )


def unify_sources(source_dfs: Iterable[DataFrame]) -> DataFrame:
    """Standardize the city, state and address column names, then union the sources."""
    return union_sources(df.withColumnsRenamed(_COLUMN_MAPPING) for df in source_dfs)


def unified_source_view(
    spark: SparkSession,
    data_dir: str,
    view: str = "unified_sources",
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register sales, customers and snapshots as one view; a filter on ``source`` scans one table."""
    source_dfs = [
        read_with_audit_columns(spark, data_dir, source, run_time) for source in SOURCES
    ]
    unify_sources(source_dfs).createOrReplaceTempView(view)
    return spark.table(view)
