"""SQL helpers shared by catalog views and DataFrame readers."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame


def evaluate_once_sql(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once per row.

    Predicate pushdown inlines the expression behind a plain alias, which would parse every record
    again. Filters are not pushed through a generator.
    """
    return f"explode(array({expression}))"


def query_dataframes(build_sql: Callable[..., str], **dfs: DataFrame) -> DataFrame:
    """Run the query from ``build_sql``, passing it each DataFrame's temp view name under the same keyword."""
    spark = next(iter(dfs.values())).sparkSession
    view_names = {keyword: f"{keyword}_{uuid4().hex}" for keyword in dfs}
    try:
        for keyword, df in dfs.items():
            df.createTempView(view_names[keyword])
        return spark.sql(build_sql(**view_names))
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)
