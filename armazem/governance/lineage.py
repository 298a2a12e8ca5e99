"""Revenue lineage from monthly totals back to source files."""

from pyspark.sql import DataFrame, SparkSession

from armazem.plans.sales import compute_monthly_totals
from armazem.schemas import FILE_ORIGIN_FIELDS, SALE_SCHEMA, SALES
from armazem.sources.raw_area import RawArea
from armazem.sources.readers import read_source
from armazem.storage import datasets, folders


def revenue_by_file(sales_with_origin: DataFrame) -> DataFrame:
    """Aggregate revenue by source file and month. Summing across files gives the monthly revenue."""
    totals = compute_monthly_totals(sales_with_origin, *FILE_ORIGIN_FIELDS)
    return totals.select(
        "file_id", "mes", "file_name", "uploaded_at", "total_vendas", "receita_total"
    )


def trace_revenue_lineage(
    spark: SparkSession, raw_root: str, out_dir: str | None = None
) -> DataFrame:
    """Write sales with their source file and line number, then derive and write monthly revenue by file."""
    root = out_dir or folders.work_folder(spark, "lineage")
    records = read_source(RawArea(spark, raw_root), SALES).select(
        *SALE_SCHEMA, *FILE_ORIGIN_FIELDS, "line_no"
    )
    sales_with_origin = datasets.store(records, f"{root}/vendas_with_origin")
    return datasets.store(revenue_by_file(sales_with_origin), f"{root}/revenue_lineage")
