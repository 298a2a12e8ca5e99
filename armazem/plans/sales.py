"""Sales reports by product, postal code and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.times import truncate_to_month
from armazem.functions.values import money_mean, money_sum
from armazem.schemas import SALES
from armazem.sources.tables import DEFAULT_RUN_TIME, read_with_audit_columns, read_table


def compute_product_totals(sales: DataFrame) -> DataFrame:
    """Compute sales count, revenue and mean amount per product, highest revenue first."""
    totals = sales.groupBy("produto").agg(
        F.count("*").alias("quantidade_vendas"),
        money_sum("valor").alias("valor_total"),
        money_mean("valor").alias("valor_medio"),
    )
    return totals.orderBy(F.desc_nulls_last("valor_total"), "produto")


def compute_postal_code_totals(sales: DataFrame) -> DataFrame:
    """Compute sales count and revenue per raw postal code, highest count first."""
    totals = sales.groupBy("cep").agg(
        F.count("*").alias("total_vendas"), money_sum("valor").alias("valor_total")
    )
    return totals.orderBy(F.desc("total_vendas"), "cep")


def compute_monthly_totals(
    sales: DataFrame, *extra_group_cols: Column | str
) -> DataFrame:
    """Compute sales count and revenue per month; sales with no date are grouped under a null month."""
    return sales.groupBy(
        truncate_to_month("data_venda").alias("mes"), *extra_group_cols
    ).agg(F.count("*").alias("total_vendas"), money_sum("valor").alias("receita_total"))


def preview_sales(
    spark: SparkSession, data_dir: str, rows: int = 10, run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Preview arbitrary rows of the consolidated sales, with all columns."""
    return read_with_audit_columns(spark, data_dir, SALES, run_time).limit(rows)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count, revenue and mean amount per product, highest revenue first."""
    return compute_product_totals(read_table(spark, data_dir, "vendas"))


def sales_by_cep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count and revenue per postal code, highest count first."""
    return compute_postal_code_totals(read_table(spark, data_dir, "vendas"))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count and revenue per month, oldest first."""
    return compute_monthly_totals(read_table(spark, data_dir, "vendas")).orderBy(
        F.asc_nulls_last("mes")
    )
