"""Detect anomalies: values that are well-formed but likely incorrect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.text import fold_name
from armazem.functions.values import money_mean, money_sum
from armazem.operators.joins import lookup_join
from armazem.plans.locations import get_latest_snapshots
from armazem.sources.tables import read_table, read_tables
from armazem.storage.datasets import materialize_with_stats


def find_amount_outliers(sales: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Return sales whose amount is more than ``z_limit`` standard deviations from the product mean."""
    valid_sales = sales.select("id", "produto", "valor", "data_venda").filter(
        "produto IS NOT NULL AND valor IS NOT NULL"
    )
    product_stats = (
        valid_sales.groupBy("produto")
        .agg(
            money_mean("valor").alias("product_mean"),
            F.stddev_samp("valor").alias("deviation"),
        )
        .filter("deviation > 0")
    )
    z_score = F.try_divide(
        F.col("valor").cast("double") - F.col("product_mean"), "deviation"
    ).alias("z_score")
    return (
        lookup_join(
            valid_sales,
            materialize_with_stats(product_stats, "usual-amounts"),
            ["produto"],
            "inner",
        )
        .select(
            F.col("id").alias("venda_id"),
            "produto",
            "valor",
            "data_venda",
            "product_mean",
            z_score,
        )
        .filter(F.abs("z_score") > z_limit)
    )


def find_daily_revenue_outliers(
    sales: DataFrame, baseline_days: int = 28, z_limit: float = 3.0
) -> DataFrame:
    """Return days when a product's revenue is an outlier against its previous ``baseline_days`` days with sales.

    The window runs over daily totals, so even the highest-volume product has at most one row per day.
    """
    daily_revenue = (
        sales.filter(
            "produto IS NOT NULL AND valor IS NOT NULL AND data_venda IS NOT NULL"
        )
        .groupBy("produto", "data_venda")
        .agg(money_sum("valor").alias("receita"))
    )
    product_window = Window.partitionBy("produto").orderBy("data_venda")
    baseline_window = product_window.rowsBetween(-baseline_days, -1)
    with_baseline = daily_revenue.withColumn(
        "amount", F.col("receita").cast("double")
    ).withColumns(
        {
            "day_no": F.row_number().over(product_window),
            "baseline_mean": F.avg("amount").over(baseline_window),
            "deviation": F.stddev_samp("amount").over(baseline_window),
        }
    )
    return (
        with_baseline.withColumn(
            "z_score",
            F.try_divide(F.col("amount") - F.col("baseline_mean"), "deviation"),
        )
        .filter((F.col("day_no") > baseline_days) & (F.abs("z_score") > z_limit))
        .select("produto", "data_venda", "receita", "baseline_mean", "z_score")
    )


def find_address_mismatches(customers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return customer records whose normalized city or state differs from their postal code's latest snapshot."""
    locations = get_latest_snapshots(snapshots).selectExpr(
        "cep", "city AS cidade_api", "state AS estado_api"
    )

    def is_mismatch(actual: str, expected: str) -> Column:
        # Compare raw values first: most names match exactly and can skip normalization.
        mismatch = (F.col(actual) != F.col(expected)) & (
            fold_name(F.col(actual)) != fold_name(F.col(expected))
        )
        return F.coalesce(mismatch, F.lit(False))

    return (
        lookup_join(
            customers.select("id", "cep", "cidade", "estado"),
            locations,
            ["cep"],
            "inner",
        )
        .select("id", "cep", "cidade", "estado", "cidade_api", "estado_api")
        .withColumn("city_differs", is_mismatch("cidade", "cidade_api"))
        .withColumn("state_differs", is_mismatch("estado", "estado_api"))
        .filter("city_differs OR state_differs")
    )


def sale_value_anomalies(
    spark: SparkSession, data_dir: str, z_limit: float = 3.0
) -> DataFrame:
    """Flag sales whose amount is an outlier for their product."""
    return find_amount_outliers(read_table(spark, data_dir, "vendas"), z_limit)


def daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, z_limit: float = 3.0
) -> DataFrame:
    """Flag days when a product's revenue is far above or below its rolling baseline."""
    return find_daily_revenue_outliers(
        read_table(spark, data_dir, "vendas"), baseline_days, z_limit
    )


def customer_address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customer records whose city or state does not match the postal API."""
    return find_address_mismatches(
        *read_tables(spark, data_dir, "clientes", "cep_snapshots")
    )
