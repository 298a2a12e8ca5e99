"""Reports on customers, their purchases and their regions.

Sales are heavily skewed toward the walk-in account, so reports that only need totals pre-aggregate
sales by customer before joining the customer table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.values import sum_counts, money_sum
from armazem.operators.joins import join_many_to_many, lookup_join
from armazem.operators.ranking import get_latest_per_key, sort_with_salt
from armazem.sources.tables import read_table, read_tables


def get_latest_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record per ``cliente_id``, breaking ties by those columns in order."""
    with_id = customers.withColumnRenamed("id", "cliente_id").filter(
        F.col("cliente_id").isNotNull()
    )
    return get_latest_per_key(with_id, ["cliente_id"], ["uploaded_at", *columns]).drop(
        "uploaded_at"
    )


def join_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join sales to all matching customer records, newest sale first."""
    sale_details = sales.select(
        F.col("id").alias("venda_id"), "produto", "valor", "data_venda", "cliente_id"
    )
    customer_details = customers.selectExpr(
        "id AS cliente_id",
        "nome AS cliente_nome",
        "email AS cliente_email",
        "cidade",
        "estado",
    )
    joined = join_many_to_many(
        sale_details, customer_details, "cliente_id", "left"
    ).drop("cliente_id")
    return sort_with_salt(joined, F.desc_nulls_last("data_venda"))


def count_customers_by_state(customers: DataFrame) -> DataFrame:
    """Count customer records per state, highest count first."""
    counts = customers.groupBy("estado").agg(F.count("*").alias("total_clientes"))
    return counts.orderBy(F.desc("total_clientes"), "estado")


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    return sales.groupBy("cliente_id").agg(
        F.count("id").alias("total_compras"),
        money_sum("valor").alias("valor_total_gasto"),
        F.min("data_venda").alias("first_purchase"),
        F.max("data_venda").alias("last_purchase"),
    )


def get_top_spenders(
    customers: DataFrame, sales: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` customers by total spend, grouped by name, email and city.

    IDs that match on all three are treated as one customer. An ID's sales count once per customer record.
    """
    group_cols = ["nome", "email", "cidade"]
    customer_details = customers.select(F.col("id").alias("cliente_id"), *group_cols)
    return (
        lookup_join(customer_details, _aggregate_purchases(sales), ["cliente_id"])
        .groupBy(*group_cols)
        .agg(
            sum_counts("total_compras").alias("total_compras"),
            money_sum("valor_total_gasto").alias("valor_total_gasto"),
        )
        .orderBy(
            F.desc_nulls_last("valor_total_gasto"), *map(F.asc_nulls_last, group_cols)
        )
        .limit(count)
    )


def compute_customer_spend(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute purchase count, spend and first and last purchase dates per customer ID, including non-buyers."""
    ids = (
        customers.select(F.col("id").alias("cliente_id"))
        .filter("cliente_id IS NOT NULL")
        .distinct()
    )
    return ids.join(_aggregate_purchases(sales), "cliente_id", "left").fillna(
        0, "total_compras"
    )


def compute_regional_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up sales, buyers and revenue by the buyer's current city and state, with a grand total.

    Each buyer has one location and one pre-aggregated row, so a plain count gives the distinct buyer count.
    """
    buyer_totals = sales.groupBy("cliente_id").agg(
        F.count("*").alias("sales"), F.sum("valor").alias("valor")
    )
    grain = (
        F.when(F.grouping("estado") == 1, "all")
        .when(F.grouping("cidade") == 1, "state")
        .otherwise("city")
    )
    return (
        buyer_totals.join(
            get_latest_customers(customers, "estado", "cidade"), "cliente_id", "left"
        )
        .rollup("estado", "cidade")
        .agg(
            grain.alias("grain"),
            F.sum("sales").alias("total_vendas"),
            F.count("cliente_id").alias("buyers"),
            money_sum("valor").alias("valor_total"),
        )
        .select("grain", "estado", "cidade", "total_vendas", "buyers", "valor_total")
    )


def sales_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales with customer name, email, city and state, newest first."""
    return join_customers(*read_tables(spark, data_dir, "vendas", "clientes"))


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records per state, highest count first."""
    return count_customers_by_state(read_table(spark, data_dir, "clientes"))


def top_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the top customers by total spend."""
    return get_top_spenders(*read_tables(spark, data_dir, "clientes", "vendas"), count)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total spend per customer, including customers with no purchases."""
    return compute_customer_spend(*read_tables(spark, data_dir, "clientes", "vendas"))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and buyers by city and state, with a grand total."""
    return compute_regional_totals(*read_tables(spark, data_dir, "vendas", "clientes"))
