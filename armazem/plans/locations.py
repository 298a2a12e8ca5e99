"""Reports on postal code snapshots and sales locations. Postal codes are strings and must match exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import is_valid_cep
from armazem.functions.values import money_sum
from armazem.operators.joins import join_as_of_day, join_many_to_many, lookup_join
from armazem.operators.ranking import (
    get_latest_per_key,
    sort_with_salt,
    get_top_n_per_key,
)
from armazem.operators.timeline import SkewAwareWindow, previous_row
from armazem.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_PRECEDENCE
from armazem.sources.tables import read_table, read_tables

LOCATION_COLUMNS = ["address", "city", "state"]
SALE_LOCATION_EXPRS = [
    "city AS cidade_api",
    "state AS estado_api",
    "address AS endereco_completo",
]


def get_latest_snapshots(snapshots: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest snapshot per postal code, with optional aggregates over all its snapshots."""
    return get_latest_per_key(
        snapshots.filter("cep IS NOT NULL"), ["cep"], SNAPSHOT_PRECEDENCE, *aggregates
    )


def list_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return all snapshots with report column names, newest first."""
    renamed = snapshots.selectExpr(
        "cep", "city AS cidade", "state AS estado", "address AS endereco", "fetched_at"
    )
    return sort_with_salt(renamed, F.desc_nulls_last("fetched_at"))


def join_all_snapshots(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner join sales to every snapshot of their postal code."""
    sale_details = sales.select("cep", "produto", "valor", "data_venda")
    return join_many_to_many(
        sale_details, snapshots.selectExpr("cep", *SALE_LOCATION_EXPRS), "cep", "inner"
    ).drop("cep")


def join_latest_snapshot(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner join sales to the latest snapshot of their postal code."""
    sale_details = sales.selectExpr(
        "id AS venda_id", "produto", "valor", "data_venda", "cep"
    )
    return lookup_join(
        sale_details, get_latest_snapshots(snapshots), ["cep"], "inner"
    ).selectExpr(*sale_details.columns, *SALE_LOCATION_EXPRS)


def join_snapshot_as_of_sale(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join each sale to the latest snapshot of its postal code as of the end of the sale date."""
    sale_details = sales.selectExpr("id AS venda_id", "valor", "data_venda", "cep")
    joined = join_as_of_day(
        sale_details, snapshots, "cep", "data_venda", SNAPSHOT_PRECEDENCE
    )
    return joined.selectExpr(*sale_details.columns, *SALE_LOCATION_EXPRS, "fetched_at")


def get_top_products_by_state(
    sales: DataFrame, snapshots: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue in each delivery state."""
    states = (
        get_latest_snapshots(snapshots)
        .filter("state IS NOT NULL")
        .selectExpr("cep", "state AS estado_api")
    )
    valid_sales = sales.select("cep", "produto", "valor").filter(
        "produto IS NOT NULL AND valor IS NOT NULL"
    )
    totals = (
        lookup_join(valid_sales, states, ["cep"], "inner")
        .groupBy("estado_api", "produto")
        .agg(
            F.count("*").alias("quantidade_vendas"),
            money_sum("valor").alias("valor_total"),
        )
    )
    top_products = get_top_n_per_key(
        totals, ["estado_api"], [F.desc("valor_total"), F.asc("produto")], count
    )
    return top_products.select(
        "estado_api", "rank_no", "produto", "quantidade_vendas", "valor_total"
    )


def find_location_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive snapshots of a postal code."""
    deduplicated = get_latest_per_key(
        snapshots.filter("cep IS NOT NULL"), ["cep", "fetched_at"], LOCATION_COLUMNS
    )
    lagged = SkewAwareWindow(snapshots, "cep", ["fetched_at"]).scan(
        deduplicated, before=previous_row(*LOCATION_COLUMNS)
    )
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in LOCATION_COLUMNS
    )
    return (
        lagged.filter("before IS NOT NULL")
        .selectExpr(
            "cep",
            "fetched_at AS changed_at",
            f"stack({len(LOCATION_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_unfetched_postal_codes(
    sales: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return valid postal codes from sales or customers that have no snapshot, with row counts and revenue."""
    references = (
        sales.selectExpr("cep", "valor", "'sale' AS origin")
        .unionByName(
            customers.selectExpr("cep", "'customer' AS origin"),
            allowMissingColumns=True,
        )
        .unionByName(
            snapshots.selectExpr("cep", "'snapshot' AS origin"),
            allowMissingColumns=True,
        )
    )
    counts = [
        F.count_if(F.col("origin") == o).alias(f"{o}_rows")
        for o in ("sale", "customer", "snapshot")
    ]
    return (
        references.filter(is_valid_cep(F.col("cep")))
        .groupBy("cep")
        .agg(*counts, money_sum("valor").alias("valor_total"))
        .filter("snapshot_rows = 0")
        .drop("snapshot_rows")
    )


def list_cep_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshots fetched from the postal API, newest first."""
    return list_snapshots(read_table(spark, data_dir, "cep_snapshots"))


def latest_cep_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest snapshot and the snapshot count for each postal code."""
    snapshots = read_table(spark, data_dir, "cep_snapshots")
    return get_latest_snapshots(snapshots, F.count("*").alias("snapshots")).select(
        *SNAPSHOT_SCHEMA, "snapshots"
    )


def sales_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to every snapshot of their postal code."""
    return join_all_snapshots(*read_tables(spark, data_dir, "vendas", "cep_snapshots"))


def sales_with_latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the latest snapshot of its postal code to avoid double counting."""
    return join_latest_snapshot(
        *read_tables(spark, data_dir, "vendas", "cep_snapshots")
    )


def sales_with_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its postal code's location as of the sale date."""
    return join_snapshot_as_of_sale(
        *read_tables(spark, data_dir, "vendas", "cep_snapshots")
    )


def top_products_by_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the top products by revenue in each delivery state."""
    return get_top_products_by_state(
        *read_tables(spark, data_dir, "vendas", "cep_snapshots"), count
    )


def cep_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to each postal code's address, city or state as reported by the postal API."""
    return find_location_changes(read_table(spark, data_dir, "cep_snapshots"))


def cep_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unfetched postal codes, whose sales are unmatched in the location reports."""
    return find_unfetched_postal_codes(
        *read_tables(spark, data_dir, "vendas", "clientes", "cep_snapshots")
    )
