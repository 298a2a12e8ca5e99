"""Materialized analytics tables: the sales mart, monthly revenue and address history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.database import Database
from armazem.functions.text import repair_cep
from armazem.functions.times import timestamp_literal, truncate_to_month
from armazem.functions.values import money_sum
from armazem.operators.joins import lookup_join, null_safe_anti_join
from armazem.operators.ranking import get_latest_per_key
from armazem.operators.timeline import SkewAwareWindow, previous_row, row_count
from armazem.plans.customers import get_latest_customers
from armazem.plans.locations import SALE_LOCATION_EXPRS, get_latest_snapshots
from armazem.schemas import MONEY_TOTAL, SALE_PRECEDENCE, Fields
from armazem.sources.file_choice import FILE_ID, FileFilter
from armazem.sources.tables import read_table, read_tables
from armazem.storage import datasets, folders
from armazem.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable

ADDRESS_COLUMNS = ["cep", "cidade", "estado"]

_TOTALS_FIELDS: Fields = {
    "mes": "date",
    "total_vendas": "bigint",
    "receita_total": MONEY_TOTAL,
}
MONTHLY_REVENUE_FIELDS: Fields = _TOTALS_FIELDS | {
    "added_rows": "bigint",
    "added_by": "bigint",
}
FILE_LEDGER_FIELDS: Fields = _TOTALS_FIELDS | {
    "file_id": "bigint",
    "added_by": "bigint",
}


def mart_rows(
    sales: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the latest version of each sale with a normalized postal code and current customer and location."""
    normalized_cep = repair_cep(F.col("cep")).alias("cep")
    latest_sales = get_latest_per_key(
        sales.filter("id IS NOT NULL"), ["id"], SALE_PRECEDENCE
    )
    month = truncate_to_month("data_venda").alias("mes")
    facts = latest_sales.select(
        F.col("id").alias("venda_id"),
        "cliente_id",
        "produto",
        "valor",
        "data_venda",
        month,
        normalized_cep,
    )
    latest_customers = get_latest_customers(customers, "nome", "cidade", "estado")
    with_customer = lookup_join(
        facts, latest_customers, ["cliente_id"], sample_from=sales
    )
    enriched = lookup_join(
        with_customer,
        get_latest_snapshots(snapshots),
        ["cep"],
        sample_from=sales.select(normalized_cep),
    )
    return enriched.selectExpr(
        *facts.columns, "nome AS cliente_nome", "cidade", "estado", *SALE_LOCATION_EXPRS
    )


def build_address_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history with contiguous, numbered versions. Current rows have a null ``valid_to``."""
    records = get_latest_per_key(
        customers.filter("id IS NOT NULL"), ["id", "uploaded_at"], ADDRESS_COLUMNS
    )
    window = SkewAwareWindow(customers, "id", ["uploaded_at"])
    address_changes = window.scan(
        records, before=previous_row(*ADDRESS_COLUMNS)
    ).filter(~F.col("before").eqNullSafe(F.struct(*ADDRESS_COLUMNS)))
    periods = window.scan(
        address_changes,
        earlier=row_count(),
        next=previous_row("uploaded_at").looking_ahead(),
    )
    return periods.selectExpr(
        "id",
        "CAST(earlier + 1 AS INT) AS version_no",
        *ADDRESS_COLUMNS,
        "uploaded_at AS valid_from",
        "next.uploaded_at AS valid_to",
    )


class MonthlyRevenue:
    """Monthly sales counts and revenue, updated incrementally from new uploads.

    A ledger records each sales file's contribution to each month. Processed files are not read again, new files are
    included regardless of their row timestamps, and contributions from deleted files are retracted. The ledger is
    written first and monthly totals are recomputed from it, so the next refresh completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger_path = f"{root}/revenue_by_file"
        self.table = KeyedTable(
            spark, f"{root}/monthly_revenue", MONTHLY_REVENUE_FIELDS, ["mes"]
        )

    def catch_up(self, sales: DataFrame, opened_on: str) -> None:
        """Load new files from a sales scan. On the first call, uploads before ``opened_on`` form the initial load."""
        self._restate_months()
        last_load_id = self.table.last_load()
        ledger = self._ledger()
        load_id = (
            F.lit(last_load_id + 1)
            if last_load_id >= 0
            else F.when(
                F.col("uploaded_at") < timestamp_literal(opened_on), 0
            ).otherwise(1)
        )
        stale_entries = ledger.filter("total_vendas > 0")
        new_entries = datasets.empty(self.spark, FILE_LEDGER_FIELDS)
        if sales.inputFiles():
            stale_entries = stale_entries.join(
                sales.selectExpr(f"{FILE_ID} AS file_id").distinct(),
                "file_id",
                "left_anti",
            )
            file_filter = FileFilter(sales, without=ledger.filter("total_vendas > 0"))
            group_keys = (
                truncate_to_month("data_venda").alias("mes"),
                F.expr(FILE_ID).alias("file_id"),
                load_id.alias("added_by"),
            )
            agg_exprs = F.count("*").alias("total_vendas"), money_sum("valor").alias(
                "receita_total"
            )
            new_entries = file_filter.refine(
                sales.filter(file_filter.condition).groupBy(*group_keys).agg(*agg_exprs)
            )
        retractions = stale_entries.selectExpr(
            "mes", "file_id", "0L AS total_vendas", f"{last_load_id + 1}L AS added_by"
        )
        changes = datasets.materialize(
            new_entries.unionByName(retractions, allowMissingColumns=True),
            "revenue-changes",
        )
        if not changes.isEmpty():
            datasets.replace(
                null_safe_anti_join(ledger, changes, ["file_id"]).unionByName(changes),
                self.ledger_path,
            )
            self._restate_months()

    def read(self) -> DataFrame:
        """Return monthly totals with the latest load's added row count and outcome: new, restated or unchanged."""
        added_rows = F.when(
            F.col("added_by") == self.table.last_load(), F.col("added_rows")
        ).otherwise(0)
        outcome = (
            F.when(added_rows == 0, "unchanged")
            .when(added_rows == F.col("total_vendas"), "new")
            .otherwise("restated")
        )
        return self.table.read().select(
            "mes",
            "total_vendas",
            "receita_total",
            added_rows.alias("added_rows"),
            outcome.alias("outcome"),
        )

    def _ledger(self) -> DataFrame:
        return datasets.read(self.spark, self.ledger_path, FILE_LEDGER_FIELDS)

    def _restate_months(self) -> None:
        """Commit monthly totals for each uncommitted load in the ledger. The initial load is never the latest."""
        ledger = self._ledger()
        [max_load_id] = ledger.agg(F.max(F.greatest("added_by", F.lit(1)))).first()
        for load_id in range(
            self.table.last_load() + 1, max_load_id + 1 if max_load_id else 0
        ):
            monthly_totals = (
                ledger.filter(F.col("added_by") <= load_id)
                .groupBy("mes")
                .agg(
                    F.sum("total_vendas").alias("total_vendas"),
                    money_sum("receita_total").alias("receita_total"),
                    F.sum(
                        F.when(F.col("added_by") == load_id, F.col("total_vendas"))
                    ).alias("added_rows"),
                    F.max("added_by").alias("added_by"),
                )
            )
            changed_months = monthly_totals.filter(F.col("added_by") == load_id)
            self.table.commit(
                load_id,
                changed_months.withColumn(TOMBSTONE_COLUMN, F.col("total_vendas") == 0),
            )


def build_sales_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild and register ``sales_mart``: one row per sale with customer and location, partitioned by month."""
    root = out_dir or folders.work_folder(spark, "mart")
    mart = mart_rows(
        *read_tables(spark, data_dir, "vendas", "clientes", "cep_snapshots")
    )
    datasets.replace(mart, f"{root}/sales_mart", partition_by="mes")
    catalog = Database.create(spark, database, root)
    catalog.register(
        "sales_mart", f"{root}/sales_mart", dict(mart.dtypes), partition_by="mes"
    )
    return catalog.table("sales_mart").select(*mart.columns)


def customer_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the customer address history."""
    root = out_dir or folders.work_folder(spark, "addresses")
    return datasets.store(
        build_address_history(read_table(spark, data_dir, "clientes")),
        f"{root}/address_history",
    )


def refresh_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    opened_on: str = "2025-11-01",
) -> DataFrame:
    """Incrementally refresh the monthly revenue table from unprocessed uploads.

    If the table does not exist, it is first initialized from the uploads before ``opened_on``.
    """
    revenue = MonthlyRevenue(spark, out_dir or folders.work_folder(spark, "revenue"))
    revenue.catch_up(read_table(spark, data_dir, "vendas"), opened_on)
    return revenue.read()
