"""Streaming jobs that consume sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from armazem.functions.times import truncate_to_hour
from armazem.functions.values import money_sum
from armazem.operators.joins import lookup_join, null_safe_anti_join
from armazem.operators.ranking import get_latest_per_key, find_superseding_rows
from armazem.plans.customers import get_latest_customers
from armazem.plans.locations import get_latest_snapshots
from armazem.schemas import MONEY, MONEY_TOTAL, SALE_SCHEMA, UPLOAD_FIELDS, Fields
from armazem.session import run_concurrently
from armazem.sources.tables import read_tables
from armazem.storage import datasets
from armazem.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from armazem.streaming.job import StreamJob

DAILY_TOTAL_SCHEMA: Fields = {
    "data_venda": "date",
    "produto": "string",
    "total_vendas": "bigint",
    "valor_total": MONEY_TOTAL,
}
HOURLY_TOTAL_SCHEMA: Fields = {
    "hour_start": "timestamp_ntz",
    "total_vendas": "bigint",
    "valor_total": MONEY_TOTAL,
    "longest_delay_days": "int",
}
ENRICHED_SALE_SCHEMA: Fields = {
    "venda_id": "bigint",
    "produto": "string",
    "valor": MONEY,
    "data_venda": "date",
    "cliente_nome": "string",
    "estado": "string",
    "cidade_api": "string",
    "estado_api": "string",
}
DISTINCT_SALE_SCHEMA: Fields = SALE_SCHEMA | {"first_uploaded_at": "timestamp_ntz"}
SALE_VERSION_SCHEMA: Fields = UPLOAD_FIELDS | {"valor": MONEY, "cliente_id": "bigint"}
CUSTOMER_TOTAL_SCHEMA: Fields = {
    "cliente_id": "bigint",
    "total_compras": "bigint",
    "valor_total_gasto": MONEY_TOTAL,
    "priced_sales": "bigint",
}


def _delay_days() -> Column:
    return F.datediff(F.col("uploaded_at").cast("date"), "data_venda")


class HourlyUploads(StreamJob):
    """Maintain the sales count, revenue and maximum upload delay per upload hour.

    Each micro-batch is merged into the stored hourly totals, so late-arriving files are always counted.
    """

    inputs = ("vendas",)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.totals = KeyedTable(
            spark, f"{self.root}/totals", HOURLY_TOTAL_SCHEMA, ["hour_start"]
        )

    def sink(self, sales: DataFrame) -> DataStreamWriter:
        increments = sales.select(
            truncate_to_hour(F.col("uploaded_at")), F.lit(1), "valor", _delay_days()
        ).toDF(*HOURLY_TOTAL_SCHEMA)
        return increments.writeStream.foreachBatch(self.process)

    def process(self, increments: DataFrame, batch_id: int) -> None:
        self.totals.merge(
            batch_id,
            self._reduce(increments),
            lambda new, old: self._reduce(new.unionByName(old)),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _reduce(totals: DataFrame) -> DataFrame:
        return totals.groupBy("hour_start").agg(
            F.sum("total_vendas").alias("total_vendas"),
            money_sum("valor_total").alias("valor_total"),
            F.max("longest_delay_days").alias("longest_delay_days"),
        )


class DailyProductRevenue(StreamJob):
    """Maintain totals per day and product, excluding sales uploaded more than ``grace_days`` after the sale date.

    Lateness is computed per row. A watermark depends on what other data has arrived, so it would make totals
    depend on batch boundaries, and would drop late rows instead of quarantining them in ``set_aside/``.
    """

    inputs = ("vendas",)

    def __init__(
        self, spark: SparkSession, root: str | None = None, grace_days: int = 7
    ):
        super().__init__(spark, root)
        self.grace_days = grace_days
        self.totals = KeyedTable(
            spark, f"{self.root}/totals", DAILY_TOTAL_SCHEMA, ["data_venda", "produto"]
        )

    def sink(self, sales: DataFrame) -> DataStreamWriter:
        return sales.writeStream.foreachBatch(self.process)

    def process(self, sales: DataFrame, batch_id: int) -> None:
        is_on_time = _delay_days().between(0, self.grace_days).eqNullSafe(True)
        increments = (
            sales.filter(is_on_time)
            .groupBy(*self.totals.keys)
            .agg(
                F.count("*").alias("total_vendas"),
                money_sum("valor").alias("valor_total"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.add(batch_id, increments),
            lambda: datasets.replace(
                sales.filter(~is_on_time), f"{self.root}/set_aside/batch={batch_id}"
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def set_aside(self) -> DataFrame:
        """Return the sales quarantined for being late, undated or dated after their upload."""
        return datasets.read(
            self.spark, f"{self.root}/set_aside", SALE_SCHEMA | UPLOAD_FIELDS
        )


class DistinctSales(StreamJob):
    """Deduplicate sales records and track their earliest upload time, no matter how late a duplicate arrives.

    A record is appended to ``records/`` by the first batch that contains it. If a later batch has an earlier
    upload time for it, that time is written to ``amendments/`` and the record is not emitted again.
    """

    inputs = ("vendas",)

    def sink(self, sales: DataFrame) -> DataStreamWriter:
        distinct_sales = (
            sales.withColumn("batch_time", F.current_timestamp())
            .groupBy(*SALE_SCHEMA)
            .agg(
                F.min("uploaded_at").alias("first_uploaded_at"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                (F.min_by("batch_time", "uploaded_at") == F.max("batch_time")).alias(
                    "is_earliest"
                ),
            )
        )
        return (
            distinct_sales.filter("is_new OR is_earliest")
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        with datasets.cached(updates):
            for subdir, condition in {
                "records": "is_new",
                "amendments": "NOT is_new",
            }.items():
                datasets.replace(
                    updates.filter(condition).select(*DISTINCT_SALE_SCHEMA),
                    f"{self.root}/{subdir}/batch={batch_id}",
                )

    def result(self) -> DataFrame:
        records, amendments = (
            datasets.read(self.spark, f"{self.root}/{subdir}", DISTINCT_SALE_SCHEMA)
            for subdir in ("records", "amendments")
        )
        amended_records = amendments.groupBy(*SALE_SCHEMA).agg(
            F.min("first_uploaded_at").alias("first_uploaded_at")
        )
        return null_safe_anti_join(records, amendments, list(SALE_SCHEMA)).unionByName(
            amended_records
        )


class EnrichedSales(StreamJob):
    """Enrich each sale with customer and location data as of the job's most recent start."""

    inputs = ("vendas",)

    def __init__(
        self, customers: DataFrame, snapshots: DataFrame, root: str | None = None
    ):
        super().__init__(customers.sparkSession, root)
        latest_customers = get_latest_customers(
            customers, "nome", "estado"
        ).withColumnRenamed("nome", "cliente_nome")
        latest_locations = get_latest_snapshots(snapshots).selectExpr(
            "cep", "city AS cidade_api", "state AS estado_api"
        )
        # Materialize the lookup tables to avoid recomputing the latest versions in every micro-batch.
        self.buyers, self.places = run_concurrently(
            self.spark,
            lambda: datasets.materialize(latest_customers, "current-customers"),
            lambda: datasets.materialize(latest_locations, "current-places"),
        )

    def sink(self, sales: DataFrame) -> DataStreamWriter:
        return (
            sales.select(*SALE_SCHEMA)
            .withColumnRenamed("id", "venda_id")
            .writeStream.foreachBatch(self.process)
        )

    def process(self, sales: DataFrame, batch_id: int) -> None:
        sales_with_customer = lookup_join(sales, self.buyers, ["cliente_id"])
        enriched_sales = lookup_join(
            sales_with_customer, self.places, ["cep"], sample_from=sales
        )
        datasets.replace(
            enriched_sales.select(*ENRICHED_SALE_SCHEMA),
            f"{self.root}/sales/batch={batch_id}",
        )

    def result(self) -> DataFrame:
        return datasets.read(self.spark, f"{self.root}/sales", ENRICHED_SALE_SCHEMA)


class CustomerTotals(StreamJob):
    """Maintain the purchase count and total spend per customer, counting only the latest version of each sale.

    Each micro-batch looks up the versions it supersedes and applies the deltas, avoiding a full recomputation.
    """

    inputs = ("vendas",)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.versions = KeyedTable(
            spark,
            f"{self.root}/versions",
            {"id": "bigint"} | SALE_VERSION_SCHEMA,
            ["id"],
        )
        self.totals = KeyedTable(
            spark, f"{self.root}/totals", CUSTOMER_TOTAL_SCHEMA, ["cliente_id"]
        )

    def sink(self, sales: DataFrame) -> DataStreamWriter:
        return (
            sales.filter("id IS NOT NULL")
            .select("id", *SALE_VERSION_SCHEMA)
            .writeStream.foreachBatch(self.process)
        )

    def process(self, sales: DataFrame, batch_id: int) -> None:
        if self.versions.last_load() >= batch_id:
            return
        latest_sales = get_latest_per_key(sales, ["id"], list(SALE_VERSION_SCHEMA))
        upserts = find_superseding_rows(
            latest_sales, self.versions.lookup(sales), ["id"], list(SALE_VERSION_SCHEMA)
        )
        # Commit totals first: until the versions are also committed, a retry computes the same deltas.
        with datasets.cached(upserts):
            self.totals.merge(batch_id, self._differences(upserts), self._posted)
            self.versions.commit(batch_id, upserts)

    def result(self) -> DataFrame:
        return self.totals.read().drop("priced_sales")

    @staticmethod
    def _differences(upserts: DataFrame) -> DataFrame:
        delta_expr = "stack(2, cliente_id, valor, 1, held.cliente_id, -held.valor, -1) AS (cliente_id, valor, sign)"
        return (
            upserts.selectExpr(delta_expr)
            .filter("cliente_id IS NOT NULL")
            .groupBy("cliente_id")
            .agg(
                F.sum("sign").alias("total_compras"),
                money_sum("valor").alias("valor_total_gasto"),
                F.sum(F.when(F.col("valor").isNotNull(), F.col("sign"))).alias(
                    "priced_sales"
                ),
            )
        )

    def _posted(self, deltas: DataFrame, stored_totals: DataFrame) -> DataFrame:
        total_spend = F.when(F.col("priced_sales") > 0, F.col("valor_total_gasto"))
        return self.totals.summed(deltas, stored_totals).withColumns(
            {
                "valor_total_gasto": total_spend,
                TOMBSTONE_COLUMN: F.col("total_compras") == 0,
            }
        )


def stream_hourly_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the sales stream by upload hour."""
    return HourlyUploads(spark, out_dir).catch_up(data_dir)


def stream_daily_product_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the sales stream by day and product, quarantining late rows."""
    return DailyProductRevenue(spark, out_dir).catch_up(data_dir)


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the sales stream. Corrections are kept as separate records."""
    return DistinctSales(spark, out_dir).catch_up(data_dir)


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the sales stream with customer and location data."""
    return EnrichedSales(
        *read_tables(spark, data_dir, "clientes", "cep_snapshots"), out_dir
    ).catch_up(data_dir)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the sales stream by customer. A correction retracts the previous version of the sale."""
    return CustomerTotals(spark, out_dir).catch_up(data_dir)
