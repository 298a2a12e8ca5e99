"""Point-in-time customer features, computed from the data available at each snapshot date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.values import sum_counts, money_sum
from armazem.operators.ranking import get_latest_per_key
from armazem.sources.tables import read_tables
from armazem.storage import datasets, folders

QUARTER_STARTS = (
    "2024-04-01",
    "2024-07-01",
    "2024-10-01",
    "2025-01-01",
    "2025-04-01",
    "2025-07-01",
    "2025-10-01",
    "2026-01-01",
)
RECENT_DAYS = 90


def build_customer_features(
    sales: DataFrame, customers: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Build one row per snapshot date and customer with a sale both dated and uploaded before that date.

    Sales are pre-aggregated by the first snapshot that includes them and the first in which they are no
    longer recent. This leaves few rows even for the most active customer, so they can be repartitioned by
    customer before being exploded across dates, and the exploded rows are never shuffled.
    """
    snapshot_dates = F.lit(sorted(dates)).cast("array<date>")

    def get_next_snapshot_date(day: Column) -> Column:
        return F.coalesce(
            *[
                F.when(day < snapshot_dates[index], snapshot_dates[index])
                for index in range(len(dates))
            ]
        )

    def explode_snapshots(df: DataFrame) -> DataFrame:
        return (
            df.repartition("cliente_id")
            .withColumn("as_of", F.explode(snapshot_dates))
            .filter("as_of >= known_from")
        )

    upload_date = F.col("uploaded_at").cast("date")
    valid_sales = sales.filter(
        "cliente_id IS NOT NULL AND data_venda IS NOT NULL"
    ).withColumns(
        {
            "known_from": get_next_snapshot_date(F.greatest("data_venda", upload_date)),
            "stale_from": get_next_snapshot_date(F.date_add("data_venda", RECENT_DAYS)),
        }
    )
    activity = valid_sales.groupBy("cliente_id", "known_from", "stale_from").agg(
        F.count("*").alias("sales"),
        F.max("data_venda").alias("latest"),
        F.sum("valor").alias("valor"),
    )
    new_products = (
        valid_sales.filter("produto IS NOT NULL")
        .groupBy("cliente_id", "produto")
        .agg(F.min("known_from").alias("known_from"))
        .groupBy("cliente_id", "known_from")
        .agg(F.count("*").alias("new_products"))
    )
    is_recent = F.col("stale_from").isNull() | (F.col("as_of") < F.col("stale_from"))
    features = (
        explode_snapshots(activity.unionByName(new_products, allowMissingColumns=True))
        .groupBy("as_of", "cliente_id")
        .agg(
            F.sum("sales").alias("purchases"),
            sum_counts(F.when(is_recent, F.col("sales"))).alias(
                f"purchases_{RECENT_DAYS}d"
            ),
            F.datediff("as_of", F.max("latest")).alias("recency_days"),
            F.zeroifnull(money_sum("valor")).alias("spend"),
            sum_counts("new_products").alias("distinct_products"),
        )
    )
    customer_records = customers.withColumns(
        {"cliente_id": F.col("id"), "known_from": get_next_snapshot_date(upload_date)}
    )
    # Deduplication limits each customer's list to one entry per snapshot date, regardless of the record count.
    state_history = (
        get_latest_per_key(
            customer_records, ["cliente_id", "known_from"], ["uploaded_at", "estado"]
        )
        .groupBy("cliente_id")
        .agg(F.collect_list(F.struct("known_from", "estado")).alias("states"))
    )
    latest_state = F.array_max(
        F.filter("states", lambda state: state["known_from"] <= F.col("as_of"))
    )
    return features.join(state_history, "cliente_id", "left").select(
        *features.columns, latest_state["estado"].alias("estado")
    )


def customer_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[str] = QUARTER_STARTS,
) -> DataFrame:
    """Write the customer feature table, partitioned by snapshot date."""
    features = build_customer_features(
        *read_tables(spark, data_dir, "vendas", "clientes"), dates
    )
    path = f"{out_dir or folders.work_folder(spark, 'features')}/customer_features"
    return datasets.store(features, path, partition_by="as_of", rebalance=False)
