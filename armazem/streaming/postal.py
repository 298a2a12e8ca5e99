"""Streaming jobs that consume postal code snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from armazem.functions.times import seconds_between, seconds_since_year_one
from armazem.operators.joins import join_many_to_many, prune_to_batch_range
from armazem.plans.locations import SALE_LOCATION_EXPRS, get_latest_snapshots
from armazem.schemas import MONEY, SNAPSHOT_SCHEMA, UPLOAD_FIELDS, Fields
from armazem.session import run_concurrently
from armazem.storage import datasets
from armazem.storage.keyed_table import KeyedTable
from armazem.streaming.job import StreamJob

FETCH_INTERVAL_SECONDS = 3600

BUFFERED_SALE_SCHEMA: Fields = {
    "venda_id": "bigint",
    "valor": MONEY,
    "cep": "string",
    "hour": "bigint",
} | UPLOAD_FIELDS
BUFFERED_LOOKUP_SCHEMA: Fields = SNAPSHOT_SCHEMA | {"hour": "bigint"}
MATCH_SCHEMA: Fields = {
    "venda_id": "bigint",
    "valor": MONEY,
    "cep": "string",
    "uploaded_at": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    "cidade_api": "string",
    "estado_api": "string",
    "endereco_completo": "string",
}


class PostalLookup(StreamJob):
    """Maintain the latest location and first fetch time of each postal code, regardless of arrival order."""

    inputs = ("cep_snapshots",)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = SNAPSHOT_SCHEMA | {"first_fetched_at": "timestamp_ntz"}
        self.places = KeyedTable(spark, f"{self.root}/places", schema, ["cep"])

    def sink(self, snapshots: DataFrame) -> DataStreamWriter:
        return snapshots.withColumn(
            "first_fetched_at", F.col("fetched_at")
        ).writeStream.foreachBatch(self.process)

    def process(self, snapshots: DataFrame, batch_id: int) -> None:
        self.places.merge(
            batch_id,
            self._reduce(snapshots),
            lambda new, old: self._reduce(new.unionByName(old)),
        )

    def result(self) -> DataFrame:
        return self.places.read()

    @staticmethod
    def _reduce(snapshots: DataFrame) -> DataFrame:
        return get_latest_snapshots(
            snapshots, F.min("first_fetched_at").alias("first_fetched_at")
        )


def _hour_bucket(timestamp: Column) -> Column:
    return F.floor(seconds_since_year_one(timestamp) / FETCH_INTERVAL_SECONDS)


def _pairs(sales: DataFrame, lookups: DataFrame) -> DataFrame:
    """Range join on postal code and hour bucket. A lookup can match sales in the same or the previous bucket."""
    exploded_lookups = lookups.withColumn(
        "hour", F.explode(F.array("hour", F.col("hour") - 1))
    )
    keyed_sales = sales.select(
        "venda_id", "valor", "cep", "uploaded_at", F.struct("cep", "hour").alias("slot")
    )
    keyed_lookups = exploded_lookups.selectExpr(
        "fetched_at", *SALE_LOCATION_EXPRS, "struct(cep, hour) AS slot"
    )
    delay_seconds = seconds_between(F.col("uploaded_at"), F.col("fetched_at"))
    return (
        join_many_to_many(keyed_sales, keyed_lookups, "slot", "inner")
        .filter(delay_seconds.between(0, FETCH_INTERVAL_SECONDS))
        .select(*MATCH_SCHEMA)
    )


class FreshLookups(StreamJob):
    """Join each sale to lookups of its postal code fetched within an hour after upload, regardless of arrival order.

    Spark's stream-stream join must either keep unbounded state or drop late rows. This job buffers rows in
    Parquet instead, sorted by hour. Each micro-batch joins new sales to all lookups and new lookups to sales from
    earlier batches, and reads only the affected hours.
    """

    inputs = ("vendas", "cep_snapshots")

    def sink(self, sales: DataFrame, lookups: DataFrame) -> DataStreamWriter:
        events = sales.withColumnRenamed("id", "venda_id").unionByName(
            lookups, allowMissingColumns=True
        )
        bucketed_events = events.withColumn(
            "hour", _hour_bucket(F.coalesce("uploaded_at", "fetched_at"))
        ).filter("cep IS NOT NULL")
        return bucketed_events.select(
            *BUFFERED_SALE_SCHEMA | BUFFERED_LOOKUP_SCHEMA
        ).writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        sales, lookups = run_concurrently(
            self.spark,
            lambda: self._with_earlier(
                events.filter("uploaded_at IS NOT NULL"),
                "sales",
                BUFFERED_SALE_SCHEMA,
                batch_id,
            ),
            lambda: self._with_earlier(
                events.filter("fetched_at IS NOT NULL"),
                "lookups",
                BUFFERED_LOOKUP_SCHEMA,
                batch_id,
            ),
        )
        is_new = F.col("batch") == batch_id
        candidate_lookup_hours = sales.filter(is_new).selectExpr(
            "explode(array(hour, hour + 1)) AS hour"
        )
        matches = _pairs(
            sales.filter(is_new),
            prune_to_batch_range(lookups, candidate_lookup_hours, "hour"),
        )
        if batch_id:
            candidate_sale_hours = lookups.filter(is_new).selectExpr(
                "explode(array(hour - 1, hour)) AS hour"
            )
            buffered_sales = prune_to_batch_range(
                sales.filter(~is_new), candidate_sale_hours, "hour"
            )
            matches = matches.union(_pairs(buffered_sales, lookups.filter(is_new)))
        datasets.replace(matches, f"{self.root}/matches/batch={batch_id}")

    def result(self) -> DataFrame:
        return datasets.read(self.spark, f"{self.root}/matches", MATCH_SCHEMA)

    def _with_earlier(
        self, df: DataFrame, buffer_name: str, schema: Fields, batch_id: int
    ) -> DataFrame:
        datasets.replace(
            df.select(*schema).sortWithinPartitions("hour"),
            f"{self.root}/{buffer_name}/batch={batch_id}",
        )
        return datasets.read(
            self.spark, f"{self.root}/{buffer_name}", schema | {"batch": "bigint"}
        )


def stream_upsert_cep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshot stream into a lookup table with the latest location of each postal code."""
    return PostalLookup(spark, out_dir).catch_up(data_dir)


def stream_match_fresh_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the sales and snapshot streams, matching each sale to lookups fetched within an hour after its upload."""
    return FreshLookups(spark, out_dir).catch_up(data_dir)
