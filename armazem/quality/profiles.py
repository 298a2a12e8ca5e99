"""Column profiling: exact statistics and single-scan estimates from mergeable sketches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.times import truncate_to_month
from armazem.functions.values import sum_counts
from armazem.schemas import MONEY, SOURCES
from armazem.sources.tables import read_table

TIME_COLUMNS = ("uploaded_at", "fetched_at")

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.001.
_KLL_SKETCH_SIZE = 4096
# A frequent-items sketch of this size has a count error below 0.05% of the row count.
_MAX_TRACKED_VALUES = 10_000
_MERGE_GROUPS = 256


def read_history_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read sales, customers and snapshots into a dict keyed by table name."""
    return {
        source.history_table: read_table(spark, data_dir, source.history_table)
        for source in SOURCES
    }


def compute_exact_profile(table: str, df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, min, max and mode for every column, even if the table is empty.

    Grouping sets count the values of all columns in one scan. Each set populates only its own column, so
    a column's aggregates see rows from the other sets as nulls and ignore them.
    """
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        F.count("*").alias("_rows"),
        (F.grouping(df.columns[0]) == 0).alias("_of_first_column"),
    )
    row_count = sum_counts(F.when(F.col("_of_first_column"), F.col("_rows")))

    def profile_column(name: str) -> Column:
        is_not_null = F.col(name).isNotNull()
        mode = F.min(
            F.when(
                is_not_null,
                F.struct((-F.col("_rows")).alias("rarity"), F.col(name).alias("value")),
            )
        )
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - sum_counts(F.when(is_not_null, F.col("_rows")))).alias(
                "null_count"
            ),
            F.count(name).alias("distinct_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
            mode["value"].cast("string").alias("top_value"),
            F.zeroifnull(-mode["rarity"]).alias("top_count"),
        )

    return value_counts.select(F.inline(F.array(*map(profile_column, df.columns))))


def sketch_merge_key() -> Column:
    """Return a salt key for merging sketches in two stages, so no task receives one from every partition."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")


def compute_approx_profile(table: str, df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column."""
    aggs, profiles = [F.count("*").alias("rows")], []
    for index, name in enumerate(df.columns):
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        aggs += [
            F.count(name).alias(f"filled{index}"),
            F.hll_sketch_agg(hashed, _HLL_BITS).alias(f"hll{index}"),
        ]
        profiles.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                sum_counts("rows").alias("row_count"),
                sum_counts(F.col("rows") - F.col(f"filled{index}")).alias("null_count"),
                F.hll_sketch_estimate(F.hll_union_agg(f"hll{index}")).alias(
                    "distinct_estimate"
                ),
            )
        )
    return (
        df.groupBy(sketch_merge_key()).agg(*aggs).select(F.inline(F.array(*profiles)))
    )


def estimate_monthly_buyers(sales: DataFrame) -> DataFrame:
    """Count sales per product and month, and estimate monthly and rolling three-month distinct buyers.

    Each month is sketched once; the rolling estimate is a union of the monthly sketches.
    """
    monthly_sketches = (
        sales.filter(
            "produto IS NOT NULL AND cliente_id IS NOT NULL AND data_venda IS NOT NULL"
        )
        .groupBy(
            "produto", truncate_to_month("data_venda").alias("mes"), sketch_merge_key()
        )
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("cliente_id", _HLL_BITS).alias("sketch"),
        )
        .groupBy("produto", "mes")
        .agg(
            F.sum("sales").alias("total_vendas"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("produto")
        .orderBy(F.year("mes") * 12 + F.month("mes"))
        .rangeBetween(-2, 0)
    )
    return monthly_sketches.select(
        "produto",
        "mes",
        "total_vendas",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "buyers_3m"
        ),
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count non-null amounts per product and estimate their percentiles as ``p<percentile>`` columns.

    The sketch stores integer cents rather than doubles, so each estimate is an amount present in the data.
    """
    cents = (F.col("valor") * 100).cast("bigint")
    sketches = (
        sales.filter("valor IS NOT NULL")
        .groupBy("produto", sketch_merge_key())
        .agg(
            F.count("*").alias("amounts"),
            F.kll_sketch_agg_bigint(cents, _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("produto")
        .agg(
            F.sum("amounts").alias("value_count"),
            F.kll_merge_agg_bigint("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        ).cast("decimal(20,0)")
        / 100
        for percentile in percentiles
    }
    return sketches.withColumns(
        {name: value.cast(MONEY) for name, value in estimates.items()}
    ).drop("sketch")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Return every value in at least ``share`` of a column's non-null rows, and none below half that share."""
    if share < 0.002:
        raise ValueError("the sketch is too small to tell shares below 0.002 apart")
    cutoff = 0.75 * share
    unpivoted = df.unpivot(
        [], [F.col(name).cast("string") for name in columns], "column_name", "text"
    )
    sketch = F.expr(f"approx_top_k_accumulate(text, {_MAX_TRACKED_VALUES})").alias(
        "sketch"
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {int(2 / share)})"
    )
    return (
        unpivoted.filter("text IS NOT NULL")
        .groupBy("column_name", sketch_merge_key())
        .agg(F.count("*").alias("rows"), sketch)
        .groupBy("column_name")
        .agg(F.sum("rows").alias("column_rows"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("value_text", "rows_estimate"),
            "column_rows",
        )
        .filter(F.col("rows_estimate") >= cutoff * F.col("column_rows"))
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profiles for the business columns of sales, customers and snapshots."""
    tables = read_history_tables(spark, data_dir)
    profiles = [
        compute_exact_profile(table, df.drop(*TIME_COLUMNS))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns of sales, customers and snapshots without shuffling their values."""
    tables = read_history_tables(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [compute_approx_profile(table, df) for table, df in tables.items()],
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, by month and by rolling quarter."""
    return estimate_monthly_buyers(read_table(spark, data_dir, "vendas"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each product's amounts."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "vendas"))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent customers, products and postal codes in the sales table."""
    return find_frequent_values(
        read_table(spark, data_dir, "vendas"), ["cliente_id", "produto", "cep"], share
    )
