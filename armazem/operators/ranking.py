"""Deduplication, ranking and sorting operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_cols`` of each key's latest row, as ordered by those columns, plus any ``aggregates``.

    Nulls sort lowest and strings compare by code point. Partial aggregation means that each task shuffles
    at most one row per key.
    """
    latest = F.max(F.struct(*order_cols)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def find_superseding_rows(
    new: DataFrame, old: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the ``new`` rows that have no match in ``old`` or sort after their match by ``order_cols``.

    Both inputs must have one row per key. The ``held`` column contains the superseded row's ``order_cols``.
    """
    existing = old.select(*keys, F.struct(*order_cols).alias("held"))
    supersedes = F.col("held").isNull() | (F.struct(*order_cols) > F.col("held"))
    return new.join(existing, list(keys), "left").filter(supersedes)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_no``.

    Spark also applies this rank limit before the shuffle, so each task shuffles at most ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def sort_with_salt(df: DataFrame, *order_cols: Column) -> DataFrame:
    """Sort globally, salting with the partition ID to spread ties, even identical rows, across tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_cols, "_origin")
        .drop("_origin")
    )
