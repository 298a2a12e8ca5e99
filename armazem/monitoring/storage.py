"""Storage growth metrics for the raw area."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.schemas import SOURCES
from armazem.sources.raw_area import RawArea


def compute_daily_growth(raw_area: RawArea) -> DataFrame:
    """Compute file count, total bytes, largest file size and cumulative bytes per source and upload day."""
    listings = [
        raw_area.listing(source, empty_too=True).withColumn(
            "source", F.lit(source.name)
        )
        for source in SOURCES
    ]
    return (
        reduce(DataFrame.unionByName, listings)
        .groupBy("source", F.col("uploaded_at").cast("date").alias("upload_day"))
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
        .withColumn(
            "stored_bytes",
            F.sum("bytes").over(Window.partitionBy("source").orderBy("upload_day")),
        )
    )


def raw_storage_by_day(spark: SparkSession, raw_root: str) -> DataFrame:
    """Report the daily upload volume and cumulative size of each raw folder."""
    return compute_daily_growth(RawArea(spark, raw_root))
