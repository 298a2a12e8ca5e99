"""Sessionize events per key based on an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions.times import seconds_between, seconds_since_year_one
from armazem.operators.joins import lookup_join


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start``; an event less than ``gap_seconds`` after the previous one stays in its session.

    ``session_window`` would send all events for a key to one task. Instead, events are grouped into time
    buckets of ``gap_seconds``. Events in a bucket always share a session, so only each bucket's first and last
    timestamps are compared, and window size is bounded by the time range rather than the event count.
    """
    bucketed = events.withColumn(
        "_slot", F.floor(seconds_since_year_one(F.col(time_col)) / gap_seconds)
    )
    bucket_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    same_session = (
        seconds_between(F.lag("last").over(window), F.col("first")) < gap_seconds
    )
    session_starts = bucket_bounds.withColumn(
        "opening", F.when(~same_session.eqNullSafe(True), F.col("first"))
    ).select(key, "_slot", F.max("opening").over(window).alias("session_start"))
    return lookup_join(bucketed, session_starts, [key, "_slot"], "inner").drop("_slot")
