"""Metrics and alerts from the postal API call log. Duplicate log entries are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.joins import lookup_join
from armazem.sources.calls import deduplicate_calls, flag_failed_calls, read_responses
from armazem.storage import datasets, folders

# Alert when a fetcher exceeds this many failures within the alert window.
FAILURE_THRESHOLD = 3
ALERT_WINDOW_MINUTES = 5


def compute_hourly_metrics(responses: DataFrame) -> DataFrame:
    """Compute calls, failures, unanswered calls and failure rate per fetcher and clock hour."""
    hourly_counts = (
        deduplicate_calls(responses, "fetcher", "status")
        .groupBy(
            "fetcher", F.window("called_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
            F.count_if(F.col("status").isNull()).alias("unanswered"),
        )
    )
    return hourly_counts.withColumn("failure_rate", F.col("failures") / F.col("calls"))


def find_failure_bursts(
    responses: DataFrame,
    minutes: int = ALERT_WINDOW_MINUTES,
    tolerated: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Return the tumbling windows in which a fetcher had more than ``tolerated`` failures."""
    return (
        deduplicate_calls(responses, "fetcher")
        .groupBy("fetcher", F.window("called_at", f"{minutes} minutes"))
        .agg(F.count_if("failed").alias("failures"), F.count("*").alias("calls"))
        .filter(F.col("failures") > tolerated)
        .selectExpr(
            "fetcher",
            "window.start AS window_start",
            "window.end AS window_end",
            "failures",
            "calls",
        )
    )


def open_failures(responses: DataFrame) -> DataFrame:
    """Summarize each URL's failures since its last success, omitting URLs with none.

    The call outcomes are used twice, so they are materialized to parse the response bodies only once.
    """
    outcomes = flag_failed_calls(responses).select(
        "url", "called_at", "request_id", "status", "failed"
    )
    calls = datasets.materialize(outcomes, "call-outcomes")
    sort_key = F.struct("called_at", "request_id")
    last_successes = (
        calls.filter("NOT failed")
        .groupBy("url")
        .agg(F.max(sort_key).alias("last_success"))
    )
    failures = calls.filter("failed")
    return (
        lookup_join(failures.distinct(), last_successes, ["url"], sample_from=failures)
        .filter(F.col("last_success").isNull() | (sort_key > F.col("last_success")))
        .groupBy("url")
        .agg(
            F.count("*").alias("open_failures"),
            F.min("called_at").alias("first_failed_at"),
            F.max("called_at").alias("last_failed_at"),
            F.max_by("status", sort_key).alias("last_status"),
        )
    )


def api_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly call and error metrics for each fetcher."""
    return compute_hourly_metrics(read_responses(spark, data_dir))


def api_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    minutes: int = ALERT_WINDOW_MINUTES,
    tolerated: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Alert on fetchers that exceed the failure threshold within an alert window."""
    return find_failure_bursts(read_responses(spark, data_dir), minutes, tolerated)


def api_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the retry queue with the URLs whose latest call failed."""
    queue = open_failures(read_responses(spark, data_dir))
    return datasets.store(
        queue, f"{out_dir or folders.work_folder(spark, 'api')}/retry_queue"
    )
