"""Reports and alerts from the scheduler's run history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.times import timestamp_literal, seconds_between
from armazem.operators.graphs import find_roots
from armazem.operators.joins import lookup_join
from armazem.operators.ranking import get_top_n_per_key
from armazem.operators.timeline import SkewAwareWindow, preceding_min
from armazem.sources.tables import read_table

SUCCEEDED, RUNNING = "SUCCEEDED", "RUNNING"
FAILED_STATES = ("FAILED", "STOPPED", "ERROR")
SCHEDULE_HOURS = 2


def _seconds_until(end: Column) -> Column:
    return seconds_between(F.col("started_on"), end).cast("double")


def get_latest_runs(runs: DataFrame, count: int = 5) -> DataFrame:
    """Return each job's latest ``count`` runs with their start time, state and duration."""
    latest = get_top_n_per_key(
        runs, ["job_name"], [F.desc("started_on"), F.desc("run_id")], count
    )
    seconds = _seconds_until(F.col("completed_on")).alias("execution_seconds")
    return latest.select(
        "job_name", "rank_no", "run_id", "started_on", "run_state", seconds
    )


def find_slow_runs(runs: DataFrame, checked_at: str, minutes: int = 30) -> DataFrame:
    """Return runs that took longer than ``minutes``, measuring unfinished runs up to ``checked_at``."""
    elapsed = _seconds_until(
        F.coalesce("completed_on", timestamp_literal(checked_at))
    ).alias("elapsed_seconds")
    is_unfinished = F.col("completed_on").isNull().alias("unfinished")
    durations = runs.select(
        "run_id", "job_name", "started_on", "run_state", elapsed, is_unfinished
    )
    return durations.filter(F.col("elapsed_seconds") > minutes * 60)


def find_failures_with_recovery(runs: DataFrame) -> DataFrame:
    """Return each failed run with the next successful run of the same job, if any."""
    finished_runs = runs.filter(F.col("run_state").isin(SUCCEEDED, *FAILED_STATES))
    flagged_runs = finished_runs.withColumn("failed", F.col("run_state") != SUCCEEDED)
    # A success sorts before a failure with the same start time, so it does not count as that failure's recovery.
    window = SkewAwareWindow(
        flagged_runs, "job_name", ["started_on", "failed", "run_id"]
    )
    next_success = preceding_min(
        F.when(~F.col("failed"), F.struct("started_on", "run_id"))
    ).looking_ahead()
    failure_cols = ["run_id", "job_name", "started_on", "run_state", "error_message"]
    return (
        window.scan(flagged_runs, recovery=next_success)
        .filter("failed")
        .selectExpr(
            *failure_cols,
            "recovery.run_id AS recovery_run_id",
            "recovery.started_on AS recovery_started_on",
        )
    )


def compute_daily_usage(runs: DataFrame) -> DataFrame:
    """Aggregate runs, successes, durations and worker hours per job and start date."""
    seconds = F.when(
        F.col("completed_on") >= F.col("started_on"),
        _seconds_until(F.col("completed_on")),
    )
    return runs.groupBy(
        "job_name", F.col("started_on").cast("date").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("run_state") == SUCCEEDED).alias("succeeded"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
        (F.sum(seconds * F.col("workers")) / 3600).alias("worker_hours"),
    )


def find_schedule_gaps(
    runs: DataFrame, checked_at: str, hours: int = SCHEDULE_HOURS
) -> DataFrame:
    """Find the periods since each job's first run in which it missed scheduled starts.

    If the job has not resumed, ``resumed_at`` is null and only slots that ended by ``checked_at`` count. Retries are
    not scheduled starts. The window runs over distinct slots, so its partition size is bounded by the time range.
    """
    scheduled = runs.filter("previous_run_id IS NULL")
    slots = scheduled.select(
        "job_name", F.window("started_on", f"{hours} hours").alias("slot")
    ).distinct()
    resumed_at = F.lead("slot.start").over(
        Window.partitionBy("job_name").orderBy("slot.start")
    )
    gap_seconds = seconds_between(
        F.col("first_missed_at"),
        F.coalesce("resumed_at", timestamp_literal(checked_at)),
    )
    return (
        slots.select(
            "job_name",
            F.col("slot.end").alias("first_missed_at"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn("missed_runs", (gap_seconds / (hours * 3600)).cast("bigint"))
        .filter("missed_runs > 0")
    )


def summarize_error_causes(runs: DataFrame) -> DataFrame:
    """Aggregate runs with errors by the first line of the error message, with numbers masked."""
    first_line = F.regexp_extract("error_message", r"^[^\r\n]*", 0)
    return (
        runs.filter("error_message IS NOT NULL")
        .groupBy(F.regexp_replace(first_line, "[0-9]+", "#").alias("cause"))
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("job_name").alias("jobs"),
            F.min("started_on").alias("first_seen"),
            F.max("started_on").alias("last_seen"),
        )
    )


def retry_chains(runs: DataFrame) -> DataFrame:
    """Return each run with its first attempt's ID, its attempt number, and its retry chain's size and outcome.

    A run counts as a retry only if its parent is in ``runs`` and started earlier, which also rules out cycles.
    """
    retries = runs.filter("previous_run_id IS NOT NULL").selectExpr(
        "run_id AS node", "previous_run_id AS parent", "started_on"
    )
    parents = runs.selectExpr("run_id AS parent", "started_on AS parent_started_on")
    edges = lookup_join(retries, parents, ["parent"], "inner").filter(
        "parent_started_on < started_on"
    )
    roots = find_roots(edges.select("node", "parent")).withColumnRenamed(
        "node", "run_id"
    )
    attempts = runs.join(roots, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(root, run_id) AS first_run_id",
        "CAST(coalesce(depth, 0) + 1 AS INT) AS attempt_no",
        "run_state",
    )
    chains = attempts.groupBy("first_run_id").agg(
        F.count("*").alias("chain_runs"),
        F.bool_or(F.col("run_state") == SUCCEEDED).alias("chain_succeeded"),
    )
    root_ids = roots.selectExpr("root AS first_run_id")
    enriched = lookup_join(
        attempts.drop("run_state"),
        chains,
        ["first_run_id"],
        "inner",
        sample_from=root_ids,
    )
    return enriched.select(
        "run_id", "first_run_id", "attempt_no", "chain_runs", "chain_succeeded"
    )


def recent_job_runs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Report the latest ``count`` runs of each job."""
    return get_latest_runs(read_table(spark, data_dir, "job_runs"), count)


def long_run_alerts(
    spark: SparkSession,
    data_dir: str,
    checked_at: str = "2026-01-01T00:00:00",
    minutes: int = 30,
) -> DataFrame:
    """Alert on runs that exceed the duration threshold, including unfinished runs."""
    return find_slow_runs(read_table(spark, data_dir, "job_runs"), checked_at, minutes)


def failed_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on failed runs and report when each job recovered."""
    return find_failures_with_recovery(read_table(spark, data_dir, "job_runs"))


def job_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily run counts, durations and worker hours for each job."""
    return compute_daily_usage(read_table(spark, data_dir, "job_runs"))


def missed_run_alerts(
    spark: SparkSession,
    data_dir: str,
    checked_at: str = "2026-01-01T00:00:00",
    hours: int = SCHEDULE_HOURS,
) -> DataFrame:
    """Alert on scheduled runs that never started, which failure alerts cannot detect."""
    return find_schedule_gaps(
        read_table(spark, data_dir, "job_runs"), checked_at, hours
    )


def run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each error cause with its run count, job count, and first and last occurrence."""
    return summarize_error_causes(read_table(spark, data_dir, "job_runs"))


def resolve_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs into retry chains and report whether any attempt in each chain succeeded."""
    return retry_chains(read_table(spark, data_dir, "job_runs"))
