"""Reports on the run metadata written by consolidation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.times import timestamp_literal
from armazem.functions.values import parse_as
from armazem.monitoring.runs import RUNNING, SUCCEEDED
from armazem.operators.joins import interval_join
from armazem.operators.timeline import (
    SkewAwareWindow,
    preceding_max,
    preceding_min,
    previous_rows,
)
from armazem.schemas import RUN_METADATA_SCHEMA, SOURCES
from armazem.sources.tables import read_table, read_tables

BASELINE_RUNS = 5

_MAX_TIMESTAMP = "9999-12-31T23:59:59.999999"


def get_latest_metadata(metadata: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` metadata rows across all jobs."""
    return (
        metadata.select(*RUN_METADATA_SCHEMA)
        .orderBy(F.desc("execution_time"), "job_name")
        .limit(count)
    )


def find_volume_anomalies(metadata: DataFrame) -> DataFrame:
    """Find runs where a source's record count is under half or over twice its median in the job's prior five runs."""
    count_cols = [source.count_column for source in SOURCES]
    entries = metadata.select("job_name", "execution_time", *count_cols).distinct()
    window = SkewAwareWindow(metadata, "job_name", ["execution_time"])
    stack_args = ", ".join(
        f"'{s.name}', {s.count_column}, sort_array(recent.{s.count_column})[{BASELINE_RUNS // 2}]"
        for s in SOURCES
    )
    direction = """CASE WHEN record_count * 2.0 < usual_count THEN 'drop'
                        WHEN record_count > usual_count * 2.0 THEN 'jump' END"""
    return (
        window.scan(entries, recent=previous_rows(BASELINE_RUNS, *count_cols))
        .filter(F.size("recent") == BASELINE_RUNS)
        .selectExpr(
            "job_name",
            "execution_time",
            f"stack({len(SOURCES)}, {stack_args}) AS (source, record_count, usual_count)",
        )
        .withColumn("direction", F.expr(direction))
        .filter("direction IS NOT NULL")
    )


def _find_unmatched_runs_and_metadata(
    intervals: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find successful runs with no metadata row in their interval, and metadata rows outside every run.

    Neither check needs a join. With run starts and metadata rows ordered together by time, a row is matched if
    a run that started before it ends after it, and a run is matched if the next row comes before its end.
    """
    starts = intervals.selectExpr(
        "job_name",
        "started_on AS at",
        "false AS is_entry",
        "ends",
        "run_id",
        "run_state",
    )
    events = starts.unionByName(
        entries.withColumn("is_entry", F.lit(True)), allowMissingColumns=True
    )
    windowed = SkewAwareWindow(events, "job_name", ["at", "is_entry", "run_id"]).scan(
        events.distinct(),
        covered_until=preceding_max(F.col("ends")),
        next_entry=preceding_min(
            F.when(F.col("is_entry"), F.col("at"))
        ).looking_ahead(),
    )
    finding = f"""CASE
        WHEN is_entry AND (at <= covered_until) IS NOT TRUE THEN 'unknown_run'
        WHEN run_state = '{SUCCEEDED}' AND (next_entry <= ends) IS NOT TRUE THEN 'missing_metadata' END"""
    return windowed.withColumn("finding", F.expr(finding)).filter("finding IS NOT NULL")


def reconcile(runs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find discrepancies between scheduler runs and metadata rows, matched by job and run interval.

    ``missing_metadata`` is a successful run without a row, ``false_success`` a row from a run that failed,
    and ``unknown_run`` a row that matches no run.
    """
    intervals = runs.withColumn(
        "ends", F.coalesce("completed_on", timestamp_literal(_MAX_TIMESTAMP))
    )
    written_at = parse_as(F.col("execution_time"), "timestamp_ntz").alias("at")
    entries = metadata.select("job_name", "execution_time", written_at)
    failed_runs = intervals.filter(~F.col("run_state").isin(SUCCEEDED, RUNNING))
    failed_run_entries = interval_join(
        entries.distinct(), failed_runs, "job_name", "at", "started_on", "ends"
    )
    cols = ["job_name", "run_id", "run_state", "execution_time"]
    false_successes = failed_run_entries.select(
        F.lit("false_success").alias("finding"), *cols
    )
    return (
        _find_unmatched_runs_and_metadata(intervals, entries)
        .select("finding", *cols)
        .unionByName(false_successes)
    )


def last_run_metadata(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Report the metadata logged by the latest consolidation runs."""
    return get_latest_metadata(read_table(spark, data_dir, "run_metadata"), count)


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sudden drops and spikes in each source's record count."""
    return find_volume_anomalies(read_table(spark, data_dir, "run_metadata"))


def reconcile_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the successes reported in run metadata with the scheduler's run history."""
    return reconcile(*read_tables(spark, data_dir, "job_runs", "run_metadata"))
