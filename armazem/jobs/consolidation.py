"""Main ETL job: consolidate raw sales, customers and postal documents into Parquet, partitioned by run time."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.database import Database, generate_unique_database_name
from armazem.catalog.processed import refresh_processed, register_processed
from armazem.functions.values import money_sum
from armazem.jobs.bookmark import Bookmark
from armazem.plans.unified import union_sources
from armazem.schemas import RUN_METADATA_SCHEMA, SOURCES, Source
from armazem.session import run_concurrently
from armazem.sources.raw_area import RawArea
from armazem.sources.readers import observe_record_counts
from armazem.sources.records import parse_records
from armazem.sources.tables import DEFAULT_RUN_TIME
from armazem.sources.undeclared import with_undeclared_fields
from armazem.storage import datasets, folders
from armazem.storage.processed_area import (
    PARTITION_COLUMN,
    SOURCE_LOG_SCHEMA,
    ProcessedArea,
    publish_run,
    stored_fields,
    write_run,
)

log = logging.getLogger(__name__)

DEFAULT_JOB_NAME = "data-consolidation-job"

UNDECLARED_FIELDS_SQL = """
    SELECT source, id, cep, fetched_at, field_name,
           IF(array_contains(extra_nested, field_name), NULL, text) AS value_text,
           IF(array_contains(extra_nested, field_name), text, NULL) AS value_json
    FROM (SELECT source, id, cep, NULL AS fetched_at, extra, extra_nested FROM consolidated_vendas
          UNION ALL SELECT source, id, cep, NULL, extra, extra_nested FROM consolidated_clientes
          UNION ALL SELECT source, NULL, cep, fetched_at, extra, extra_nested FROM consolidated_cep)
    LATERAL VIEW explode(extra) AS field_name, text"""


@dataclass(frozen=True)
class JobConfig:
    """Consolidation job parameters. Set ``packed_root`` when packed raw files are stored outside ``raw_root``."""

    job_name: str
    raw_root: str
    processed_root: str
    database: str
    packed_root: str | None = None

    def __post_init__(self):
        required = ("job_name", "raw_root", "processed_root", "database")
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"missing job parameters: {', '.join(missing)}")


@dataclass(frozen=True)
class SourceOutcome:
    """Record counts and load status for one source: ``LOADED``, ``ALL_BAD``, ``EMPTY`` or ``MISSING``."""

    state: str
    good_records: int = 0
    bad_records: int = 0


@dataclass(frozen=True)
class RunSummary:
    """Outcomes of a run, keyed by source name."""

    run_time: str
    sources: dict[str, SourceOutcome]


def resolve_run_time(run_time: str | None) -> str:
    """Validate an ISO timestamp, defaulting to now in UTC. Run times are partition values and sort as strings."""
    if run_time is None:
        return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
    parsed = datetime.fromisoformat(run_time)
    if parsed.tzinfo or not run_time.startswith(parsed.isoformat(timespec="seconds")):
        raise ValueError(
            f"a run time is written like 2026-02-01T00:00:00, not {run_time}"
        )
    return run_time


class Consolidation:
    """Loads a raw area into a processed area. Runs must not overlap or mix full and incremental modes.

    All writes are idempotent and the metadata row is written last, so a failed run can be recovered by
    rerunning it, and a metadata row guarantees that the run's datasets are complete.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark, self.config = spark, config
        self.raw = RawArea(spark, config.raw_root, config.packed_root)
        self.processed = ProcessedArea(spark, config.processed_root)

    def run(
        self, run_time: str | None = None, keep_history: bool = False
    ) -> RunSummary:
        """Run a full load of all raw files.

        A source with valid records overwrites its dataset, or adds a partition if ``keep_history`` is set.
        A source with no valid records leaves its dataset unchanged.
        """
        run_time = resolve_run_time(run_time)
        if self.processed.has_bookmark():
            raise ValueError(
                f"{self.processed.root} is filled incrementally; its bookmark would miss a full run"
            )
        entries = {
            source: self.raw.entries(source)
            for source in SOURCES
            if self.raw.locations(source)
        }
        return self._consolidate(run_time, entries, keep_history)

    def run_incremental(self, run_time: str | None = None) -> RunSummary:
        """Load files not claimed by an earlier run into a new partition of each dataset.

        Interrupted runs are completed first, using their original run times.
        """
        run_time = resolve_run_time(run_time)
        if not self.processed.has_bookmark() and folders.exists(
            self.spark, self.processed.source_log_path
        ):
            raise ValueError(
                f"{self.processed.root} was filled by full runs; their records would be added again"
            )
        bookmark = Bookmark(self.raw, self.processed.bookmark_path)
        if bookmark.is_finished(run_time):
            return self._logged_summary(run_time)
        for interrupted_run_time in bookmark.unfinished_runs():
            if interrupted_run_time != run_time:
                log.warning(
                    "completing the interrupted run of %s", interrupted_run_time
                )
                self._consolidate_claim(bookmark, interrupted_run_time)
        return self._consolidate_claim(bookmark, run_time)

    def write_source(
        self,
        source: Source,
        entries: DataFrame | None,
        run_time: str,
        keep_history: bool,
    ) -> SourceOutcome:
        """Read, parse, count and stage the entries in a single pass, then publish valid and invalid records.

        Invalid records are quarantined first, so a dataset is never published without its run's quarantine output.
        """
        locations = self.raw.locations(source)
        if entries is None:
            return SourceOutcome("EMPTY" if locations else "MISSING")
        observation = Observation()
        is_invalid = F.col("reason").isNotNull()
        records = with_undeclared_fields(
            source, parse_records(source, entries)
        ).withColumns(
            {
                "raw_text": F.when(is_invalid, F.col("raw_text")),
                "header": F.when(is_invalid, F.col("names")),
                "source": F.lit(source.name),
                "verdict": F.when(is_invalid, "bad").otherwise("good"),
            }
        )
        records = records.select(
            *[name for name in stored_fields(source) if name != PARTITION_COLUMN],
            "verdict",
        )
        records = datasets.coalesce_by_input_size(
            records, [location.path for location in locations.values()]
        )
        publish = partial(
            publish_run, self.spark, run_time=run_time, keep_history=keep_history
        )
        with folders.scratch(self.spark):
            staging_path = folders.intermediate_folder(
                self.spark, source.dataset, f"{self.processed.root}/_incoming"
            )
            observe_record_counts(records, observation).write.partitionBy(
                "verdict"
            ).parquet(staging_path)
            valid_count = observation.get["good"]
            invalid_count = observation.get["bad"]
            if invalid_count:
                publish(
                    f"{staging_path}/verdict=bad",
                    self.processed.quarantine_path(source),
                )
            if valid_count:
                publish(
                    f"{staging_path}/verdict=good", self.processed.dataset_path(source)
                )
        return SourceOutcome(
            "LOADED" if valid_count else "ALL_BAD" if invalid_count else "EMPTY",
            valid_count,
            invalid_count,
        )

    def _consolidate_claim(self, bookmark: Bookmark, run_time: str) -> RunSummary:
        summary = self._consolidate(
            run_time, bookmark.claim(run_time), keep_history=True
        )
        bookmark.finish(run_time)
        return summary

    def _consolidate(
        self, run_time: str, entries: Mapping[Source, DataFrame], keep_history: bool
    ) -> RunSummary:
        write_tasks = [
            partial(self.write_source, s, entries.get(s), run_time, keep_history)
            for s in SOURCES
        ]
        outcomes = run_concurrently(self.spark, *write_tasks)
        summary = RunSummary(
            run_time,
            {source.name: outcome for source, outcome in zip(SOURCES, outcomes)},
        )
        self._log_sources(summary)
        self._append_metadata(summary)
        refresh_processed(Database(self.spark, self.config.database))
        return summary

    def _log_sources(self, summary: RunSummary) -> None:
        log_rows = []
        for source in SOURCES:
            outcome = summary.sources[source.name]
            source_stats = (
                source.name,
                outcome.state,
                outcome.good_records,
                outcome.bad_records,
            )
            level = logging.INFO if outcome.good_records else logging.WARNING
            log.log(level, "source %s: %s, %d good and %d bad records", *source_stats)
            latest_partition = self.processed.newest_partition(source) or ""
            log_rows.append(
                (
                    self.config.job_name,
                    *source_stats,
                    latest_partition,
                    summary.run_time,
                )
            )
        log_df = datasets.create_literal_df(self.spark, log_rows, SOURCE_LOG_SCHEMA)
        write_run(
            log_df, self.processed.source_log_path, summary.run_time, keep_history=True
        )

    def _logged_summary(self, run_time: str) -> RunSummary:
        log_rows = (
            self.processed.source_log()
            .filter(F.col(PARTITION_COLUMN) == run_time)
            .collect()
        )
        outcomes = {
            row.source: SourceOutcome(row.state, row.good_records, row.bad_records)
            for row in log_rows
        }
        return RunSummary(run_time, outcomes)

    def _append_metadata(self, summary: RunSummary) -> None:
        counts = [summary.sources[source.name].good_records for source in SOURCES]
        if any(counts):
            metadata_row = (self.config.job_name, summary.run_time, *counts, "SUCCESS")
            existing_df = self.processed.metadata().filter(
                F.col("execution_time") == summary.run_time
            )
            if (
                metadata_row
                not in existing_df.filter(
                    F.col("job_name") == self.config.job_name
                ).collect()
            ):
                metadata_df = datasets.create_literal_df(
                    self.spark, [metadata_row], RUN_METADATA_SCHEMA
                )
                datasets.append(metadata_df, self.processed.metadata_path)


def read_consolidated_records(area: ProcessedArea) -> DataFrame:
    """Return the union of the three consolidated datasets."""
    return union_sources(area.dataset(source) for source in SOURCES)


def compute_run_totals(records: DataFrame) -> DataFrame:
    """Aggregate unioned records into row count, distinct postal code count and total amount per source and run."""
    return records.groupBy("source", PARTITION_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("cep").alias("distinct_ceps"),
        money_sum("valor").alias("valor_total"),
    )


def compute_stored_totals(area: ProcessedArea) -> DataFrame:
    """Apply :func:`compute_run_totals` to the stored datasets."""
    return compute_run_totals(read_consolidated_records(area))


def audit_counts(area: ProcessedArea) -> DataFrame:
    """Return the metadata count and the actual stored row count for each logged run and source."""
    count_columns = [
        F.col(source.count_column).alias(source.name) for source in SOURCES
    ]
    logged_counts = area.metadata().unpivot(
        "execution_time", count_columns, "source", "logged_count"
    )
    stored_counts = compute_stored_totals(area).selectExpr(
        f"{PARTITION_COLUMN} AS execution_time", "source", "row_count AS stored_count"
    )
    return logged_counts.join(
        stored_counts, ["execution_time", "source"], "left"
    ).fillna(0, "stored_count")


def consolidate_sources(
    spark: SparkSession,
    raw_root: str,
    out_dir: str | None = None,
    database: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run a full load of a raw area and return the union of the three stored datasets."""
    processed_root = out_dir or folders.work_folder(spark, "processed")
    config = JobConfig(
        DEFAULT_JOB_NAME,
        raw_root,
        processed_root,
        database or generate_unique_database_name(),
    )
    job = Consolidation(spark, config)
    job.run(run_time)
    return read_consolidated_records(job.processed)


def query_undeclared_fields(
    spark: SparkSession,
    raw_root: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Consolidate a raw area and query each record's fields that are not declared in the schema.

    To read a single field, use a query such as ``SELECT extra['canal'] FROM consolidated_vendas``.
    """
    area = ProcessedArea(spark, out_dir or folders.work_folder(spark, "processed"))
    consolidate_sources(spark, raw_root, area.root, database)
    return register_processed(area, database).sql(UNDECLARED_FIELDS_SQL)
