"""Streaming jobs that consume the postal service API call log.

Calls can be duplicated or arrive arbitrarily late and must still be counted exactly once, so none of these
jobs uses a watermark.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from armazem.functions.times import timestamp_literal
from armazem.jobs.landing import Landing
from armazem.monitoring.api import ALERT_WINDOW_MINUTES, FAILURE_THRESHOLD
from armazem.operators.joins import lookup_join
from armazem.operators.sessions import with_session_start
from armazem.schemas import POSTAL, Fields
from armazem.sources.calls import HTTP_OK, flag_failed_calls
from armazem.sources.tables import table_path
from armazem.storage import datasets
from armazem.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from armazem.streaming.job import StreamJob, deduplicate_stream

FAILURE_SCHEMA: Fields = {
    "request_id": "bigint",
    "fetcher": "string",
    "url": "string",
    "called_at": "timestamp_ntz",
}
FAILURE_WINDOW_SCHEMA: Fields = {
    "fetcher": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "failures": "bigint",
}
INCIDENT_SCHEMA: Fields = {
    "fetcher": "string",
    "first_failed_at": "timestamp_ntz",
    "last_failed_at": "timestamp_ntz",
    "failures": "bigint",
    "distinct_urls": "bigint",
}


class CallLogJob(StreamJob):
    """Base class for jobs that parse the body of every logged response."""

    inputs = ("api_responses",)

    def streams(self, data_dir: str, **source_options: str) -> list[DataFrame]:
        [responses_df] = super().streams(data_dir, **source_options)
        return [
            datasets.repartition_for_parsing(
                responses_df, table_path(data_dir, "api_responses")
            )
        ]


class ContinuousLanding(CallLogJob):
    """Runs the landing job on each micro-batch. Previously seen calls are skipped, so replays are idempotent."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.landing = Landing(spark, self.root)

    def sink(self, responses_df: DataFrame) -> DataStreamWriter:
        return responses_df.writeStream.foreachBatch(self.process)

    def process(self, responses_df: DataFrame, batch_id: int) -> None:
        self.landing.land(responses_df)

    def result(self) -> DataFrame:
        """Return every call with its ``destination``, plus the document fields for landed calls."""
        landed_df = self.landing.documents().selectExpr(
            "request_id",
            "'landed' AS destination",
            f"{HTTP_OK} AS status",
            *POSTAL.fields,
        )
        dead_letters_df = self.landing.dead_letters().selectExpr(
            "request_id", "'dead_letter' AS destination", "status"
        )
        return landed_df.unionByName(dead_letters_df, allowMissingColumns=True)


class FailureMonitor(CallLogJob):
    """Writes deduplicated failed calls to ``failures/`` and passes the new ones to :meth:`update`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        minutes: int = ALERT_WINDOW_MINUTES,
        failure_threshold: int = FAILURE_THRESHOLD,
    ):
        super().__init__(spark, root)
        self.minutes = minutes
        self.tolerated = failure_threshold
        self.failures_path = f"{self.root}/failures"

    def sink(self, responses_df: DataFrame) -> DataStreamWriter:
        new_failures_df = deduplicate_stream(
            flag_failed_calls(responses_df).filter("failed"), list(FAILURE_SCHEMA)
        )
        return new_failures_df.writeStream.outputMode("update").foreachBatch(
            self.process
        )

    def process(self, new_failures_df: DataFrame, batch_id: int) -> None:
        folder = f"{self.failures_path}/batch={batch_id}"
        datasets.replace(new_failures_df, folder)
        self.update(datasets.read(self.spark, folder, FAILURE_SCHEMA), batch_id)

    @abstractmethod
    def update(self, new_failures_df: DataFrame, batch_id: int) -> None:
        """Update the monitor's tables with the failures first seen in this batch."""


class FailureAlerts(FailureMonitor):
    """Alerts on each window, sliding by one minute, in which a fetcher exceeds the failure threshold."""

    @property
    def counts(self) -> KeyedTable:
        """Counts for every window with a failure, since late data can still push any of them over the threshold."""
        return KeyedTable(
            self.spark,
            f"{self.root}/counts",
            FAILURE_WINDOW_SCHEMA,
            ["window_start", "window_end", "fetcher"],
        )

    @property
    def alerts(self) -> KeyedTable:
        """Windows whose failure count exceeds the threshold."""
        return KeyedTable(
            self.spark,
            f"{self.root}/alerts",
            FAILURE_WINDOW_SCHEMA,
            ["window_start", "fetcher"],
        )

    def update(self, new_failures_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            new_failures_df.groupBy(
                "fetcher", F.window("called_at", f"{self.minutes} minutes", "1 minute")
            )
            .agg(F.count("*").alias("failures"))
            .selectExpr(
                "fetcher",
                "window.start AS window_start",
                "window.end AS window_end",
                "failures",
            )
        )
        # Commit alerts first: until the counts are also committed, a retry computes the same totals.
        with datasets.cached(
            self.counts.summed(increments_df, self.counts.lookup(increments_df))
        ) as window_counts_df:
            self.alerts.commit(
                batch_id, window_counts_df.filter(F.col("failures") > self.tolerated)
            )
            self.counts.commit(batch_id, window_counts_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


class Outages(FailureMonitor):
    """Sessionizes each fetcher's failures into incidents that end after ``minutes`` without a failure.

    A late failure can extend an incident or merge two. Each batch therefore recomputes the affected time range
    for each fetcher from the stored failures, leaving all other incidents unchanged.
    """

    @property
    def incidents(self) -> KeyedTable:
        """All incidents, including those that have not exceeded the failure threshold."""
        return KeyedTable(
            self.spark,
            f"{self.root}/incidents",
            INCIDENT_SCHEMA,
            ["first_failed_at", "fetcher"],
        )

    def update(self, new_failures_df: DataFrame, batch_id: int) -> None:
        if self.incidents.last_load() < 0:
            self.incidents.commit(batch_id, self._find_incidents(new_failures_df))
            return
        gap = F.expr(f"INTERVAL {self.minutes} MINUTES")
        batch_ranges_df = new_failures_df.groupBy("fetcher").agg(
            F.min("called_at").alias("since"), F.max("called_at").alias("until")
        )
        affected_df = lookup_join(
            self.incidents.read(), batch_ranges_df, ["fetcher"], "inner"
        ).filter(
            (F.col("last_failed_at") > F.col("since") - gap)
            & (F.col("first_failed_at") < F.col("until") + gap)
        )
        with datasets.cached(affected_df):
            recompute_ranges_df = (
                affected_df.selectExpr(
                    "fetcher", "first_failed_at AS since", "last_failed_at AS until"
                )
                .unionByName(batch_ranges_df)
                .groupBy("fetcher")
                .agg(F.min("since").alias("since"), F.max("until").alias("until"))
            )
            recomputed_df = self._find_incidents(
                self._failures_within(recompute_ranges_df)
            )
            changes_df = recomputed_df.join(
                affected_df.select(*self.incidents.keys), self.incidents.keys, "full"
            )
            self.incidents.commit(
                batch_id,
                changes_df.withColumn(TOMBSTONE_COLUMN, F.col("failures").isNull()),
            )

    def result(self) -> DataFrame:
        return self.incidents.read().filter(F.col("failures") > self.tolerated)

    def _failures_within(self, ranges_df: DataFrame) -> DataFrame:
        """Read the failures in each fetcher's range. A literal lower bound is pushed down to skip older batches."""
        lower_bound = timestamp_literal(
            ranges_df.agg(F.min("since").cast("string")).first()[0]
        )
        recent_df = datasets.read(
            self.spark, self.failures_path, FAILURE_SCHEMA
        ).filter(F.col("called_at") >= lower_bound)
        return lookup_join(recent_df, ranges_df, ["fetcher"], "inner").filter(
            "called_at BETWEEN since AND until"
        )

    def _find_incidents(self, failures_df: DataFrame) -> DataFrame:
        return (
            with_session_start(failures_df, "fetcher", "called_at", self.minutes * 60)
            .groupBy("fetcher", F.col("session_start").alias("first_failed_at"))
            .agg(
                F.max("called_at").alias("last_failed_at"),
                F.count("*").alias("failures"),
                F.count_distinct("url").alias("distinct_urls"),
            )
        )


def stream_land_api_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream API responses into the landing and dead-letter folders under the raw root ``out_dir``."""
    return ContinuousLanding(spark, out_dir).catch_up(data_dir)


def stream_api_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the call log into failure alerts over five-minute sliding windows."""
    return FailureAlerts(spark, out_dir).catch_up(data_dir)


def stream_api_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the call log into incidents, one for each burst of failures."""
    return Outages(spark, out_dir).catch_up(data_dir)
