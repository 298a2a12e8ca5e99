"""File source and checkpointing logic shared by all streaming jobs.

Files can arrive out of order, and restored or delayed files may contain arbitrarily late rows. A watermark would
drop those rows, so no job relies on one. Each job produces the same result regardless of input order and batching.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from armazem.schemas import TABLE_SCHEMAS, to_ddl
from armazem.storage import folders

# Defaults, each applied only if the session has not already set it.
STREAM_SETTINGS = {
    # State is never evicted and would outgrow the heap, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one off-heap memory limit across an executor's state stores; otherwise each allocates its own memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "2000",
    # The state row count is only used for a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit the input size per micro-batch, so a failure while processing a backlog loses at most one batch of work.
BATCH_BYTES_SETTING = "spark.armazem.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream, using its declared schema."""
    # A plain path must be a folder, whereas a glob pattern also matches a single-file table.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(f"{escaped_dir}/{{{name}}}.parquet")


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires the ``update`` output mode.

    Unlike ``dropDuplicates``, this uses partial aggregation to collapse duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, which is checkpointed and stays the same on replay.
    """
    batch_times = [
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    ]
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(*batch_times)
        .filter("_first_batch = _last_batch")
        .drop("_first_batch", "_last_batch")
    )


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<data_dir>/<table>.parquet/``."""

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or folders.work_folder(spark, type(self).__name__)
        self.checkpoint_path = f"{self.root}/checkpoint"

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams. Batch processing must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def streams(self, data_dir: str, **source_options: str) -> list[DataFrame]:
        """Return the streams passed to :meth:`sink`, one per input table."""
        # By default Spark ignores files over a week older than the newest one, which would skip restored files.
        options = {"maxFileAge": "36500d"}
        if "maxFilesPerTrigger" not in source_options:
            options["maxBytesPerTrigger"] = self.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
        return [
            read_table_stream(self.spark, data_dir, name, **(options | source_options))
            for name in self.inputs
        ]

    def start(
        self, data_dir: str, every: str | None = None, **source_options: str
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If omitted, process available data and stop."""
        if not folders.exists(self.spark, data_dir):
            raise FileNotFoundError(f"there is no data folder {data_dir}")
        writer = self.sink(*self.streams(data_dir, **source_options)).option(
            "checkpointLocation", self.checkpoint_path
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _default_settings(self.spark, STREAM_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, data_dir: str, **source_options: str) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the cumulative result."""
        self.start(data_dir, **source_options).awaitTermination()
        return self.result()
