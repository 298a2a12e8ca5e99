"""Job bookmark that tracks which raw files incremental runs have claimed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.schemas import (
    FILE_KEY,
    FILE_ORIGIN_FIELDS,
    SOURCES,
    Fields,
    Source,
    to_ddl,
)
from armazem.sources.raw_area import RawArea
from armazem.storage import datasets, folders
from armazem.storage.processed_area import PARTITION_COLUMN

CLAIM_FIELDS: Fields = {"source": "string"} | FILE_ORIGIN_FIELDS

_CLAIMED_MARKER = "_CLAIMED"


class Bookmark:
    """A Parquet table of file keys with one partition per run.

    A run *claims* its files before reading them and is marked finished after its last write. A retry
    reuses the claim and processes exactly the same files. Unlike a high-water mark, file keys also catch
    late-arriving files with old upload times. Storing them in a table lets an anti-join find new files.
    """

    def __init__(self, raw: RawArea, path: str):
        self.spark = raw.spark
        self.raw = raw
        self.path = path

    def unfinished_runs(self) -> list[str]:
        """Return the timestamps of runs that claimed files but did not finish."""
        return [
            run_time
            for run_time in self._claiming_runs()
            if not self.is_finished(run_time)
        ]

    def is_finished(self, run_time: str) -> bool:
        """Check whether the run completed all its writes."""
        return folders.has_marker(self.spark, self._folder(run_time))

    def finish(self, run_time: str) -> None:
        """Mark the run as finished so it is never reprocessed."""
        folders.write_marker(self.spark, self._folder(run_time))

    def claim(self, run_time: str) -> dict[Source, DataFrame]:
        """Claim files no other run has claimed and return their entries by source, omitting sources with no files."""
        claim_path = self._folder(run_time)
        if not folders.has_marker(self.spark, claim_path, _CLAIMED_MARKER):
            datasets.replace(self._unclaimed().hint("rebalance"), claim_path)
            folders.write_marker(self.spark, claim_path, _CLAIMED_MARKER)
        claimed_files = datasets.read(self.spark, claim_path, CLAIM_FIELDS)
        claimed_sources = {
            row.source for row in claimed_files.select("source").distinct().collect()
        }
        return {
            source: self.raw.entries(
                source, only=claimed_files.filter(F.col("source") == source.name)
            )
            for source in SOURCES
            if source.name in claimed_sources
        }

    def _unclaimed(self) -> DataFrame:
        listings = [
            self.raw.listing(source).withColumn("source", F.lit(source.name))
            for source in SOURCES
        ]
        all_files = reduce(DataFrame.unionByName, listings).select(*CLAIM_FIELDS)
        claim_paths = [self._folder(run_time) for run_time in self._claiming_runs()]
        if not claim_paths:
            return all_files
        claimed_files = self.spark.read.schema(to_ddl(CLAIM_FIELDS)).parquet(
            *claim_paths
        )
        return all_files.join(claimed_files, ["source", *FILE_KEY], "left_anti")

    def _claiming_runs(self) -> list[str]:
        run_times = folders.list_partition_values(
            self.spark, self.path, PARTITION_COLUMN
        )
        return [
            run_time
            for run_time in run_times
            if folders.has_marker(self.spark, self._folder(run_time), _CLAIMED_MARKER)
        ]

    def _folder(self, run_time: str) -> str:
        return folders.partition_folder(self.path, PARTITION_COLUMN, run_time)
