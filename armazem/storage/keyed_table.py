"""A Parquet table with one row per key, updated by numbered loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    prune_to_batch_range,
)
from armazem.operators.ranking import get_latest_per_key
from armazem.schemas import Fields, to_ddl
from armazem.storage import datasets, folders

TOMBSTONE_COLUMN = "removed"

_BASE = "_BASE"
_ALL_CHANGES = "_ALL_CHANGES"
_CHANGES = "_CHANGES"


class KeyedTable:
    """A merge-on-read table on plain Parquet whose upserts write only the changed rows.

    Updates are spread across the key space, so rewriting the affected partitions would rewrite nearly
    the whole table. Instead, each load writes a delta to ``load=<n>/``, and readers merge the deltas
    with the latest base snapshot. After ``max_changes`` deltas, the next load compacts them into one,
    or writes a new snapshot if they have reached a quarter of the current snapshot's size.

    A load is committed once its marker file exists. An interrupted load is invisible to readers and can
    be retried, and retrying a committed load is a no-op. Concurrent writers are not supported. Key
    comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.fields = fields
        self.keys = list(keys)
        self.values = [name for name in fields if name not in keys]
        self.max_changes = max_changes

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or -1 if there is none."""
        return max(self._live_loads(), default=-1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        load_ids = self._live_loads()
        snapshot_df = self._scan(load_ids[:1])
        if len(load_ids) > 1:
            delta_df = self._newest(self._scan(load_ids[1:]))
            snapshot_df = null_safe_anti_join(
                snapshot_df, delta_df, self.keys
            ).unionByName(delta_df)
        return self._present(snapshot_df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which is evaluated twice and should be cached."""
        load_ids = self._live_loads()
        if not load_ids:
            return datasets.empty(self.spark, self.fields)
        matched_df = null_safe_semi_join(
            prune_to_batch_range(self._scan(load_ids), keys_df, self.keys[0]),
            keys_df,
            self.keys,
        )
        return self._present(
            self._newest(matched_df) if len(load_ids) > 1 else matched_df
        )

    def commit(self, load_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``removed`` is true delete their key."""
        load_ids = self._live_loads()
        if load_ids and load_id <= load_ids[-1]:
            return
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        typed_columns = [
            F.col(name).cast(data_type) for name, data_type in self.fields.items()
        ]
        df = df.select(*typed_columns, is_deleted.alias(TOMBSTONE_COLUMN))
        marker = _CHANGES if load_ids else _BASE
        if len(load_ids) > self.max_changes:
            base_bytes, *delta_bytes = (
                folders.count_files_and_bytes(self.spark, self._folder(n))[1]
                for n in load_ids
            )
            if 4 * sum(delta_bytes) < base_bytes:
                marker = _ALL_CHANGES
                delta_df = self._newest(self._scan(load_ids[1:])).drop("load")
                df = null_safe_anti_join(delta_df, df, self.keys).unionByName(df)
            else:
                marker = _BASE
                unchanged_df = null_safe_anti_join(
                    self.read(), df, self.keys
                ).withColumn(TOMBSTONE_COLUMN, F.lit(False))
                df = unchanged_df.unionByName(df.filter(~F.col(TOMBSTONE_COLUMN)))
        if load_ids:
            # Avoid small files: a cached delta keeps every shuffle partition, however few rows it has.
            df = df.hint("rebalance")
        # Sorting lets lookups skip Parquet pages outside their key range.
        datasets.replace(df.sortWithinPartitions(*self.keys), self._folder(load_id))
        folders.write_marker(self.spark, self._folder(load_id), marker)

    def merge(
        self,
        load_id: int,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Commit ``combine(df, existing_df)``, where ``existing_df`` holds the current rows for the same keys."""
        last_load_id = self.last_load()
        if last_load_id < 0:
            self.commit(load_id, combine(df, self.lookup(df)))
        elif load_id > last_load_id:
            with datasets.cached(df):
                self.commit(load_id, combine(df, self.lookup(df)))

    def add(self, load_id: int, increments_df: DataFrame) -> None:
        """Increment the stored counts and sums for each key."""
        self.merge(load_id, increments_df, self.summed)

    def summed(self, increments_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Sum each value column by key across both DataFrames."""
        sums = [F.sum(name).alias(name) for name in self.values]
        return increments_df.unionByName(existing_df).groupBy(*self.keys).agg(*sums)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by a later load, which new readers no longer need."""
        live_ids = self._live_loads()
        return [
            self._folder(n)
            for n in self._written_loads()
            if n < max(live_ids, default=-1) and n not in live_ids
        ]

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/load={load_id}"

    def _written_loads(self) -> list[int]:
        return sorted(
            map(int, folders.list_partition_values(self.spark, self.path, "load"))
        )

    def _live_loads(self) -> list[int]:
        """Return the load IDs of the latest snapshot and any later committed deltas not superseded by compaction."""
        delta_ids, found_compaction = [], False
        for load_id in reversed(self._written_loads()):
            if folders.has_marker(self.spark, self._folder(load_id), _BASE):
                return [load_id, *reversed(delta_ids)]
            if not found_compaction:
                found_compaction = folders.has_marker(
                    self.spark, self._folder(load_id), _ALL_CHANGES
                )
                if found_compaction or folders.has_marker(
                    self.spark, self._folder(load_id), _CHANGES
                ):
                    delta_ids.append(load_id)
        return []

    def _scan(self, load_ids: Sequence[int]) -> DataFrame:
        fields = self.fields | {TOMBSTONE_COLUMN: "boolean", "load": "bigint"}
        if not load_ids:
            return datasets.empty(self.spark, fields)
        reader = self.spark.read.schema(to_ddl(fields)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, load_ids))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, self.keys, ["load", TOMBSTONE_COLUMN, *self.values]
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.fields)
