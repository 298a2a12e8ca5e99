"""Read and write plain Parquet datasets."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from armazem.operators.joins import null_safe_anti_join, prune_to_batch_range
from armazem.operators.salting import fits_broadcast
from armazem.schemas import Fields, to_ddl
from armazem.storage import folders

# Below these thresholds, the overhead of scheduling another task outweighs the work it would do.
_MIN_BYTES_PER_TASK = 256 * 2**10
_FILES_PER_TASK = 500

# Spark's default file split size.
_SPLIT_BYTES = 128 * 2**20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], fields: Fields
) -> DataFrame:
    """Create a single-partition DataFrame from a few log or summary rows without starting Python workers."""
    rows_json = json.dumps(
        [dict(zip(fields, row, strict=True)) for row in rows], default=str
    )
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(fields)}>>"))
    )


def empty(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], fields).limit(0)


def read(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read a dataset with its declared schema, or return an empty DataFrame if it does not exist."""
    path = folders.current(spark, path)
    if not folders.exists(spark, path):
        return empty(spark, fields)
    return spark.read.schema(to_ddl(fields)).parquet(path).select(*fields)


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition batch or streaming text data across all cores if it has too few files to keep them busy.

    Text compresses so well that a single row group, and therefore a single task, can take minutes to parse.
    A table large enough to provide one split per core is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = folders.count_files_and_bytes(df.sparkSession, path)
    has_idle_cores = file_count < cores and total_bytes < cores * _SPLIT_BYTES
    return (
        df.repartition(cores)
        if has_idle_cores and total_bytes > file_count * _MIN_BYTES_PER_TASK
        else df
    )


def coalesce_by_input_size(rows: DataFrame, input_paths: Iterable[str]) -> DataFrame:
    """Coalesce based on the file count and size of ``input_paths``, avoiding small output files without a shuffle."""
    input_stats = [
        folders.count_files_and_bytes(rows.sparkSession, path) for path in input_paths
    ]
    task_count = sum(
        file_count // _FILES_PER_TASK + size // _MIN_BYTES_PER_TASK
        for file_count, size in input_stats
    )
    parallelism = min(rows.sparkSession.sparkContext.defaultParallelism, task_count)
    return rows.coalesce(
        max(1, parallelism, task_count * _MIN_BYTES_PER_TASK // _SPLIT_BYTES)
    )


def _rebalance(rows: DataFrame, partition_by: str) -> DataFrame:
    # The rebalance hint would send a small dataset to a single task, which would write every file sequentially.
    if fits_broadcast(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    return rows.hint("rebalance", partition_by)


def _build_writer(
    rows: DataFrame, partition_by: str | None, rebalance: bool = True
) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    return (_rebalance(rows, partition_by) if rebalance else rows).write.partitionBy(
        partition_by
    )


def replace(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Overwrite a dataset, leaving the existing data intact if the write fails.

    With ``rebalance``, a small partition is written as one file instead of one per task, while a large one is
    still written in parallel. The shuffle is not worthwhile when there are only a few partitions.
    """
    with folders.replacing(rows.sparkSession, path) as target:
        _build_writer(rows, partition_by, rebalance).parquet(target)


def store(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite a dataset with :func:`replace` and read it back."""
    replace(rows, path, partition_by, rebalance)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def append(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a dataset without modifying its existing files."""
    folders.recover_interrupted_swap(rows.sparkSession, path)
    _build_writer(rows, partition_by).mode("append").parquet(path)


def filter_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str], range_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose keys are not already in the dataset.

    The scan is pruned to the batch's range of the first key, so that key should increase over time. If ``rows``
    is expensive to compute, pass a cheaper upstream DataFrame as ``range_from`` to derive the range from.
    """
    spark = rows.sparkSession
    if not folders.exists(spark, path):
        return rows
    existing_df = spark.read.schema(rows.select(*keys).schema).parquet(path)
    return null_safe_anti_join(
        rows,
        prune_to_batch_range(
            existing_df, rows if range_from is None else range_from, keys[0]
        ),
        keys,
    )


def append_new(
    rows: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None
) -> None:
    """Append only the rows whose keys are not already in the dataset, making reruns idempotent."""
    append(filter_new_rows(rows, path, keys), path, partition_by)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session already configures it."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(
    rows: DataFrame, purpose: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Write rows to shared storage and read them back. The result has no lineage and survives executor loss.

    Upstream shuffle files are released immediately. By default Spark keeps them until garbage collection, so a
    multi-step job would need enough disk space for all of its shuffles at once.

    A small ``row_group_bytes`` lets multiple tasks read a single task's output in parallel.
    """
    path = folders.intermediate_folder(rows.sparkSession, purpose)
    writer = (
        rows.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else rows.write
    )
    with _shuffle_cleanup(rows.sparkSession):
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_stats(aggregated_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an aggregate if needed, so that Spark broadcasts it if and only if it is actually small.

    Spark estimates an aggregate to be about as large as its input, and would shuffle both sides of a join
    before learning its actual size.
    """
    return (
        aggregated_df
        if fits_broadcast(aggregated_df)
        else materialize(aggregated_df, purpose)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
