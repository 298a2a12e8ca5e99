"""Folder operations built on the Hadoop FileSystem API, supporting local, HDFS and object storage paths.

The library only deletes intermediate tables, and only within the call that created them: see :func:`scratch`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"
# Readers skip folders whose name starts with an underscore.
BACKUP_FOLDER = "_replaced"

_BACKUP_TIME_FORMAT = "%Y%m%dT%H%M%S%f"
_INCOMING, _PREVIOUS = "incoming", "previous-"
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Permission errors and other failures raise instead of returning False."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path."""
    if not exists(spark, path):
        return 0, 0
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to ``target``, whose parent must exist. Raise if ``target`` already exists."""
    file_system, source = _resolve(spark, path)
    _, destination = _resolve(spark, target)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def list_backups(spark: SparkSession, folder: str) -> list[str]:
    """List the backup paths for data replaced in a folder, newest first."""
    return [
        f"{folder}/{BACKUP_FOLDER}/{name}"
        for name in sorted(
            list_children(spark, f"{folder}/{BACKUP_FOLDER}"), reverse=True
        )
    ]


def get_backup_time(shelf: str) -> datetime:
    """Parse the UTC start time of an overwrite from its backup folder name."""
    return datetime.strptime(
        shelf.rsplit("/", 1)[1].split("-")[0].ljust(21, "0"), _BACKUP_TIME_FORMAT
    )


def is_swap_incomplete(spark: SparkSession, shelf: str) -> bool:
    """Return whether a swap moved the old data into the backup folder but left the new data staged there."""
    return len(children := list_children(spark, shelf)) > 1 and _INCOMING in children


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """List the backed-up versions of a path, newest first."""
    parent, name = qualify_path(spark, path).rsplit("/", 1)
    return [
        version
        for backup in list_backups(spark, parent)
        if exists(spark, version := f"{backup}/{_PREVIOUS}{name}")
    ]


def current(spark: SparkSession, path: str) -> str:
    """Return the current data location: ``path``, or its staging folder if a swap is in progress or interrupted."""
    if not exists(spark, path):
        for version in list_previous_versions(spark, path)[:1]:
            if is_swap_incomplete(spark, backup := version.rsplit("/", 1)[0]):
                return f"{backup}/{_INCOMING}"
    return path


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Complete a swap that was interrupted between its two renames. Writers call this first."""
    if (current_path := current(spark, path)) != path:
        move(spark, current_path, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused write location whose contents end up at ``path`` if the block succeeds.

    Spark's overwrite mode deletes before writing, so readers see no data while the job runs, and the data is
    lost if it fails. Here the previous version stays in place until the new one is fully written, and is then
    moved to a sibling ``_replaced/<time>/`` folder, from which it can be restored.
    """
    recover_interrupted_swap(spark, path)
    if not exists(spark, path):
        yield path
        return
    parent, name = qualify_path(spark, path).rsplit("/", 1)
    backup = f"{parent}/{BACKUP_FOLDER}/{datetime.now(UTC):{_BACKUP_TIME_FORMAT}}-{uuid4().hex[:8]}"
    yield f"{backup}/{_INCOMING}"
    move(spark, path, f"{backup}/{_PREVIOUS}{name}")
    move(spark, f"{backup}/{_INCOMING}", path)
    spark.catalog.refreshByPath(path)


def partition_folder(path: str, column: str, value: str) -> str:
    """Return a partition's path, escaping the value so that Spark reads it back correctly."""
    return f"{path}/{column}={quote(value, safe='+')}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    if not exists(spark, path):
        return []
    file_system, hadoop_path = _resolve(spark, path)
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of a folder's direct subfolders in sorted order."""
    file_system, hadoop_path = _resolve(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def modified_millis(spark: SparkSession, uri: str) -> int:
    """Return the modification time of the file at a percent-encoded URI, in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def modified_at(spark: SparkSession, folder: str) -> datetime:
    """Return the latest UTC modification time of a folder's direct children. Object stores lack folder timestamps."""
    file_system, hadoop_path = _resolve(spark, folder)
    entries = list(file_system.listStatus(hadoop_path)) or [
        file_system.getFileStatus(hadoop_path)
    ]
    millis = max(entry.getModificationTime() for entry in entries)
    return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions under a path, sorted lexicographically."""
    prefix = f"{column}="
    return sorted(
        unquote(name.removeprefix(prefix))
        for name in list_children(spark, path)
        if name.startswith(prefix)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_marker(
    spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER
) -> None:
    """Write an empty marker file to a folder. Creation is atomic, so it serves as a commit point."""
    file_system, hadoop_path = _resolve(spark, f"{folder}/{marker}")
    file_system.create(hadoop_path).close()


def has_marker(spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER) -> bool:
    """Return whether the folder contains the marker file written by :func:`write_marker`."""
    return exists(spark, f"{folder}/{marker}")


def shared_root(spark: SparkSession) -> str:
    """The folder that every machine can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="armazem-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/armazem/{purpose}-{uuid4().hex}"


def intermediate_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path (a :func:`work_folder` by default) that the enclosing :func:`scratch` deletes on exit."""
    path = (
        f"{parent}/{purpose}-{uuid4().hex}" if parent else work_folder(spark, purpose)
    )
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the block's intermediate folders on exit. DataFrames that depend on them must not be used afterwards.

    With ``keep_last``, the last folder, which holds the block's result, is left for the enclosing block to clean up.
    """
    outer_paths = _intermediates.get()
    tracked_paths = []
    token = _intermediates.set(tracked_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        retained_paths = [tracked_paths.pop()] if keep_last and tracked_paths else []
        if outer_paths is not None:
            outer_paths += retained_paths
        for path in tracked_paths:
            file_system, hadoop_path = _resolve(spark, path)
            file_system.delete(hadoop_path, True)
