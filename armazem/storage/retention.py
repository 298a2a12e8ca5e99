"""Find stale folders left by earlier runs.

The library only deletes data created by the running job. Stale folders are therefore only listed, so that the
storage owner can delete them or apply a lifecycle rule.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from armazem.storage import folders
from armazem.storage.keyed_table import KeyedTable


class StaleFolder(NamedTuple):
    """A folder that no current table needs, with the UTC time from which its age is measured."""

    kind: str
    path: str
    since: datetime


def _find_stale_folders(spark: SparkSession, folder: str) -> Iterator[StaleFolder]:
    subfolders = folders.list_subfolders(spark, folder)
    if folders.BACKUP_FOLDER in subfolders:
        for backup in folders.list_backups(spark, folder):
            if not folders.is_swap_incomplete(spark, backup):
                yield StaleFolder(
                    "replaced version", backup, folders.get_backup_time(backup)
                )
    if {"results", "executions"} <= set(subfolders):
        for result in folders.list_subfolders(spark, f"{folder}/results"):
            path = f"{folder}/results/{result}"
            yield StaleFolder("saved result", path, folders.modified_at(spark, path))
    if any(name.startswith("load=") for name in subfolders):
        table = KeyedTable(spark, folder, {}, [])
        for path in table.superseded_folders():
            yield StaleFolder("superseded load", path, folders.modified_at(spark, path))
    for name in subfolders:
        if "=" not in name and name not in (
            folders.BACKUP_FOLDER,
            "checkpoint",
            "results",
        ):
            yield from _find_stale_folders(spark, f"{folder}/{name}")


def find_expired_folders(
    spark: SparkSession, root: str, retention_days: int, now: datetime | None = None
) -> list[StaleFolder]:
    """The replaced versions, saved results and superseded loads under ``root`` that are over ``days`` old.

    Only folder names and times are read, and partitions are not entered. Inputs and current data are never listed.
    """
    cutoff = (now or datetime.now(UTC).replace(tzinfo=None)) - timedelta(retention_days)
    return [
        folder for folder in _find_stale_folders(spark, root) if folder.since < cutoff
    ]
