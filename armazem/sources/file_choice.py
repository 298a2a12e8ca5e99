"""File pruning: read a subset of a directory's files without opening the rest.

Spark pushes a ``_metadata`` predicate down to the file listing, but only if it compares against literals. New files
mostly span whole hours, so the predicate lists hours, which have low cardinality, and lists individual files only
for hours that also contain excluded files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A file is identified by its path and modification time, so an overwritten file counts as new.
FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_modification_time)"

# Maximum file IDs in the predicate. Above this, their hours are read in full and a semi join drops excluded files.
NAMED_FILES_SETTING = "spark.armazem.namedFiles"
DEFAULT_NAMED_FILES = 100_000

_HOUR = "unix_seconds(_metadata.file_modification_time) div 3600"


def _in_list_sql(expression: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


class FileFilter:
    """Filters a scan to files whose ``file_id`` is in ``only`` (if given) and not in ``without``."""

    def __init__(
        self,
        scan: DataFrame,
        only: DataFrame | None = None,
        without: DataFrame | None = None,
    ):
        files = scan.selectExpr(f"{FILE_ID} AS file_id", f"{_HOUR} AS hour").distinct()
        is_selected = F.lit(True)
        for flag_column, listing in (("in_only", only), ("in_without", without)):
            if listing is not None:
                files = files.join(
                    listing.select(
                        "file_id", F.lit(True).alias(flag_column)
                    ).distinct(),
                    "file_id",
                    "left",
                )
                is_selected &= F.col(flag_column).isNotNull() == (
                    flag_column == "in_only"
                )
        hours = (
            files.groupBy("hour")
            .agg(F.every(is_selected).alias("all"), F.some(is_selected).alias("any"))
            .filter("any")
        )
        is_full_by_hour = dict(hours.select("hour", "all").collect())
        full_hours, partial_hours = (
            [hour for hour in is_full_by_hour if is_full_by_hour[hour] == is_full]
            for is_full in (True, False)
        )

        self._wanted = files.filter(is_selected)
        max_file_ids = int(
            scan.sparkSession.conf.get(NAMED_FILES_SETTING, str(DEFAULT_NAMED_FILES))
        )
        partial_hour_files = (
            self._wanted.filter(_in_list_sql("hour", partial_hours)).take(
                max_file_ids + 1
            )
            if partial_hours
            else []
        )
        self._is_exact = len(partial_hour_files) <= max_file_ids
        partial_hours_sql = (
            _in_list_sql(FILE_ID, (file.file_id for file in partial_hour_files))
            if self._is_exact
            else _in_list_sql(_HOUR, partial_hours)
        )
        self.condition = F.expr(
            f"{_in_list_sql(_HOUR, full_hours)} OR {partial_hours_sql}"
        )

    def refine(self, df: DataFrame) -> DataFrame:
        """Filter rows read with ``condition`` down to the selected files, matching on ``file_id``.

        This may join on ``file_id``, so the input should have only one or a few rows per file.
        """
        return df if self._is_exact else df.join(self._wanted, "file_id", "left_semi")
