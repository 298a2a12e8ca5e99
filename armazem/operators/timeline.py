"""Skew-aware window aggregations over a key's preceding or following rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.operators.slicing import find_split_points, has_split_points, slice_number


@dataclass(frozen=True)
class Scan:
    """A window aggregate of ``value`` over the preceding rows, excluding the current row.

    ``fold`` aggregates values, and ``merge`` combines the partial aggregates of farther and nearer rows.
    An aggregate has the same type as a value, so ``fold`` also combines per-slice aggregates.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reach: int | None = None
    finish: Callable[[Column], Column] = lambda acc: acc
    descending: bool = False

    def looking_ahead(self) -> "Scan":
        """Return the same scan over the following rows."""
        return replace(self, descending=True)

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression that aggregates ``value``."""
        start = Window.unboundedPreceding if self.reach is None else -self.reach
        direction = F.desc if self.descending else F.asc
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, order))
            .rowsBetween(start, -1)
        )
        return self.finish(self.fold(value).over(window))


def previous_row(*columns: Column | str) -> Scan:
    """Build a scan for the previous row's columns as a struct; null for a key's first row."""
    return Scan(
        F.struct(*columns), F.last, lambda far, near: F.coalesce(near, far), reach=1
    )


def previous_rows(count: int, *columns: Column | str) -> Scan:
    """Build a scan for the columns of up to ``count`` preceding rows as an array of structs, nearest first."""

    def merge(far: Column, near: Column) -> Column:
        return F.slice(F.coalesce(F.concat(near, far), near), 1, count)

    def finish(arrays: Column) -> Column:
        return F.slice(F.flatten(F.reverse(arrays)), 1, count)

    return Scan(
        F.array(F.struct(*columns)), F.collect_list, merge, reach=count, finish=finish
    )


def row_count() -> Scan:
    """Build a scan that counts the preceding rows."""
    return Scan(
        F.lit(1), F.sum, lambda far, near: F.zeroifnull(far) + near, finish=F.zeroifnull
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum non-null value in the preceding rows."""
    return Scan(value, F.max, F.greatest)


def preceding_min(value: Column) -> Scan:
    """Build a scan for the minimum non-null value in the preceding rows."""
    return Scan(value, F.min, F.least)


class SkewAwareWindow:
    """A window partitioned by ``key`` and sorted by ``order`` that splits hot keys across tasks.

    A regular window sends all rows for a key to one task. Here, hot keys are range-partitioned into
    slices. Each slice is scanned independently and reduced to a partial aggregate; this small set of
    aggregates is then scanned and joined back to the slices. Without hot keys, the plan is a
    regular window.

    Split points are sampled from ``sample_from``, which may be the cheaper, unaggregated source of the
    DataFrame that is scanned later.
    """

    def __init__(self, sample_from: DataFrame, key: str, order: Sequence[str]):
        self.key, self.order = key, list(order)
        self.cuts = find_split_points(sample_from, key, order)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. Ties in the sort order are broken arbitrarily."""
        if not self.cuts:
            return df.withColumns(self._within([self.key], scans))

        is_hot_key = has_split_points(df, self.key, self.cuts)
        slice_keys = [self.key, "_slice"]
        sliced = df.withColumn(
            "_slice", F.when(is_hot_key, slice_number(df, self.cuts))
        )
        scanned = sliced.withColumns(self._within(slice_keys, scans))
        # Safe to broadcast: one row per slice and up to two slices per split point, so <= 2 * MAX_SPLIT_POINTS rows.
        prefix_aggs = F.broadcast(self._carried(sliced.filter(is_hot_key), scans))
        merged = {
            name: scan.merge(F.col("_carried")[name], F.col(name))
            for name, scan in scans.items()
        }
        return (
            scanned.join(prefix_aggs, slice_keys, "left")
            .withColumns(merged)
            .select(*df.columns, *scans)
        )

    def _within(
        self, partition_cols: Sequence[str], scans: dict[str, Scan]
    ) -> dict[str, Column]:
        return {
            name: scan.over(scan.value, partition_cols, self.order)
            for name, scan in scans.items()
        }

    def _carried(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each slice, aggregate the slices of the same key that precede it in scan order."""
        slice_keys = [self.key, "_slice"]
        position = F.row_number().over(
            Window.partitionBy(*slice_keys).orderBy(*self.order)
        )
        inclusive_aggs = {
            name: scan.merge(
                scan.over(scan.value, slice_keys, ["_position"]), scan.value
            )
            for name, scan in scans.items()
        }
        final_values = [
            (F.min_by if scan.descending else F.max_by)(name, "_position").alias(name)
            for name, scan in scans.items()
        ]
        numbered = sliced.withColumn("_position", position)
        slice_aggs = (
            numbered.withColumns(inclusive_aggs).groupBy(*slice_keys).agg(*final_values)
        )
        prefix_exprs = [
            scan.over(F.col(name), [self.key], ["_slice"]).alias(name)
            for name, scan in scans.items()
        ]
        return slice_aggs.select(*slice_keys, F.struct(*prefix_exprs).alias("_carried"))
