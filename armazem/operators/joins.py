"""Skew-aware joins that stay parallel when one join key dominates.

None of them forces a broadcast. Spark broadcasts a side that is below the session's threshold; otherwise
both sides are shuffled, with their hot keys salted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from armazem.functions.times import seconds_since_year_one
from armazem.operators.salting import HotKeys, fits_broadcast
from armazem.schemas import quote_name

# Time bucket widths for interval joins, growing by a factor of eight from one minute to millennia.
_BUCKET_SECONDS = [60 * 8**level for level in range(12)]
# Number of equal-width buckets used to find gaps in a batch's IDs, and maximum ranges pushed down to a scan.
_RANGE_CELLS, _MAX_RANGES = 4096, 24


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Require matching join key types: salting hashes keys, and equal numbers of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides of a join differ in the type of {', '.join(mismatched_keys)}"
        )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Left or inner join a possibly skewed DataFrame to a lookup table with one row per key.

    Unless the lookup is small enough to broadcast, hot keys are detected by sampling and only their lookup rows
    are replicated. If ``df`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``sample_from``.
    All columns of ``df`` are read, so drop unused ones first. Set ``match_nulls`` for a null-safe join.
    """

    def join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            _null_safe_join(left, right, keys, how)
            if match_nulls
            else left.join(right, list(keys), how)
        )

    _check_key_types(df, lookup, on)
    if fits_broadcast(lookup):
        return join(df, lookup, on)
    hot_keys = HotKeys.find(df if sample_from is None else sample_from, on)
    if not hot_keys.lanes:
        return join(df, lookup, on)
    salt = f"_lane_{uuid4().hex}"
    salted = df.withColumn(salt, hot_keys.one_lane(df))
    replicated = lookup.withColumn(salt, hot_keys.every_lane())
    return join(salted, replicated, [*on, salt]).drop(salt)


def star_join(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left :func:`lookup_join` for each join key and table in ``lookups``, shuffling ``df`` only once.

    Chained joins would reshuffle the full rows for every lookup too large to broadcast. Instead, only the distinct
    key combinations are joined to each lookup. ``df`` is read more than once, so it should be a plain scan.
    """
    key_combinations = df.select(*lookups).distinct()
    for key, lookup in lookups.items():
        key_combinations = lookup_join(key_combinations, lookup, [key], sample_from=df)
    return lookup_join(df, key_combinations, list(lookups), match_nulls=True)


def join_many_to_many(df: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """Left or inner join two DataFrames when either or both may be skewed on the join key.

    Each side salts its own hot keys and is replicated across the other side's salt buckets, so the row pairs
    of a key that is hot on both sides are partitioned into a grid.
    """
    _check_key_types(df, other, [key])
    other = other.filter(F.col(key).isNotNull())
    if fits_broadcast(other):
        return df.join(other, key, how)
    left_hot = HotKeys.find(df, [key])
    right_hot = HotKeys.find(other, [key])
    left = df.withColumn("_row_lane", left_hot.one_lane(df)).withColumn(
        "_partner_lane", right_hot.every_lane()
    )
    right = other.withColumn("_partner_lane", right_hot.one_lane(other)).withColumn(
        "_row_lane", left_hot.every_lane()
    )
    joined = left.join(
        right.withColumn("_matched", F.lit(True)),
        [key, "_row_lane", "_partner_lane"],
        how,
    )
    # A key that is hot on the right always has a match, so drop the unmatched rows from its empty salt buckets.
    return joined.filter(F.col("_matched") | (right_hot.lane_count() == 1)).drop(
        "_row_lane", "_partner_lane", "_matched"
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *[F.col(key).alias(f"_other_{key}") for key in keys]
    ).distinct()
    return df.join(
        other_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not appear in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _find_covering_ranges(
    batch: DataFrame, column: str, span: int
) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` integer ranges that cover the batch's values, split at the widest gaps."""
    bucket = F.expr(f"{quote_name(column)} div {span // _RANGE_CELLS + 1}")
    bucket_bounds = (
        batch.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    lows, highs = zip(*sorted(row[1:] for row in bucket_bounds))
    split_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
        : _MAX_RANGES - 1
    ]
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(lows)])
    ]


def prune_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to the rows that could match ``batch`` on ``column``.

    The batch's bounds become literals, so Parquet predicate pushdown can skip other data. Integer columns use
    multiple ranges, so that one old ID among new ones does not force a scan of every ID in between.
    """
    data_type = batch.schema[column].dataType
    ranges = [
        batch.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    ]
    [(low, high)] = ranges
    if (
        isinstance(data_type, IntegralType)
        and low
        and int(high) - int(low) > _MAX_RANGES
    ):
        ranges = _find_covering_ranges(batch, column, int(high) - int(low))
    predicates = [
        F.col(column).between(*(F.lit(bound).cast(data_type) for bound in bounds))
        for bounds in ranges
    ]
    return history.filter(reduce(or_, predicates, F.col(column).isNull()))


def join_as_of_day(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """As-of join each row to the ``order_cols`` of its key's version in effect on ``day_col``.

    The first of ``order_cols`` is the version timestamp; the highest-ordered version up to the end of the day
    is used. Both sides are first reduced to one row per key and day, so the forward-fill window is bounded
    by the number of days, however many rows a key has.
    """
    version_day = F.col(order_cols[0]).cast("date").alias(day_col)
    dated_versions = versions.select(
        key, version_day, F.struct(*order_cols).alias("_version")
    )
    date_spine = (
        dated_versions.unionByName(df.select(key, day_col), allowMissingColumns=True)
        .dropna(subset=[key, day_col])
        .groupBy(key, day_col)
        .agg(F.max("_version").alias("_version"))
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = date_spine.withColumn(
        "_version", F.last("_version", ignorenulls=True).over(fill_window)
    )
    return lookup_join(
        df,
        filled.dropna(subset="_version").select(key, day_col, "_version.*"),
        [key, day_col],
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point in time to the intervals with the same key that contain it, with inclusive bounds.

    Joining on the key alone would produce a Cartesian product per key. Instead, each interval is assigned to
    the one or two time buckets it overlaps, using the smallest bucket width that is at least its length, and
    each point probes its own bucket at every width in use.
    """

    def to_bucket(column: str) -> Column:
        return F.floor(seconds_since_year_one(F.col(column)) / F.col("_width"))

    duration = seconds_since_year_one(F.col(end)) - seconds_since_year_one(F.col(start))
    with_width = intervals.withColumn(
        "_width", F.coalesce(*[F.when(duration <= w, w) for w in _BUCKET_SECONDS])
    )
    widths = with_width.agg(F.collect_set("_width")).first()[0]
    bucketed = with_width.withColumn(
        "_cell", F.explode(F.array_distinct(F.array(to_bucket(start), to_bucket(end))))
    )
    probes = points.withColumn("_width", F.explode(F.lit(widths).cast("array<bigint>")))
    return (
        probes.withColumn("_cell", to_bucket(time_col))
        .join(bucketed, [key, "_width", "_cell"])
        .filter(F.col(time_col).between(F.col(start), F.col(end)))
        .drop("_width", "_cell")
    )
