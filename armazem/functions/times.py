"""Arithmetic and formatting for ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or timestamp string."""
    return F.lit(text).cast("timestamp_ntz")


def build_period_filters(time: Column, cutoffs: Sequence[str]) -> list[Column]:
    """Return one filter per period delimited by the cutoffs, in chronological order. Lower bounds are inclusive."""
    bounds = [timestamp_literal(cutoff) for cutoff in sorted(cutoffs)]
    lower_filters = [F.lit(True), *(time >= bound for bound in bounds)]
    upper_filters = [*(time < bound for bound in bounds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def seconds_since_year_one(time: Column) -> Column:
    """Return seconds since 0001-01-01. The result is never negative, so integer division gives clock-aligned buckets."""
    return (time - timestamp_literal("0001-01-01")).cast("bigint")


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_literal("0001-01-01") + F.expr("INTERVAL 1 HOUR") * F.floor(
        seconds_since_year_one(time) / 3600
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``2026-01-31T16:24:16.419000``, always with six fractional digits."""
    text = F.translate(time.cast("string"), " ", "T")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def compact_text(time: Column) -> Column:
    """Format a timestamp as ``20260131_162416``."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def format_midnight_timestamp(date_col: Column) -> Column:
    """Format a date as ``2026-01-31T00:00:00``, matching the format of run times."""
    return F.concat(date_col.cast("string"), F.lit("T00:00:00"))
