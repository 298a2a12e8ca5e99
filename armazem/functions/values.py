"""Strict casting of raw strings to schema types, and exact aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from armazem.schemas import MONEY, MONEY_TOTAL

# Accepted formats for each type. A plain cast would also accept " 12", "1e3" and "2024-1".
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    MONEY: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def parse_as(text: Column, data_type: str) -> Column:
    """Cast a string to the given type; return null if it is malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, casting to ``MONEY_TOTAL`` so the type is stable across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_mean(amount: Column | str) -> Column:
    """Average the non-null amounts without the rounding that ``avg`` applies to decimals."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 rather than null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
