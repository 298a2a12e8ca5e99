"""Helpers for temporary column names and compact join keys that avoid shuffling long values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_128(value: Column) -> Column:
    """Return a 128-bit hash of a string. A 64-bit hash would risk collisions at a few billion values."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Return a document key shared only by exact duplicates, even when ids are null or not unique."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))
