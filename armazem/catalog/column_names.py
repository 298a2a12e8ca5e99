"""Discover field names in raw files and map them to catalog column names."""

import hashlib
import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.schemas import FILE_ORIGIN_FIELDS, SALES, Source
from armazem.sources.records import parse_untyped_records


def read_csv_headers(entries: DataFrame) -> DataFrame:
    """Return the upload time and distinct non-empty header ``names`` of each non-empty file."""
    names_expr = "coalesce(array_remove(array_distinct(header), ''), array()) AS names"
    return entries.filter("line_no = 1").selectExpr("uploaded_at", names_expr)


def discover_fields(source: Source, entries: DataFrame) -> DataFrame:
    """Return each field name with the count and first and last upload times of the files containing it.

    Field names come from the header of a CSV file and from the valid records of a JSON file.
    """
    if source is SALES:
        fields_df = read_csv_headers(entries).select(
            "uploaded_at", F.explode("names").alias("column_name")
        )
    else:
        records_df = parse_untyped_records(source, entries)
        fields_df = records_df.select(
            *FILE_ORIGIN_FIELDS, F.explode("names").alias("column_name")
        ).distinct()
    return fields_df.groupBy("column_name").agg(
        F.count("*").alias("file_count"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )


def map_fields_to_columns(
    field_names: Iterable[str],
    existing_columns: Collection[str],
    reserved: Collection[str] = (),
) -> dict[str, str]:
    """Map each field name to a column name for a table that already has ``existing_columns``.

    A field keeps its name unless it is ``reserved`` or invalid in the catalog, which is case-insensitive and rejects
    some punctuation. Such fields get a sanitized name suffixed with a hash of the original, stable across loads.
    """
    column_mapping: dict[str, str] = {}
    used_names = {name.lower() for name in [*existing_columns, *reserved]}
    existing_columns = set(existing_columns).difference(reserved)
    for name in field_names:
        digest = hashlib.sha256(name.encode()).hexdigest()[:8]
        sanitized_name = f"{re.sub('[^a-z0-9]+', '_', name.lower())[:40]}_{digest}"
        is_usable = (
            re.fullmatch(r"\w([\w -]{0,120}\w)?", name)
            and not {name.lower(), sanitized_name} & used_names
        )
        column_mapping[name] = (
            name if name in existing_columns or is_usable else sanitized_name
        )
        used_names.add(column_mapping[name].lower())
    return column_mapping
