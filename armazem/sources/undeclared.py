"""Capture record fields that are not declared in the source's schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.schemas import SALES, Source, quote_text


def with_undeclared_fields(source: Source, records: DataFrame) -> DataFrame:
    """Add ``extra``, a map of undeclared field names to their text, and ``extra_nested`` to untyped records.

    ``extra_nested`` lists the undeclared fields that hold a JSON array or object. Nulls and empty or unnamed CSV
    fields are omitted. Duplicate field names are resolved the same way as for declared fields.
    """
    declared_names = f"array({', '.join(map(quote_text, source.fields))})"
    is_populated = (
        "field.texts <> '' AND field.names <> ''"
        if source is SALES
        else "field.texts IS NOT NULL"
    )
    undeclared_fields = f"""filter(arrays_zip(names, texts), (field, i) ->
        NOT array_contains({declared_names}, field.names) AND {is_populated} AND array_position(names, field.names) = i + 1)"""
    extra = F.expr(
        f"IF(names = {declared_names}, map(), map_from_entries({undeclared_fields}))"
    )
    return records.withColumns(
        {
            "extra": extra,
            "extra_nested": F.expr(f"array_except(nested, {declared_names})"),
        }
    )
