"""Parse raw file entries into typed records, without a shuffle and entirely within the JVM.

Entries are first parsed into *untyped records*, which add the parallel arrays ``names`` and ``texts``, plus
``nested``, the names of fields holding nested JSON. ``texts`` is null if the entry cannot be split into fields.
This step is written in SQL so the catalog's raw views can share it. The declared fields are then extracted by
name and cast to their types.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions import csv_text, json_text
from armazem.functions.values import parse_as
from armazem.schemas import CUSTOMERS, POSTAL, SALES, Fields, Source, quote_text
from armazem.sources.entries import ORIGIN_COLUMNS_SQL
from armazem.sources.views import evaluate_once_sql, query_dataframes

BAD_RECORD_SCHEMA: Fields = {
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "reason": "string",
    "raw_text": "string",
}

# Reversed because field lookup returns the first match, while the last duplicate key takes precedence in JSON.
_NAMES = "reverse(map_keys(object))"
_TEXTS = "reverse(map_values(object))"
_NESTED_FIELDS_SQL = f"""filter(map_keys(object), (name, i) ->
    left(map_values(object)[i], 1) IN ('[', '{{') AND array_position({_NAMES}, name) = size(object) - i)"""
_JSON_FIELDS_SQL = ", ".join(
    f"IF(has_tags, {json_text.untag_strings(array_expr)}, {array_expr}) AS {name}"
    for name, array_expr in {
        "names": _NAMES,
        "texts": _TEXTS,
        "nested": _NESTED_FIELDS_SQL,
    }.items()
)


def _csv_records_sql(entries: str, origin: str = ORIGIN_COLUMNS_SQL) -> str:
    """Build SQL that parses each non-empty line after a file's header as one record."""
    return f"""
        SELECT {origin}, line_no, raw_text, header AS names,
               IF(size(fields) = size(header) AND header IS NOT NULL, fields, NULL) AS texts,
               CAST(array() AS ARRAY<STRING>) AS nested
        FROM {entries}
        LATERAL VIEW {evaluate_once_sql(csv_text.split_fields("raw_text"))} AS fields
        WHERE line_no > 1 AND raw_text <> ''"""


def _json_records_sql(entries: str, origin: str = ORIGIN_COLUMNS_SQL) -> str:
    """Build SQL that parses a whole-file entry as an array of records and a line entry as a single record.

    The raw text of a valid array is dropped before the explode to avoid copying it into every record.
    """
    array_expr = "IF(line_no = 0, tagged, concat('[', tagged, ']'))"
    return f"""
        SELECT {origin}, line_no, raw_text, {_JSON_FIELDS_SQL}
        FROM (SELECT {origin}, line_no, tagged <> raw_text AS has_tags,
                     IF(line_no = 0 AND parsed IS NOT NULL, NULL, raw_text) AS raw_text,
                     IF(line_no = 0 OR size(parsed) = 1, parsed, NULL) AS objects
              FROM {entries}
              LATERAL VIEW {evaluate_once_sql(json_text.tag_strings("raw_text"))} AS tagged
              LATERAL VIEW {evaluate_once_sql(json_text.parse_objects(array_expr))} AS parsed
              WHERE raw_text <> '')
        LATERAL VIEW explode(coalesce(objects, array(NULL))) AS object"""


def _json_document_sql(entries: str, origin: str = ORIGIN_COLUMNS_SQL) -> str:
    """Build SQL that parses each non-empty file as one record."""
    return f"""
        SELECT {origin}, line_no, raw_text, {_JSON_FIELDS_SQL}
        FROM (SELECT *, tagged <> raw_text AS has_tags
              FROM {entries} LATERAL VIEW {evaluate_once_sql(json_text.tag_strings("raw_text"))} AS tagged)
        LATERAL VIEW {evaluate_once_sql(json_text.parse_object("tagged"))} AS object
        WHERE raw_text <> ''"""


_RECORD_SQL_BUILDERS = {
    SALES: _csv_records_sql,
    CUSTOMERS: _json_records_sql,
    POSTAL: _json_document_sql,
}


def untyped_records_sql(source: Source, entries: str) -> str:
    """Build SQL that parses the ``entries`` relation into untyped records."""
    return _RECORD_SQL_BUILDERS[source](entries)


def parse_untyped_records(
    source: Source, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a DataFrame of entries into untyped records, passing through the extra columns in ``keep``."""
    return query_dataframes(
        partial(
            _RECORD_SQL_BUILDERS[source], origin=", ".join([ORIGIN_COLUMNS_SQL, *keep])
        ),
        entries=entries,
    )


def field_text_sql(source: Source, field_name: str) -> str:
    """Build SQL that extracts a field's text from an untyped record; null if it is missing or, in CSV, empty."""
    text_expr = (
        f"get(texts, CAST(array_position(names, {quote_text(field_name)}) AS INT) - 1)"
    )
    return f"nullif({text_expr}, '')" if source is SALES else text_expr


def parse_records(source: Source, entries: DataFrame) -> DataFrame:
    """Split entries into fields and cast them with :func:`cast_records`."""
    return cast_records(source, parse_untyped_records(source, entries))


def cast_records(source: Source, untyped_records: DataFrame) -> DataFrame:
    """Add the declared fields as typed columns, plus a rejection ``reason`` that is null for valid records.

    A failed cast invalidates a whole CSV line, since it suggests misaligned columns. JSON values are
    keyed by name, so only the affected field is set to null.
    """
    text_exprs = [f"{field_text_sql(source, name)} AS {name}" for name in source.fields]
    typed_columns = [
        parse_as(F.col(f"_text.{name}"), dtype).alias(name)
        for name, dtype in source.fields.items()
    ]
    extracted = untyped_records.selectExpr(
        "*", f"struct({', '.join(text_exprs)}) AS _text"
    )
    records = extracted.select("*", F.inline(F.array(F.struct(*typed_columns))))
    if source is SALES:
        non_string_fields = [
            name for name, dtype in source.fields.items() if dtype != "string"
        ]
        cast_failed = " OR ".join(
            f"({name} IS NULL AND _text.{name} IS NOT NULL)"
            for name in non_string_fields
        )
        reason = f"CASE WHEN texts IS NULL THEN 'bad_shape' WHEN {cast_failed} THEN 'bad_value' END"
    else:
        reason = "IF(texts IS NULL, 'bad_json', NULL)"
    return records.withColumn("reason", F.expr(reason)).drop("_text")


def good_records(records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records.filter(F.col("reason").isNull())


def bad_records(records: DataFrame) -> DataFrame:
    """Return the malformed lines and files, with their origin and rejection reason."""
    return records.filter(F.col("reason").isNotNull()).select(*BAD_RECORD_SCHEMA)
