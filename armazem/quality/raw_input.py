"""Pre-consolidation checks on raw input: malformed records, duplicate uploads and API schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import json_text
from armazem.operators.joins import lookup_join
from armazem.schemas import FILE_KEY, POSTAL_RESPONSE_SCHEMA, SOURCES, quote_text
from armazem.sources.calls import HTTP_OK, validate_responses, read_responses
from armazem.sources.raw_area import RawArea
from armazem.sources.records import BAD_RECORD_SCHEMA, bad_records, parse_records
from armazem.storage import datasets, folders


def find_bad_records(raw_area: RawArea) -> DataFrame:
    """Return the malformed lines and files from all sources."""
    bad_record_dfs = [
        bad_records(parse_records(source, raw_area.entries(source))).select(
            F.lit(source.name).alias("source"), "*"
        )
        for source in SOURCES
    ]
    return reduce(DataFrame.unionByName, bad_record_dfs)


def repeated_uploads(raw_area: RawArea) -> DataFrame:
    """Return files that duplicate an earlier upload from the same source, with the original file's ID.

    Files are compared by a digest of their full contents, so the contents are read once and never shuffled.
    """
    digest_dfs = [
        raw_area.digests(source).withColumn("source", F.lit(source.name))
        for source in SOURCES
    ]
    files = datasets.materialize(
        reduce(DataFrame.unionByName, digest_dfs), "file-digests"
    )
    content_key = ["source", "digest", "text_bytes"]
    originals = (
        files.groupBy(*content_key)
        .agg(
            F.min(F.struct("uploaded_at", "file_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(files, originals, content_key, "inner")
        .filter("file_id <> first.file_id")
        .selectExpr(
            "source",
            "file_id",
            "file_name",
            "first.file_id AS original_file_id",
            "text_bytes",
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report call count, first/last seen and drift status per top-level field and JSON type in accepted responses.

    Calls are pre-aggregated by ``shape`` (their list of field names and types), which has low cardinality.
    """
    schema_sql = f"transform({json_text.extract_typed_fields('body', 'object')}, m -> struct(m.name AS name, m.kind AS kind))"
    declared_fields_sql = f"array({', '.join(map(quote_text, POSTAL_RESPONSE_SCHEMA))})"
    absent_fields_sql = f"transform(array_except({declared_fields_sql}, shape.name), n -> struct(n AS name, 'absent' AS kind))"
    drift_status_sql = f"""CASE
        WHEN NOT array_contains({declared_fields_sql}, field_name) THEN 'undeclared'
        WHEN json_kind = 'string' THEN 'ok'
        WHEN json_kind IN ('null', 'absent') THEN 'missing'
        ELSE 'wrong_type' END"""
    schema_counts = (
        validate_responses(responses.filter(F.col("status") == HTTP_OK))
        .filter("reason IS NULL")
        .selectExpr("request_id", "called_at", f"{schema_sql} AS shape")
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("calls"),
            F.min("called_at").alias("first"),
            F.max("called_at").alias("last"),
        )
    )
    return (
        schema_counts.selectExpr(
            "*",
            f"inline(concat(shape, {absent_fields_sql})) AS (field_name, json_kind)",
        )
        .groupBy("field_name", "json_kind", F.expr(drift_status_sql).alias("verdict"))
        .agg(
            F.sum("calls").alias("calls"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def quarantine_bad_records(
    spark: SparkSession, raw_root: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append malformed raw lines and files to the quarantine table, and return that table."""
    path = f"{out_dir or folders.work_folder(spark, 'quality')}/bad_records"
    bad_records_df = find_bad_records(RawArea(spark, raw_root))
    if folders.exists(spark, path):
        # Comparing against the existing table takes two passes, so materialize to avoid parsing twice.
        bad_records_df = datasets.materialize(bad_records_df, "unreadable")
    datasets.append_new(
        bad_records_df, path, [*FILE_KEY, "line_no", "source"], "source"
    )
    return datasets.read(spark, path, {"source": "string"} | BAD_RECORD_SCHEMA).drop(
        "file_name"
    )


def find_duplicate_uploads(spark: SparkSession, raw_root: str) -> DataFrame:
    """List the raw files that duplicate an earlier upload and would be double-counted."""
    return repeated_uploads(RawArea(spark, raw_root))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which postal API response fields were added, were removed or changed type, and when."""
    return detect_schema_drift(read_responses(spark, data_dir))
