"""Deduplicate boilerplate lines across documents, such as menus, notices and signatures. Uses no Python UDFs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.columns import row_key, unique_column_name, hash_128
from armazem.llm.tables import read_documents
from armazem.operators.joins import lookup_join
from armazem.storage.datasets import materialize

_WHITESPACE = " \t\n\x0b\x0c\r"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also changes other letters, so it is limited to ASCII lines."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hashed key of every line long enough to be deduplicated."""
    return (
        documents.select("doc_id", row_key().alias("row"), _lines().alias("lines"))
        .select("doc_id", "row", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            "doc_id",
            "row",
            "position",
            hash_128(_lower_ascii(F.col("line"))).alias("key"),
        )
    )


def _deduplicate_lines(
    documents: DataFrame, min_documents: int, min_length: int, counted: bool
) -> DataFrame:
    lines = materialize(_hash_lines(documents, min_length), "lines")
    duplicate_keys = (
        lines.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("holders") >= min_documents)
        .select("key", "keeper")
    )
    row_col, dropped_col, lines_col = (
        unique_column_name(documents, name) for name in ("_row", "_lost", "_lines")
    )
    dropped_positions = (
        lookup_join(lines, duplicate_keys, ["key"], "inner")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("row").alias(row_col))
        .agg(F.collect_set("position").alias(dropped_col))
    )
    joined = lookup_join(
        documents.withColumn(row_col, row_key()),
        materialize(dropped_positions, "lost-lines"),
        [row_col],
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    return (
        joined.withColumns(
            {
                lines_col: _lines(),
                dropped_col: F.coalesce(dropped_col, F.array().cast("array<int>")),
            }
        )
        .withColumn(
            "text",
            F.array_join(
                F.transform(
                    retained_positions, lambda position: F.get(lines_col, position)
                ),
                "\n",
            ),
        )
        .withColumns(
            {
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.size(dropped_col).cast("long"),
            }
            if counted
            else {}
        )
        .drop(row_col, dropped_col, lines_col)
    )


def drop_repeated_lines_with_counts(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least ``min_length`` code points and occurs under at least ``min_documents`` ids,
    its lines are removed from all but the document with the highest id. Other lines are unchanged and stay in order.

    Keys are counted as 128-bit hashes with partial aggregation; hot keys are salted when they are joined back.
    The texts themselves are shuffled at most once, to join them with the line positions to drop.

    All rows and other columns are preserved. A null or empty text counts as one empty line and is returned as an
    empty string, as is a text whose lines are all dropped. Rows sharing an id count as one document, but each row's
    text is cleaned separately. Rows with a null id are not counted and have all repeated lines removed. Texts may be
    of any length.
    """
    return _deduplicate_lines(documents, min_documents, min_length, counted=True)


def without_repeated_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove repeated lines like :func:`drop_repeated_lines_with_counts`, changing ``text`` but adding no columns."""
    return _deduplicate_lines(documents, min_documents, min_length, counted=False)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's original and dropped line counts, and the SHA-256 of its deduplicated text."""
    cleaned = drop_repeated_lines_with_counts(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


# DuckDB SQL equivalent of line_dedup_report. Assumes unique document ids.
KEPT_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
