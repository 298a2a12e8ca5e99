"""Split JSON array files that are too large for a single task into their individual objects.

Files are read as fragments delimited by closing braces. Three running totals classify each brace: the quote count
shows whether it is inside a string, the brace depth whether it closes an element, and the count of closed elements
which element it belongs to. A file is accepted only if all its elements and delimiters are valid. Other files fall
back to a whole-file read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions import json_text
from armazem.schemas import FILE_ORIGIN_FIELDS
from armazem.storage.datasets import materialize

_BLOCK_KEY = ["file_id", "block_start"]
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def _with_running_total(
    fragments: DataFrame, value_expr: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of ``value_expr`` per file. No window partition is larger than a block."""
    fragments = materialize(
        fragments.withColumn("step", F.expr(value_expr)), "array-steps"
    )
    block_totals = fragments.groupBy(*_BLOCK_KEY).agg(F.sum("step").alias("own"))
    block_offset = F.sum("own").over(
        Window.partitionBy("file_id").orderBy("block_start")
    ) - F.col("own")
    block_running_total = F.sum("step").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    )
    with_offsets = fragments.join(
        block_totals.select(*_BLOCK_KEY, block_offset.alias("earlier")), _BLOCK_KEY
    )
    return with_offsets.withColumn(
        output_col, F.col("earlier") + block_running_total
    ).drop("earlier", "step")


def _assign_element_indexes(fragments: DataFrame) -> DataFrame:
    """Map each fragment's ``position`` to its zero-based ``element`` index and whether it ``closes`` that element."""

    def count_open_braces_sql(parity: int) -> str:
        return rf"regexp_count(array_join(filter(parts, (part, i) -> i % 2 = {parity}), ''), r'\{{') AS opens{parity}"

    split_on_quotes = fragments.withColumn(
        "parts", F.split(F.regexp_replace("value", r"(?s)\\.", ""), '"')
    )
    counts = split_on_quotes.selectExpr(
        *_BLOCK_KEY,
        "position",
        "size(parts) - 1 AS quotes",
        count_open_braces_sql(0),
        count_open_braces_sql(1),
    )
    with_quote_count = _with_running_total(counts, "quotes", "seen")
    with_depth = _with_running_total(
        with_quote_count,
        "IF((seen - quotes) % 2 = 0, opens0, opens1) - (1 - seen % 2)",
        "depth",
    )
    with_close_flag = with_depth.selectExpr(
        *_BLOCK_KEY, "position", "IF(depth = 0 AND seen % 2 = 0, 1, 0) AS closes"
    )
    with_closed_count = _with_running_total(with_close_flag, "closes", "closed")
    return with_closed_count.selectExpr(
        "position", "closed - closes AS element", "closes"
    )


def split_arrays(scan: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one entry per object for the ``files`` that are valid arrays, and the files that could not be split.

    ``scan`` holds the file contents in ``value``, split on closing braces. ``files`` provides their ``text_bytes``.
    """
    fragments = materialize(
        scan.withColumn("position", F.monotonically_increasing_id()), "array-pieces"
    )
    sorted_values = F.array_sort(
        F.collect_list(F.struct("block_start", "position", "value"))
    )["value"]
    by_element = fragments.join(_assign_element_indexes(fragments), "position").groupBy(
        *FILE_ORIGIN_FIELDS, "element"
    )
    element_texts = by_element.agg(
        F.min("block_start").alias("block_start"),
        F.array_join(sorted_values, "}").alias("text"),
        F.every(F.col("closes") == 0).alias("is_tail"),
    )
    has_valid_prefix = f"regexp_extract(text, r'^{_WHITESPACE_PATTERN}(.)', 1) = IF(element = 0, '[', ',')"
    is_object = (
        f"{has_valid_prefix} AND {json_text.parse_objects('raw_text')} IS NOT NULL"
    )
    elements = element_texts.withColumn(
        "raw_text",
        F.expr(f"regexp_replace(text, r'^{_WHITESPACE_PATTERN}.', '[') || '}}]'"),
    ).selectExpr(
        *FILE_ORIGIN_FIELDS,
        *("block_start", "raw_text", "is_tail"),
        "octet_length(text) + IF(is_tail, 0, 1) AS bytes",
        rf"IF(is_tail, text RLIKE r'^{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z', {is_object}) AS is_valid",
    )
    elements = materialize(elements, "array-elements")

    file_checks = elements.groupBy("file_id").agg(
        F.expr("every(is_valid) AND some(is_tail)").alias("is_valid"),
        F.sum("bytes").alias("text_bytes"),
    )
    valid_files = materialize(
        files.join(
            file_checks.filter("is_valid"), ["file_id", "text_bytes"], "left_semi"
        ),
        "valid-arrays",
    )
    valid_blocks = elements.select(*_BLOCK_KEY).distinct().join(valid_files, "file_id")
    entries = elements.filter("NOT is_tail").join(
        valid_blocks.select(*_BLOCK_KEY), _BLOCK_KEY
    )
    return entries.selectExpr(
        *FILE_ORIGIN_FIELDS, "0 AS line_no", "raw_text"
    ), files.join(valid_files, "file_id", "left_anti")
