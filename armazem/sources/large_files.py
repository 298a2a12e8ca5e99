"""Read large or compressed text files line by line, with the same results as a whole-file read.

Spark's line reader strips the byte order mark (BOM) and does not report a trailing newline. Both are inferred from
byte counts, using the file size for an uncompressed file and two additional scans for a compressed one.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions import csv_text
from armazem.schemas import FILE_ORIGIN_FIELDS, SALES, Source
from armazem.sources.entries import DIGEST_SEEDS, ARRAY_START_PATTERN, line_hash
from armazem.storage.datasets import materialize

# Extensions that Spark decompresses on read. For these, file size is a poor indicator of text size.
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")

_BOM = "\ufeff"
_BOM_BYTES = len(_BOM.encode())
_FILE_COLUMNS = list(FILE_ORIGIN_FIELDS)
# A single task decompresses each file. Write its lines in small row groups so they can be parsed in parallel.
_ROW_GROUP_BYTES = 2 * 2**20

# Reader options for three scans: by line; by comma, which preserves line endings; and by line with one character per
# byte, which preserves the BOM. The last uses separator and quote characters that no byte can decode to.
LARGE_FILE_READERS = (
    dict(file_format="text", lineSep="\n"),
    dict(file_format="text", lineSep=","),
    dict(
        file_format="csv",
        schema="value string",
        multiLine="true",
        encoding="ISO-8859-1",
    )
    | dict(lineSep="\n", sep="\u0100", quote="\u0101"),
)


def is_compressed(path: Column) -> Column:
    """Check whether Spark decompresses the file. Avoids a regex because it is evaluated for every scanned row."""
    return reduce(or_, map(path.endswith, _COMPRESSED_EXTENSIONS))


class LargeFiles:
    """Line-based reader that numbers the lines within each file.

    Each of the three scans has ``value``, the file's identifying columns, ``file_path``, ``file_size`` and
    ``block_start``. Lines are materialized once, because a rescan may use different block boundaries if the cluster
    has been resized. A line number is the line's position in its block plus the line count of the preceding blocks,
    so only one row per block is ever sorted, or passed to ``filter_files`` to exclude files.
    """

    def __init__(
        self,
        lines: DataFrame,
        comma_scan: DataFrame,
        byte_scan: DataFrame,
        filter_files: Callable[[DataFrame], DataFrame],
    ):
        self._by_comma = comma_scan
        self._as_bytes = byte_scan
        lines = lines.withColumnRenamed("value", "line").withColumn(
            "position", F.monotonically_increasing_id()
        )
        self._lines = materialize(lines, "lines", _ROW_GROUP_BYTES)
        self._blocks = materialize(filter_files(self._describe_blocks()), "blocks")

    def entries(self, source: Source) -> DataFrame:
        """Return the lines as entries, excluding JSON array files; see :meth:`array_files`."""
        has_newline = F.col("ends_line") | (F.col("line_no") < F.col("file_lines"))
        raw_text = (
            F.when(has_newline, F.regexp_replace("line", r"\r\z", ""))
            .otherwise(F.col("line"))
            .alias("raw_text")
        )
        if source is SALES:
            return self._numbered().select(
                *_FILE_COLUMNS, "line_no", raw_text, "header"
            )
        return (
            self._numbered()
            .filter("NOT is_array")
            .select(*_FILE_COLUMNS, "line_no", raw_text)
        )

    def array_files(self) -> DataFrame:
        """Return the ID and ``text_bytes`` of files that start with ``[`` and so cannot be parsed line by line."""
        return self._blocks.filter("is_array AND block_start = 0").select(
            "file_id", "text_bytes"
        )

    def digests(self) -> DataFrame:
        """Return the content ``digest`` and ``text_bytes`` of each file."""
        digest_parts = [
            F.bit_xor(line_hash(F.col("line"), F.col("line_no"), seed))
            for seed in DIGEST_SEEDS
        ]
        return (
            self._numbered()
            .groupBy(*_FILE_COLUMNS, "text_bytes")
            .agg(F.array(*digest_parts).alias("digest"))
        )

    def _numbered(self) -> DataFrame:
        bom_prefix = F.when(
            F.col("has_mark") & (F.col("line_no") == 1), _BOM
        ).otherwise("")
        return (
            self._lines.join(self._blocks, [*_FILE_COLUMNS, "block_start"])
            .withColumn("line_no", (F.col("position") + F.col("shift")).cast("int"))
            .withColumn("line", F.concat(bom_prefix, "line"))
        )

    def _describe_blocks(self) -> DataFrame:
        block_stats = self._lines.groupBy(*_FILE_COLUMNS, "block_start").agg(
            F.count("*").alias("lines"), F.max("position").alias("last_position")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy(*_FILE_COLUMNS).orderBy("block_start")
        )
        offsets = block_stats.select(
            *_FILE_COLUMNS,
            "block_start",
            (last_line_no - F.col("last_position")).alias("shift"),
        )
        return offsets.join(self._describe_files(), _FILE_COLUMNS)

    def _describe_files(self) -> DataFrame:
        sort_key = F.struct("block_start", "position")
        file_stats = self._lines.groupBy(*_FILE_COLUMNS, "file_path", "file_size").agg(
            F.count("*").alias("file_lines"),
            F.sum(F.octet_length("line")).alias("line_bytes"),
            F.sum(F.octet_length(F.replace("line", F.lit(",")))).alias("field_bytes"),
            F.min_by("line", sort_key).alias("first_line"),
            F.min_by(
                F.col("line").rlike(ARRAY_START_PATTERN),
                F.when(F.col("line").rlike(r"\S"), sort_key),
            ).alias("opens_array"),
        )
        sizes_with_bom = self._compressed_total(
            self._as_bytes, F.length("value"), "with_mark"
        )
        sizes_with_newlines = self._compressed_total(
            self._by_comma, F.octet_length("value"), "with_ends"
        )
        stripped_bytes = "text_bytes - line_bytes - (file_lines - 1)"
        first_line = f"concat(IF(has_mark, '{_BOM}', ''), first_line, IF(ends_line OR file_lines > 1, '\\n', ''))"
        return (
            file_stats.join(sizes_with_bom, "file_path", "left")
            .join(sizes_with_newlines, "file_path", "left")
            .withColumn(
                "text_bytes",
                F.expr(
                    "coalesce(zeroifnull(with_mark) + with_ends - field_bytes, file_size)"
                ),
            )
            .selectExpr(
                "*",
                f"{stripped_bytes} >= {_BOM_BYTES} AS has_mark",
                f"({stripped_bytes}) % {_BOM_BYTES} = 1 AS ends_line",
            )
            .selectExpr(
                *_FILE_COLUMNS,
                *("file_lines", "text_bytes", "has_mark", "ends_line"),
                f"{csv_text.parse_header(first_line)} AS header",
                "opens_array <=> true AND NOT has_mark AS is_array",
            )
        )

    @staticmethod
    def _compressed_total(
        scan: DataFrame, length: Column, output_col: str
    ) -> DataFrame:
        """Sum ``length`` per compressed file path. Deriving the file ID for each row would cost more than the read."""
        return (
            scan.filter(is_compressed(F.col("file_path")))
            .groupBy("file_path")
            .agg(F.sum(length).alias(output_col))
        )
