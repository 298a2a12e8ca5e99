"""Split raw files into *entries*, each of which is accepted or rejected as a unit.

An entry has the file's origin columns, ``line_no`` and ``raw_text``. It is either one line or, with ``line_no`` 0,
a file that must be validated as a whole. CSV lines also include their file's ``header`` as an array of column names.

Regular-sized files are split in the task that reads them. This step is SQL so the catalog's raw views can reuse it.
For large files, see :mod:`armazem.sources.large_files`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions import csv_text
from armazem.schemas import CUSTOMERS, FILE_ORIGIN_FIELDS, POSTAL, SALES, Source
from armazem.sources.views import evaluate_once_sql, query_dataframes

ORIGIN_COLUMNS_SQL = ", ".join(FILE_ORIGIN_FIELDS)
ARRAY_START_PATTERN = r"^\s*+\["
DIGEST_SEEDS = (0, 1)


def _csv_lines_sql(files: str) -> str:
    return f"""
        SELECT {ORIGIN_COLUMNS_SQL}, line_index + 1 AS line_no, raw_text, header
        FROM {files}
        LATERAL VIEW {evaluate_once_sql(csv_text.parse_header("file_text"))} AS header
        LATERAL VIEW posexplode({csv_text.split_lines("file_text")}) AS line_index, raw_text
        WHERE file_text <> ''"""


def _array_or_lines_sql(files: str) -> str:
    entry_texts_sql = (
        f"IF(is_array, array(file_text), {csv_text.split_lines('file_text')})"
    )
    return f"""
        SELECT {ORIGIN_COLUMNS_SQL}, IF(is_array, 0, line_index + 1) AS line_no, raw_text
        FROM (SELECT *, file_text RLIKE r'{ARRAY_START_PATTERN}' AS is_array FROM {files})
        LATERAL VIEW posexplode({entry_texts_sql}) AS line_index, raw_text"""


def _whole_file_sql(files: str) -> str:
    return (
        f"SELECT {ORIGIN_COLUMNS_SQL}, 0 AS line_no, file_text AS raw_text FROM {files}"
    )


_ENTRY_SQL_BUILDERS = {
    SALES: _csv_lines_sql,
    CUSTOMERS: _array_or_lines_sql,
    POSTAL: _whole_file_sql,
}


def entries_sql(source: Source, files: str) -> str:
    """Build the SQL that splits a relation with one row per file into entries."""
    return _ENTRY_SQL_BUILDERS[source](files)


def split_into_entries(source: Source, files: DataFrame) -> DataFrame:
    """Split a DataFrame with one row per file into entries."""
    return query_dataframes(_ENTRY_SQL_BUILDERS[source], files=files)


def line_hash(line: Column, line_no: Column, seed: int) -> Column:
    """Hash a line and its line number for one 64-bit half of the file digest. Empty lines hash to 0."""
    return F.when(line == "", 0).otherwise(F.xxhash64(F.lit(seed), line_no, line))


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest that, together with the text's length, identifies its content.

    The digest is the XOR of the line hashes, so it can be computed across multiple tasks.
    """

    def xor_line_hashes(seed: int) -> Column:
        hashes = F.transform(
            F.split(text, "\n"), lambda line, index: line_hash(line, index + 1, seed)
        )
        return F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return F.array(*map(xor_line_hashes, DIGEST_SEEDS))
