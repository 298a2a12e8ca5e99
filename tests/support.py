"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from armazem.schemas import TABLE_SCHEMAS, Fields, Source, to_ddl
from armazem.sources.entries import split_into_entries

_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "boolean": (pa.bool_(), bool),
    "string": (pa.string(), str),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}


def get_sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(schema: Fields, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and decimals may be strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {}
    for name, data_type in schema.items():
        arrow_type, convert = _ARROW_TYPES[data_type]
        values = [
            None if record.get(name) is None else convert(record[name])
            for record in records
        ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def create_df(spark: SparkSession, schema: Fields | str, rows) -> DataFrame:
    """Create a DataFrame with the given schema, or with the schema of the named table."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, **tables) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


def build_raw_file_rows(
    *contents: str, uploaded_at: str = "2026-01-05T10:00:00", first_id: int = 1
) -> list[tuple]:
    """Build rows for a raw file table, one per file, with sequential IDs."""
    return [
        (file_id, f"file-{file_id}", uploaded_at, content)
        for file_id, content in enumerate(contents, first_id)
    ]


def create_raw_entries_df(
    spark: SparkSession, source: Source, *contents: str
) -> DataFrame:
    """Create a DataFrame of raw entries from the given file contents."""
    return split_into_entries(
        source, create_df(spark, source.packed_table, build_raw_file_rows(*contents))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_table_matches(actual: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the query result, ignoring row order and floating-point rounding error."""
    assert_table_matches(df.toArrow(), sql, data_dir)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
