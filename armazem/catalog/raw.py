"""Register the raw folders as catalog tables so input can be queried without consolidating it."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.catalog.column_names import map_fields_to_columns, discover_fields
from armazem.catalog.database import Database
from armazem.schemas import SOURCES, Source, quote_name
from armazem.session import run_concurrently
from armazem.sources.entries import entries_sql
from armazem.sources.raw_area import RawArea, files_sql
from armazem.sources.records import field_text_sql, untyped_records_sql
from armazem.storage import datasets, folders

ALL_FIELDS = "all_fields"


def register_raw(
    area: RawArea, source: Source, field_names: list[str], database: Database
) -> dict[str, str]:
    """Register a source's file tables and a view named after its folder. Return the field-to-column mapping.

    A CSV or JSON table would assume the same column order and layout for all files, so the view reads each file
    whole and parses it independently. It has one row per record and one string column per field, so values that
    would fail a cast stay visible. The last column, ``all_fields``, lists a record's fields under their exact names.
    """
    relations = {}
    for storage_type, location in area.locations(source).items():
        table = f"{source.raw_folder}_{storage_type}_files"
        database.register(
            table,
            location.path,
            location.fields,
            file_format=location.format,
            options=location.options,
        )
        relations[storage_type] = database.full_name(table)
    if not relations:
        return {}
    columns = map_fields_to_columns(
        [*source.fields, *field_names], source.fields, reserved=[ALL_FIELDS]
    )
    select_exprs = [
        f"{field_text_sql(source, name)} AS {quote_name(column)}"
        for name, column in columns.items()
    ]
    select_exprs.append(
        f"zip_with(names, texts, (name, text) -> struct(name, text)) AS {ALL_FIELDS}"
    )
    entries_query = entries_sql(source, f"({files_sql(**relations)})")
    records_query = untyped_records_sql(source, f"({entries_query})")
    database.register_view(
        source.raw_folder,
        f"SELECT {', '.join(select_exprs)} FROM ({records_query}) WHERE texts IS NOT NULL",
    )
    return columns


def crawl(
    area: RawArea, source: Source, database: Database, report_dir: str
) -> DataFrame:
    """Discover and save the fields in a source's files, register the source, and return its column metadata."""
    fields_df = datasets.store(
        discover_fields(source, area.entries(source)), f"{report_dir}/{source.dataset}"
    )
    field_names = sorted(name for [name] in fields_df.select("column_name").collect())
    columns = register_raw(area, source, field_names, database)
    column_types = database.columns(source.raw_folder) if columns else {}
    type_rows = [
        (name, name in source.fields, column_types[column])
        for name, column in columns.items()
    ]
    type_schema = {
        "column_name": "string",
        "declared": "boolean",
        "data_type": "string",
    }
    return fields_df.join(
        datasets.create_literal_df(area.spark, type_rows, type_schema), "column_name"
    ).select(F.lit(source.raw_folder).alias("table_name"), "*")


def catalog_raw_tables(
    spark: SparkSession,
    raw_root: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Crawl the raw folders into the tables ``vendas``, ``clientes`` and ``api_data`` and list their columns."""
    root = out_dir or folders.work_folder(spark, "raw-catalog")
    area = RawArea(spark, raw_root)
    catalog = Database.create(spark, database, root)
    crawl_tasks = [
        partial(crawl, area, source, catalog, f"{root}/raw_columns")
        for source in SOURCES
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *crawl_tasks))
