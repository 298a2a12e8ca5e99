"""Read the raw folders into typed DataFrames.

Each reader drops malformed input and counts it in the same pass. The ``good`` and ``bad`` counts are reported
to the caller's ``Observation`` if one is given, and otherwise to the session's query listeners.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armazem.schemas import CUSTOMERS, POSTAL, SALES, Source
from armazem.sources.raw_area import RawArea
from armazem.sources.records import good_records, parse_records


def observe_record_counts(records: DataFrame, counts: Observation | str) -> DataFrame:
    """Attach ``good`` and ``bad`` record count metrics, collected by whichever action consumes the records."""
    good_count = F.count_if(F.col("reason").isNull())
    return records.observe(
        counts, good_count.alias("good"), F.count("reason").alias("bad")
    )


def read_source(
    raw_area: RawArea, source: Source, counts: Observation | None = None
) -> DataFrame:
    """Read a source's valid records, including their origin columns and undeclared fields."""
    records = parse_records(source, raw_area.entries(source))
    return good_records(
        observe_record_counts(records, counts or f"{source.name}_records_{uuid4().hex}")
    )


def read_vendas_csv(
    spark: SparkSession, raw_root: str, counts: Observation | None = None
) -> DataFrame:
    """Read sales from the CSV files, parsing each file with its own header."""
    return read_source(RawArea(spark, raw_root), SALES, counts).select(*SALES.fields)


def read_clientes_json(
    spark: SparkSession, raw_root: str, counts: Observation | None = None
) -> DataFrame:
    """Read customers from files in either JSON array or JSON Lines format."""
    return read_source(RawArea(spark, raw_root), CUSTOMERS, counts).select(
        *CUSTOMERS.fields
    )


def read_cep_json(
    spark: SparkSession, raw_root: str, counts: Observation | None = None
) -> DataFrame:
    """Read the landed postal documents with their declared fields, undeclared field names and raw text."""
    undeclared_names = F.array_sort(F.array_except("names", F.lit(list(POSTAL.fields))))
    return read_source(RawArea(spark, raw_root), POSTAL, counts).select(
        *POSTAL.fields,
        F.array_join(undeclared_names, ",").alias("extra_fields"),
        F.col("raw_text").alias("document"),
    )
