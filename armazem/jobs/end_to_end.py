"""End-to-end pipeline: landing, consolidation and catalog registration."""

from pyspark.sql import DataFrame, SparkSession

from armazem.catalog.database import Database, generate_unique_database_name
from armazem.catalog.processed import register_processed
from armazem.jobs.consolidation import (
    DEFAULT_JOB_NAME,
    Consolidation,
    JobConfig,
    RunSummary,
)
from armazem.jobs.landing import Landing
from armazem.sources.calls import read_responses
from armazem.sources.tables import DEFAULT_RUN_TIME
from armazem.storage import folders

OVERVIEW_SQL = """
    SELECT 'produto' AS report, produto AS group_key, count(*) AS row_count, sum(valor) AS valor_total
    FROM consolidated_vendas GROUP BY produto
    UNION ALL
    SELECT 'estado', estado, count(*), NULL FROM consolidated_clientes GROUP BY estado
    UNION ALL
    SELECT 'cep', cep, count(*), NULL FROM consolidated_cep GROUP BY cep
    UNION ALL
    SELECT 'metadata', source, records, NULL
    FROM (SELECT * FROM metadata ORDER BY execution_time DESC LIMIT 1)
    UNPIVOT (records FOR source IN (vendas_count vendas, clientes_count clientes, cep_count api_cep))"""


def run_pipeline(
    config: JobConfig,
    responses: DataFrame,
    run_time: str | None = None,
    incremental: bool = False,
) -> RunSummary:
    """Land the API responses, consolidate all sources and register the tables.

    A failed stage raises and prevents downstream stages from running. Every stage is safe to rerun.
    """
    spark = responses.sparkSession
    Landing(spark, config.raw_root).land(responses)
    job = Consolidation(spark, config)
    summary = job.run_incremental(run_time) if incremental else job.run(run_time)
    register_processed(job.processed, config.database)
    return summary


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the full pipeline on a data directory and return an overview queried from the catalog.

    The overview counts sales by product, customers by state and postal documents by postal code. It also
    includes the counts from the run metadata, which match the totals of those three breakdowns.
    """
    root = out_dir or folders.work_folder(spark, "lake")
    database = database or generate_unique_database_name()
    config = JobConfig(
        DEFAULT_JOB_NAME,
        f"{root}/raw",
        f"{root}/processed",
        database,
        packed_root=data_dir,
    )
    run_pipeline(config, read_responses(spark, data_dir), run_time)
    return Database(spark, database).sql(OVERVIEW_SQL)
