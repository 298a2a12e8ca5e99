import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from armazem.catalog.column_names import map_fields_to_columns
from armazem.catalog.database import Database
from armazem.catalog.evolution import EvolvingSalesTable
from armazem.catalog.partitions import PartitionCrawler
from armazem.catalog.processed import (
    catalog_processed_tables,
    describe_tables,
    register_processed,
)
from armazem.catalog.raw import catalog_raw_tables
from armazem.catalog.results import (
    PURCHASES_WITH_BUYER_SQL,
    RESULT_FORMATS,
    ResultStore,
    register_data_folder,
)
from armazem.schemas import SALES
from armazem.storage import datasets
from armazem.storage.processed_area import ProcessedArea
from tests.shop import RAW_FILES
from tests.support import (
    collect_row_counts,
    get_final_plan,
    create_df,
    create_raw_entries_df,
    build_raw_file_rows,
    write_files,
    write_tables,
)


@pytest.fixture
def database(spark, tmp_path):
    return Database.create(spark, None, str(tmp_path))


def test_registration_is_idempotent_and_drop_preserves_files(
    spark, database, awkward, tmp_path
):
    expected = collect_row_counts(
        catalog_processed_tables(
            spark, awkward, f"{tmp_path}/it's a lake", database.name
        )
    )
    area = ProcessedArea(spark, f"{tmp_path}/it's a lake")
    assert (
        collect_row_counts(describe_tables(register_processed(area, database.name)))
        == expected
    )
    database.drop("consolidated_vendas")
    assert database.tables() == [
        "consolidated_cep",
        "consolidated_clientes",
        "metadata",
    ]
    assert (
        collect_row_counts(describe_tables(register_processed(area, database.name)))
        == expected
    )


def test_drop_and_register_reject_managed_tables(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(database.full_name("managed"))
    with pytest.raises(ValueError, match="owns its files"):
        database.drop("managed")
    with pytest.raises(ValueError, match="does not describe"):
        database.register("managed", f"{tmp_path}/elsewhere", {"id": "bigint"})
    assert database.table("managed").count() == 3


def test_new_partitions_are_visible_only_after_refresh(spark, database, tmp_path):
    schema = {"id": "int", "at": "string"}
    path = f"{tmp_path}/rows"
    database.register("rows", path, schema, "at")
    datasets.append(create_df(spark, schema, [(1, "2026-01-01T00:00:00")]), path, "at")
    assert database.table("rows").isEmpty()
    assert [database.refresh("rows") for _ in range(2)] == [["2026-01-01T00:00:00"], []]
    assert collect_row_counts(database.table("rows")) == {(1, "2026-01-01T00:00:00"): 1}


def test_crawler_records_which_refresh_discovered_each_partition(
    spark, database, tmp_path
):
    schema = {"id": "int", "processed_at": "string"}
    path = f"{tmp_path}/rows"
    database.register("rows", path, schema, "processed_at")
    for run_times in (
        ["2026-01-01T00:00:00"],
        [],
        ["2026-01-01T00:00:00", "2026-01-02T00:00:00"],
    ):
        datasets.append(
            create_df(spark, schema, enumerate(run_times)), path, "processed_at"
        )
        assert (
            PartitionCrawler(database, "rows", str(tmp_path)).refresh()
            == run_times[-1:]
        )
    report_df = PartitionCrawler(database, "rows", str(tmp_path)).report(F.count("*"))
    assert collect_row_counts(report_df) == Counter(
        [("2026-01-01T00:00:00", 1, 2), ("2026-01-02T00:00:00", 3, 1)]
    )


def test_raw_tables_expose_all_columns_without_modifying_files(
    spark, database, tmp_path
):
    raw_root = tmp_path / "raw"
    write_files(raw_root, RAW_FILES)
    write_tables(
        raw_root, vendas_files=build_raw_file_rows("canal,cep,id\nloja,00000001,6\n")
    )
    original_contents = {
        file: file.read_bytes() for file in raw_root.rglob("*") if file.is_file()
    }
    catalog_raw_tables(spark, str(raw_root), f"{tmp_path}/out", database.name)
    new_session_db = Database(spark.newSession(), database.name)
    assert collect_row_counts(
        new_session_db.sql(
            "SELECT id, valor, cep, canal FROM vendas WHERE id IN ('5', '6')"
        )
    ) == Counter([("5", "R$ 3", "22222111", None), ("6", None, "00000001", "loja")])
    assert (
        new_session_db.table("clientes").count(),
        new_session_db.table("api_data").first().cep,
    ) == (3, "01234000")
    assert {
        file: file.read_bytes() for file in raw_root.rglob("*") if file.is_file()
    } == original_contents


def test_schema_evolution_adds_new_columns_and_logs_missing_columns(
    spark, database, tmp_path
):
    sales = EvolvingSalesTable(database, str(tmp_path))
    sales.load(1, create_raw_entries_df(spark, SALES, "id,cep\n1,01\n", ""))
    first_load_mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("vendas_evolving/*/*.parquet")
    }
    second_load_df = create_raw_entries_df(
        spark, SALES, "ID,id,Forma de Pagamento,a`b.'${c}',load_no\nx,2,pix,y,z\n"
    )
    for _ in range(2):
        sales.load(2, second_load_df)

    rows_by_id = {row.id: row for row in database.table(sales.table).collect()}
    assert {value for value in rows_by_id[1] if value is not None} == {1, "01"}
    assert {value for value in rows_by_id[2] if value is not None} == {
        2,
        "x",
        "pix",
        "y",
        "z",
    }
    assert rows_by_id[2]["Forma de Pagamento"] == "pix"
    assert collect_row_counts(sales.read("canal"), "load_no", "canal") == Counter(
        [(1, None), (2, None)]
    )
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in first_load_mtimes.items()
    )
    changes = collect_row_counts(
        sales.changes(), "load_no", "header_name", "change", "files"
    )
    assert (
        changes[2, "ID", "added", 1]
        == changes[2, "load_no", "added", 1]
        == changes[2, "cep", "lacking", 1]
        == 1
    )
    assert not any(header == "cep" for load_no, header, *_ in changes if load_no == 1)


def test_column_lookup_is_case_sensitive_across_loads(spark, database, tmp_path):
    sales = EvolvingSalesTable(database, str(tmp_path))
    sales.load(1, create_raw_entries_df(spark, SALES, "id,Canal\n1,LOJA\n"))
    assert collect_row_counts(sales.read("canal"), "id", "canal") == {(1, None): 1}
    sales.load(2, create_raw_entries_df(spark, SALES, "id,canal\n2,site\n"))
    assert collect_row_counts(sales.read("canal"), "id", "canal") == Counter(
        [(1, None), (2, "site")]
    )


def test_wide_schema_maps_every_field_to_a_column(spark, database, tmp_path):
    documents = [json.dumps({"cep": "01234000", f"field{i}": i}) for i in range(520)]
    raw_root = write_tables(tmp_path / "raw", cep_files=build_raw_file_rows(*documents))
    assert (
        catalog_raw_tables(spark, raw_root, f"{tmp_path}/out", database.name).count()
        == len(documents) + 1
    )
    assert database.columns("api_data").keys() > {f"field{i}" for i in range(520)}
    assert collect_row_counts(database.sql("SELECT field99 FROM api_data")) == {
        ("99",): 1,
        (None,): 519,
    }
    fields_df = database.sql("SELECT inline(all_fields) FROM api_data").filter(
        "name <> 'cep'"
    )
    assert collect_row_counts(fields_df) == Counter(
        (f"field{i}", str(i)) for i in range(len(documents))
    )


def test_oversized_header_does_not_fail_load(spark, database, tmp_path):
    sales = EvolvingSalesTable(database, str(tmp_path))
    # The second file intentionally has no line endings, so it parses as one huge header.
    sales.load(
        1,
        create_raw_entries_df(
            spark, SALES, "id,canal\n1,loja\n", ",".join(f"v{i}" for i in range(10_001))
        ),
    )
    assert collect_row_counts(
        sales.read("canal", "v10000"), "id", "canal", "v10000"
    ) == {(1, "loja", None): 1}


def test_field_to_column_mapping_is_stable_across_loads():
    initial_mapping = map_fields_to_columns(["Canal", "canal", "a,b"], ["id"])
    assert len({column.lower() for column in initial_mapping.values()}) == 3
    assert (
        map_fields_to_columns(
            ["a,b", "canal", "Canal"], ["id", *initial_mapping.values()]
        )
        == initial_mapping
    )


@pytest.mark.parametrize("file_format", RESULT_FORMATS)
def test_saved_query_result_round_trips(spark, database, tmp_path, file_format):
    schema = {"text": "string", "amount": "decimal(18,2)", "at": "timestamp_ntz"}
    texts = [
        "a,b",
        '"q"',
        "one\ntwo",
        "one\r\ntwo\r",
        " é ",
        "",
        None,
        "null",
        "back\\",
        "#x",
    ]
    df = create_df(
        spark,
        schema,
        [
            (text, text and "-1.50" or None, "2025-03-09T02:30:00.123456")
            for text in texts
        ],
    )
    datasets.replace(df, f"{tmp_path}/rows")
    database.register("rows", f"{tmp_path}/rows", schema)
    execution_ids = [
        ResultStore(spark, str(tmp_path)).run(
            database, "SELECT * FROM rows;", file_format
        )
        for _ in range(2)
    ]
    assert collect_row_counts(
        ResultStore(spark.newSession(), str(tmp_path)).fetch(execution_ids[0])
    ) == collect_row_counts(df)
    assert sorted(folder.name for folder in (tmp_path / "results").iterdir()) == sorted(
        execution_ids
    )
    assert spark.catalog.currentDatabase() == "default"


def test_failed_query_is_logged_and_has_no_result(spark, database, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.run(database, "SELECT 1 AS one")
    with pytest.raises(AnalysisException):
        store.run(database, "SELECT * FROM misspelled")
    failed, succeeded = store.executions().collect()
    assert (failed.state, succeeded.state, succeeded.sql) == (
        "FAILED",
        "SUCCEEDED",
        "SELECT 1 AS one",
    )
    assert "misspelled" in failed.error and failed.submitted_at > succeeded.submitted_at
    for execution_id in (failed.execution_id, "unknown"):
        with pytest.raises(LookupError):
            store.fetch(execution_id)


def test_aqe_applies_skew_join_to_hot_customer_key(
    spark, database, configure, tmp_path
):
    sales_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS cliente_id", "hex(hash(id)) AS produto"
    )
    sales_df.write.parquet(f"{tmp_path}/vendas.parquet")
    spark.range(60_000).write.parquet(f"{tmp_path}/clientes.parquet")
    register_data_folder(database, str(tmp_path))
    size_settings = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThreshold",
        "spark.sql.adaptive.advisoryPartitionSize",
    ]
    configure({f"{setting}InBytes": "64k" for setting in size_settings})
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    assert "skew=true" in get_final_plan(database.sql(PURCHASES_WITH_BUYER_SQL))
