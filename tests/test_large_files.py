"""Tests that splitting a file across tasks gives the same result as reading it whole. All test data is synthetic."""

import gzip
import json
import os
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from armazem.catalog.column_names import discover_fields
from armazem.catalog.database import generate_unique_database_name
from armazem.jobs.consolidation import Consolidation, JobConfig, SourceOutcome
from armazem.jobs.upkeep import compact_landing_files
from armazem.quality.raw_input import find_duplicate_uploads
from armazem.schemas import CUSTOMERS, FILE_ORIGIN_FIELDS, POSTAL, SALES
from armazem.sources.file_choice import NAMED_FILES_SETTING
from armazem.sources.raw_area import WHOLE_FILE_SETTING, RawArea
from armazem.sources.readers import read_cep_json, read_clientes_json, read_vendas_csv
from armazem.sources.records import parse_records
from tests.awkward_data import CSV_LINES
from tests.shop import CUSTOMERS_JSON, RAW_FILES, SALES_CSV
from tests.support import (
    collect_row_counts,
    get_final_plan,
    build_raw_file_rows,
    write_files,
    write_tables,
)

SPLIT_READ_CONF = {
    WHOLE_FILE_SETTING: "300",
    "spark.sql.files.maxPartitionBytes": "700",
}

LONG_CSV = "\r\n".join(
    [
        "\ufeffid,cliente_id,produto,valor,data_venda,cep",
        *Random(4).choices(CSV_LINES, k=150),
    ]
)
JSON_LINES = "\n".join(
    Random(4).choices(['{"id": 1, "nome": "Zé"}', '{"id": 2', "", '[{"id": 3}]'], k=150)
)
FILES = {
    "vendas/long one+1.csv": LONG_CSV,
    "vendas/shop 2/reordered.csv": "valor,canal,id\n" + "1.50,loja,7\n" * 100,
    "vendas/short.csv": SALES_CSV,
    "clientes/lines.json": "{}\n" + JSON_LINES,
    "clientes/array.json": "\n \n" + CUSTOMERS_JSON,
    "clientes/cut.json": CUSTOMERS_JSON[:-1],
    "clientes/short.json": '{"id": 4}',
}


@pytest.mark.parametrize("source", [SALES, CUSTOMERS], ids=lambda source: source.name)
def test_split_read_matches_whole_file_read(spark, configure, tmp_path, source):
    write_files(tmp_path, FILES)
    raw_area = RawArea(spark, str(tmp_path))
    whole_df = raw_area.entries(source)
    configure(SPLIT_READ_CONF)
    split_df = raw_area.entries(source)
    assert any("/lines-" in file for file in split_df.inputFiles())
    assert collect_row_counts(
        parse_records(source, split_df).drop("names", "texts", "nested")
    ) == collect_row_counts(
        parse_records(source, whole_df).drop("names", "texts", "nested")
    )
    assert collect_row_counts(discover_fields(source, split_df)) == collect_row_counts(
        discover_fields(source, whole_df)
    )
    assert set(collect_row_counts(split_df, *FILE_ORIGIN_FIELDS)) == set(
        collect_row_counts(raw_area.listing(source), *FILE_ORIGIN_FIELDS)
    )


def test_large_file_stays_split_across_partitions_after_file_filter(
    spark, configure, tmp_path
):
    configure(
        SPLIT_READ_CONF
        | {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    write_files(tmp_path, FILES)
    raw_area = RawArea(spark, str(tmp_path))
    entries_df = raw_area.entries(
        SALES,
        only=raw_area.listing(SALES).filter(
            "file_name IN ('long one+1.csv', 'short.csv')"
        ),
    )
    lines = LONG_CSV.splitlines() + SALES_CSV.splitlines()
    assert collect_row_counts(
        entries_df.filter("raw_text <> ''"), "raw_text"
    ) == Counter((line,) for line in lines if line)
    file_partitions = collect_row_counts(
        entries_df.selectExpr("file_name", "spark_partition_id()")
    )
    assert sum(name == "long one+1.csv" for name, _ in file_partitions) > 1


def test_reads_gzip_files(spark, tmp_path):
    write_files(tmp_path / "plain", RAW_FILES)
    for name, text in RAW_FILES.items():
        (tmp_path / "zipped" / name).parent.mkdir(parents=True)
        (tmp_path / "zipped" / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
    for reader in (read_vendas_csv, read_clientes_json, read_cep_json):
        assert collect_row_counts(
            reader(spark, f"{tmp_path}/zipped")
        ) == collect_row_counts(reader(spark, f"{tmp_path}/plain"))


def test_large_files_are_duplicates_only_if_content_is_identical(
    spark, configure, tmp_path
):
    configure(SPLIT_READ_CONF)
    texts = [
        LONG_CSV,
        LONG_CSV + "\n",
        "\r\n".join(sorted(LONG_CSV.split("\r\n"))),
        LONG_CSV,
        SALES_CSV,
        SALES_CSV,
    ]
    write_files(
        tmp_path,
        {f"vendas/upload {index}.csv": text for index, text in enumerate(texts)},
    )
    for index in range(len(texts)):
        os.utime(tmp_path / f"vendas/upload {index}.csv", (1e9 + index,) * 2)
    assert collect_row_counts(
        find_duplicate_uploads(spark, str(tmp_path)), "file_name", "text_bytes"
    ) == {
        ("upload 3.csv", len(LONG_CSV.encode())): 1,
        ("upload 5.csv", len(SALES_CSV.encode())): 1,
    }


def test_incremental_run_does_not_reopen_processed_files(spark, configure, tmp_path):
    configure(SPLIT_READ_CONF)
    config = JobConfig(
        "nightly",
        f"{tmp_path}/raw",
        f"{tmp_path}/processed",
        generate_unique_database_name(),
    )
    old_files = [
        tmp_path / "raw" / name
        for name in ("vendas/old.csv.gz", "api_data/old.json.gz")
    ]

    def write_old_files(content: bytes) -> None:
        for file in old_files:
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(content)
            os.utime(file, (1e9, 1e9))

    write_old_files(gzip.compress(SALES_CSV.encode()))
    first_run = Consolidation(spark, config).run_incremental("2026-02-01T00:00:00")
    assert first_run.sources["vendas"] == SourceOutcome("LOADED", 4, 1)

    # Corrupt both processed files so that reopening either one fails the run.
    write_old_files(b"not gzip")
    write_files(
        tmp_path / "raw",
        {"vendas/new.csv": "id\n" + "1\n" * 900, "api_data/new.json": "{}"},
    )
    second_run = Consolidation(spark, config).run_incremental("2026-02-01T02:00:00")
    assert [outcome.good_records for outcome in second_run.sources.values()] == [
        900,
        0,
        1,
    ]


@pytest.mark.parametrize("source", [SALES, CUSTOMERS], ids=lambda source: source.name)
def test_whole_split_gzip_and_compacted_reads_match(spark, configure, tmp_path, source):
    long_value = "é" * 2000
    bodies = {
        SALES: [f"id,cep\r\n\n \n2,{long_value}\n1,01001000"],
        CUSTOMERS: [
            '{"id":1}\n{"cep":"%s"}\n{"id":2}' % long_value,
            '\n[{"cep":"%s"},\r\n{"id":2}]' % long_value,
        ],
    }
    suffixes = ["", "\r", "\r\n", "\n\n", "\n,"]
    texts = [
        bom + body + suffix
        for body in bodies[source]
        for bom in ("", "\ufeff")
        for suffix in suffixes
    ]
    write_files(
        tmp_path / "plain" / source.raw_folder,
        {f"file-{n}": text for n, text in enumerate(texts, 1)},
    )
    (tmp_path / "zipped" / source.raw_folder).mkdir(parents=True)
    for index, text in enumerate(texts, 1):
        (tmp_path / "zipped" / source.raw_folder / f"file-{index}.gz").write_bytes(
            gzip.compress(text.encode())
        )
    write_tables(
        tmp_path / "packed", **{source.packed_table: build_raw_file_rows(*texts)}
    )

    def read_records_and_digests(layout):
        raw_area = RawArea(spark, f"{tmp_path}/{layout}")
        file_stem = F.substring_index("file_name", ".", 1)
        records_df = parse_records(source, raw_area.entries(source)).select(
            file_stem, "line_no", "reason", "raw_text", "id", "cep"
        )
        return collect_row_counts(records_df), collect_row_counts(
            raw_area.digests(source).select(
                file_stem, "text_bytes", F.col("digest").cast("string")
            )
        )

    records, digests = compacted = read_records_and_digests("packed")
    assert {key[:2] for key in digests} == {
        (f"file-{n}", len(text.encode())) for n, text in enumerate(texts, 1)
    }
    assert len({key[1:] for key in digests}) == len(texts)
    trailing_cr_record = ("file-2", 5, None, "1,01001000\r", 1, "01001000\r")
    assert (
        trailing_cr_record
        if source is SALES
        else ("file-6", 1, "bad_json", '\ufeff{"id":1}', None, None)
    ) in records
    assert read_records_and_digests("plain") == compacted
    assert read_records_and_digests("zipped") == compacted
    configure({WHOLE_FILE_SETTING: "1", "spark.sql.files.maxPartitionBytes": "3000"})
    assert read_records_and_digests("plain") == compacted


def test_late_arriving_file_is_read_without_shuffle_or_reopening_other_files(
    spark, configure, tmp_path, as_if_large
):
    mtimes = {"late": 1e9, "same hour": 1e9 + 1, "between": 1.1e9, "new": 1.2e9}
    (tmp_path / "api_data").mkdir()

    def upload(name, content):
        (tmp_path / f"api_data/{name}.gz").write_bytes(content)
        os.utime(tmp_path / f"api_data/{name}.gz", (mtimes[name],) * 2)

    # Corrupt the unselected files so that opening any of them fails the read.
    for name in mtimes:
        upload(
            name,
            gzip.compress(name.encode()) if name in ("late", "new") else b"not gzip",
        )
    raw_area = RawArea(spark, str(tmp_path))
    selected_files_df = raw_area.listing(POSTAL).filter(
        "file_name IN ('late.gz', 'new.gz')"
    )
    entries_df = raw_area.entries(POSTAL, only=selected_files_df)
    assert collect_row_counts(entries_df, "raw_text") == {("late",): 1, ("new",): 1}
    assert "Exchange" not in get_final_plan(entries_df)

    upload("same hour", gzip.compress(b"unwanted"))
    configure({NAMED_FILES_SETTING: "0"})
    assert collect_row_counts(
        raw_area.entries(POSTAL, only=selected_files_df), "raw_text"
    ) == {("late",): 1, ("new",): 1}


def test_compaction_includes_empty_files_and_skips_already_compacted_files(
    spark, tmp_path
):
    write_files(tmp_path, {"api_data/empty one+1.json": ""})
    gzip_path = tmp_path / "api_data/full.json.gz"
    # The second iteration writes corrupt content, so compaction fails if it reopens the file.
    for content in (gzip.compress(b"{}"), b"not gzip"):
        gzip_path.write_bytes(content)
        os.utime(gzip_path, (1e9, 1e9))
        assert collect_row_counts(
            compact_landing_files(spark, str(tmp_path), str(tmp_path)), "documents"
        ) == {(1,): 2}
    files_df = RawArea(spark, str(tmp_path)).files(POSTAL)
    assert collect_row_counts(files_df, "file_name", "file_text") == {
        ("empty one+1.json", ""): 1,
        ("full.json.gz", "{}"): 1,
    }


def test_large_json_array_is_split_but_validated_as_a_whole(spark, configure, tmp_path):
    objects = [
        {"id": n, "nome": '}{"\\' * (n % 4), "geo": [{"a": {}}, {"b": "},{"}][: n % 3]}
        for n in range(40)
    ]
    valid = [json.dumps(objects), f" {json.dumps(objects, indent=1)}\n"]
    # Deliberately invalid input: malformed JSON or arrays with non-object elements.
    unsplittable = [
        valid[0][:-1],
        valid[0] + "}",
        valid[0] + "{}",
        "[{},1]",
        "[{} {}]",
        "[{},]",
        '[{},{"a"}]',
        "[[{}]]",
    ]
    unsplittable.append("[]")
    write_files(
        tmp_path / "clientes",
        {str(index): text for index, text in enumerate(valid + unsplittable)},
    )
    raw_area = RawArea(spark, str(tmp_path))
    columns = ["file_name", "line_no", "reason", "raw_text", "id", "nome"]
    whole_file_rows = collect_row_counts(
        parse_records(CUSTOMERS, raw_area.entries(CUSTOMERS)), *columns
    )
    configure({WHOLE_FILE_SETTING: "1", "spark.sql.files.maxPartitionBytes": "900"})
    entries_df = raw_area.entries(CUSTOMERS)
    assert (
        collect_row_counts(parse_records(CUSTOMERS, entries_df), *columns)
        == whole_file_rows
    )
    assert collect_row_counts(entries_df, "file_name") == {
        (str(index),): 40 if index < 2 else 1 for index in range(11)
    }


def test_single_gzip_file_is_distributed_across_partitions(spark, configure, tmp_path):
    rng = Random(1)
    text = "id,produto\n" + "".join(
        f"{line_no},{rng.randbytes(100).hex()}\n" for line_no in range(2, 40_002)
    )
    (tmp_path / "vendas").mkdir()
    (tmp_path / "vendas" / "month.csv.gz").write_bytes(gzip.compress(text.encode(), 1))
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    entries_df = RawArea(spark, str(tmp_path)).entries(SALES)
    correctly_numbered_df = entries_df.filter("startswith(raw_text, line_no || ',')")
    partition_sizes = [
        row["count"]
        for row in correctly_numbered_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
