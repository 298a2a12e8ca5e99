import time
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from armazem.catalog.database import Database
from armazem.catalog.results import ResultStore
from armazem.operators.joins import prune_to_batch_range
from armazem.session import run_concurrently
from armazem.storage import datasets, folders
from armazem.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from armazem.storage.retention import find_expired_folders
from tests.support import collect_row_counts, get_final_plan, create_df

FIELDS = {"key": "int", "value": "bigint"}


def test_keyed_table_matches_dict_across_compactions(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), FIELDS, ["key"], max_changes=2),
        {},
        Random(2),
    )
    assert (table.last_load(), table.read().count()) == (-1, 0)
    for load_id in range(0, 16, 2):
        changes = [
            (key, load_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(6)], 3)
        ]
        table.commit(
            load_id, create_df(spark, FIELDS | {TOMBSTONE_COLUMN: "boolean"}, changes)
        )
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, load_id, True) not in changes
        }
        assert collect_row_counts(table.read()) == dict.fromkeys(expected.items(), 1)
        keys_df = create_df(spark, {"key": "int"}, [(None,), (1,), (1,), (4,)])
        assert collect_row_counts(table.lookup(keys_df)) == {
            row: 1 for row in expected.items() if row[0] in (None, 1, 4)
        }
    assert table.superseded_folders() == [
        f"{tmp_path}/load={load_id}" for load_id in range(0, 12, 2)
    ]


def test_add_is_idempotent_and_uncommitted_loads_are_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["key"])
    table.add(1, create_df(spark, FIELDS, [(1, 10), (2, 20)]))
    create_df(
        spark, FIELDS | {TOMBSTONE_COLUMN: "boolean"}, [(1, 999, False)]
    ).write.parquet(f"{tmp_path}/load=2")
    assert dict(table.read().collect()) == {1: 10, 2: 20}
    for _ in range(2):
        table.add(2, create_df(spark, FIELDS, [(1, 5)]))
        assert dict(table.read().collect()) == {1: 15, 2: 20}
    assert spark.read.parquet(f"{tmp_path}/load=2").count() == 1


def test_small_load_writes_single_file(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["key"])
    for load_id in range(2):
        table.commit(
            load_id,
            create_df(
                spark, FIELDS, [(key, load_id) for key in range(100)]
            ).repartition(8),
        )
    assert len(list(tmp_path.glob("load=1/*.parquet"))) == 1


def test_replace_requires_successful_write_and_keeps_previous_version(spark, tmp_path):
    path = f"{tmp_path}/rows"
    original_df = datasets.store(create_df(spark, FIELDS, [(1, 10)]), path, "key")
    with pytest.raises(SparkRuntimeException):
        datasets.replace(
            original_df.withColumn("value", F.raise_error("stopped").cast("bigint")),
            path,
            "key",
        )
    assert collect_row_counts(datasets.read(spark, path, FIELDS)) == {(1, 10): 1}

    assert collect_row_counts(
        datasets.store(original_df.withColumn("key", F.lit(2)), path, "key")
    ) == {(2, 10): 1}
    [backup_path] = tmp_path.glob("_replaced/*/previous-rows")
    assert collect_row_counts(datasets.read(spark, str(backup_path), FIELDS)) == {
        (1, 10): 1
    }


def test_read_excludes_replaced_partition_versions(spark, tmp_path):
    for value in (10, 20):
        datasets.replace(
            create_df(spark, {"value": "bigint"}, [(value,)]), f"{tmp_path}/key=1"
        )
    assert collect_row_counts(datasets.read(spark, str(tmp_path), FIELDS)) == {
        (1, 20): 1
    }
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 1
    )


def test_only_new_keys_are_appended(spark, tmp_path):
    path = f"{tmp_path}/rows"
    datasets.append_new(create_df(spark, FIELDS, [(1, 1), (None, 1)]), path, ["key"])
    datasets.append_new(
        create_df(spark, FIELDS, [(1, 2), (None, 2), (2, 2)]), path, ["key"]
    )
    assert collect_row_counts(datasets.read(spark, path, FIELDS)) == {
        (1, 1): 1,
        (None, 1): 1,
        (2, 2): 1,
    }


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in datasets.materialize(session.range(3), "rows").inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_move_raises_if_destination_exists(spark, tmp_path):
    for name in ("one", "other"):
        folders.make_dirs(spark, f"{tmp_path}/{name}")
    with pytest.raises(OSError):
        folders.move(spark, f"{tmp_path}/one", f"{tmp_path}/other")


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["key"], max_changes=2)
    table.commit(
        0, spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    for load_id in range(1, 5):
        table.commit(
            load_id,
            create_df(
                spark,
                FIELDS | {TOMBSTONE_COLUMN: "boolean"},
                [(load_id, -load_id, load_id == 2), (0, load_id, False)],
            ),
        )
    assert collect_row_counts(table.read().filter("key < 5")) == dict.fromkeys(
        [(0, 4), (1, -1), (3, -3), (4, -4)], 1
    )
    assert spark.read.parquet(f"{tmp_path}/load=3").count() == 4
    assert table.superseded_folders() == [
        f"{tmp_path}/load={load_id}" for load_id in (1, 2)
    ]


def test_outlier_id_does_not_defeat_range_pruning(spark, tmp_path):
    history_df = datasets.store(spark.range(100_000), f"{tmp_path}/history")
    pruned_df = prune_to_batch_range(
        history_df, spark.range(99_000, 101_000).union(spark.range(7, 8)), "id"
    )
    assert pruned_df.count() == 1001
    assert "PushedFilters: [Or(" in get_final_plan(pruned_df)


def test_scratch_context_removes_only_its_own_intermediates(spark, tmp_path):
    def files_exist(*dfs):
        return [folders.exists(spark, df.inputFiles()[0]) for df in dfs]

    input_df = datasets.materialize(spark.range(1), "rows")
    with folders.scratch(spark):
        with folders.scratch(spark, keep_last=True):
            [intermediate_df] = run_concurrently(
                spark, lambda: datasets.materialize(input_df, "rows")
            )
            result_df = datasets.materialize(intermediate_df, "rows")
        assert files_exist(intermediate_df, result_df) == [False, True]
        output_df = datasets.store(result_df, f"{tmp_path}/rows")
    assert files_exist(input_df, result_df, output_df) == [True, False, True]


def test_only_obsolete_folders_past_retention_are_expired(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/job/totals", FIELDS, ["key"], max_changes=1)
    for load_id in range(3):
        table.commit(load_id, create_df(spark, FIELDS, [(1, load_id)]))
    for _ in range(2):
        datasets.replace(spark.range(1), f"{tmp_path}/lake/rows")
    ResultStore(spark, str(tmp_path)).run(Database(spark, "default"), "SELECT 1 AS one")
    assert find_expired_folders(spark, str(tmp_path), 30) == []
    expired = find_expired_folders(
        spark, str(tmp_path), 30, datetime.now() + timedelta(32)
    )
    assert sorted(folder.kind for folder in expired) == [
        "replaced version",
        "saved result",
        *["superseded load"] * 2,
    ]


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file for local_dir in local_dirs for file in Path(local_dir).glob("*/shuffle_*")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    materialized_df = datasets.materialize(spark.range(100).repartition(3), "numbers")
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before
    assert sorted(row.id for row in materialized_df.collect()) == list(range(100))
    assert spark.conf.get(datasets.SHUFFLE_CLEANUP_SETTING, None) is None


def test_materialize_preserves_explicit_shuffle_cleanup_setting(spark, configure):
    configure({datasets.SHUFFLE_CLEANUP_SETTING: "false"})
    assert (
        datasets.materialize(spark.range(100).repartition(3), "numbers").count() == 100
    )
    assert spark.conf.get(datasets.SHUFFLE_CLEANUP_SETTING) == "false"
