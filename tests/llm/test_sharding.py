import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from armazem.llm.sharding import (
    RowRange,
    allocate_slots,
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    shard_manifest,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import get_final_plan


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_is_balanced_and_colocates_duplicate_texts(spark, sample):
    manifest_df = shard_manifest(spark, sample)
    rows = manifest_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert Counter(row.shard for row in rows) == dict(
        enumerate(compute_shard_capacities(len(texts), 8, 0))
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(rows)
    assert "Python" not in get_final_plan(manifest_df)


def test_only_full_shards_overflow_and_adding_a_shard_moves_few_rows(spark):
    keys_df = spark.range(2000).withColumn("position", F.xxhash64("id"))
    before, after = (
        sorted(assign_shards(keys_df, "id", num_shards).collect())
        for num_shards in (3, 4)
    )
    assert sum(old.shard != new.shard for old, new in zip(before, after)) < 0.33 * len(
        before
    )

    ring = build_hash_ring(range(4), 256)
    node_indices = [bisect_left(ring, (row.position,)) % len(ring) for row in after]
    primary_counts = Counter(ring[i][1] for i in node_indices)
    overflow_counts = Counter(
        ring[i][1] for i, row in zip(node_indices, after) if ring[i][1] != row.shard
    )
    assert overflow_counts == {
        shard: count - 500 for shard, count in primary_counts.items() if count > 500
    }


def test_handles_hot_key_edge_cases_and_conflicting_columns(
    spark, as_if_large, tmp_path
):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (50, "long " * 100_000),
        *[(7, "hot")] * 40,
    ]
    df = add_conflicting_columns(
        documents(spark, cases), "shard", "position", "row", "serial"
    )
    sharded_df = assign_shards(df, "text", 3)
    rows = sharded_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.position, row["a.b"]) for row in rows
    ) == Counter((*case, "mine", "mine") for case in cases)
    assert Counter(row.shard for row in rows) == {0: 18, 1: 17, 2: 17}
    assert_contiguous_slots(rows)

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(17))


def compute_expected_shard_assignments(positions, num_shards, slack, virtual_nodes):
    """Compute the expected (position, shard, slot) tuples by probing the hash ring one row at a time."""
    ring = build_hash_ring(range(num_shards), virtual_nodes)
    capacities = compute_shard_capacities(len(positions), num_shards, slack)
    position_counts = Counter(positions)
    loads = Counter()
    assignments = []
    pending = sorted(
        positions, key=lambda position: (position_counts[position] == 1, position)
    )
    while pending:
        available_nodes = [
            (node_position, shard)
            for node_position, shard in ring
            if loads[shard] < capacities[shard]
        ]
        batch, pending = pending, []
        for position in batch:
            shard = next(
                (
                    shard
                    for node_position, shard in available_nodes
                    if node_position >= position
                ),
                available_nodes[0][1],
            )
            if loads[shard] == capacities[shard]:
                pending.append(position)
            else:
                assignments.append((position, shard, loads[shard]))
                loads[shard] += 1
    return sorted(assignments)


@pytest.mark.parametrize(
    "shards, slack, virtual_nodes", [(1, 0, 1), (8, 0, 16), (100, 0.1, 4), (700, 0, 2)]
)
def test_range_based_assignment_matches_row_by_row_reference(
    spark, configure, shards, slack, virtual_nodes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 300 THEN id div 4 ELSE id END AS key"
    )
    rows = assign_shards(
        keys_df.withColumn("position", F.xxhash64("key")),
        "key",
        shards,
        slack,
        virtual_nodes,
    ).collect()
    expected = compute_expected_shard_assignments(
        [row.position for row in rows], shards, slack, virtual_nodes
    )
    assert sorted((row.position, row.shard, row.slot) for row in rows) == expected


def test_overflow_is_assigned_after_primary_rows_and_wraps_around():
    row_ranges = [
        RowRange(first=0, rows=1, node=0),
        RowRange(first=1, rows=6, node=1),
        RowRange(first=7, rows=2, node=2),
    ]
    assert allocate_slots(row_ranges, owners=[0, 1, 2], limits=[3, 3, 3]) == [
        (0, 0, 0),
        (1, 1, 0),
        (4, 2, 2),
        (5, 0, 1),
        (7, 2, 0),
    ]


def test_slack_increases_all_shard_capacities():
    assert compute_shard_capacities(10, 4, 0) == [3, 3, 2, 2]
    assert compute_shard_capacities(100, 4, 0.25) == [32, 31, 31, 31]


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), "doc_id", 8).collect() == []
