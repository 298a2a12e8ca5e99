"""Assign rows to shards using consistent hashing with bounded loads. No Python code runs on the executors.

Rows are sorted by ring position once. All rows on the arc between two virtual nodes try the same shards in the same
order, so overflow is computed from per-arc row counts alone, regardless of how many shards fill up.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.tables import read_documents
from armazem.operators.joins import lookup_join
from armazem.schemas import quote_name
from armazem.storage import folders
from armazem.storage.datasets import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


class RowRange(NamedTuple):
    """A range of consecutive serial numbers starting at ``first`` whose rows all map to the same ring ``node``."""

    first: int
    rows: int
    node: int


class SlotAssignment(NamedTuple):
    """Maps rows from serial number ``first`` up to the next assignment to a shard's slots, starting at ``slot``."""

    first: int
    shard: int
    slot: int


def build_hash_ring(shards: Sequence[int], virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) for each virtual node in ring order. A shard's positions do not depend on the others."""
    return sorted(
        (
            int.from_bytes(
                blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
            ),
            shard,
        )
        for shard in shards
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split ``1 + slack`` times the row count into per-shard capacities that differ by at most one."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def allocate_slots(
    ranges: Sequence[RowRange], owners: Sequence[int], limits: Sequence[int]
) -> list[SlotAssignment]:
    """Assign row ranges to slots, given the shard that owns each node and shard limits large enough for all rows.

    Each pass assigns the ranges, in order, to the first node clockwise whose shard had capacity at the start of the
    pass. Overflow is deferred to the next pass. A range is split only when it fills a shard.
    """
    loads = [0] * len(limits)
    assignments = []
    pending = sorted(ranges)
    available_nodes = range(len(owners))
    while pending:
        available_nodes = [
            node
            for node in available_nodes
            if loads[owners[node]] < limits[owners[node]]
        ]
        current_ranges, pending = pending, []
        for first, num_rows, node in current_ranges:
            shard = owners[
                available_nodes[
                    bisect_left(available_nodes, node) % len(available_nodes)
                ]
            ]
            if num_assigned := min(num_rows, limits[shard] - loads[shard]):
                assignments.append(SlotAssignment(first, shard, loads[shard]))
                loads[shard] += num_assigned
            if num_assigned < num_rows:
                pending.append(
                    RowRange(first + num_assigned, num_rows - num_assigned, node)
                )
    return sorted(assignments)


def _array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _bisect_left(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search."""
    sorted_array = _array_literal(sorted_values)
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _order_by_ring_position(df: DataFrame, key: Column | str) -> DataFrame:
    """Return each ``row`` with its key's ring ``position``, a ``repeated`` key flag and a ``serial`` number.

    Serial numbers increase clockwise, first over duplicate keys and then over unique keys, and are contiguous within
    a partition. The sort is range-partitioned and its last key is unique, so even identical rows spread across tasks.
    """
    row = F.struct(*map(quote_name, df.drop("shard", "slot").columns))
    hashed = df.select(
        row.alias("row"),
        F.xxhash64(key).alias("position"),
        F.xxhash64(F.to_json(row)).alias("tie"),
        F.monotonically_increasing_id().alias("serial"),
    )
    with folders.scratch(df.sparkSession, keep_last=True):
        hashed = materialize(hashed, "ring-positions")
        dup_keys = (
            hashed.groupBy("position")
            .agg((F.count("*") > 1).alias("repeated"))
            .filter("repeated")
        )
        flagged = lookup_join(
            hashed, materialize(dup_keys, "repeated-keys"), ["position"]
        ).fillna({"repeated": False})
        ordered = flagged.orderBy(F.desc("repeated"), "position", "tie", "serial")
        return materialize(
            ordered.withColumn("serial", F.monotonically_increasing_id()).drop("tie"),
            "ring-order",
        )


def _collect_row_ranges(
    ordered: DataFrame, node_positions: Sequence[int]
) -> list[RowRange]:
    """Collect row ranges to the driver: at most one per partition plus two per arc, regardless of the row count."""
    node = _bisect_left(F.col("position"), node_positions).alias("node")
    ranges = ordered.groupBy(F.shiftright("serial", _ROW_BITS), "repeated", node).agg(
        F.min("serial").alias("first"), F.count("*").alias("rows")
    )
    return [RowRange(*row) for row in ranges.select(*RowRange._fields).collect()]


def assign_shards(
    df: DataFrame,
    key: Column | str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within that shard, contiguous from 0.

    A row goes to the first shard clockwise from the hash of its key. Once that shard is full, rows overflow clockwise
    to the next shard with capacity. Without ``slack``, shard row counts differ by at most one. With it, a shard may
    exceed the mean by that fraction, and fewer rows move when a shard is added.

    Rows with duplicate keys are assigned first, so equal keys stay co-located unless duplicate keys alone fill their
    shard. Balance takes priority: a hot key with a third of all rows is split across shards.

    Null is treated as a regular key. Duplicate rows each get their own slot; ties are broken by a hash of the row, so
    the result does not depend on partitioning. Empty input returns an empty DataFrame. All columns are shuffled with
    the rows regardless of size, and existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    node_positions, owners = zip(*build_hash_ring(range(num_shards), virtual_nodes))
    ordered = _order_by_ring_position(df, key)
    ranges = _collect_row_ranges(ordered, node_positions)
    assignments = allocate_slots(
        ranges,
        owners,
        compute_shard_capacities(sum(r.rows for r in ranges), num_shards, slack),
    )

    assignment_index = (
        _bisect_left(
            F.col("serial") + 1, [assignment.first for assignment in assignments]
        )
        - 1
    )
    shard = F.get(
        _array_literal([assignment.shard for assignment in assignments]), "admission"
    )
    slot_offset = F.get(
        _array_literal(
            [assignment.slot - assignment.first for assignment in assignments]
        ),
        "admission",
    )
    return ordered.withColumn("admission", assignment_index).select(
        "row.*",
        shard.cast("int").alias("shard"),
        (F.col("serial") + slot_offset).alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories. Reading files in name order gives rows in slot order."""
    with folders.replacing(assigned.sparkSession, path) as target:
        ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        ordered.write.partitionBy("shard").parquet(target)


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum, sharding by text with balanced row counts.

    The balancing strategy (``law``) is ``rows``: row counts differ by at most one. An assignment therefore also depends
    on the other documents, so ``grown_shard``, the shard a key alone would map to with one more shard, is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    summaries = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(summaries, "text_hash", shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
