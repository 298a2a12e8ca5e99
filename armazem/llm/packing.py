"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from armazem.llm import ragged
from armazem.llm.groups import group_round_robin
from armazem.llm.shipping import ship_library
from armazem.llm.tables import read_documents, get_tokenizer_path
from armazem.llm.texts import map_texts
from armazem.llm.token_ids import TextEncoder
from armazem.operators.salting import HotKeys
from armazem.schemas import quote_name
from armazem.storage.datasets import materialize

CAPACITY = 2048

_PIECE_SCHEMA = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]
# Larger chunks have a higher proportion of repeated words.
_CHUNK_BYTES = 4 * 2**20


class _SizeIndex:
    """A sorted multimap from size to items that supports popping the item closest to a given size."""

    def __init__(self):
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def put(self, size: int, item: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._things[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack items by length and return each item's bin and its offset within that bin.

    A bin holds at most two items longer than a third of the capacity, so placing them is a matching problem: the
    longest remaining item opens a bin and is paired with the longest item that still fits. This gives a maximum
    matching. The smaller items are then placed with best-fit decreasing, opening new bins as needed.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    large_items = _SizeIndex()
    bins_by_free_space = _SizeIndex()
    small_items = []
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.put(length, item)
        else:
            small_items.append(item)
    while (item := large_items.take_at_most(capacity)) is not None:
        bin_id = assign_to_bin(item, None)
        if (
            paired_item := large_items.take_at_most(capacity - lengths[item])
        ) is not None:
            assign_to_bin(paired_item, bin_id)
        bins_by_free_space.put(capacity - bin_loads[bin_id], bin_id)
    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        bin_id = assign_to_bin(item, bins_by_free_space.take_at_least(lengths[item]))
        bins_by_free_space.put(capacity - bin_loads[bin_id], bin_id)
    return bins, offsets


def split_into_pieces(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (zero-based), start, length, ids_crc32 and, if ``keep_ids`` is set, ids.

    ``end_id`` is appended to each document, so a null or empty text yields one piece of length 1. Every piece except
    a document's last has ``capacity`` tokens. The checksum is computed over the ids as little-endian 32-bit integers.
    Rows with a null or duplicate doc_id are processed too. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(texts: pa.Array) -> pa.ListArray:
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = ragged.concat_ranges(0, piece_counts)
        lengths = np.minimum(
            capacity, np.repeat(doc_lengths, piece_counts) - piece_indices * capacity
        )
        piece_offsets = ragged.lengths_to_offsets(lengths)
        fields = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": np.array(
                [zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])],
                np.int64,
            ),
        }
        if keep_ids:
            fields["ids"] = ragged.to_list_array(ids, piece_offsets)
        return ragged.to_list_array(
            pa.record_batch(fields).to_struct_array(),
            ragged.lengths_to_offsets(piece_counts),
        )

    schema = f"array<struct<{_PIECE_SCHEMA}{', ids: array<int>' if keep_ids else ''}>>"
    pieces = documents.select(
        "doc_id",
        map_texts(tokenize_and_split, schema, chunk_bytes=_CHUNK_BYTES).alias("pieces"),
    )
    return pieces.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int | None = None
) -> DataFrame:
    """Assign each row from :func:`split_into_pieces` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` rows, and each pool is packed in one task by
    :func:`pack_lengths`. Every pool has the same length distribution as the full dataset, so partitioning adds very
    few sequences. The default pool size is 100,000 pieces, or 10,000 if they include token ids.

    Ties are broken by doc_id, piece and checksum. Duplicate rows are each packed, and hot keys are salted across
    pools. Empty input returns an empty DataFrame.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_pools = max(
        1,
        -(
            -pieces.count()
            // (pool_pieces or (10_000 if "ids" in pieces.columns else 100_000))
        ),
    )
    keys = pieces.select(*_PIECE_KEY)
    salt = HotKeys.find(keys, _PIECE_KEY).one_lane(keys)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["row"]).sort_by(
            [(name, "ascending") for name in _PIECE_KEY]
        )
        bins, offsets = pack_lengths(rows["length"].to_numpy().tolist(), capacity)
        sequence_ids = np.array(bins, np.int64) * num_pools + key[0].as_py()
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [np.array(offsets, np.int64)]
        )

    ship_library()
    pooled = pieces.select(
        F.struct(*map(quote_name, pieces.columns)).alias("row"),
        F.pmod(F.xxhash64(*_PIECE_KEY, salt), num_pools).cast("int").alias("pool"),
    )
    output_schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return group_round_robin(pooled, "pool", num_pools).applyInArrow(
        pack_pool, output_schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their token ids into one row per sequence, with ids, doc_ids and offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_packing(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return each piece's sequence and offset using the 49k word-level vocabulary, omitting the token ids."""
    encoder = TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    return pack_pieces(
        split_into_pieces(documents, encoder, capacity, keep_ids=False), capacity
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Read the corpus and return its packing plan for sequences of 2,048 tokens."""
    return plan_packing(read_documents(spark, data_dir), tokenizer_dir)
