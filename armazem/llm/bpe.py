"""Byte-level BPE encoding and decoding from a token rank file, with merges vectorized in NumPy."""

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.shipping import ship_library
from armazem.llm.tables import read_documents, get_tokenizer_path
from armazem.llm.texts import map_texts, get_utf8_buffers, expand_struct

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each piece is assigned to the narrowest bucket that fits its byte length.
_BUCKET_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024, 2048])
# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max


class _MergeTable:
    """Open-addressing hash table that maps a pair of adjacent tokens to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (3 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_TOKEN, np.int32)
        for (key, rank), slot in zip(
            pairs.items(), self._slots(np.fromiter(pairs, np.int64)).tolist()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)


class BytePairCodec:
    """BPE tokenizer defined by a vocabulary and a pre-tokenization pattern. A token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces are deduplicated so that each is merged only once."""
        pieces = pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.string())
        )
        distinct = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary.cast(pa.binary())).take(
            distinct.indices
        )
        return ragged.to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(
            ragged.to_list_array(tokens, ids.offsets.to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_utf8_buffers(pieces)
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        row_indices = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [
            ragged.to_list_array(
                vocab_ids[row_indices[0]], np.arange(len(row_indices[0]) + 1)
            )
        ]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket in np.unique(buckets[buckets >= 0]):
            bucket_rows = np.flatnonzero(buckets == bucket)
            row_indices.append(bucket_rows)
            if bucket == len(_BUCKET_WIDTHS):
                merged = [
                    self._merge_long(piece)
                    for piece in pieces.take(bucket_rows).to_pylist()
                ]
                encoded.append(pa.array(merged, pa.list_(pa.int32())))
                continue
            sizes = lengths[bucket_rows]
            matrix = np.full((len(bucket_rows), sizes.max() + 2), _NO_TOKEN, np.int32)
            byte_mask = np.arange(sizes.max()) < sizes[:, None]
            matrix[:, 1:-1][byte_mask] = self._byte_ids[
                data[ragged.concat_ranges(offsets[bucket_rows], sizes)]
            ]
            merged = self._merge_rows(matrix)
            encoded.append(
                ragged.to_list_array(
                    merged[merged != _NO_TOKEN],
                    ragged.lengths_to_offsets((merged != _NO_TOKEN).sum(1)),
                )
            )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(row_indices)))

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to a matrix with one piece per row, padded on both sides.

        Each iteration merges the leftmost lowest-rank pair in every row, shrinking the matrix by one column. Only
        the two pairs adjacent to a new token are looked up again. Rows with no merges left drop out of the loop.
        """
        merged = np.full_like(ids, _NO_TOKEN)
        source_rows = np.arange(len(ids))
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(source_rows):
            merge_pos = ranks.argmin(1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            done = min_ranks == _NO_TOKEN
            if done.any():
                merged[source_rows[done], : ids.shape[1]] = ids[done]
                source_rows, ids, ranks, merge_pos, min_ranks = (
                    array[~done]
                    for array in (source_rows, ids, ranks, merge_pos, min_ranks)
                )
            prefix_mask = np.arange(ids.shape[1] - 1) < merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], min_ranks
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                min_ranks, ids[rows, merge_pos + 1]
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges in the same order using a heap, since matrix merging is quadratic in piece length."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < size:
                middle = ends[start]
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without a shuffle.

    Each match of the split pattern is encoded independently, and rank ties go to the leftmost pair. Special tokens
    are treated as plain text. Null or empty text yields an empty array. Texts and words may be of any length. Other
    columns and duplicate rows are preserved, and empty input yields empty output. Letter classification depends on
    the Unicode version of the ``regex`` package.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)
    return documents.withColumn(
        "ids",
        map_texts(lambda texts: broadcast_codec.value.encode(texts), "array<int>"),
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``ids``, which may end in a partial character.

    An empty array yields empty bytes. A null array, or one with a null or unknown id, yields null.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_codec.value.decode, batches)

    ship_library()
    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_ids` so that each task uses one Python worker instead of two."""
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.record_batch(
            {"ids": ids, "decoded": broadcast_codec.value.decode(ids)}
        ).to_struct_array()

    return expand_struct(
        documents, map_texts(round_trip, "struct<ids: array<int>, decoded: binary>")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(read_documents(spark, data_dir), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
