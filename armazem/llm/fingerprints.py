"""Text similarity digests built from statistically improbable features.

Each sliding window of bytes is ranked by the rarity of its entropy. A window that is the rarest in many overlapping
spans is selected as a feature. Selection is local, so an edit does not affect features elsewhere. Features are inserted
into a sequence of small Bloom filters, and similarity measures how far the filters' bit overlap exceeds chance.
Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010).
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.shipping import ship_library
from armazem.llm.texts import CHUNK_BYTES, clean_text, map_texts, get_utf8_buffers

WINDOW_BYTES = 32
# Each run of SPAN windows votes for its rarest; a feature needs at least VOTES votes. SPAN must be a power of two.
SPAN, VOTES = 32, 8
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Entropy is quantized to thousandths of a window's maximum entropy.
_ENTROPY_LEVELS = 1000
_PROSE_LEVEL, _FILLER_LEVEL = 740, 200
_NO_WINDOW = _ENTROPY_LEVELS + 1
_FIXED_POINT_SCALE = 1024
_SEGMENT_BITS = 18
_SEGMENT = 2**_SEGMENT_BITS - 2 * SPAN
# An overlap is significant if it is this many standard deviations above the overlap expected by chance.
_SIGNIFICANCE = 5


def compute_rarity_ranks() -> np.ndarray:
    """Rank entropy levels by rarity, 0 being the rarest. Ranks are fixed so that digests are comparable across runs.

    The entropy distribution of prose is bell-shaped, so rarity increases with distance from its center. The lowest
    levels are ranked last because they are filler, such as separator lines and padding, that unrelated texts share.
    """
    levels = np.arange(_ENTROPY_LEVELS + 1)
    rarity = np.where(levels < _FILLER_LEVEL, -1, np.abs(levels - _PROSE_LEVEL))
    return np.argsort(np.argsort(-rarity, kind="stable")).astype(np.int32)


_RARITY_RANKS = compute_rarity_ranks()
_COUNT_LOG_COUNT = np.array(
    [
        round(_FIXED_POINT_SCALE * n * np.log2(max(n, 1)))
        for n in range(WINDOW_BYTES + 1)
    ],
    np.int32,
)


def compute_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute each sliding window's entropy level incrementally from the counts of the bytes that enter and leave."""
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    increments = np.diff(_COUNT_LOG_COUNT)
    deltas = np.empty(len(data) - WINDOW_BYTES + 1, np.int32)
    deltas[0] = _COUNT_LOG_COUNT[np.bincount(data[:WINDOW_BYTES])].sum()
    deltas[1:] = increments.take(matches_before[WINDOW_BYTES:]) - increments.take(
        matches_after[:-WINDOW_BYTES]
    )
    return (
        _ENTROPY_LEVELS
        - deltas.cumsum(dtype=np.int32) * _ENTROPY_LEVELS // _COUNT_LOG_COUNT[-1]
    )


def _select_popular_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions with the minimum rank in at least ``VOTES`` spans. Ties go to the leftmost position."""
    span_minima = ranks << _SEGMENT_BITS | np.arange(len(ranks), dtype=np.int32)
    for step in 2 ** np.arange(SPAN.bit_length() - 1):
        span_minima = np.minimum(span_minima[:-step], span_minima[step:])
    has_enough_votes = ragged.run_start_mask(span_minima)[: 1 - VOTES] & (
        span_minima[: 1 - VOTES] == span_minima[VOTES - 1 :]
    )
    return (
        span_minima[np.flatnonzero(has_enough_votes)] & (2**_SEGMENT_BITS - 1)
    ).astype(np.int64)


def select_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return features in order, as rows of ``WINDOW_BYTES`` bytes, and their text indices. Short texts are padded."""
    data, offsets = get_utf8_buffers(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(WINDOW_BYTES - lengths, 0), 0)
    stream = np.pad(
        np.insert(data, np.repeat(offsets[1:], padding), 0), (SPAN, SPAN + WINDOW_BYTES)
    )
    ends = SPAN + np.cumsum(lengths + padding)
    is_full_window = np.zeros(len(stream), bool)
    is_full_window[SPAN : ends[-1]] = True
    is_full_window[ends[:, None] - np.arange(1, WINDOW_BYTES)] = False

    selected = [np.zeros(0, np.int64)]
    for start in range(0, ends[-1] - SPAN, _SEGMENT):
        ranks = _RARITY_RANKS.take(
            compute_entropy_levels(
                stream[start : start + _SEGMENT + 2 * SPAN + WINDOW_BYTES - 1]
            )
        )
        ranks[~is_full_window[start : start + len(ranks)]] = _NO_WINDOW
        positions = _select_popular_positions(ranks)
        selected.append(
            start
            + positions[
                (positions >= SPAN)
                & (positions < SPAN + _SEGMENT)
                & (ranks[positions] != _NO_WINDOW)
            ]
        )
    positions = np.concatenate(selected)
    return sliding_window_view(stream, WINDOW_BYTES)[positions], np.searchsorted(
        ends, positions, side="right"
    )


def digests(texts: pa.Array) -> pa.Array:
    """Return each text's sequence of Bloom filters, base64-encoded. Features are deduplicated within each text."""
    features, text_indices = select_features(texts)
    hashes = np.zeros(len(text_indices), np.uint64)
    for word in features.view("<u8").T:
        hashes = ragged.mix64(hashes ^ word)
    feature_ids = (
        pa.array(hashes + text_indices.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_first_occurrence = ragged.run_start_mask(np.maximum.accumulate(feature_ids))
    hashes = hashes[is_first_occurrence]
    text_indices = text_indices[is_first_occurrence]

    counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = ragged.lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + ragged.concat_ranges(0, counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        bits[filter_indices, hashes % FILTER_BITS] = True
        hashes //= FILTER_BITS
    return pa.array(
        [
            base64.b64encode(filters)
            for filters in np.split(np.packbits(bits, 1), filter_offsets[1:-1])
        ],
        pa.string(),
    )


def _decode_bloom_filters(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def compare(one: str | None, other: str | None) -> float | None:
    """Return the similarity of two digests: the chance-corrected fraction of set bits found in each other's filters."""
    if one is None or other is None:
        return None
    if one == other or not one or not other:
        return float(one == other)
    left = _decode_bloom_filters(one)
    right = _decode_bloom_filters(other)
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(1, dtype=np.float64) for filters in (left, right)
    )
    left_matched = np.zeros(len(left))
    right_matched = np.zeros(len(right))
    block_size = max(1, 2**16 // len(right))
    for block in (
        slice(start, start + block_size) for start in range(0, len(left), block_size)
    ):
        block_bits = left_bits[block, None]
        expected_overlap = block_bits * right_bits / FILTER_BITS
        excess = np.bitwise_count(left[block, None] & right).sum(2) - expected_overlap
        stddev = np.sqrt(
            expected_overlap
            * ((1 - block_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS))
        )
        is_significant = excess > np.maximum(
            _SIGNIFICANCE * stddev, BITS_PER_FEATURE - 1
        )
        max_overlap = np.minimum(block_bits, right_bits)
        shared_bits = (
            is_significant * max_overlap * excess / (max_overlap - expected_overlap)
        )
        left_matched[block] = shared_bits.sum(1)
        right_matched += shared_bits.sum(0)
    total_matched = (
        np.minimum(left_matched, left_bits).sum()
        + np.minimum(right_matched, right_bits).sum()
    )
    return float(total_matched / (left_bits.sum() + right_bits.sum()))


def fingerprint(text: Column | str = "text") -> Column:
    """Return the similarity digest of the full text, about a tenth of its length. It depends only on the text.

    Null or empty text yields an empty digest. Any other text yields at least one Bloom filter.
    """
    return map_texts(digests, "string", text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1: roughly the fraction of content their texts share.

    The score is symmetric: 1 for equal fingerprints, 0 if exactly one is empty, and null if either is null.
    """

    @F.arrow_udf("double")
    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(compare, left.to_pylist(), right.to_pylist()), pa.float64())

    ship_library()
    return compare_batch(one, other)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct of all the texts' ``fingerprints`` and the ``likeness`` of ``text`` to each of ``others``.

    Equivalent to :func:`fingerprint` followed by :func:`likeness`, but uses one Python worker per task instead of two.
    """

    @F.arrow_udf("struct<fingerprints: array<string>, likeness: array<double>>")
    def compare_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in ragged.iter_row_slices(
                sum(np.diff(get_utf8_buffers(texts)[1]) for texts in columns),
                CHUNK_BYTES,
            ):
                row_digests = list(
                    zip(*(digests(texts[chunk]).to_pylist() for texts in columns))
                )
                similarities = [
                    [compare(reference, other) for other in rest]
                    for reference, *rest in row_digests
                ]
                yield pa.record_batch(
                    {"fingerprints": row_digests, "likeness": similarities}
                ).to_struct_array()

    ship_library()
    return compare_rows.asNondeterministic()(*map(clean_text, [text, *others]))


def add_fingerprints(documents: DataFrame) -> DataFrame:
    """Add a column with the :func:`fingerprint` of ``text``, which may be null, empty or of any length.

    Requires no shuffle. Other columns and duplicate rows are preserved, and empty input yields empty output.
    """
    return documents.withColumn("fingerprint", fingerprint())
