import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from armazem.llm import ragged
from armazem.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
    packing_plan,
)
from armazem.llm.tables import get_tokenizer_path
from armazem.llm.token_ids import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(get_tokenizer_path(TOKENIZER_FILE), by_word=True)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_segments(cases, tokenize, capacity):
    segments = Counter()
    for doc_id, text in cases:
        token_ids = [*tokenize(text), 0]
        for index, start in enumerate(range(0, len(token_ids), capacity)):
            segment = token_ids[start : start + capacity]
            segments[
                doc_id,
                index,
                start,
                len(segment),
                zlib.crc32(struct.pack(f"<{len(segment)}I", *segment)),
            ] += 1
    return segments


def get_sequence_lengths(placements):
    """Return each sequence's length, asserting that its (sequence_id, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_pairs_large_items_and_packs_small_items_by_best_fit():
    assert pack_lengths([7, 6, 5, 4, 4, 3, 1, 2], 10) == (
        [0, 1, 2, 2, 1, 0, 2, 3],
        [0, 0, 0, 5, 6, 7, 9, 0],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(11, 30), max_size=8))
def test_large_item_matching_is_optimal(lengths):
    def compute_min_bins(items):
        if not items:
            return 0
        first, *rest = items
        candidates = [i for i, length in enumerate(rest) if first + length <= 30]
        return 1 + min(
            [
                compute_min_bins(rest),
                *(compute_min_bins(rest[:i] + rest[i + 1 :]) for i in candidates),
            ]
        )

    sequence_lengths = get_sequence_lengths(zip(*pack_lengths(lengths, 30), lengths))
    assert len(sequence_lengths) == compute_min_bins(lengths)
    assert max(sequence_lengths, default=0) <= 30


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aΣ 's\n\x1c\x85́é1!.<\u0338"), min_size=1))
def test_word_level_encoding_matches_reference_tokenizer(encoder, expected_ids, texts):
    for text_encoder in (encoder, TextEncoder(encoder.definition)):
        assert ragged.to_list_array(
            *text_encoder.encode(pa.array(texts))
        ).to_pylist() == list(map(expected_ids, texts))


def test_sample_packing_is_within_one_percent_of_lower_bound(
    spark, sample, expected_ids
):
    cases = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    rows = packing_plan(spark, sample).collect()
    assert Counter(row[:5] for row in rows) == compute_expected_segments(
        cases, expected_ids, 2048
    )
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1


def test_edge_cases_round_trip_across_multiple_pools(
    spark, encoder, expected_ids, as_if_large
):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 63),
        (None, "a " * 64),
        (30, prose(1, 5000)),
        *[(9, "hot row")] * 90,
    ]
    df = add_conflicting_columns(documents(spark, cases), "piece", "pieces", "ids")
    packed_df = pack_pieces(
        add_conflicting_columns(split_into_pieces(df, encoder, 64), "offset", "_pool"),
        64,
        pool_pieces=50,
    )
    segments = packed_df.collect()
    assert Counter(segment[:5] for segment in segments) == compute_expected_segments(
        cases, expected_ids, 64
    )
    assert (
        max(
            get_sequence_lengths(
                (segment.sequence_id, segment.offset, segment.length)
                for segment in segments
            )
        )
        == 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[segment.sequence_id][segment.offset :][: segment.length]
        == segment.ids
        for segment in segments
    )


def test_handles_empty_input(spark, encoder):
    assert pack_pieces(split_into_pieces(documents(spark, []), encoder)).collect() == []
