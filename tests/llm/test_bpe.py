import base64
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from armazem.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    bpe_round_trip,
    decode_ids,
    encode_texts,
)
from armazem.llm.tables import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    entries = map(
        bytes.split, Path(get_tokenizer_path(BPE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab 's\n\r\x1c\x85\xa0é1!"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_varying_pretoken_lengths_and_tied_ranks(codec, expected_ids):
    long_word = prose(1, 2000).replace(" ", "").replace(".", "")
    texts = [
        source[:length]
        for source in (long_word, "a" * 5000, "-" * 5000)
        for length in (2, 5, 33, 700, 2048, 2049, 5000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_handles_edge_case_rows_and_conflicting_columns(spark, codec, expected_ids):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "olá"),
        (None, "olá"),
        (20, prose(2, 30_000) * 12),
    ]
    decoded_df = decode_ids(
        encode_texts(
            add_conflicting_columns(documents(spark, cases), "ids", "decoded"), codec
        ),
        codec,
    )
    actual_rows = decoded_df.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in actual_rows) == Counter(
        cases
    )
    for row in actual_rows:
        text = row["text"] or ""
        assert (row["ids"], row["decoded"], row["a.b"]) == (
            expected_ids(text),
            text.encode(),
            "mine",
        )
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_invalid_token_ids_decode_to_null(codec):
    ids = pa.array(
        [[0], None, [], [0, None], [-1], [10**6], [0, 1]], pa.list_(pa.int32())
    )
    assert codec.decode(ids[1:]).to_pylist() == [None, b"", None, None, None, b'!"']


def test_round_trip_digests_match_reference_on_sample(spark, sample, expected_ids):
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(map(tuple, bpe_round_trip(spark, sample).collect())) == sorted(
        expected
    )
