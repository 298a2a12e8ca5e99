import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from armazem.llm import fingerprints
from armazem.llm.fingerprints import (
    SPAN,
    VOTES,
    WINDOW_BYTES,
    add_fingerprints,
    compare,
    compare_texts,
    digests,
    likeness,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)


def digest(text):
    return digests(pa.array([text]))[0].as_py()


def test_sliding_window_entropy_matches_brute_force():
    data = (prose(1, 40) + "a" * 50 + "".join(map(chr, range(48, 100)))).encode()
    counts = [
        Counter(data[start : start + WINDOW_BYTES]).values()
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]
    expected = [
        -sum(
            n / WINDOW_BYTES * math.log(n / WINDOW_BYTES, WINDOW_BYTES) for n in window
        )
        * 1000
        for window in counts
    ]
    assert fingerprints.compute_entropy_levels(
        np.frombuffer(data, np.uint8)
    ) == pytest.approx(expected, abs=1.1)


def test_feature_selection_matches_brute_force(monkeypatch):
    monkeypatch.setattr(fingerprints, "_SEGMENT", 200)
    texts = [prose(1), "", "short", "ab" * 90, prose(2, 9)]
    expected = []
    for doc_index, text in enumerate(texts):
        data = text.encode().ljust(WINDOW_BYTES, b"\0")
        ranks = fingerprints.compute_rarity_ranks()[
            fingerprints.compute_entropy_levels(np.frombuffer(data, np.uint8))
        ]
        windows = [
            range(max(start, 0), min(start + SPAN, len(ranks)))
            for start in range(1 - SPAN, len(ranks))
        ]
        votes = Counter(min(window, key=ranks.__getitem__) for window in windows)
        expected += [
            (data[pos : pos + WINDOW_BYTES], doc_index)
            for pos in sorted(votes)
            if text and votes[pos] >= VOTES
        ]
    features, doc_indices = fingerprints.select_features(pa.array(texts))
    assert list(zip(map(bytes, features), doc_indices)) == expected


@pytest.mark.parametrize("words", [200, 4000, 100_000])
def test_similarity_approximates_overlap_fraction(words):
    text = prose(1, words)
    unrelated_text = prose(2, words)
    for overlap in (0, 0.25, 0.5, 0.9):
        shared_length = int(overlap * len(text))
        spliced_digest = digest(
            unrelated_text[: len(text) - shared_length] + text[:shared_length]
        )
        assert compare(digest(text), spliced_digest) == pytest.approx(overlap, abs=0.12)
        assert compare(spliced_digest, digest(text)) == pytest.approx(
            compare(digest(text), spliced_digest)
        )
    assert 0.85 < compare(digest(text), digest(replace_random_words(text, 1, 1))) <= 1


def test_bloom_filters_are_chained_and_stay_within_capacity():
    filters = np.unpackbits(
        np.frombuffer(base64.b64decode(digest(prose(1, 3000))), np.uint8)
    ).reshape(-1, 2048)
    assert len(filters) > 3
    assert filters.sum(1).max() <= 160 * 5


def test_handles_edge_cases_and_conflicting_columns(spark):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (20, prose(1, 50_000) * 8),
    ]
    fingerprints_df = add_fingerprints(
        add_conflicting_columns(documents(spark, cases), "fingerprint")
    )
    rows = fingerprints_df.withColumn(
        "like_x", likeness("fingerprint", F.lit(digest("x")))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(cases)
    for row in rows:
        assert (row.fingerprint, row.like_x, row["a.b"]) == (
            digest(row.text or ""),
            row.text == "x",
            "mine",
        )
        assert bool(row.fingerprint) == bool(row.text)
    assert (compare("", ""), compare(None, "")) == (1, None)
    assert add_fingerprints(documents(spark, [])).collect() == []


def test_compare_texts_matches_fingerprint_comparison(spark):
    text = prose(1)
    edited_text = replace_random_words(prose(1), 1, 5)
    [[actual]] = (
        documents(spark, [(1, text)])
        .select(compare_texts("text", F.lit(edited_text), "lang"))
        .collect()
    )
    assert actual == (
        [digest(text), digest(edited_text), ""],
        [compare(digest(text), digest(edited_text)), 0],
    )
