import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from armazem.llm.corpus_counts import BLOCK_BYTES_SETTING
from armazem.llm.jaccard_join import (
    CELL_SHINGLES_SETTING,
    JaccardJoin,
    drop_near_duplicates,
    jaccard_components,
)
from armazem.llm.prefix_index import PrefixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_row_counts


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    return [
        (i, j, overlap)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 0.4 * max(len(left), len(right))
        and (overlap := len(left & right))
        and overlap * threshold.denominator
        >= threshold.numerator * (len(left) + len(right) - overlap)
    ]


def compute_expected_clusters(texts, n, threshold):
    sets = [shingles(text, n) for text in texts]
    cluster_ids = find_connected_components(
        range(len(sets)), [pair[:2] for pair in find_similar_pairs(sets, threshold)]
    )
    return [
        (doc_id, len(shingle_set), cluster_ids[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_prefix_index_has_no_false_negatives(sets, threshold):
    index = PrefixIndex(
        pa.table({"private": [0] * len(sets), "shingles": list(map(sorted, sets))}),
        threshold,
    )
    set_ids = np.arange(len(sets))
    expected = find_similar_pairs(sets, threshold)
    assert list(index.links(set_ids * 0)) == expected
    assert list(index.links(set_ids % 2)) == [
        pair for pair in expected if (pair[0] + pair[1]) % 2
    ]
    spanning_edges = [edge[:2] for edge in index.links(set_ids * 0, classes=set_ids)]
    assert find_connected_components(
        set_ids, spanning_edges
    ) == find_connected_components(set_ids, [pair[:2] for pair in expected])
    assert len(spanning_edges) < len(sets)


def test_sample_clusters_match_brute_force(spark, sample):
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = jaccard_components(spark, sample).collect()
    assert sorted(map(tuple, actual)) == compute_expected_clusters(
        texts, 3, Fraction(9, 10)
    )


def test_dense_clusters_chains_and_ties_match_brute_force_across_blocks_and_cells(
    spark, configure, as_if_large
):
    configure({BLOCK_BYTES_SETTING: "12000", CELL_SHINGLES_SETTING: "3000"})
    rng, chain = random.Random(1), [prose(2, 60)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1000 + step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[replace_random_words(prose(1, 60), seed, seed % 6) for seed in range(90)],
        *chain,
        *[" ".join(rng.choices("abcA", k=rng.randint(1, 14))) for _ in range(80)],
        "q r s t u v",
        "q r s t u",
    ]
    rng.shuffle(texts)
    join = JaccardJoin(documents(spark, enumerate(texts)), n=2, threshold=0.8)
    assert sorted(map(tuple, join.classes().collect())) == compute_expected_clusters(
        texts, 2, Fraction(4, 5)
    )

    sets = {
        row.set_id: shingles(texts[row.doc_id], 2)
        for row in join.membership().collect()
    }
    assert len(set(sets.values())) == len(sets)
    set_ids = sorted(sets)
    expected = [
        (set_ids[i], set_ids[j])
        for i, j, _ in find_similar_pairs(
            [sets[set_id] for set_id in set_ids], Fraction(4, 5)
        )
    ]
    actual = sorted(join.pairs().collect())
    assert [pair[:2] for pair in actual] == expected
    assert all(
        similarity == len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right, similarity in actual
    )


def test_keeps_one_document_per_cluster(spark):
    text, long_text = prose(1, 200), prose(2, 100_000)
    expected = [
        (3, text),
        (4, prose(3)),
        (4, prose(4)),
        (None, prose(5)),
        (7, None),
        (9, long_text),
    ]
    duplicates = [
        (3, text),
        (5, replace_random_words(text, 1, 2)),
        (None, text),
        (8, " "),
        (10, replace_random_words(long_text, 1, 50)),
    ]
    df = add_conflicting_columns(
        documents(spark, expected + duplicates), "_row", "row", "block", "node"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "_row") == Counter(
        (*case, "mine") for case in expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), threshold=0)
