import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from armazem.llm import ragged
from armazem.llm.language_id import (
    viterbi_decode,
    identify_languages,
    filter_by_language_confidence,
    language_predictions,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_row_counts


@pytest.fixture(scope="module")
def model(spark):
    languages = ["pt", "pt", "fi", "ru"] * 10
    labelled_rows = [
        (seed, prose(seed, 150, language), language)
        for seed, language in enumerate(languages)
    ]
    edge_case_rows = [(None, text, "pt") for text in EDGE_CASE_TEXTS] + [
        (99, "αβγ " * 500, None)
    ]
    return train_language_model(documents(spark, labelled_rows + edge_case_rows))


def test_viterbi_matches_brute_force():
    offsets = ragged.lengths_to_offsets([3, 0, 6, 1, 6, 5, 0] * 4)
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, penalty=0.8)
    for start, end in pairwise(offsets):
        path_scores = {
            path: sum(scores[start + step, label] for step, label in enumerate(path))
            - 0.8 * sum(previous != current for previous, current in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_detects_spans_in_mixed_language_text(model):
    parts = [
        prose(100, 20, "fi") + " ",
        prose(101, 60, "pt") + "\n",
        prose(102, 3, "ru"),
    ]
    text_with_foreign_word = prose(103, 20) + " kkää " + prose(104, 20)
    monolingual, mixed = model.identify(
        pa.array([text_with_foreign_word, "".join(parts)])
    ).to_pylist()
    span_bounds = pairwise(ragged.lengths_to_offsets(list(map(len, parts))))
    expected = [
        (*bounds, lang) for bounds, lang in zip(span_bounds, ["fi", "pt", "ru"])
    ]
    assert [tuple(span.values()) for span in mixed["spans"]] == expected
    assert mixed["lang_pred"] == "pt"
    assert mixed["score"] == pytest.approx(
        sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, "".join(parts)))
    )
    assert monolingual["spans"] == [
        {"start": 0, "end": len(text_with_foreign_word), "lang": "pt"}
    ]


def test_rejects_unknown_language_in_known_script(spark):
    model = train_language_model(
        documents(spark, [(seed, prose(seed), "pt") for seed in range(40)])
    )
    # Synthetic text made of random letters.
    gibberish = " ".join(
        "".join(Random(seed).choices(ascii_lowercase, k=6)) for seed in range(80)
    )
    texts = [
        prose(100),
        prose(101, 2),
        f"{prose(102, 8)} xkcdqwv",
        prose(103, language="fi"),
        gibberish,
    ]
    df = documents(spark, enumerate(texts))
    assert collect_row_counts(identify_languages(df, model), "lang_pred", "score") == {
        ("pt", 1.0): 5
    }
    assert sorted(
        row.doc_id for row in filter_by_language_confidence(df, model).collect()
    ) == [0, 1, 2]


def test_keeps_unseen_texts_in_low_resource_language(spark):
    model = train_language_model(
        documents(spark, [(1, prose(1, 2000), "pt"), (2, prose(2, 8, "ru"), "ru")])
    )
    df = documents(spark, [(seed, prose(seed, 300, "ru")) for seed in range(10, 20)])
    assert filter_by_language_confidence(df, model).count() == 10


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = language_predictions(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    cases = [
        (1, None, "und", 0),
        (2, "", "und", 0),
        (3, "12 ?! 😀", "und", 0),
        (4, "αβγ δε", "pt", 0),
    ]
    cases += [
        (None, "жк", "ru", 1),
        (None, "жк", "ru", 1),
        (5, prose(1, 30_000, "fi"), "fi", 1),
    ]
    df = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "score",
        "familiarity",
        "spans",
        "_found",
    )
    rows = identify_languages(df, model).collect()
    assert Counter(
        (row.doc_id, row.text, row.lang_pred, round(row.score, 3)) for row in rows
    ) == Counter(cases)
    assert all(
        row["_result"] == "mine" and bool(row.spans) == (row.lang_pred != "und")
        for row in rows
    )
    assert all(0 <= row.familiarity <= (row.lang_pred != "und") for row in rows)
    assert collect_row_counts(
        filter_by_language_confidence(df, model), "lang", "_found"
    ) == {("ru", "mine"): 2, ("fi", "mine"): 1}
    assert model.identify(pa.array(["", " "])).field("lang_pred").to_pylist() == [
        "und",
        "und",
    ]


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    single_row_df = documents(spark, [(1, "olá")])
    assert identify_languages(documents(spark, []), model).collect() == []
    assert collect_row_counts(
        identify_languages(single_row_df, model), "lang_pred", "score"
    ) == {("und", 0.0): 1}
    assert filter_by_language_confidence(single_row_df, model) is single_row_df
