import math
import random
from collections import Counter

import numpy as np
import pytest

from armazem.llm import window_network
from armazem.llm.corpus_counts import BLOCK_BYTES_SETTING
from armazem.llm.masked_lm import score_documents, train_masked_model
from armazem.llm.window_network import NUM_CLASSES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def generate_sequential_text(seed, length=40):
    """Generate synthetic words whose index increases by 1 or 2 at each step, modulo 30."""
    rng = random.Random(seed)
    return [
        f"w{index % 30}"
        for index in np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=length - 1)])
    ]


def generate_random_weights():
    weights = window_network.initialize_weights(np.ones(NUM_CLASSES), 0).astype(
        np.float64
    )
    return weights + np.random.default_rng(1).normal(0, 0.2, len(weights))


def test_gradient_matches_finite_differences():
    weights = generate_random_weights()
    rng = np.random.default_rng(2)
    classes = rng.integers(NUM_CLASSES, size=50)
    offsets = np.array([0, 20, 20, 50])
    padded_tokens, positions = window_network._pad_documents(classes, offsets)
    gradient = window_network._ForwardPass(
        window_network._unflatten_weights(weights), padded_tokens, positions
    ).gradient()
    for direction in rng.normal(0, 1e-6, (5, len(weights))):
        perturbed_weights = weights + direction, weights - direction
        loss_plus, loss_minus = (
            -window_network.log_probabilities(w, classes, offsets).mean()
            for w in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-4
        )


def test_context_is_bidirectional_and_respects_document_boundaries():
    weights = generate_random_weights()
    offsets = np.array([0, 7, 10])
    before = window_network.log_probabilities(weights, np.arange(10), offsets)
    for position, affected_positions in ((3, [1, 2, 3, 4, 5]), (6, [4, 5, 6])):
        after = window_network.log_probabilities(
            weights, np.where(np.arange(10) == position, 99, np.arange(10)), offsets
        )
        assert np.flatnonzero(~np.isclose(before, after)).tolist() == affected_positions


def test_shuffling_raises_held_out_perplexity_and_probabilities_sum_to_one(
    spark, configure
):
    configure({BLOCK_BYTES_SETTING: "12000"})
    model = train_masked_model(
        documents(
            spark,
            [(seed, " ".join(generate_sequential_text(seed))) for seed in range(300)],
        )
    )
    ordered_docs = [generate_sequential_text(seed) for seed in range(1000, 1020)]
    texts = [
        " ".join(words)
        for words in ordered_docs
        + [random.Random(0).sample(words, 40) for words in ordered_docs]
    ]
    single_word_texts = (
        [f"w{index}" for index in range(30)]
        + [f"rare{index}" for index in range(1000)]
        + ["other123"] * 3
    )
    rows = sorted(
        score_documents(
            documents(spark, enumerate(texts + single_word_texts)), model
        ).collect()
    )
    assert (
        max(row.pseudo_perplexity for row in rows[:20])
        < 3
        < 30
        < min(row.pseudo_perplexity for row in rows[20:40])
    )

    word_probabilities = {
        word: math.exp(row.log_likelihood)
        for word, row in zip(single_word_texts, rows[40:])
    }
    assert word_probabilities["other123"] / word_probabilities[
        "rare123"
    ] == pytest.approx(3, rel=1e-4)
    assert 0.99 < sum(word_probabilities.values()) < 1.000001


def test_handles_edge_cases_and_conflicting_columns(spark):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a B c"),
        (None, "a B c"),
        (5, "A b C"),
        (20, prose(1, 100_000)),
    ]
    rows = score_documents(
        add_conflicting_columns(documents(spark, cases), "classes", "block", "n_tokens")
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text in cases
    )
    assert all(row[2:] == (0.0, None) for row in rows if not row.n_tokens)
    assert all(
        row.log_likelihood < 0 and 1 < row.pseudo_perplexity < math.inf
        for row in rows
        if row.n_tokens
    )
    case_variant_scores = [row.log_likelihood for row in rows if row.n_tokens == 3]
    assert case_variant_scores == pytest.approx(case_variant_scores[:1] * 3, rel=1e-5)


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, [])).collect() == []
