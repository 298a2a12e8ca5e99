import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from armazem.llm.quality import classify_quality, quality_verdicts, train_quality_model
from armazem.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def junk(seed):
    """Generate low-quality test text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    rng = random.Random(seed)
    return [
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word + rng.choice("#$*") * 3 for word in words),
        " ".join(words[:2] * 60),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.99, 0.6, 0.5])
    accuracy_on_bad = np.array([0.9, 0.7, 0.5, 0.8, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert ((model.posterior(votes) > 0.5) == is_good[:, 0]).mean() > (
        (votes.sum(1) >= 0) == is_good[:, 0]
    ).mean()


def test_predictions_match_unseen_ground_truth_labels(spark, sample):
    predictions = {
        row.doc_id: row.kept for row in quality_verdicts(spark, sample).collect()
    }
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    assert (
        np.mean([predictions[label["doc_id"]] for label in labels if label["quality"]])
        >= 0.99
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if not label["quality"]]
        )
        <= 0.1
    )


def test_model_trained_on_subsample_handles_edge_cases_and_conflicting_columns(spark):
    corpus = [*map(prose, range(400)), *map(junk, range(120)), *EDGE_CASE_TEXTS]
    model = train_quality_model(
        add_conflicting_columns(
            documents(spark, enumerate(corpus)), "votes", "replica"
        ),
        sample_rows=300,
    )
    cases = [(seed, junk(seed), False) for seed in range(1000, 1004)] + [
        (None, prose(1000), True),
        (None, prose(1000), True),
        (1, prose(1001, 50_000), True),
        (2, prose(1002, 100) + " spam" * 50_000, False),
        (3, None, False),
        (4, " \n", False),
    ]
    rows = classify_quality(
        add_conflicting_columns(documents(spark, [case[:2] for case in cases]), "kept"),
        model,
    ).collect()
    assert Counter((row.doc_id, row.text, row.kept) for row in rows) == Counter(cases)
    assert all(0 <= row.quality_score <= 1 and row["a.b"] == "mine" for row in rows)


def test_handles_empty_input(spark):
    model = train_quality_model(documents(spark, []))
    assert classify_quality(documents(spark, []), model).collect() == []
    assert (
        classify_quality(documents(spark, [(1, "olá")]), model).first().quality_score
        == 0.5
    )
