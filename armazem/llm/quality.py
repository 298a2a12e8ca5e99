"""A weakly supervised quality classifier that needs no labeled documents.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization estimates their accuracies
from their agreement, and the resulting posterior labels train a linear scorer over hashed features. The scorer uses
word and shape features that the heuristics ignore, and produces a continuous score instead of discrete votes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.averaging import Adam, train_and_average_replicas
from armazem.llm.tables import read_documents
from armazem.llm.text_profile import NUM_FEATURES, TextProfile
from armazem.llm.texts import iter_chunk_slices, clean_text, map_texts
from armazem.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, sigmoid

_REPLICA_BYTES = 8 * 2**20
_STEPS = 400
_BATCH = 128
_RATE = 0.1
_DECAY = 1e-5
# Adam's epsilon. It must be large for updates to shrink with the gradient, which keeps rare words' weights small.
_DAMPING = 1e-3


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold heuristic that votes good or bad on one metric, abstaining between thresholds and on short texts."""

    measure: str
    good_up_to: float
    bad_above: float
    min_words: int = 1

    def votes(self, profile: TextProfile) -> np.ndarray:
        """Return the vote for each text."""
        value = profile.measures[self.measure]
        conditions = [
            profile.n_words < self.min_words,
            value > self.bad_above,
            value <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


# A phone number or address can dominate a single sentence, so heuristics sensitive to them use a higher min_words.
LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.04, 0.08),
    LabelingFunction("digits", 0.15, 0.4),
    LabelingFunction("non_letters", 0.12, 0.22, min_words=20),
    LabelingFunction("capitals", 0.2, 0.5, min_words=3),
    LabelingFunction("no_lower_case", 0.2, 0.35, min_words=20),
    LabelingFunction("odd_words", 0.2, 0.35, min_words=20),
    LabelingFunction("long_words", 0.05, 0.3),
    LabelingFunction("stutter", 0.1, 0.3, min_words=5),
    LabelingFunction("commonest_word", 0.2, 0.3, min_words=8),
    LabelingFunction("few_words", 0.3, 0.5, min_words=8),
    LabelingFunction("repeated_triples", 0.3, 0.5, min_words=8),
)


@dataclass(frozen=True)
class QualityModel:
    """The labeling functions, the fitted label model and the linear scorer's weights."""

    labellers: Sequence[LabelingFunction]
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is of good quality, or 0 for texts with no words."""
        profile = TextProfile(texts)
        row_ids, features, values = profile.features()
        return pa.array(
            sigmoid(np.bincount(row_ids, self.weights[features] * values))
            * (profile.n_words > 0)
        )


def _build_label_matrix(
    profile: TextProfile, labeling_fns: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.stack(
        [labeling_fn.votes(profile) for labeling_fn in labeling_fns], axis=1
    )


def _fit_scorer(
    texts: pa.Array, labeling_fns: Sequence[LabelingFunction], label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression from text features to posterior labels and return its weights."""
    chunk_data = []
    for chunk in iter_chunk_slices(texts):
        profile = TextProfile(texts[chunk])
        row_ids, features, values = profile.features()
        order = np.argsort(row_ids, kind="stable")
        targets = label_model.posterior(_build_label_matrix(profile, labeling_fns))
        chunk_data.append(
            (
                np.bincount(row_ids),
                features[order],
                values[order].astype(np.float32),
                targets,
            )
        )
    sizes, features, values, targets = map(np.concatenate, zip(*chunk_data))
    offsets = ragged.lengths_to_offsets(sizes)
    rng = np.random.default_rng(0)
    weights = np.zeros(NUM_FEATURES, np.float32)
    optimizer = Adam(weights, _DAMPING)
    for step in range(_STEPS):
        batch = rng.choice(len(texts), min(_BATCH, len(texts)), replace=False)
        idx = ragged.concat_ranges(offsets[batch], sizes[batch])
        log_odds = ragged.segment_sum(
            weights[features[idx]] * values[idx],
            ragged.lengths_to_offsets(sizes[batch]),
        )
        errors = np.repeat(
            (sigmoid(log_odds) - targets[batch]) / len(batch), sizes[batch]
        )
        gradient = np.bincount(
            features[idx], errors * values[idx], NUM_FEATURES
        ).astype(np.float32)
        optimizer.step(gradient + _DECAY * weights, _RATE * (1 - step / _STEPS))
    return weights


def train_quality_model(
    documents: DataFrame,
    labeling_fns: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Train a quality model using only the ``text`` column.

    Accuracies are estimated from the votes on all documents; only aggregates per vote pattern are collected to the
    driver. The scorer is fitted on a hash-based sample of up to roughly ``sample_rows`` distinct texts. On empty
    input, the labeling functions keep their prior accuracies and every text with words scores 0.5.
    """

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, _build_label_matrix(TextProfile(texts), labeling_fns)),
            pa.binary(),
        )

    votes_df = documents.select(
        map_texts(encode_votes, "binary").alias("votes"),
        F.octet_length("text").alias("size"),
    )
    patterns = sorted(
        votes_df.groupBy("votes")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .collect()
    )
    votes = np.frombuffer(
        b"".join(pattern.votes for pattern in patterns), np.int8
    ).reshape(-1, len(labeling_fns))
    counts = np.array([pattern.rows for pattern in patterns], np.float64)
    label_model = LabelModel.fit(votes, counts)

    def fit(rows: pa.Table) -> tuple[np.ndarray, int]:
        return _fit_scorer(
            rows["text"].sort().combine_chunks(), labeling_fns, label_model
        ), len(rows)

    sample_modulus = max(1, -(-int(counts.sum()) // sample_rows))
    replicas = (
        sum(pattern.size or 0 for pattern in patterns)
        // sample_modulus
        // _REPLICA_BYTES
        + 1
    )
    sample = (
        documents.filter(F.xxhash64("text") % sample_modulus == 0)
        .select(clean_text().alias("text"))
        .distinct()
    )
    weights = train_and_average_replicas(
        sample.withColumn("replica", F.pmod(F.hash("text"), replicas)), replicas, fit
    )
    return QualityModel(
        labeling_fns,
        label_model,
        np.zeros(NUM_FEATURES, np.float32) if weights is None else weights,
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a column with the predicted probability that the full text is of good quality."""
    return map_texts(model.scores, "double", text)


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag for scores at or above the threshold, without a shuffle.

    Null, empty or blank texts score 0. Texts can be any length, and identical texts get the same score. Other columns
    and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    scored = documents.withColumn("quality_score", quality_score(model))
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def keep_good(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`classify_quality` would flag as ``kept``, without adding columns."""
    return documents.filter(quality_score(model) >= threshold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the corpus and return each document's quality score and ``kept`` flag."""
    documents = read_documents(spark, data_dir)
    return classify_quality(documents, train_quality_model(documents)).select(
        "doc_id", "quality_score", "kept"
    )
