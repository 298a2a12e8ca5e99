"""Aggregate votes from noisy labeling functions without ground truth, following Dawid and Skene (1979)."""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Priors: a labeling function detects some bad documents and rarely rejects good ones.
_ASSUMED_ON_BAD = 0.4
_ASSUMED_ON_GOOD = 0.99
_ASSUMED_GOOD_SHARE = 0.8
# Strength of the priors, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labeling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximization over distinct vote patterns, weighted by their document ``counts``."""

        def estimate_smoothed_rate(
            weights: np.ndarray, successes: np.ndarray, trials: np.ndarray, prior: float
        ):
            return (weights @ successes + _PRIOR_DOCUMENTS * prior) / (
                weights @ trials + _PRIOR_DOCUMENTS
            )

        ones = np.ones(votes.shape[1])
        model = cls(
            _ASSUMED_GOOD_SHARE, _ASSUMED_ON_GOOD * ones, _ASSUMED_ON_BAD * ones
        )
        for _ in range(_MAX_ITERATIONS):
            prob_good = model.posterior(votes)
            model = cls(
                estimate_smoothed_rate(
                    counts, prob_good, np.ones(len(prob_good)), _ASSUMED_GOOD_SHARE
                ),
                estimate_smoothed_rate(
                    counts * prob_good,
                    votes == GOOD,
                    votes != ABSTAIN,
                    _ASSUMED_ON_GOOD,
                ),
                estimate_smoothed_rate(
                    counts * (1 - prob_good),
                    votes == BAD,
                    votes != ABSTAIN,
                    _ASSUMED_ON_BAD,
                ),
            )
            if np.allclose(prob_good, model.posterior(votes), rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        good_vote_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ good_vote_log_ratio
            + (votes == BAD) @ bad_vote_log_ratio
        )
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
