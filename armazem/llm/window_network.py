"""A small neural network that predicts a masked token's class from its left and right context.

The embeddings of the context classes are concatenated and passed through one hidden layer. The output is a
hierarchical softmax that predicts a group, then a class within that group, using 64 logits per token instead of 1,024.
"""

import math

import numpy as np

from armazem.llm import ragged
from armazem.llm.averaging import Adam

GROUPS, SLOTS = 32, 32
NUM_CLASSES = GROUPS * SLOTS
CONTEXT_RADIUS = 2

_EMBEDDING, _HIDDEN = 16, 32
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_LAYER_SHAPES = {
    "embeddings": (NUM_CLASSES + 1, _EMBEDDING),
    "hidden": (_HIDDEN, len(_CONTEXT_OFFSETS) * _EMBEDDING),
    "hidden_bias": (_HIDDEN, 1),
    "group": (GROUPS, _HIDDEN),
    "group_bias": (GROUPS, 1),
    "slot": (GROUPS, SLOTS, _HIDDEN),
    "slot_bias": (GROUPS, SLOTS, 1),
}
_LAYER_OFFSETS = ragged.lengths_to_offsets(
    [math.prod(shape) for shape in _LAYER_SHAPES.values()]
)
_BATCH_SIZE = 4096
# Short inputs use smaller batches so that an epoch still has about this many steps.
_MIN_STEPS = 100


def _unflatten_weights(flat_weights: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(
            _LAYER_SHAPES.items(), np.split(flat_weights, _LAYER_OFFSETS[1:-1])
        )
    }


def _pad_documents(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each document with the padding class ``NUM_CLASSES``; return the sequence and its token positions."""
    positions = np.arange(len(classes)) + CONTEXT_RADIUS * (
        ragged.offsets_to_row_ids(offsets) + 1
    )
    sequence = np.full(
        len(classes) + CONTEXT_RADIUS * len(offsets), NUM_CLASSES, np.int16
    )
    sequence[positions] = classes
    return sequence, positions


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(0)
    return logits


class _ForwardPass:
    """Activations for a batch of masked positions, sorted by target class, with one column per token."""

    def __init__(
        self, layers: dict[str, np.ndarray], sequence: np.ndarray, positions: np.ndarray
    ):
        self.layers = layers
        self.order = np.argsort(sequence[positions], kind="stable")
        positions = positions[self.order]
        groups, slots = np.divmod(sequence[positions], SLOTS)
        self.true_group = (groups, np.arange(len(positions)))
        self.true_slot = (slots, np.arange(len(positions)))
        group_offsets = np.searchsorted(groups, np.arange(GROUPS + 1)).tolist()
        self.runs = [
            (group, slice(*span))
            for group, span in enumerate(zip(group_offsets, group_offsets[1:]))
            if span[0] < span[1]
        ]

        self.context = sequence[positions[:, None] + _CONTEXT_OFFSETS].astype(np.intp)
        self.inputs = (
            layers["embeddings"].take(self.context, axis=0).reshape(len(positions), -1)
        )
        self.hidden = np.tanh(layers["hidden"] @ self.inputs.T + layers["hidden_bias"])
        self.group_odds = _softmax(layers["group"] @ self.hidden + layers["group_bias"])
        logits = [
            layers["slot"][group] @ self.hidden[:, span] + layers["slot_bias"][group]
            for group, span in self.runs
        ]
        self.slot_odds = _softmax(np.concatenate(logits, axis=1))

    def log_probabilities(self) -> np.ndarray:
        probs = (
            self.group_odds[self.true_group].astype(np.float64)
            * self.slot_odds[self.true_slot]
        )
        log_probs = np.empty(len(probs))
        log_probs[self.order] = np.log(np.maximum(probs, 1e-60))
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood for all weights. Overwrites the output activations."""
        flat_grads = np.zeros(_LAYER_OFFSETS[-1], self.hidden.dtype)
        grads = _unflatten_weights(flat_grads)
        layers = self.layers
        group_error = self.group_odds
        slot_error = self.slot_odds
        group_error[self.true_group] -= 1
        slot_error[self.true_slot] -= 1
        grads["group"][:], grads["group_bias"][:, 0] = (
            group_error @ self.hidden.T,
            group_error.sum(1),
        )
        hidden_error = layers["group"].T @ group_error
        for group, span in self.runs:
            grads["slot"][group] = slot_error[:, span] @ self.hidden[:, span].T
            grads["slot_bias"][group, :, 0] = slot_error[:, span].sum(1)
            hidden_error[:, span] += layers["slot"][group].T @ slot_error[:, span]
        hidden_error *= 1 - self.hidden * self.hidden
        grads["hidden"][:], grads["hidden_bias"][:, 0] = (
            hidden_error @ self.inputs,
            hidden_error.sum(1),
        )
        input_error = (layers["hidden"].T @ hidden_error).reshape(
            len(_CONTEXT_OFFSETS), _EMBEDDING, -1
        )
        context = self.context.T.ravel()
        for dim in range(_EMBEDDING):
            grads["embeddings"][:, dim] = np.bincount(
                context, input_error[:, dim].ravel(), NUM_CLASSES + 1
            )
        return flat_grads / len(self.order)


def initialize_weights(class_counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the weights to predict the class frequencies regardless of context."""
    rng = np.random.default_rng(seed)
    flat_weights = np.zeros(_LAYER_OFFSETS[-1], np.float32)
    layers = _unflatten_weights(flat_weights)
    layers["embeddings"][:] = rng.normal(0, 0.5, _LAYER_SHAPES["embeddings"])
    layers["hidden"][:] = rng.normal(
        0, _LAYER_SHAPES["hidden"][1] ** -0.5, _LAYER_SHAPES["hidden"]
    )
    counts = class_counts.reshape(GROUPS, SLOTS) + 0.1
    layers["group_bias"][:, 0] = np.log(counts.sum(1) / counts.sum())
    layers["slot_bias"][:, :, 0] = np.log(counts / counts.sum(1, keepdims=True))
    return flat_weights


def train_epoch(
    weights: np.ndarray,
    classes: np.ndarray,
    offsets: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train for one epoch, masking each token once in random order, and return the updated weights."""
    weights = weights.copy()
    layers = _unflatten_weights(weights)
    optimizer = Adam(weights)
    sequence, positions = _pad_documents(classes, offsets)
    num_steps = min(len(positions), max(_MIN_STEPS, len(positions) // _BATCH_SIZE))
    for batch in np.array_split(
        np.random.default_rng(seed).permutation(positions), num_steps
    ):
        optimizer.step(_ForwardPass(layers, sequence, batch).gradient(), learning_rate)
    return weights


def log_probabilities(
    weights: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each token's class given its context within the document."""
    layers = _unflatten_weights(weights)
    sequence, positions = _pad_documents(classes, offsets)
    log_probs = np.empty(len(positions))
    for start in range(0, len(positions), _BATCH_SIZE):
        log_probs[start : start + _BATCH_SIZE] = _ForwardPass(
            layers, sequence, positions[start : start + _BATCH_SIZE]
        ).log_probabilities()
    return log_probs
