"""Language-agnostic text quality metrics and features."""

import numpy as np
import pyarrow as pa

from armazem.llm import ragged
from armazem.llm.characters import (
    DIGIT,
    CHAR_CATEGORIES,
    LOWER,
    MARK,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    to_code_points,
    kind_table,
)
from armazem.llm.texts import Words, hash_strings

NUM_FEATURES = 2**16

# Thermometer encoding: each metric activates one feature per threshold it exceeds.
_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_LONG_WORD_LENGTH = 30
_TRIGRAM_HASH_BITS = 40


class TextProfile:
    """Word counts, quality metrics (``measures``) and hashed features for a batch of texts.

    Each metric is a character or word ratio between 0 and 1 that is low for normal prose.
    """

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.n_words = words.counts
        self._vocabulary = words.vocabulary
        text_ids = ragged.offsets_to_row_ids(words.offsets)
        text_word_keys, self._uses = np.unique(
            text_ids << 32 | words.ids, return_counts=True
        )
        self._texts = text_word_keys >> 32
        self._words = text_word_keys & 0xFFFFFFFF
        text_offsets = np.searchsorted(self._texts, np.arange(len(texts) + 1))

        code_points, offsets = to_code_points(words.vocabulary)
        categories = kind_table()[code_points]
        lengths = np.diff(offsets)
        char_counts = np.bincount(
            ragged.offsets_to_row_ids(offsets) * len(CHAR_CATEGORIES) + categories,
            minlength=len(lengths) * len(CHAR_CATEGORIES),
        )
        char_counts = char_counts.reshape(-1, len(CHAR_CATEGORIES)).T
        letter_counts = char_counts[LOWER] + char_counts[UPPER] + char_counts[MARK]
        ends_with_punctuation = categories[offsets[1:] - 1] == PUNCTUATION
        self._shapes = (
            3 ** np.arange(len(CHAR_CATEGORIES)) @ np.minimum(char_counts, 2) * 2
            + ends_with_punctuation
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return ragged.segment_sum(
                word_values[self._words] * self._uses, text_offsets
            )

        max_word_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(max_word_counts, self._texts, self._uses)
        consecutive_repeats = ragged.segment_sum(
            ~ragged.run_start_mask(text_ids, words.ids), words.offsets
        )
        total_words = np.maximum(self.n_words, 1)
        total_chars = np.maximum(sum_per_text(lengths), 1)
        self.measures = {
            "symbols": sum_per_text(char_counts[SYMBOL]) / total_chars,
            "digits": sum_per_text(char_counts[DIGIT]) / total_chars,
            "non_letters": sum_per_text(lengths - letter_counts) / total_chars,
            "capitals": sum_per_text(char_counts[UPPER])
            / np.maximum(sum_per_text(letter_counts), 1),
            "no_lower_case": sum_per_text(char_counts[LOWER] == 0) / total_words,
            "odd_words": sum_per_text(
                (letter_counts == 0)
                | (char_counts[SYMBOL] + char_counts[DIGIT] > 0)
                | (char_counts[PUNCTUATION] > 1 + lengths // 12)
            )
            / total_words,
            "long_words": sum_per_text(
                (lengths > _LONG_WORD_LENGTH) & (char_counts[PUNCTUATION] == 0)
            )
            / total_words,
            "stutter": consecutive_repeats / total_words,
            "commonest_word": np.maximum(max_word_counts - 1, 0) / total_words,
            "few_words": np.clip(1 - np.diff(text_offsets) / total_words**0.85, 0, 1),
            "repeated_triples": _count_repeated_trigrams(words, text_ids) / total_words,
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse matrix in COO format, (text, feature, value), which may contain duplicate entries.

        The features are relative word and word shape frequencies, binned quality metrics and text length.
        Metrics are unreliable for very short texts, so those texts get a separate set of bin features.
        """
        word_freqs = self._uses / self.n_words[self._texts]
        shapes, word_shape_ids = np.unique(self._shapes, return_inverse=True)
        shape_freqs = np.bincount(
            self._texts * len(shapes) + word_shape_ids[self._words], word_freqs
        )
        shape_rows, shape_ids = np.divmod(
            np.flatnonzero(shape_freqs), max(len(shapes), 1)
        )
        exceeds_threshold = (
            np.stack(list(self.measures.values()), 1)[:, :, None] > _BIN_EDGES
        )
        bin_rows, bin_ids = np.nonzero(
            exceeds_threshold.reshape(len(exceeds_threshold), -1)
        )
        all_rows = np.arange(len(self.n_words))
        length_buckets = np.log2(self.n_words + 1).astype(np.int64)
        feature_groups = [
            (
                self._texts,
                _hash_features(0, hash_strings(self._vocabulary))[self._words],
                word_freqs,
            ),
            (
                shape_rows,
                _hash_features(1, shapes[shape_ids]),
                shape_freqs[shape_freqs > 0],
            ),
            (
                bin_rows,
                _hash_features(2, 2 * bin_ids + (length_buckets[bin_rows] < 4)),
                np.full(len(bin_ids), 0.5),
            ),
            (
                all_rows,
                _hash_features(3, np.minimum(length_buckets, 6)),
                np.full(len(all_rows), 0.5),
            ),
            (all_rows, _hash_features(4, 0 * all_rows), np.ones(len(all_rows))),
        ]
        return tuple(map(np.concatenate, zip(*feature_groups)))


def _hash_features(namespace: int, values: np.ndarray) -> np.ndarray:
    return (
        ragged.mix64(values.astype(np.uint64) << np.uint64(3) | np.uint64(namespace))
        % NUM_FEATURES
    ).astype(np.int32)


def _count_repeated_trigrams(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Count the duplicate word trigrams in each text, excluding first occurrences."""
    ids = words.ids.astype(np.uint64)
    trigram_hashes = ragged.mix64(
        ragged.mix64(ids[:-2] << np.uint64(32) | ids[1:-1]) + ids[2:]
    ) >> np.uint64(64 - _TRIGRAM_HASH_BITS)
    sorted_keys = np.sort(
        (text_ids[2:] << _TRIGRAM_HASH_BITS | trigram_hashes.view(np.int64))[
            text_ids[2:] == text_ids[:-2]
        ]
    )
    return np.bincount(
        sorted_keys[~ragged.run_start_mask(sorted_keys)] >> _TRIGRAM_HASH_BITS,
        minlength=len(words.counts),
    )
