"""Language identification for whole texts and for spans within mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Its character n-grams score the
candidates, and the Viterbi algorithm finds the best label sequence for a text's words, with a penalty per language
switch. One known language always scores highest, so text in an unknown language is detected by how few of its
highest-order n-grams are frequent in the predicted languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.characters import (
    MARK,
    NUM_SCRIPTS,
    UPPER,
    to_code_points,
    kind_table,
    script_table,
)
from armazem.llm.columns import unique_column_name
from armazem.llm.shipping import ship_library
from armazem.llm.tables import read_documents
from armazem.llm.texts import (
    Words,
    iter_chunk_slices,
    clean_text,
    map_texts,
    get_utf8_buffers,
    expand_struct,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 15.0
# The model is broadcast and takes half a megabyte per language.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = 4
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
# Minimum share of a language's letters for a script to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the all-language average in each language's n-gram distribution.
_SMOOTHING = 0.05
_EXCLUDED_LOG_PROB = -1e4
# An n-gram is frequent in a language if it is more probable than under a uniform distribution over its order.
_BASELINE_LOG_PROB = -np.log(_NGRAM_BUCKETS * _NGRAM_ORDERS)
# Pseudocount of frequent n-grams added to every text, so that a few unusual words do not get it rejected.
_CREDITED_NGRAMS = 20
# Chunk size budget: bytes of text multiplied by the number of languages.
_CHUNK_CELLS = 12 * 2**20
_SPAN_SCHEMA = "struct<start: bigint, end: bigint, lang: string>"
_RESULT_SCHEMA = f"struct<lang_pred: string, score: double, familiarity: double, spans: array<{_SPAN_SCHEMA}>>"


class _CharNgrams:
    """Character n-gram features of lowercased words, each prefixed with a zero as a word boundary marker.

    For each order, ``grams`` holds the hashed n-gram starting at every position, or ``_NGRAM_BUCKETS`` if it would
    extend past the end of the word. A word's script is taken from its middle letter.
    """

    def __init__(self, vocabulary: pa.Array):
        code_points, offsets = to_code_points(pc.utf8_lower(vocabulary))
        char_kinds = kind_table()[code_points]
        self.letters = ragged.segment_sum(char_kinds <= UPPER, offsets)
        lengths = ragged.segment_sum(char_kinds <= MARK, offsets)
        self.offsets = ragged.lengths_to_offsets(lengths + 1)
        size = self.offsets[-1]
        padded_chars = np.zeros(size + _NGRAM_ORDERS, np.uint32)
        padded_chars[ragged.concat_ranges(self.offsets[:-1] + 1, lengths)] = (
            code_points[char_kinds <= MARK]
        )
        self.scripts = script_table()[
            padded_chars[self.offsets[:-1] + (lengths + 1) // 2]
        ]
        self.grams = []
        rolling_hash = np.ones(size, np.uint32)
        within_word = np.ones(size, bool)
        for step in range(_NGRAM_ORDERS):
            next_chars = padded_chars[step : step + size]
            rolling_hash = (rolling_hash + next_chars) * np.uint32(0x9E3779B1)
            self.grams.append(
                np.where(
                    within_word, rolling_hash >> (32 - _NGRAM_HASH_BITS), _NGRAM_BUCKETS
                )
            )
            within_word = within_word & ((next_chars != 0) | (step == 0))


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the highest-scoring label paths for rows of per-label scores, split into sequences by ``offsets``.

    Each label change costs ``penalty``. Decoding is vectorized across sequences, so rows are ordered by time step,
    longest sequence first. Ties prefer the current label, then the first label.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = ragged.lengths_to_offsets(batch_sizes)
    row_indices = offsets[longest_first][
        ragged.concat_ranges(0, batch_sizes)
    ] + ragged.offsets_to_row_ids(step_offsets)
    transitions = [
        memoryview(column)
        for column in (step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:])
    ]

    path_scores = np.ascontiguousarray(scores.take(row_indices, axis=0).T)
    for prev, curr, count in zip(*transitions):
        prev_scores = path_scores[:, prev : prev + count]
        path_scores[:, curr : curr + count] += np.maximum(
            prev_scores - prev_scores.max(0), -penalty
        )
    labels = path_scores.argmax(0)
    columns = np.arange(len(row_indices))
    keep_label = path_scores >= path_scores.max(0) - penalty
    for prev, curr, count in zip(*map(reversed, transitions)):
        next_labels = labels[curr : curr + count]
        np.copyto(
            labels[prev : prev + count],
            next_labels,
            where=keep_label[next_labels, columns[prev : prev + count]],
        )
    result = np.empty_like(labels)
    result[row_indices] = labels
    return result


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and scripts, with languages sorted by training text size, descending.

    A language's ``coverage`` is a conservative Good-Turing estimate of the fraction of a new text's highest-order
    n-grams that were seen in training.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    coverage: np.ndarray

    def identify(
        self, texts: pa.Array, penalty: float = SWITCH_PENALTY
    ) -> pa.StructArray:
        """Return the lang_pred, score, familiarity and spans of each text."""
        words = Words.of(texts)
        features = _CharNgrams(words.vocabulary)
        is_scorable = self.written_in.any(1)[features.scripts] & (features.letters > 0)
        scores = (self._word_scores(features) * is_scorable[:, None]).take(
            words.ids, axis=0
        )
        labels = viterbi_decode(scores, words.offsets, penalty)

        text_ids = ragged.offsets_to_row_ids(words.offsets)
        span_starts = np.flatnonzero(ragged.run_start_mask(text_ids, labels))
        span_offsets = np.append(span_starts, len(labels))
        span_text_ids = text_ids[span_starts]
        span_labels = labels[span_starts]
        letter_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (span_text_ids, span_labels),
            ragged.segment_sum(
                (features.letters * is_scorable)[words.ids], span_offsets
            ),
        )
        predictions = letter_counts.argmax(1)
        logits = np.zeros_like(letter_counts)
        np.add.at(
            logits,
            span_text_ids,
            ragged.segment_sum(scores, span_offsets)
            * (span_labels == predictions[span_text_ids])[:, None],
        )
        confidence = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        total_letters = ragged.segment_sum(features.letters[words.ids], words.offsets)

        names = pa.array([*self.languages, UNDETERMINED])
        valid_starts = span_starts[total_letters[span_text_ids] > 0]
        fields = {
            "lang_pred": names.take(
                np.where(total_letters > 0, predictions, len(self.languages))
            ),
            "score": confidence * letter_counts.max(1) / np.maximum(total_letters, 1),
            "familiarity": self._familiarity(words, features, labels)
            * (total_letters > 0),
            "spans": _build_spans(
                texts,
                text_ids[valid_starts],
                words.starts[valid_starts],
                names.take(labels[valid_starts]),
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _familiarity(
        self, words: Words, features: _CharNgrams, labels: np.ndarray
    ) -> np.ndarray:
        longest_ngrams = features.grams[-1]
        is_valid = longest_ngrams < _NGRAM_BUCKETS
        frequent_counts = ragged.segment_sum(
            (self.log_probabilities.take(longest_ngrams, axis=0) > _BASELINE_LOG_PROB)
            & is_valid[:, None],
            features.offsets,
        )
        observed = ragged.segment_sum(frequent_counts[words.ids, labels], words.offsets)
        expected = ragged.segment_sum(
            ragged.segment_sum(is_valid, features.offsets)[words.ids]
            * self.coverage[labels],
            words.offsets,
        )
        return np.minimum(
            1, (observed + _CREDITED_NGRAMS) / (expected + _CREDITED_NGRAMS)
        )

    def _word_scores(self, features: _CharNgrams) -> np.ndarray:
        position_scores = sum(
            self.log_probabilities.take(ngrams, axis=0) for ngrams in features.grams
        )
        scores = ragged.segment_sum(position_scores, features.offsets) / _NGRAM_ORDERS
        candidates = self.written_in[features.scripts]
        max_scores = scores.max(
            1, where=candidates, initial=-np.finfo(np.float32).max, keepdims=True
        )
        return np.where(
            candidates,
            np.maximum(scores - max_scores, _EXCLUDED_LOG_PROB),
            _EXCLUDED_LOG_PROB,
        ).astype(np.float32)


def _build_spans(
    texts: pa.Array, text_ids: np.ndarray, byte_starts: np.ndarray, languages: pa.Array
) -> pa.ListArray:
    """Build contiguous code point spans covering each text from the byte offset of each span's first word."""
    data, byte_offsets = get_utf8_buffers(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    char_starts, char_offsets = (
        pos - np.searchsorted(continuations, pos) for pos in (byte_starts, byte_offsets)
    )
    is_first_span = ragged.run_start_mask(text_ids)
    starts = np.where(is_first_span, 0, char_starts - char_offsets[text_ids])
    ends = np.where(
        np.roll(is_first_span, -1), np.diff(char_offsets)[text_ids], np.roll(starts, -1)
    )
    spans = pa.record_batch(
        {"start": starts, "end": ends, "lang": languages}
    ).to_struct_array()
    return ragged.to_list_array(
        spans, np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return a vector of the texts' n-gram counts, followed by their letter counts per script."""
    counts = np.zeros(_NGRAM_BUCKETS + NUM_SCRIPTS)
    for chunk in iter_chunk_slices(texts):
        words = Words.of(texts[chunk])
        features = _CharNgrams(words.vocabulary)
        word_counts = np.bincount(words.ids) * (features.letters > 0)
        position_weights = np.repeat(
            word_counts.astype(np.float64), np.diff(features.offsets)
        )
        for ngrams in features.grams:
            counts[:_NGRAM_BUCKETS] += np.bincount(
                ngrams, position_weights, _NGRAM_BUCKETS + 1
            )[:_NGRAM_BUCKETS]
        counts[_NGRAM_BUCKETS:] += np.bincount(
            features.scripts, word_counts * features.letters, NUM_SCRIPTS
        )
    return counts.astype(np.int64)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Other columns are not read.

    If there are no labelled rows, the model's only language is ``und``. More than ``MAX_LANGUAGES`` distinct ``lang``
    values suggest the wrong column was supplied, and raise ``ValueError``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = _count_features(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(feature_ids)),
                        "feature": feature_ids,
                        "n": counts[feature_ids],
                    }
                )

    ship_library()
    labelled = documents.select(
        F.col("lang").cast("string"), clean_text().alias("text")
    ).dropna(subset="lang")
    names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    grouped = labelled.mapInArrow(
        count_partition, "lang string, feature long, n long"
    ).groupBy("lang", "feature")
    totals = grouped.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_NGRAM_BUCKETS + NUM_SCRIPTS, len(names)))
    counts[
        totals["feature"].to_numpy(),
        pc.index_in(totals["lang"], pa.array(names)).to_numpy(),
    ] = totals["n"]

    largest_first = np.argsort(-counts[_NGRAM_BUCKETS:].sum(0), kind="stable")
    ngram_probs, script_shares = (
        part / np.maximum(part.sum(0), 1)
        for part in np.split(counts[:, largest_first], [_NGRAM_BUCKETS])
    )
    smoothed = (
        (1 - _SMOOTHING) * ngram_probs
        + _SMOOTHING * ngram_probs.mean(1, keepdims=True)
        + 1e-12
    )
    log_probabilities = np.vstack([np.log(smoothed), np.zeros(len(names))]).astype(
        np.float32, order="C"
    )
    singleton_rate = (counts[:_NGRAM_BUCKETS] == 1).sum(0) / np.maximum(
        counts[:_NGRAM_BUCKETS].sum(0), 1
    )
    coverage = np.maximum(1 - _NGRAM_ORDERS * singleton_rate[largest_first], 0)
    languages = tuple(names[index] for index in largest_first)
    return LanguageModel(
        languages, log_probabilities, script_shares >= _MIN_SCRIPT_SHARE, coverage
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = _CHUNK_CELLS // max(4, len(model.languages))
    return map_texts(
        lambda texts: broadcast_model.value.identify(texts, penalty),
        _RESULT_SCHEMA,
        chunk_bytes=chunk_bytes,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``familiarity`` and ``spans``, computed from the full ``text`` without a shuffle.

    Spans are (start, end, lang) in code points and cover the text. The prediction is the language whose spans contain
    the most letters; ties go to the one with more training text. The score, from 0 to 1, is its share of the letters
    times its probability on those spans. Words without letters, or in an unknown script, join a neighbouring span.
    The score is relative to the known languages only. The familiarity, from 0 to 1, is the number of highest-order
    n-grams that are frequent in their span's language, divided by the number expected for text in that language.

    A text that is null or has no letters is ``und``, with score and familiarity 0 and no spans. A text entirely in
    unknown scripts gets the model's first language and score 0. Texts may be of any length. Other columns and
    duplicate rows are preserved, and empty input produces empty output.
    """
    return expand_struct(documents, _predict_language(documents, model, penalty))


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    min_familiarity: float = 0.4,
) -> DataFrame:
    """Keep rows that meet both ``min_score`` and ``min_familiarity``, filling a null ``lang`` with the prediction.

    Gibberish and unknown languages are dropped even if they use a known script, unless they are only a few words long.
    If the model's training data had no letters, the input is returned unchanged.
    """
    if not model.written_in.any():
        return documents
    prediction_col = unique_column_name(documents, "_found")
    accepted = documents.withColumn(
        prediction_col, _predict_language(documents, model, SWITCH_PENALTY)
    ).filter(
        (F.col(prediction_col)["score"] >= min_score)
        & (F.col(prediction_col)["familiarity"] >= min_familiarity)
    )
    return accepted.withColumn(
        "lang", F.coalesce("lang", F.col(prediction_col)["lang_pred"])
    ).drop(prediction_col)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding one of four folds (flagged ``held_out``) from training.

    A document with a null id belongs to no fold: it gets a prediction but is neither trained on nor held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter(fold != 2))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )
