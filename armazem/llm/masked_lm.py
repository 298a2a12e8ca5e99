"""Score documents by masked pseudo-likelihood: the sum of log P(word | left and right context) over all words.

The most frequent words each get a dedicated class, and the rest are hashed into shared classes by suffix. A window
network predicts the class. A word's probability within its class is its corpus count divided by the class count, so
there are no out-of-vocabulary words and word probabilities sum to one. The word counts grow with the corpus, so they
stay distributed. Based on Salazar, Liang, Nguyen and Kirchhoff, "Masked Language Model Scoring" (2020).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import ragged, window_network
from armazem.llm.averaging import train_and_average_replicas
from armazem.llm.corpus_counts import with_corpus_counts
from armazem.llm.shipping import ship_library
from armazem.llm.tables import read_documents
from armazem.llm.texts import Words, iter_chunk_slices, clean_text, hash_strings
from armazem.llm.window_network import NUM_CLASSES
from armazem.storage.datasets import materialize

_SHARED_CLASSES = 128
_DEDICATED_CLASSES = NUM_CLASSES - _SHARED_CLASSES
_SUFFIX_LENGTH = 3
# Number of times per epoch that replica weights are averaged.
_SYNC_ROUNDS = 4
_INITIAL_LEARNING_RATE = 0.01
_CHUNK_WORDS = 500_000


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Hashes of the words with a dedicated class, most frequent first, and the network weights."""

    common_words: np.ndarray
    weights: np.ndarray


def _tokenize_lowercase(texts: pa.Array) -> Words:
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return Words(
        lowercased.dictionary,
        lowercased.indices.to_numpy()[words.ids],
        words.offsets,
        words.starts,
    )


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize_lowercase(texts)
    hashes = hash_strings(words.vocabulary)
    order = np.argsort(hashes)
    return hashes[order], np.bincount(words.ids)[order]


def _build_vocabulary(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            hashes, counts = map(
                np.concatenate,
                zip(
                    *(_count_words(texts[chunk]) for chunk in iter_chunk_slices(texts))
                ),
            )
            grouped = pa.table({"word": hashes.view(np.int64), "n": counts}).group_by(
                "word", use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    ship_library()
    counts = documents.select(clean_text().alias("text")).mapInArrow(
        count_partition, "word long, n_sum long"
    )
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("n_sum").alias("n"))
        .orderBy(F.desc("n"), "word")
        .take(_DEDICATED_CLASSES)
    )
    return np.array([row.word for row in top_words], np.int64).view(np.uint64)


def _encode(
    documents: DataFrame, common_words: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the documents encoded as ``classes`` with their summed rare-word log counts, and the count per class."""

    def encode_block(
        block_id: int, table: pa.Table, corpus_counts: np.ndarray
    ) -> pa.Table:
        words = _tokenize_lowercase(table["text"].combine_chunks())
        hashes = hash_strings(words.vocabulary)
        dedicated_ids = (
            pc.index_in(hashes, pa.array(common_words)).fill_null(-1).to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(
            words.vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        shared_ids = _DEDICATED_CLASSES + (
            hash_strings(suffixes.dictionary) % _SHARED_CLASSES
        ).astype(np.int16)
        classes = np.where(
            dedicated_ids >= 0, dedicated_ids, shared_ids[suffixes.indices.to_numpy()]
        ).astype(np.int16)
        log_counts = np.empty(len(hashes))
        log_counts[np.argsort(hashes)] = np.log(corpus_counts, dtype=np.float64)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "replica": np.full(len(table), block_id // _SYNC_ROUNDS),
                "turn": (block_id + np.arange(len(table))) % _SYNC_ROUNDS,
                "classes": ragged.to_list_array(classes[words.ids], words.offsets),
                "log_counts": ragged.segment_sum(
                    (log_counts * (dedicated_ids < 0))[words.ids], words.offsets
                ),
            }
        )

    output_schema = (
        "doc_id long, replica long, turn long, classes array<short>, log_counts double"
    )
    texts = documents.select("doc_id", "text")
    encoded = materialize(
        with_corpus_counts(texts, _count_words, encode_block, output_schema), "words"
    )
    class_counts = np.zeros(NUM_CLASSES)
    for word_class, count in (
        encoded.select(F.explode("classes").alias("class"))
        .groupBy("class")
        .count()
        .collect()
    ):
        class_counts[word_class] = count
    return encoded, class_counts


def _run_sync_round(
    shard: DataFrame, num_replicas: int, weights: np.ndarray, lr: float, seed: int
) -> np.ndarray:
    def train_replica(table: pa.Table) -> tuple[np.ndarray, int]:
        sorted_table = table.sort_by(
            [("doc_id", "ascending"), ("log_counts", "ascending")]
        )
        classes, offsets = ragged.from_list_array(
            sorted_table["classes"].combine_chunks()
        )
        return window_network.train_epoch(weights, classes, offsets, lr, seed), len(
            classes
        )

    averaged_weights = train_and_average_replicas(
        shard.filter(F.size("classes") > 0), num_replicas, train_replica
    )
    return weights if averaged_weights is None else averaged_weights


def _train(
    encoded: DataFrame, class_counts: np.ndarray, epochs: int, seed: int
) -> np.ndarray:
    weights = window_network.initialize_weights(class_counts, seed)
    num_replicas = (encoded.agg(F.max("replica")).first()[0] or 0) + 1
    for step in range(epochs * _SYNC_ROUNDS):
        lr = _INITIAL_LEARNING_RATE * (1 - step / (epochs * _SYNC_ROUNDS))
        weights = _run_sync_round(
            encoded.filter(F.col("turn") == step % _SYNC_ROUNDS),
            num_replicas,
            weights,
            lr,
            seed + step,
        )
    return weights


def _score(
    encoded: DataFrame, class_counts: np.ndarray, weights: np.ndarray
) -> DataFrame:
    log_class_counts = np.log(np.maximum(class_counts, 1)) * (
        np.arange(NUM_CLASSES) >= _DEDICATED_CLASSES
    )

    @F.arrow_udf("double")
    def score_classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in ragged.iter_row_slices(
                batch.value_lengths().to_numpy(), _CHUNK_WORDS
            ):
                classes, offsets = ragged.from_list_array(batch[chunk])
                scores = (
                    window_network.log_probabilities(weights, classes, offsets)
                    - log_class_counts[classes]
                )
                yield pa.array(ragged.segment_sum(scores, offsets))

    scored = encoded.select(
        "doc_id",
        F.size("classes").cast("long").alias("n_tokens"),
        (score_classes("classes") + F.col("log_counts")).alias("log_likelihood"),
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def train_masked_model(
    documents: DataFrame, epochs: int = 1, seed: int = 0
) -> MaskedLanguageModel:
    """Train a model for scoring other documents. Every word of every text is masked once per epoch."""
    common_words = _build_vocabulary(documents)
    return MaskedLanguageModel(
        common_words, _train(*_encode(documents, common_words), epochs, seed)
    )


def score_documents(
    documents: DataFrame,
    model: MaskedLanguageModel | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each document's doc_id, n_tokens, log_likelihood (natural log, summed) and pseudo_perplexity (per word).

    If no ``model`` is given, one is trained on all the input documents. The within-class probabilities of rare words
    are always estimated from the documents being scored.

    Texts are tokenized on ASCII whitespace and lowercased. A null, empty or blank text has no tokens: its
    log-likelihood is 0 and its perplexity is null. Texts may be of any length. Every row is counted and scored, even
    if its id is null or duplicated, and identical texts get the same score. Other columns are not read. Empty input
    produces empty output.
    """
    encoded, class_counts = _encode(
        documents, model.common_words if model else _build_vocabulary(documents)
    )
    return _score(
        encoded,
        class_counts,
        model.weights if model else _train(encoded, class_counts, epochs, seed),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the whole corpus."""
    return score_documents(read_documents(spark, data_dir))
