"""Build each document's set of shingles (word n-grams), ordered from least to most frequent."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from armazem.llm import ragged
from armazem.llm.columns import row_key
from armazem.llm.corpus_counts import with_corpus_counts
from armazem.llm.texts import Words

# A set's node ID stores its row index within the block in this many low bits and the block ID above them.
_ROW_BITS = 28


@dataclass(frozen=True)
class ShingleSets:
    """Deduplicated shingle sets for a batch of texts, stored as 64-bit hashes.

    ``digests`` and ``sizes`` have one entry per text. ``firsts`` holds the index of the first text with each distinct
    set, and ``offsets`` delimits those sets in ``shingles``.
    """

    digests: list[bytes]
    sizes: np.ndarray
    firsts: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "ShingleSets":
        """Build ASCII-lowercased word n-gram sets. A text under ``n`` words has one shingle, or none without words."""
        words = Words.of(pc.ascii_lower(texts))
        padded_hashes = np.append(words.hashes(), np.zeros(n, np.uint64))
        words_remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.ids)
        )
        ngrams = np.zeros(len(words_remaining), np.uint64)
        for step in range(n):
            ngrams = ragged.mix64(
                ngrams
                + padded_hashes[step : step + len(ngrams)] * (words_remaining > step)
            )
        ends = words.offsets[:-1] + np.maximum(
            words.counts - n + 1, np.minimum(words.counts, 1)
        )
        digests, sizes, sets_by_digest = [], [], {}
        for text_index, (start, end) in enumerate(
            zip(words.offsets.tolist(), ends.tolist())
        ):
            ordered = np.sort(ngrams[start:end])
            shingles = np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            sets_by_digest.setdefault(digests[-1], (text_index, shingles))
        first_indices, sets = zip(*sets_by_digest.values())
        offsets = ragged.lengths_to_offsets([len(shingles) for shingles in sets])
        return cls(
            digests,
            np.array(sizes),
            np.array(first_indices),
            np.concatenate(sets),
            offsets,
        )


def prefix_length(size, threshold: Fraction):
    """Return the length of the prefix that must overlap any set meeting the Jaccard similarity threshold."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def build_shingle_sets(documents: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return each document's doc_id, row key and unique node ID, with its set's size, digest, private and shingles.

    Shingles are sorted by the number of sets that contain them, then by hash. ``private`` counts the leading shingles
    that occur in no other set. ``shingles`` is null when the row can be excluded from the join: either its entire
    prefix is private, or a row with a lower node ID has the same set and is known to represent it.
    """

    def count_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(ShingleSets.of(texts, n).shingles, return_counts=True)

    def sort_shingles(
        block_id: int, rows: pa.Table, corpus_counts: np.ndarray
    ) -> pa.Table:
        sets = ShingleSets.of(rows["text"].combine_chunks(), n)
        frequencies = corpus_counts[np.unique(sets.shingles, return_inverse=True)[1]]
        private_counts = np.zeros(len(rows), np.int32)
        private_counts[sets.firsts] = ragged.segment_sum(frequencies == 1, sets.offsets)
        sizes = sets.sizes[sets.firsts]
        sorted_sets = [None] * len(rows)
        for set_id in np.flatnonzero(
            private_counts[sets.firsts]
            < np.minimum(sizes, prefix_length(sizes, threshold))
        ):
            set_slice = slice(sets.offsets[set_id], sets.offsets[set_id + 1])
            sorted_shingles = sets.shingles[set_slice][
                np.argsort(frequencies[set_slice], kind="stable")
            ]
            sorted_sets[sets.firsts[set_id]] = sorted_shingles.view(np.int64)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "row": rows["row"],
                "size": sets.sizes,
                "digest": pa.array(sets.digests, pa.binary()),
                "node": (block_id << _ROW_BITS) + np.arange(len(rows)),
                "private": private_counts,
                "shingles": pa.array(sorted_sets, pa.list_(pa.int64())),
            }
        )

    schema = "doc_id long, row string, size long, digest binary, node long, private int, shingles array<long>"
    return with_corpus_counts(
        documents.select("doc_id", "text", row_key().alias("row")),
        count_shingles,
        sort_shingles,
        schema,
    )
