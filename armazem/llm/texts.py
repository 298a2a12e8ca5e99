"""Utilities for passing text from Spark to NumPy in chunks of a few megabytes and splitting it into words."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.columns import unique_column_name
from armazem.llm.shipping import ship_library

# Intermediate arrays are many times larger than the input, so limit how much text a task processes at once.
CHUNK_BYTES = 2 * 2**20

_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


def clean_text(column: Column | str = "text") -> Column:
    """Sanitize operator input, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "_result")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. Only its last text can push a slice over ``chunk_bytes``."""
    return ragged.iter_row_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of cleaned text in an Arrow UDF, returning one result per text.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice when the result is filtered.
    """

    @F.arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    ship_library()
    return process_chunks.asNondeterministic()(clean_text(text_col))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with their offsets. Texts must be non-null."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Per-word values are computed once over the ``vocabulary`` and then looked up by ``ids``.
    ``offsets`` marks the text boundaries in ``ids``, and ``starts`` holds each word's byte offset in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, punctuation_apart: bool = False) -> "Words":
        """Split non-null texts into words, optionally also splitting where ASCII punctuation follows an ASCII letter."""
        data, text_offsets = get_utf8_buffers(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.concatenate([[False], is_word_byte])
        continues_word[text_offsets] = False
        if punctuation_apart:
            continues_word[1:-1] &= ~(_IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]])
        is_word_start = is_word_byte & ~continues_word[:-1]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
        ).dictionary_encode()
        starts = np.flatnonzero(is_word_start)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in input order."""
        return hash_strings(self.vocabulary)[self.ids]
