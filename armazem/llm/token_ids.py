"""Token ids from a definition file of the ``tokenizers`` library."""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from armazem.llm import ragged
from armazem.llm.texts import Words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# About 40 MB. A full memo keeps its older half, which holds the common words because they were met first.
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 512


class _WordTokenCache:
    """The ids of the words that this process has met, so that the tokenizer sees each of them once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._ids = (
                self._words[: _MAX_CACHED_WORDS // 2],
                self._ids[: _MAX_CACHED_WORDS // 2],
            )
        asked_as = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        learned = [
            self._encode(new[at : at + _WORDS_PER_CALL])
            for at in range(0, len(new), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, *learned]
        )
        return self._ids.take(places)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return ragged.to_list_array(np.array(encoding.ids, np.int32), offsets)


@lru_cache(maxsize=1)
def _load(definition: str) -> _WordTokenCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordTokenCache(tokenizer)


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer that can be sent to tasks. It adds no special tokens, and reads their names as ordinary text.

    ``by_word`` says that the tokenizer drops white space, and lets no token span it or run from a letter into
    punctuation. A text's ids are then those of its words, which are remembered; that is several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "TextEncoder":
        """Read a JSON definition."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts, and the offsets between them."""
        memo = _load(self.definition)
        if not self.by_word:
            ids = (
                memo.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return ragged.from_list_array(pa.array(ids, _TOKEN_IDS_TYPE))
        words = Words.of(texts, punctuation_apart=True)
        ids, offsets = ragged.from_list_array(
            memo.ids_of(words.vocabulary).take(words.ids)
        )
        return ids, offsets[words.offsets]
