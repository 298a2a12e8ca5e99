"""Unicode code point extraction and lookup tables for character categories and scripts."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from armazem.llm import ragged
from armazem.llm.texts import get_utf8_buffers

# Uncased letters are treated as lowercase. Marks are accents and vowel signs.
CHAR_CATEGORIES = LOWER, UPPER, MARK, DIGIT, PUNCTUATION, SYMBOL = range(6)

# Unicode classifies these as punctuation, but they are rare in prose, so they are treated as symbols.
_MARKUP_CHARS = "#%&*/@\\_{}"

# The Unicode blocks of each script, as (first, last) code points.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# One extra catch-all script covers all other letters.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offsets of the string boundaries."""
    code_points = np.frombuffer(
        get_utf8_buffers(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, ragged.lengths_to_offsets(pc.utf8_length(strings).to_numpy())


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to character category."""
    category_map = {
        "Lu": UPPER,
        "Lt": UPPER,
        "L": LOWER,
        "M": MARK,
        "N": DIGIT,
        "P": PUNCTUATION,
        "Z": PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        map(
            cache(
                lambda name: category_map.get(name, category_map.get(name[0], SYMBOL))
            ),
            categories,
        ),
        np.uint8,
    )
    table[list(map(ord, _MARKUP_CHARS))] = SYMBOL
    return table


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to the index of its script in ``SCRIPT_RANGES``."""
    table = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table
