"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "pt": "ção ma de ra nho lha ei ão que ta vo ss ri".split(),
    "fi": "kk ää ssa lla ti nen yy ko ja hu uo isi".split(),
    "ru": "ст ов на ий пр ть же ко ль ни".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\x00\x1f",
    "ÉÈ ée İß",
    "😀 你好\u3000世界",
    "<|endoftext|>",
    "a\n\nb\n",
]


def prose(seed: int, words: int = 120, language: str = "pt") -> str:
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    generated_words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(words)
    ]
    return " ".join(
        word + "." * (i % 12 == 11) for i, word in enumerate(generated_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with placeholders unique to the seed and position."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"e{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns, all set to "mine", whose names collide with an operator's own columns or require quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names, "_result", "a.b"]}
    )


def find_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((component_ids[src], component_ids[dst]))
        if min_root != max_root:
            component_ids = {
                node: min_root if root == max_root else root
                for node, root in component_ids.items()
            }
    return component_ids
