"""Filter, clean and deduplicate raw documents, then plan how to pack them into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, regardless of column names. Texts may be of any length, and empty input produces empty output.

Both filters drop null and empty texts. Later stages normalize them to empty strings, treat them as duplicates of
each other, and pack each as a single end-of-text token. Duplicate rows are kept or dropped together until the fourth
stage deduplicates them, breaking ties by lowest id. Nulls in other columns never cause a row to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.jaccard_join import drop_near_duplicates
from armazem.llm.language_id import filter_by_language_confidence, train_language_model
from armazem.llm.line_dedup import without_repeated_lines
from armazem.llm.packing import plan_packing
from armazem.llm.quality import keep_good, train_quality_model
from armazem.llm.tables import read_documents
from armazem.storage.datasets import materialize
from armazem.storage.folders import scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents using weak labels, and drop the ones it rejects."""
    return keep_good(docs, train_quality_model(docs))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, and fill in ``lang`` where it is null."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that appear in five or more documents, and recompute ``n_chars``."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return plan_packing(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized in the shared directory. Only the final output remains when this returns.
    """
    docs = read_documents(spark, sf_dir)
    with scratch(spark, keep_last=True):
        for name, stage in STAGES:
            with scratch(spark, keep_last=True):
                docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
