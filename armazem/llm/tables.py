"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from armazem.sources.tables import table_path
from armazem.storage.datasets import repartition_for_parsing


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    path = table_path(data_dir, "documents")
    return repartition_for_parsing(spark.read.parquet(path), path)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding and label."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
