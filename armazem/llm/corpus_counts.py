"""Compute corpus-wide frequencies of each document's keys, such as words or n-grams.

Exploding the keys, counting them and joining the counts back would shuffle a row per occurrence three times.
Instead, documents are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its keys and sends
them, as packed arrays, to the *buckets* that own them. Each bucket sums the partial counts and returns the totals in
request order, so responses can omit the keys. A key therefore costs a few bytes per block that contains it, regardless
of its frequency, and block and bucket sizes do not grow with the corpus.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm import ragged
from armazem.llm.groups import group_round_robin
from armazem.llm.shipping import ship_library
from armazem.llm.texts import clean_text
from armazem.operators.salting import HotKeys

BLOCK_BYTES_SETTING = "spark.armazem.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 3 * 2**20

# Fixed per-row overhead, incurred even when the text is empty.
_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 4


def _assign_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with a ``block`` column, and the block count. Frequent texts or ids do not cause skew."""
    target_bytes = int(
        documents.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    num_blocks = (total_bytes or 0) // target_bytes + 1
    ids = documents.select(F.col("doc_id").cast("long"))
    salt = HotKeys.find(ids, ["doc_id"]).one_lane(ids)
    df = documents.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": clean_text()}
    )
    return (
        df.withColumn(
            "block",
            F.pmod(F.xxhash64("doc_id", "text", salt), F.lit(num_blocks)).cast("int"),
        ),
        num_blocks,
    )


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition keys into buckets, so sorted keys get non-decreasing bucket ids."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def with_corpus_counts(
    documents: DataFrame,
    count_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    finalize: Callable[[int, pa.Table, np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Count keys across the corpus, then apply ``finalize`` to each block of documents and its key totals.

    ``count_keys`` takes a block's texts and returns their distinct keys as ascending 64-bit hashes, with their counts.
    ``finalize`` takes the block id, its rows in a deterministic order, and the corpus total of each of those keys.
    Keys are truncated to 32 bits within a bucket, so at most about one in 2,000 collides and shares another's total.
    """
    ship_library()
    df, num_blocks = _assign_blocks(documents)
    num_buckets = -(-num_blocks // _BLOCKS_PER_BUCKET)

    def count_block(block: pa.Table) -> pa.Table:
        keys, counts = count_keys(block["text"].combine_chunks())
        bucket_ids = _assign_buckets(keys, num_buckets)
        bucket_starts = np.flatnonzero(ragged.run_start_mask(bucket_ids))
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": bucket_ids[bucket_starts],
                "asker": pa.repeat(block["block"][0], len(bucket_starts)),
                "keys": ragged.to_list_array(keys.astype(np.int32), offsets),
                "counts": ragged.to_list_array(counts.astype(np.int32), offsets),
            }
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        keys, offsets = ragged.from_list_array(requests["keys"].combine_chunks())
        counts, _ = ragged.from_list_array(requests["counts"].combine_chunks())
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_indices, counts).astype(np.float32)[key_indices]
        return requests.select(["asker", "bucket"]).append_column(
            "totals", ragged.to_list_array(totals, offsets)
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals, _ = ragged.from_list_array(
            responses.sort_by("bucket")["totals"].combine_chunks()
        )
        sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return finalize(block["block"][0].as_py(), sorted_block, totals)

    by_block = group_round_robin(df, "block", num_blocks)
    partial_counts = by_block.applyInArrow(
        count_block, "bucket int, asker int, keys array<int>, counts array<int>"
    )
    by_bucket = group_round_robin(partial_counts, "bucket", num_buckets)
    total_counts = by_bucket.applyInArrow(
        aggregate_bucket, "asker int, bucket int, totals array<float>"
    )
    return by_block.cogroup(
        group_round_robin(total_counts, "asker", num_blocks)
    ).applyInArrow(finalize_block, output_schema)
