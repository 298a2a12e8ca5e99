from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from armazem.llm.corpus_counts import BLOCK_BYTES_SETTING, with_corpus_counts
from armazem.llm.groups import group_round_robin
from armazem.llm.texts import Words
from tests.llm.corpus import documents, prose
from tests.support import get_final_plan


@pytest.mark.parametrize(
    "groups, per_task", [(1, [1]), (3, [1, 1, 1]), (19, [2, 2, 2, 2, 2, 3, 3, 3])]
)
def test_groups_are_balanced_across_partitions_without_splitting(
    spark, groups, per_task
):
    df = spark.range(10 * groups).select(
        (F.col("id") % groups).cast("int").alias("number")
    )
    group_sizes = (
        group_round_robin(df, "number", groups)
        .count()
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row["count"] for row in group_sizes] == [10] * groups
    assert sorted(Counter(row.task for row in group_sizes).values()) == per_task


def test_corpus_counts_are_exact_and_shuffle_texts_once(spark, configure):
    configure({BLOCK_BYTES_SETTING: "2000"})
    texts = [prose(seed) for seed in range(40)]

    def count_words(block):
        return np.unique(Words.of(block).hashes(), return_counts=True)

    def get_first_word_totals(block, table, totals):
        words = Words.of(table["text"].combine_chunks())
        inverse_indices = np.unique(words.hashes(), return_inverse=True)[1]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "total": totals[inverse_indices[words.offsets[:-1]]],
            }
        )

    result_df = with_corpus_counts(
        documents(spark, enumerate(texts)),
        count_words,
        get_first_word_totals,
        "doc_id long, total float",
    )
    expected = Counter(" ".join(texts).split())
    assert dict(result_df.collect()) == {
        doc_id: expected[text.split()[0]] for doc_id, text in enumerate(texts)
    }
    assert "ReusedExchange" in get_final_plan(
        result_df
    ) and "hashpartitioning" not in get_final_plan(result_df)
