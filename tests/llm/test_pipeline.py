from pyspark.sql import functions as F

import corpus_pipeline
from armazem.storage.datasets import materialize
from tests.llm.corpus import documents, replace_random_words, prose

FOOTER = "Assine a nossa carta de notícias e receba as ofertas da semana."


def test_each_stage_removes_expected_documents_and_lines(spark):
    clean_texts = {seed: prose(seed) for seed in range(60)}
    rows = [
        (seed, text + f"\n{FOOTER}" * (seed < 6), "pt")
        for seed, text in clean_texts.items()
    ]
    # Synthetic low-quality texts, an unknown script, an unknown language, duplicates, and a missing language label.
    rows += [
        (seed, " | ".join(prose(seed).split()), "pt") for seed in range(100, 110)
    ] + [(110, None, None)]
    rows += [
        (200, prose(200, language="ru"), None),
        (300, clean_texts[10], "pt"),
        (301, replace_random_words(clean_texts[11], 1, 1), "pt"),
    ]
    rows += [
        (12, clean_texts[12], "pt"),
        (60, prose(60), None),
        (201, prose(201, language="fi"), None),
    ]
    df = documents(spark, rows).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("long")}
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("kept", "score", "n_lines", "_row")}
    )
    expected_dtypes, stage_outputs = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, "unused"), name)
        assert df.dtypes == expected_dtypes
        stage_outputs.append(sorted(df.collect()))

    expected_ids = sorted([*range(61), 12])
    assert [[row.doc_id for row in output] for output in stage_outputs] == [
        [*expected_ids, 200, 201, 300, 301],
        [*expected_ids, 300, 301],
        [*expected_ids, 300, 301],
        list(range(61)),
    ]
    assert [row.doc_id for row in stage_outputs[2] if FOOTER in row.text] == [5]
    assert all(
        row.n_chars == len(row.text) and row.lang == "pt" and set(row[5:]) == {"mine"}
        for row in stage_outputs[3]
    )
    segments = corpus_pipeline.pack_sequences(spark, df, "unused").collect()
    assert sorted(segment.doc_id for segment in segments) == list(range(61))


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
