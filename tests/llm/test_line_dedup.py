from collections import Counter

import duckdb

from armazem.llm.line_dedup import (
    KEPT_LINES_SQL,
    drop_repeated_lines_with_counts,
    line_dedup_report,
)
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import collect_row_counts, get_final_plan

COPYRIGHT_NOTICE = "Todos os direitos reservados à loja, 2026"


def test_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(KEPT_LINES_SQL).fetchall()
    assert sorted(map(tuple, line_dedup_report(spark, sample).collect())) == sorted(
        expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_handles_edge_cases_and_conflicting_columns(spark, as_if_large):
    short_line = COPYRIGHT_NOTICE[:39]
    case_variant = COPYRIGHT_NOTICE.replace("à", "À")
    cases = [
        (
            1,
            f"{COPYRIGHT_NOTICE}\nown\n{COPYRIGHT_NOTICE}\n{short_line}",
            f"own\n{short_line}",
            4,
            2,
        ),
        (
            2,
            f" \t{COPYRIGHT_NOTICE.replace('loja', 'LOJA')}\r\n{short_line}",
            short_line,
            2,
            1,
        ),
        (3, f"{short_line}\n{COPYRIGHT_NOTICE}", short_line, 2, 1),
        (3, f"{short_line}\n{COPYRIGHT_NOTICE}", short_line, 2, 1),
        (3, f"{COPYRIGHT_NOTICE}\nsame id\n", "same id\n", 3, 1),
        (
            4,
            f"{COPYRIGHT_NOTICE}\n{short_line}\n" * 20_000,
            f"{short_line}\n" * 20_000,
            40_001,
            20_000,
        ),
        (
            5,
            f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\n{short_line}",
            f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\n{short_line}",
            3,
            0,
        ),
        (6, case_variant, case_variant, 1, 0),
        (7, None, "", 1, 0),
        (8, "", "", 1, 0),
        (None, COPYRIGHT_NOTICE, "", 1, 1),
    ]
    df = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "_row",
        "_lines",
        "_lane",
        "key",
        "n_lines",
    )
    deduplicated_df = drop_repeated_lines_with_counts(df)
    assert deduplicated_df.columns == [*df.columns, "n_dropped"]
    actual = collect_row_counts(
        deduplicated_df,
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "_row",
        "_lines",
        "_lane",
    )
    assert actual == Counter(
        (doc_id, *expected, "mine", "mine", "mine") for doc_id, _, *expected in cases
    )
    assert "Python" not in get_final_plan(deduplicated_df)


def test_duplicate_and_null_ids_do_not_count_toward_threshold(spark):
    df = documents(
        spark, [(doc_id, COPYRIGHT_NOTICE) for doc_id in (1, 2, 3, 4, 4, 4, None)]
    )
    assert collect_row_counts(drop_repeated_lines_with_counts(df), "n_dropped") == {
        (0,): 7
    }


def test_handles_empty_input(spark):
    assert drop_repeated_lines_with_counts(documents(spark, [])).collect() == []
