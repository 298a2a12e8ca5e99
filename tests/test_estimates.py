"""Test sketch estimates against exact results and suggested quality rules against their source data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from armazem.quality.profiles import (
    estimate_amount_quantiles,
    approx_frequent_values,
    approx_monthly_buyers,
    approx_profile_columns,
    approx_value_quantiles,
    find_frequent_values,
    read_history_tables,
)
from armazem.quality.suggestions import (
    find_candidates,
    suggest_quality_rules,
    validate_new_uploads,
)
from armazem.sources.sql import SALES_IN_FILES
from tests.support import (
    create_df,
    build_raw_file_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)


@pytest.fixture(params=["large", "awkward", "no_rows"])
def data_dir(request):
    return (
        get_sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def columns(data_dir, query):
    return run_sql(query, data_dir).to_pydict().values()


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    profile = approx_profile_columns(spark, data_dir).collect()
    assert len(profile) == 21
    for table, column, row_count, null_count, approx_distinct in profile:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [expected_row_count], [expected_null_count], [exact_distinct] = columns(
            data_dir, query
        )
        assert (row_count, null_count) == (expected_row_count, expected_null_count)
        assert abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_buyer_estimates_deduplicate_across_months(spark, data_dir):
    buyers = defaultdict(list)
    query = """FROM (SELECT produto, year(data_venda) * 12 + month(data_venda), cliente_id FROM vendas)
               WHERE COLUMNS(*) IS NOT NULL"""
    for product, month, buyer in zip(*columns(data_dir, query)):
        buyers[product, month].append(buyer)
    estimates = approx_monthly_buyers(spark, data_dir).collect()
    assert len(estimates) == len(buyers)
    for row in estimates:
        monthly_buyers = [
            buyers[row.produto, row.mes.year * 12 + row.mes.month - lag]
            for lag in range(3)
        ]
        assert row.total_vendas == len(monthly_buyers[0])
        assert row.buyers == pytest.approx(len(set(monthly_buyers[0])), rel=0.05)
        assert row.buyers_3m == pytest.approx(
            len(set().union(*monthly_buyers)), rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT produto, list(valor ORDER BY valor) FROM vendas WHERE valor IS NOT NULL GROUP BY produto"
    amounts = dict(zip(*columns(data_dir, query)))
    estimates = approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for product, count, *quantiles in estimates:
        assert count == len(amounts[product]) and quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            lower_rank = bisect_left(amounts[product], value)
            upper_rank = bisect_right(amounts[product], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("9999999999999999.97")
    assert (
        estimate_amount_quantiles(create_df(spark, "vendas", [{"valor": amount}]))
        .first()
        .p50
        == amount
    )


def assert_frequent_values(estimates, exact_counts):
    total = exact_counts.total()
    assert {row.value_text for row in estimates} >= {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    }
    for row in estimates:
        assert (
            row.column_rows == total and exact_counts[row.value_text] >= 0.001 * total
        )
        assert abs(row.rows_estimate - exact_counts[row.value_text]) <= 0.001 * total


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    estimates = approx_frequent_values(spark, data_dir).collect()
    for column in ("cliente_id", "produto", "cep"):
        [values] = columns(
            data_dir, f"SELECT {column}::VARCHAR FROM vendas WHERE {column} IS NOT NULL"
        )
        assert_frequent_values(
            [row for row in estimates if row.column_name == column], Counter(values)
        )


def test_merging_saturated_sketches_preserves_frequent_values(spark):
    df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "IF(id % 500 < 20, -(id % 500), id) AS value"
    )
    estimates = find_frequent_values(df, ["value"]).collect()
    assert {row.value_text for row in estimates} == {str(-value) for value in range(20)}
    assert all(abs(row.rows_estimate - 2000) <= 1000 for row in estimates)


def test_suggests_expected_rules_with_exact_failure_counts(spark, sample):
    rules = {
        rule.rule_name: rule for rule in suggest_quality_rules(spark, sample).collect()
    }
    assert rules.keys() >= {
        "vendas.id.unique",
        "vendas.valor.positive",
        "vendas.cep.format",
        "vendas.cliente_id.known_in_clientes",
        "vendas.cep.known_in_cep_snapshots",
        "clientes.estado.allowed_values",
        "clientes.email.complete",
    }
    assert not rules.keys() & {
        "vendas.cliente_id.unique",
        "clientes.nome.allowed_values",
    }
    tables = read_history_tables(spark, sample)
    for rule in rules.values():
        assert 0 < rule.alert_below <= rule.pass_rate
        if rule.rule_kind not in ("unique", "foreign_key"):
            assert (
                tables[rule.table_name].filter(f"NOT ({rule.rule})").count()
                == rule.failed
            )


def test_suggestions_handle_edge_case_and_empty_tables(spark, awkward, no_rows):
    assert not suggest_quality_rules(spark, awkward).isEmpty()
    assert suggest_quality_rules(spark, no_rows).isEmpty()


def test_sketch_merge_handles_empty_partitions(spark, awkward, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    for job in (
        suggest_quality_rules,
        approx_frequent_values,
        approx_profile_columns,
        approx_value_quantiles,
    ):
        assert job(spark, awkward).collect()


def test_uploads_alert_only_on_newly_violated_rules(spark, tmp_path):
    history = [
        (i, 1, "Pá", 10, "2025-05-01", f"0123{i:04}", "2025-05-01") for i in range(200)
    ]
    # Half of the new CEPs lack the leading zero, as if stripped by a spreadsheet. The new customer is also uploaded.
    lines = [
        f"{500 + i},2,Pá,10,2026-01-02,{'0' * (i % 2)}123{i:04}" for i in range(100)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        vendas=history,
        clientes=[{"id": 1, "uploaded_at": "2024-01-01"}],
        cep_snapshots=[],
        vendas_files=build_raw_file_rows(
            "\n".join(["id,cliente_id,produto,valor,data_venda,cep", *lines])
        ),
        clientes_files=build_raw_file_rows('{"id": 2}'),
    )
    report = {
        rule.rule_name: rule
        for rule in validate_new_uploads(spark, data_dir, f"{tmp_path}/out").collect()
    }
    assert {name: rule.failed for name, rule in report.items() if rule.alert} == {
        "vendas.cep.format": 50
    }
    assert report["vendas.cliente_id.known_in_clientes"].checked == 100

    selected_rules_df = spark.read.parquet(f"{tmp_path}/out/suggested_rules").filter(
        "rule_name = 'vendas.id.unique'"
    )
    selected_rules_df.write.parquet(f"{tmp_path}/edited/suggested_rules")
    [result] = validate_new_uploads(spark, data_dir, f"{tmp_path}/edited").collect()
    assert (result.rule_name, result.alert) == ("vendas.id.unique", False)


def test_validation_reports_exact_failure_counts_for_edge_case_uploads(
    spark, awkward, no_rows
):
    rule = (
        validate_new_uploads(spark, awkward)
        .filter("rule_name = 'vendas.id.complete'")
        .first()
    )
    [row_count], [null_count] = columns(
        awkward, f"SELECT count(*), count(*) - count(id) FROM ({SALES_IN_FILES})"
    )
    assert (rule.checked, rule.failed) == (row_count, null_count)
    assert validate_new_uploads(spark, no_rows).isEmpty()


@pytest.mark.parametrize("partitions", [1, 64])
def test_suggested_range_is_independent_of_partitioning(spark, partitions):
    amounts_df = spark.range(0, 100_000, 1, partitions).selectExpr(
        "CAST(id / 100 AS DECIMAL(18,2)) AS valor"
    )
    [rule] = [
        candidate.rule
        for candidate in find_candidates("sales", {"sales": amounts_df})
        if candidate.rule_kind == "range"
    ]
    assert list(map(float, rule.split()[2::2])) == pytest.approx([5, 995], abs=1)
