"""Declarative data quality rules, a report of their failure counts, and a quality gate that enforces them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import is_valid_cep
from armazem.functions.values import sum_counts
from armazem.operators.joins import lookup_join
from armazem.schemas import SALE_SCHEMA, Fields
from armazem.sources.tables import read_tables
from armazem.storage import datasets, folders

RULE_RESULT_SCHEMA: Fields = {
    "rule_name": "string",
    "checked": "bigint",
    "failed": "bigint",
}


@dataclass(frozen=True)
class RowRule:
    """A row-level predicate. Rows where it evaluates to null are skipped."""

    name: str
    holds: Column


@dataclass(frozen=True)
class UniqueRule:
    """Requires the column's non-null values to be unique."""

    name: str
    column: str


@dataclass(frozen=True)
class ForeignKeyRule:
    """Requires the column's non-null values to exist in ``known``, a single-column DataFrame."""

    name: str
    column: str
    known: DataFrame


Rule = RowRule | UniqueRule | ForeignKeyRule


def _build_rule_result(
    rule_name: str, checked_count: Column, failed_count: Column
) -> Column:
    return F.struct(
        F.lit(rule_name).alias("rule_name"),
        checked_count.alias("checked"),
        failed_count.alias("failed"),
    )


def _check_values(df: DataFrame, rule: UniqueRule | ForeignKeyRule) -> DataFrame:
    """Evaluate the rule once per distinct value, weighted by row count, so hot keys do not cause skew."""
    value_counts = (
        df.select(F.col(rule.column).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    if isinstance(rule, UniqueRule):
        is_violation = F.col("count") > 1
    else:
        reference_keys = (
            rule.known.toDF("value").distinct().withColumn("is_known", F.lit(True))
        )
        value_counts = value_counts.join(reference_keys, "value", "left")
        is_violation = F.col("is_known").isNull()
    result = _build_rule_result(
        rule.name, sum_counts("count"), sum_counts(F.when(is_violation, F.col("count")))
    )
    return value_counts.agg(F.array(result).alias("verdicts"))


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return checked and failed row counts and a ``passed`` flag for each rule. Row rules share one scan."""
    aggregated_dfs = [
        _check_values(df, rule) for rule in rules if not isinstance(rule, RowRule)
    ]
    row_rule_results = [
        _build_rule_result(r.name, F.count(r.holds), F.count_if(~r.holds))
        for r in rules
        if isinstance(r, RowRule)
    ]
    if row_rule_results:
        aggregated_dfs.append(df.agg(F.array(*row_rule_results).alias("verdicts")))
    result_dfs = [
        aggregated_df.select(F.inline("verdicts")) for aggregated_df in aggregated_dfs
    ]
    report = reduce(
        DataFrame.unionByName,
        result_dfs,
        datasets.empty(df.sparkSession, RULE_RESULT_SCHEMA),
    )
    return report.withColumn("passed", F.col("failed") == 0)


def _not_after_upload() -> Column:
    return F.col("data_venda") <= F.col("uploaded_at").cast("date")


def build_quality_report(
    sales: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Evaluate the standard quality rules for sales and customers."""
    sale_rules = [
        RowRule("sale_id_filled", F.col("id").isNotNull()),
        UniqueRule("sale_id_unique", "id"),
        RowRule("valor_positive", F.col("valor") > 0),
        RowRule("date_not_future", _not_after_upload()),
        RowRule("cep_format", is_valid_cep(F.col("cep"))),
        ForeignKeyRule("cep_known", "cep", snapshots.select("cep")),
        ForeignKeyRule("customer_known", "cliente_id", customers.select("id")),
    ]
    customer_rules = [
        UniqueRule("customer_id_unique", "id"),
        RowRule("email_filled", F.coalesce("email", F.lit("")) != ""),
    ]
    return evaluate_rules(sales, sale_rules).unionByName(
        evaluate_rules(customers, customer_rules)
    )


def apply_quality_gate(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Tag each sale with its ``failed_rules`` and ``destination``. A check that evaluates to null fails."""
    known_customers = (
        customers.selectExpr("id AS cliente_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    checks = {
        "id": F.col("id").isNotNull(),
        "customer": F.col("is_known"),
        "valor": F.col("valor") > 0,
        "date": _not_after_upload(),
        "cep": is_valid_cep(F.col("cep")),
    }
    failed_rules = F.concat_ws(
        ",",
        *[
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        ],
    )
    destination = F.when(F.col("failed_rules") == "", "published").otherwise(
        "quarantine"
    )
    checked_sales = lookup_join(sales, known_customers, ["cliente_id"]).select(
        *SALE_SCHEMA, failed_rules.alias("failed_rules")
    )
    return checked_sales.withColumn("destination", destination)


def quality_rule_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the sales and customers that violate each standard rule, and store the report."""
    report = build_quality_report(
        *read_tables(spark, data_dir, "vendas", "clientes", "cep_snapshots")
    )
    return datasets.store(
        report, f"{out_dir or folders.work_folder(spark, 'quality')}/rule_report"
    )


def quality_gate_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid sales, quarantine invalid ones, and return both.

    The two outputs are the partitions ``gated_sales/destination=published`` and ``destination=quarantine``,
    written in a single pass over the sales.
    """
    path = f"{out_dir or folders.work_folder(spark, 'quality')}/gated_sales"
    gated_sales = apply_quality_gate(
        *read_tables(spark, data_dir, "vendas", "clientes")
    )
    return datasets.store(
        gated_sales, path, partition_by="destination", rebalance=False
    )
