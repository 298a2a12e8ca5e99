"""Suggest data quality rules by profiling the data, and validate new uploads against them.

Each table is profiled with sketches in a single scan to generate candidates, which the rule engine then evaluates
exactly. Candidates with a high pass rate are suggested for manual review, each with an alert threshold.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from armazem.quality.profiles import TIME_COLUMNS, read_history_tables, sketch_merge_key
from armazem.quality.rules import (
    ForeignKeyRule,
    RowRule,
    Rule,
    UniqueRule,
    evaluate_rules,
)
from armazem.schemas import SOURCES, quote_name, quote_text
from armazem.session import run_concurrently
from armazem.sources.raw_area import RawArea
from armazem.sources.readers import read_source
from armazem.storage import datasets, folders

MIN_PASS_RATE = 0.8
SUGGESTIONS_FOLDER = "suggested_rules"

_MAX_ALLOWED_VALUES = 50
# Values or formats that occur in a smaller fraction of rows are treated as noise.
_RARE_VALUE_FRACTION = 0.002
_MIN_KEY_DISTINCT_RATIO = 0.8
_SKETCH_SIZE = 1000
# Gives a rank error of about 0.05%.
_QUANTILE_SKETCH_SIZE = 8192


class CandidateRule(NamedTuple):
    """A rule in its stored, human-readable form. For a foreign key, ``refers_to`` is the referenced column."""

    rule_name: str
    table_name: str
    column_name: str
    rule_kind: str
    rule: str
    refers_to: str | None = None

    def to_rule(self, tables: Mapping[str, DataFrame]) -> Rule:
        """Convert to an executable rule, resolving foreign key references against ``tables``."""
        if self.refers_to:
            parent_table, key = self.refers_to.split(".")
            return ForeignKeyRule(
                self.rule_name, self.column_name, tables[parent_table].select(key)
            )
        if self.rule_kind == "unique":
            return UniqueRule(self.rule_name, self.column_name)
        return RowRule(self.rule_name, F.expr(self.rule))


def _build_stat_aggregates(column: str, dtype: str) -> Iterator[tuple[str, str, str]]:
    """Yield the name, partial aggregate SQL and merge SQL template for each column statistic."""
    yield "filled", f"count({column})", "sum({})"
    hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
    yield "different", f"hll_sketch_agg({hash_sql})", "hll_sketch_estimate(hll_union_agg({}))"
    if dtype == "string":
        format_mask_sql = (
            f"regexp_replace(regexp_replace({column}, '[0-8]', '9'), '[B-Z]', 'A')"
        )
        top_k_template = f"approx_top_k_estimate(approx_top_k_combine({{}}, {_SKETCH_SIZE}), {_MAX_ALLOWED_VALUES})"
        yield "top_values", f"approx_top_k_accumulate({column}, {_SKETCH_SIZE})", top_k_template
        yield "top_shapes", f"approx_top_k_accumulate({format_mask_sql}, {_SKETCH_SIZE})", top_k_template
    elif dtype == "date":
        yield _build_bounds_aggregate(
            f"unix_date({column})", "date_from_unix_date(CAST(bound AS INT))"
        )
    elif dtype.startswith("decimal"):
        scale_factor = 10 ** int(dtype.rstrip(")").split(",")[1])
        yield _build_bounds_aggregate(
            f"try_cast({column} * {scale_factor} AS BIGINT)",
            f"CAST(CAST(bound AS DEC(20)) / {scale_factor} AS {dtype})",
        )


def _build_bounds_aggregate(
    integer_sql: str, decode_bound_sql: str
) -> tuple[str, str, str]:
    """Build the 0.5th and 99.5th percentile aggregates, using mergeable sketches to be robust to partitioning."""
    merge_sql = f"kll_merge_agg_bigint({{0}}, {_QUANTILE_SKETCH_SIZE})"
    quantiles_sql = (
        f"kll_sketch_get_quantile_bigint({merge_sql}, array(0.005D, 0.995D))"
    )
    bounds_sql = (
        f"transform({quantiles_sql}, bound -> CAST({decode_bound_sql} AS STRING))"
    )
    sketch_sql = f"kll_sketch_agg_bigint({integer_sql}, {_QUANTILE_SKETCH_SIZE})"
    return (
        "bounds",
        sketch_sql,
        f"IF(kll_sketch_get_n_bigint({merge_sql}) > 0, {bounds_sql}, NULL)",
    )


def _collect_column_stats(df: DataFrame) -> Row | None:
    """Return a fixed-size struct of statistics per column for generating candidates, or None for an empty table."""
    partial_aggs, column_structs = [], []
    for name, dtype in df.dtypes:
        merge_aggs = []
        for stat_name, partial_sql, merge_template in _build_stat_aggregates(
            quote_name(name), dtype
        ):
            partial_alias = f"part{len(partial_aggs)}"
            partial_aggs.append(F.expr(partial_sql).alias(partial_alias))
            merge_aggs.append(
                F.expr(merge_template.format(partial_alias)).alias(stat_name)
            )
        column_structs.append(F.struct(*merge_aggs).alias(name))
    # Without a grouping key, an empty partition would emit an empty top-k sketch, which Spark cannot serialize.
    return (
        df.groupBy(sketch_merge_key())
        .agg(*partial_aggs)
        .groupBy(F.lit(True).alias("_all"))
        .agg(*column_structs)
        .first()
    )


def _filter_frequent_values(
    value_counts: list[Row], non_null_count: int, min_fraction: float
) -> dict[str, int]:
    return {
        value: count
        for value, count in value_counts
        if value is not None and count >= min_fraction * non_null_count
    }


def _pattern(format_mask: str) -> str:
    char_classes = {"9": "[0-9]", "A": "[A-Z]"}
    regex_parts = (
        f"{char_classes.get(char, re.escape(char))}{{{len(list(run))}}}"
        for char, run in groupby(format_mask)
    )
    return rf"^{''.join(regex_parts)}\z"


def _suggest_conditions(
    column: str, dtype: str, stats: Row
) -> Iterator[tuple[str, str]]:
    """Yield the rule kind and SQL condition of each row rule that applies to the column."""
    yield "complete", f"{column} IS NOT NULL"
    if dtype == "string":
        allowed_values = _filter_frequent_values(
            stats.top_values, stats.filled, _RARE_VALUE_FRACTION
        )
        if (
            sum(allowed_values.values()) >= 0.95 * stats.filled
            and 10 * len(allowed_values) <= stats.filled
        ):
            yield "allowed_values", f"{column} IN ({', '.join(map(quote_text, sorted(allowed_values)))})"
        for format_mask in _filter_frequent_values(
            stats.top_shapes, stats.filled, MIN_PASS_RATE
        ):
            yield "format", f"{column} RLIKE {quote_text(_pattern(format_mask))}"
    elif dtype == "date":
        # No upper bound, since future uploads will legitimately contain later dates.
        yield "range", f"{column} >= DATE '{stats.bounds[0]}'"
    elif dtype.startswith("decimal"):
        yield "range", f"{column} BETWEEN {stats.bounds[0]} AND {stats.bounds[1]}"
        yield "positive", f"{column} > 0"


def _infer_referenced_keys(
    table: str, column: str, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[str, str]]:
    """Infer foreign key targets by name, e.g. ``cliente_id`` to ``clientes.id``, ``cep`` to ``cep_*.cep``."""
    key = "id" if column.endswith("_id") else column
    for parent_table, df in tables.items():
        if (
            parent_table != table
            and parent_table.startswith(column.removesuffix("_id"))
            and key in df.columns
        ):
            yield parent_table, key


def find_candidates(table: str, tables: Mapping[str, DataFrame]) -> list[CandidateRule]:
    """Generate candidate rules from a table's approximate column statistics."""
    table_stats = _collect_column_stats(tables[table])
    candidates = []
    if table_stats is None:
        return candidates
    for column, dtype in tables[table].dtypes:
        stats = table_stats[column]
        qualified_name = f"{table}.{column}"
        if not stats.filled:
            continue
        for rule_kind, condition in _suggest_conditions(
            quote_name(column), dtype, stats
        ):
            candidates.append(
                CandidateRule(
                    f"{qualified_name}.{rule_kind}", table, column, rule_kind, condition
                )
            )
        if stats.different >= _MIN_KEY_DISTINCT_RATIO * stats.filled:
            candidates.append(
                CandidateRule(
                    f"{qualified_name}.unique",
                    table,
                    column,
                    "unique",
                    f"UNIQUE ({column})",
                )
            )
        for parent_table, key in _infer_referenced_keys(table, column, tables):
            rule_sql = f"{column} IN (SELECT {key} FROM {parent_table})"
            candidates.append(
                CandidateRule(
                    f"{qualified_name}.known_in_{parent_table}",
                    table,
                    column,
                    "foreign_key",
                    rule_sql,
                    f"{parent_table}.{key}",
                )
            )
    return candidates


def _evaluate_candidates(
    candidates: Sequence[CandidateRule],
    tables: Mapping[str, DataFrame],
    reference_tables: Mapping[str, DataFrame],
) -> DataFrame:
    result_dfs = [
        evaluate_rules(
            df,
            [
                candidate.to_rule(reference_tables)
                for candidate in candidates
                if candidate.table_name == table
            ],
        )
        for table, df in tables.items()
    ]
    pass_rate = 1 - F.try_divide("failed", "checked")
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .drop("passed")
        .withColumn("pass_rate", pass_rate)
    )


def _margin_of_error(rate_column: str) -> Column:
    """Return three standard errors of a pass rate over ``checked`` rows, which sampling noise rarely exceeds."""
    return 3 * F.sqrt(
        F.try_divide(F.col(rate_column) * (1 - F.col(rate_column)), "checked")
    )


def suggest_rules(
    tables: Mapping[str, DataFrame], min_pass_rate: float = MIN_PASS_RATE
) -> DataFrame:
    """Return the candidate rules that reach ``min_pass_rate``, each with an ``alert_below`` threshold."""
    spark = next(iter(tables.values())).sparkSession
    candidates_per_table = run_concurrently(
        spark, *[partial(find_candidates, table, tables) for table in tables]
    )
    candidates = list(chain.from_iterable(candidates_per_table))
    threshold = (
        F.floor((F.col("pass_rate") - _margin_of_error("pass_rate")) * 1000) / 1000
    )
    return (
        datasets.create_literal_df(
            spark, candidates, dict.fromkeys(CandidateRule._fields, "string")
        )
        .join(_evaluate_candidates(candidates, tables, tables), "rule_name")
        .filter(F.col("pass_rate") >= min_pass_rate)
        .withColumn("alert_below", F.greatest(threshold, F.lit(0.0)))
    )


def check_suggested_rules(
    suggestions: DataFrame,
    new_tables: Mapping[str, DataFrame],
    history_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Evaluate suggested rules on new rows, setting ``alert`` where the pass rate drops below the threshold.

    Foreign keys may reference historical or new rows. Smaller batches get a wider margin of error.
    """
    candidates = [
        CandidateRule(*row)
        for row in suggestions.select(*CandidateRule._fields).collect()
    ]
    reference_tables = {
        table: df.unionByName(new_tables[table]) if table in new_tables else df
        for table, df in history_tables.items()
    }
    is_below_threshold = F.col("pass_rate") < F.col("alert_below") - _margin_of_error(
        "alert_below"
    )
    return (
        suggestions.select("rule_name", "rule", "alert_below")
        .join(
            _evaluate_candidates(candidates, new_tables, reference_tables), "rule_name"
        )
        .withColumn("alert", F.coalesce(is_below_threshold, F.lit(False)))
    )


def _drop_time_columns(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: df.drop(*TIME_COLUMNS) for name, df in tables.items()}


def suggest_quality_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest and store rules and alert thresholds for sales, customers and snapshots."""
    suggestions = suggest_rules(
        _drop_time_columns(read_history_tables(spark, data_dir))
    )
    return datasets.store(
        suggestions,
        f"{out_dir or folders.work_folder(spark, 'quality')}/{SUGGESTIONS_FOLDER}",
    )


def validate_new_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw files before consolidation against the rules inferred from historical data.

    Uses the rules stored under ``out_dir``, which may have been edited manually. If none exist, they are
    first inferred from the history tables.
    """
    root = out_dir or folders.work_folder(spark, "quality")
    if not folders.exists(spark, f"{root}/{SUGGESTIONS_FOLDER}"):
        suggest_quality_rules(spark, data_dir, root)
    suggestions = spark.read.parquet(f"{root}/{SUGGESTIONS_FOLDER}")

    # Several rules scan each source, so parse it once and materialize the result.
    parsed_dfs = [
        read_source(RawArea(spark, data_dir), source).select(*source.fields)
        for source in SOURCES
    ]
    materialized_dfs = run_concurrently(
        spark, *[partial(datasets.materialize, df, "uploads") for df in parsed_dfs]
    )
    uploads = {
        source.history_table: df for source, df in zip(SOURCES, materialized_dfs)
    }
    report = check_suggested_rules(
        suggestions,
        _drop_time_columns(uploads),
        _drop_time_columns(read_history_tables(spark, data_dir)),
    )
    return datasets.store(report, f"{root}/upload_report")
