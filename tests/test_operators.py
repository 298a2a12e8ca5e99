"""Test the generic operators against brute-force reference implementations on skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from armazem.operators.graphs import connected_components, find_roots
from armazem.operators.joins import (
    interval_join,
    join_many_to_many,
    lookup_join,
    star_join,
    prune_to_batch_range,
)
from armazem.operators.ranking import sort_with_salt, get_top_n_per_key
from armazem.operators.salting import HotKeys
from armazem.operators.sessions import with_session_start
from armazem.operators.slicing import (
    SLICE_ROWS_SETTING,
    find_split_points,
    slice_number,
)
from armazem.operators.timeline import (
    SkewAwareWindow,
    preceding_max,
    preceding_min,
    previous_row,
    previous_rows,
    row_count,
)
from armazem.storage.datasets import materialize
from tests.support import collect_row_counts, get_final_plan, create_df

START_TIME = datetime(2025, 3, 9)

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = collect_row_counts(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def create_skewed_df(spark, num_rows=60_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id % 1000 + 1)")
    )


@pytest.mark.parametrize("slice_rows", [1, 3, 20, 10_000])
def test_skew_aware_window_matches_sequential_scan(spark, configure, slice_rows):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rng = Random(slice_rows)
    keys = ["it's ${hot}\\"] * 5 + ["b", "", None]
    rows = [
        (rng.choice(keys), time, rng.choice([None, *range(9)]))
        for time in range(-100, 100)
    ]
    events_df = create_df(
        spark,
        {"key": "string", "time": "int", "value": "int"},
        rng.sample(rows, len(rows)),
    )
    window = SkewAwareWindow(events_df, "key", ["time"])
    assert bool(window.cuts) == (slice_rows < len(rows))
    result_rows = window.scan(
        events_df,
        before=previous_row("value"),
        after=previous_row("value").looking_ahead(),
        last_three=previous_rows(3, "value"),
        earlier=row_count(),
        peak=preceding_max(F.col("value")),
        coming_low=preceding_min(F.col("value")).looking_ahead(),
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        preceding = [
            (value,)
            for key, time, value in reversed(rows)
            if key == row.key and time < row.time
        ]
        following = [
            (value,) for key, time, value in rows if key == row.key and time > row.time
        ]
        assert (row.before, row.after) == (
            next(iter(preceding), None),
            next(iter(following), None),
        )
        assert (row.last_three, row.earlier) == (preceding[:3], len(preceding))
        assert row.peak == max(
            (value for (value,) in preceding if value is not None), default=None
        )
        assert row.coming_low == min(
            (value for (value,) in following if value is not None), default=None
        )


def test_splits_only_hot_key_into_balanced_slices(spark, configure):
    configure({SLICE_ROWS_SETTING: "1000"})
    skewed_df = create_skewed_df(spark)
    split_points = find_split_points(skewed_df, "key", ["id"])
    assert {split_point["key"] for split_point in split_points} == {"0"}
    assert (
        skewed_df.groupBy("key", slice_number(skewed_df, split_points))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_salts_only_hot_key(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    hot_keys = HotKeys.find(create_skewed_df(spark), ["key"])
    assert set(
        collect_row_counts(
            create_skewed_df(spark).filter(hot_keys.lane_count() > 1), "key"
        )
    ) == {(0,)}
    assert not HotKeys.find(create_skewed_df(spark).limit(0), ["key"]).lanes


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_reduces_skew_and_matches_unsalted_join(spark, configure, how):
    configure(NO_BROADCAST_NO_AQE_CONF)
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS found")
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert (
        get_max_partition_fraction(salted_df)
        < 1 / 4
        < 1 / 3
        < get_max_partition_fraction(unsalted_df)
    )
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_final_plan(
        lookup_join(
            create_skewed_df(spark),
            spark.range(900).selectExpr("id AS key", "-id AS found"),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_NO_AQE_CONF])
def test_star_join_matches_chained_left_joins(spark, configure, settings):
    configure(settings)
    key_pairs = [
        (number, code) for number in (None, 0, 1, 9) for code in (None, "", "a", "z")
    ]
    fact_df = create_df(
        spark,
        {"number": "bigint", "code": "string"},
        key_pairs * 2 + [(None, "a"), (1, None)] * 1000,
    )
    numbers_df = create_df(
        spark,
        {"number": "bigint", "name": "string"},
        [(None, "none"), (0, "zero"), (1, "one")],
    )
    codes_df = create_df(
        spark, {"code": "string", "rank": "int"}, [(None, -1), ("", 0), ("a", 1)]
    )
    joined_df = star_join(fact_df, {"number": numbers_df, "code": codes_df})
    expected_df = fact_df.join(numbers_df, "number", "left").join(
        codes_df, "code", "left"
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        expected_df, "number", "code", "name", "rank"
    )


def test_star_join_distributes_hot_composite_key(spark, configure):
    configure(NO_BROADCAST_NO_AQE_CONF)
    fact_df = create_skewed_df(spark).withColumn("other", F.nullif("key", F.lit(0)))
    lookups = {
        key: spark.range(900).selectExpr(f"id AS {key}", f"-id AS found_{key}")
        for key in ("key", "other")
    }
    assert get_max_partition_fraction(star_join(fact_df, lookups)) < 1 / 4


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            create_skewed_df(spark),
            spark.range(9).selectExpr("CAST(id AS INT) AS key"),
            ["key"],
        )


def test_many_to_many_left_join_distributes_right_side_hot_key(spark, configure):
    configure(NO_BROADCAST_NO_AQE_CONF)
    left_df = spark.range(2000).selectExpr("id AS key")
    assert (
        get_max_partition_fraction(
            join_many_to_many(left_df, create_skewed_df(spark), "key", "left")
        )
        < 1 / 4
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salted_on_both_sides_matches_unsalted_join(spark, as_if_large, how):
    left = [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4), (5, 5)] + [
        (key, n) for key in (1, 3, None) for n in range(20)
    ]
    left = create_df(spark, {"key": "bigint", "own": "int"}, left)
    right = (
        [(1, 0), (5, 0)] * 40
        + [(1, None), (2, 5), (2, None), (4, 6)]
        + [(None, 7)] * 20
    )
    right = create_df(spark, {"key": "bigint", "other": "int"}, right)
    assert collect_row_counts(
        join_many_to_many(left, right, "key", how)
    ) == collect_row_counts(left.join(right, "key", how))


def test_interval_join_matches_points_to_enclosing_intervals(spark):
    rng = Random(3)

    def generate_timestamp():
        return START_TIME + timedelta(
            seconds=rng.choice([0, 59.5, 60, 61, 480, 3840, 1e5, 3e7])
            * rng.randint(0, 3)
        )

    points = [(rng.choice("aab"), generate_timestamp()) for _ in range(80)] + [
        ("a", None)
    ]
    intervals = [
        (rng.choice("aac"), generate_timestamp(), generate_timestamp())
        for _ in range(80)
    ] + [("a", datetime.min, datetime.max)]
    joined_df = interval_join(
        create_df(spark, {"key": "string", "at": "timestamp_ntz"}, points),
        create_df(
            spark,
            {"key": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"},
            intervals,
        ),
        *("key", "at", "start", "end"),
    )
    assert collect_row_counts(joined_df) == Counter(
        (point_key, timestamp, start, end)
        for point_key, timestamp in points
        for interval_key, start, end in intervals
        if interval_key == point_key and timestamp and start <= timestamp <= end
    )


def test_gap_equal_to_timeout_starts_new_session(spark):
    session_start_by_offset = {
        0: 0,
        299: 0,
        598.999999: 0,
        898.999999: 898.999999,
        900: 898.999999,
        5000: 5000,
    }
    events = [
        ("a", START_TIME + timedelta(seconds=offset))
        for offset in session_start_by_offset
    ] * 2
    sessions_df = with_session_start(
        create_df(spark, {"key": "string", "at": "timestamp_ntz"}, events),
        "key",
        "at",
        300,
    )
    assert collect_row_counts(sessions_df, "at", "session_start") == {
        (
            START_TIME + timedelta(seconds=offset),
            START_TIME + timedelta(seconds=start),
        ): 2
        for offset, start in session_start_by_offset.items()
    }


def test_finds_roots_at_any_depth(spark):
    edges = [(node, node - 1) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1100)
    ]
    roots_df = find_roots(
        create_df(spark, {"node": "bigint", "parent": "bigint"}, edges)
    )
    assert collect_row_counts(roots_df) == Counter(
        (node, 0, node) if node < 300 else (node, 1000, 1) for node, _ in edges
    )


def test_connected_components_match_naive_union_find(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, node) for node in range(900, 999)]
        + [(-1, -1)]
    )
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)]
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        create_df(spark, {"one": "bigint", "other": "bigint"}, edges)
    )
    assert collect_row_counts(components_df) == Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_top_n_applies_limit_before_shuffle(spark):
    plan = get_final_plan(
        get_top_n_per_key(create_skewed_df(spark), ["key"], [F.desc("id")], 2)
    )
    assert "row_number(), 2, Partial" in plan


def test_salted_sort_distributes_identical_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = sort_with_salt(create_skewed_df(spark).select("key"), F.asc("key"))
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max(sorted_df.rdd.glom().map(len).collect()) < len(keys) / 4


def test_batch_range_filter_is_pushed_down_to_history_scan(spark):
    history_df = materialize(
        create_df(spark, {"id": "bigint"}, [(1,), (5,), (7,), (9,), (None,)]), "history"
    )
    pruned_df = prune_to_batch_range(history_df, spark.range(5, 8), "id")
    assert "GreaterThanOrEqual(id,5)" in get_final_plan(pruned_df)
    assert collect_row_counts(pruned_df) == Counter([(5,), (7,), (None,)])
