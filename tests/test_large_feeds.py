"""Tests that deduplicating a feed too large for one sort keeps partitions small and results unchanged."""

import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ballpark.errors import InvalidOptionsError
from ballpark.operators import ranking
from ballpark.queries.catalog import QUERIES
from ballpark.queries.presets import read_latest_pitches
from ballpark.schemas import MEASURES
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_pitch,
    get_executed_plan,
    sorted_rows,
    settings,
    write_sources,
)

ROWS_PER_SORT_SETTING = "spark.ballpark.rowsPerSort"
SLICE_SIZE = 200


def batted_balls(games: range, **overrides) -> list[dict]:
    """Build 30 synthetic batted balls per game, with the games spread over two seasons."""
    return [
        make_pitch(
            game,
            at_bat,
            day=f"{2018 + game % 2}-0{4 + game % 3}-02",
            events="single" if at_bat % 3 else "field_out",
            bb_type="line_drive",
            launch_speed=f"{70 + at_bat}",
            launch_angle=game % 7 * 5,
            hit_distance_sc=100 + 5 * at_bat if at_bat % 10 else None,
            hc_x=50 + 5 * at_bat,
            hc_y=100,
        )
        | overrides
        for game in games
        for at_bat in range(30)
    ]


def shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the plan of a DataFrame that has not run yet."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_executed_plan(df)
        )
    ]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory) -> str:
    """A single-file feed of 100 games with duplicates, ties, and later versions that null bb_type for ten games."""
    feed = [
        *batted_balls(range(100)),
        *batted_balls(range(5, 15)),
        *batted_balls(range(10, 20), hc_x=125),
        *batted_balls(range(10), bb_type=None, fetched_at=datetime(2019, 9, 1)),
        make_pitch(None),
    ]
    refetch = batted_balls(
        range(80, 120), events="double", fetched_at=datetime(2019, 10, 1)
    )
    return write_sources(
        tmp_path_factory.mktemp("feed"), pitch_feed=feed, pitch_refetch=refetch
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """A skewed feed of 20 games with two hot keys: one has 1,000 exact duplicates, the other 1,000 distinct versions."""
    duplicated_pitch, versioned_pitch, *other_pitches = batted_balls(range(1, 21))
    feed = [
        *other_pitches,
        *[duplicated_pitch] * 1000,
        *(versioned_pitch | {"hc_x": i / 4} for i in range(1000)),
    ]
    refetch = [
        duplicated_pitch | {"events": "double", "fetched_at": datetime(2019, 10, 1)}
    ] * 1000
    return write_sources(
        tmp_path_factory.mktemp("crowded"), pitch_feed=feed, pitch_refetch=refetch
    )


@pytest.fixture
def in_small_sorts(spark, feed_dir, monkeypatch):
    """Return a query runner that uses a small slice size and fails if any ranked partition far exceeds it."""

    def run_query(query_name: str, data_dir: str = feed_dir):
        top_per_key = ranking.top_per_key
        partition_sizes = []

        def spy_top_per_key(df, *args):
            partition_sizes.extend(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
            return top_per_key(df, *args)

        with monkeypatch.context() as patch, settings(
            spark, {ROWS_PER_SORT_SETTING: str(SLICE_SIZE)}
        ):
            patch.setattr(ranking, "top_per_key", spy_top_per_key)
            result = QUERIES[query_name](spark, data_dir).toArrow()
        assert max(partition_sizes) < 1.5 * SLICE_SIZE
        return result

    return run_query


def test_current_pitches_bounds_sort_size(in_small_sorts, feed_dir):
    assert_same_rows(
        in_small_sorts("current_pitches"),
        run_sql_definition(feed_dir, "current_pitches"),
    )


def test_large_feed_is_shuffled_once_and_sorted_only_after_shuffle(spark, feed_dir):
    with settings(spark, {ROWS_PER_SORT_SETTING: str(SLICE_SIZE)}):
        after_shuffle, before_shuffle = get_executed_plan(
            QUERIES["current_pitches"](spark, feed_dir)
        ).split("Exchange")
    assert (before_shuffle.count("Sort ["), after_shuffle.count("Sort [")) == (0, 1)


def test_hot_keys_are_ranked_separately_and_reduced_before_shuffle(spark, monkeypatch):
    key_expr = "CASE WHEN id < 2000 THEN id div 2 WHEN id % 2 = 0 THEN -1 END AS key"
    input_df = spark.range(10_000, numPartitions=4).selectExpr(key_expr, "id")
    first_per_key = ranking.first_per_key
    captured_dfs = []
    monkeypatch.setattr(
        ranking,
        "first_per_key",
        lambda df, *args: captured_dfs.append(df) or first_per_key(df, *args),
    )
    with settings(spark, {ROWS_PER_SORT_SETTING: str(SLICE_SIZE)}):
        result = ranking.first_per_key_in_slices(input_df, ["key"], ["id DESC"])
    assert [df.count() for df in captured_dfs] == [2000, 8000]
    assert get_executed_plan(result).count("row_number(), 1, Partial") == 1
    assert sorted_rows(result) == [
        (-1, 9998),
        *((key, 2 * key + 1) for key in range(1000)),
        (None, 9999),
    ]


@pytest.mark.parametrize("size", [200_000, 800_000])
def test_slice_size_does_not_grow_with_table_size(spark, size):
    input_df = spark.range(size, numPartitions=2).selectExpr("id div 2 AS key", "id")
    with settings(spark, {ROWS_PER_SORT_SETTING: "10000"}):
        result = ranking.first_per_key_in_slices(input_df, ["key"], ["id DESC"])
    partition_stats = result.groupBy(spark_partition_id()).agg(
        expr("count(*) AS keys"), expr("sum(id % 2) AS greater")
    )
    key_count, odd_id_count, max_partition_keys = partition_stats.selectExpr(
        "sum(keys)", "sum(greater)", "max(keys)"
    ).first()
    assert key_count == odd_id_count == size // 2 and 2 * max_partition_keys < 11_000


@pytest.mark.parametrize("size", [100_000, 400_000])
@pytest.mark.parametrize("keys", [1, 20])
def test_hot_key_sort_size_does_not_grow_with_duplicate_count(
    spark, monkeypatch, size, keys
):
    input_df = spark.range(size, numPartitions=2).selectExpr(
        f"id % {keys} AS key", f"id div {keys} = 777 AS best"
    )
    first_per_key = ranking.first_per_key
    captured_dfs = []
    monkeypatch.setattr(
        ranking,
        "first_per_key",
        lambda df, *args: captured_dfs.append(df) or first_per_key(df, *args),
    )
    with settings(spark, {ROWS_PER_SORT_SETTING: "10000"}):
        result = ranking.first_per_key_in_slices(input_df, ["key"], ["best DESC"])
    partition_sizes = [
        count
        for df in captured_dfs
        for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 12_000
    assert (
        set(sorted_rows(result)) == {(key, True) for key in range(keys)}
        and result.count() == keys
    )


@pytest.mark.parametrize(("splits", "tasks"), [(2, 200), (100, 200), (101, 250)])
def test_slices_grow_up_to_half_an_input_split_to_avoid_shuffle_buffering(
    spark, splits, tasks
):
    input_df = spark.range(64 * 250, numPartitions=splits).selectExpr(
        "id div 2 AS key", "id"
    )
    with settings(spark, {ROWS_PER_SORT_SETTING: "64"}):
        result = ranking.first_per_key_in_slices(input_df, ["key"], ["id DESC"])
    assert shuffle_partition_counts(result) == [tasks]
    assert sorted_rows(result) == [(key, 2 * key + 1) for key in range(32 * 250)]


def test_rejects_zero_rows_per_sort(spark):
    with settings(spark, {ROWS_PER_SORT_SETTING: "0"}), pytest.raises(
        InvalidOptionsError
    ):
        ranking.first_per_key_in_slices(spark.range(1), ["id"], ["id"])


def test_distance_imputation_bounds_sort_size(spark, in_small_sorts, feed_dir):
    result = in_small_sorts("hit_distance_imputation")
    assert result.num_rows == 45 * 30 + 45 * 3
    assert_same_rows(result, QUERIES["hit_distance_imputation"](spark, feed_dir))


def test_expected_hits_model_bounds_sort_size(spark, in_small_sorts, feed_dir):
    result = in_small_sorts("expected_hits_model")
    assert result.num_rows == 45 * 30
    assert_same_rows(result, QUERIES["expected_hits_model"](spark, feed_dir))


def test_expected_hits_model_bounds_sort_size_with_hot_keys(
    spark, in_small_sorts, crowded_dir
):
    result = in_small_sorts("expected_hits_model", crowded_dir)
    assert result.num_rows == 10 * 30
    assert_same_rows(result, QUERIES["expected_hits_model"](spark, crowded_dir))


def test_upsert_bounds_sort_size(in_small_sorts, feed_dir):
    result = in_small_sorts("upsert_pitches")
    assert result.num_rows == 120 * 30
    assert_same_rows(result, run_sql_definition(feed_dir, "upsert_pitches"))


def test_upsert_caps_shuffle_partitions_to_avoid_buffering_input_splits(
    spark, feed_dir, monkeypatch
):
    first_per_key = ranking.first_per_key
    partition_counts = []
    monkeypatch.setattr(
        ranking,
        "first_per_key",
        lambda df, *args: partition_counts.extend(shuffle_partition_counts(df))
        or first_per_key(df, *args),
    )
    monkeypatch.setattr(ranking, "_HOT_SHARE_OF_SLICE", 1)
    with settings(spark, {ROWS_PER_SORT_SETTING: "16"}):
        result = QUERIES["upsert_pitches"](spark, feed_dir)
    assert partition_counts == [200, 200]
    assert_same_rows(result, run_sql_definition(feed_dir, "upsert_pitches"))


def test_upsert_bounds_sort_size_with_hot_keys(in_small_sorts, crowded_dir):
    result = in_small_sorts("upsert_pitches", crowded_dir)
    assert (
        result.num_rows == 20 * 30 and result["events"].to_pylist().count("double") == 1
    )
    assert_same_rows(result, run_sql_definition(crowded_dir, "upsert_pitches"))


def test_spray_directions_bounds_sort_size(in_small_sorts, feed_dir):
    result = in_small_sorts("spray_directions")
    assert sum(result["batted_balls"].to_pylist()) == 90 * 30
    assert_same_rows(result, run_sql_definition(feed_dir, "spray_directions"))


def test_spray_directions_bounds_sort_size_with_hot_keys(in_small_sorts, crowded_dir):
    result = in_small_sorts("spray_directions", crowded_dir)
    assert sum(result["batted_balls"].to_pylist()) == 20 * 30
    assert_same_rows(result, run_sql_definition(crowded_dir, "spray_directions"))


def test_spray_directions_sorts_measures_only_for_batted_balls(
    spark, tmp_path, monkeypatch
):
    taken_pitches = [
        make_pitch(game, at_bat, 2, release_spin_rate=2200)
        for game in range(2)
        for at_bat in range(30)
    ]
    source_dir = write_sources(
        tmp_path, pitch_feed=[*batted_balls(range(2)), *taken_pitches]
    )
    first_per_key = ranking.first_per_key
    captured_dfs = []
    monkeypatch.setattr(
        ranking,
        "first_per_key",
        lambda df, *args: captured_dfs.append(df) or first_per_key(df, *args),
    )
    assert_same_rows(
        QUERIES["spray_directions"](spark, source_dir),
        run_sql_definition(source_dir, "spray_directions"),
    )
    (versions_df,) = captured_dfs
    assert not set(MEASURES) & set(versions_df.columns)
    payload_counts = versions_df.groupBy("bb_type").agg(F.count("*"), F.count("_later"))
    assert sorted_rows(payload_counts) == [("line_drive", 60, 60), (None, 60, 0)]


@pytest.mark.parametrize("having", ["game_pk", "bb_type", "release_speed", "hc_y"])
def test_not_null_filter_does_not_change_tie_breaking(spark, tmp_path, having):
    values_by_column = {
        "inning": (1, 2),
        "bb_type": (None, "popup"),
        "release_speed": (None, "-5", "0"),
        "hc_x": (None, 50),
        "hc_y": (None, 100),
    }
    versions = [
        dict(zip(values_by_column, values))
        for values in product(*values_by_column.values())
    ]
    feed = [
        make_pitch(game, **version)
        for game, pair in enumerate(product(versions, repeat=2))
        for version in pair
    ]
    source_dir = write_sources(tmp_path, pitch_feed=feed)
    assert_same_rows(
        read_latest_pitches(spark, source_dir, having=having),
        read_latest_pitches(spark, source_dir).filter(f"{having} IS NOT NULL"),
    )
