"""Tests of the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from ballpark import Sources
from ballpark.errors import InvalidOptionsError
from ballpark.operators.months import month_filter_sql, scan_months
from ballpark.queries import reports
from ballpark.queries.catalog import QUERIES
from ballpark.schemas import PITCHES
from ballpark.sources import scratch
from ballpark.sources.parquet import (
    Layout,
    repartition_for_write,
    read_table,
    replace_months,
    write_table,
)
from tests.support import get_executed_plan, settings

LAZY_QUERIES = (
    "player_season_metrics",
    "overlap_team_seasons",
    "ops_leaders",
    "source_coverage",
    "career_progression",
    "sample_per_window",
    "mapping_quality",
    "pa_outcomes",
    "pitch_transitions",
    "contact_quality",
    "ops_confidence_intervals",
    "rejected_download_lines",
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, tiny_dir, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_executed_plan(QUERIES[name](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_pitches",
        "rejected_download_lines",
        "scan_pitch_windows",
        "detail_core",
        "detail_tracking",
    ],
)
def test_map_only_jobs_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in get_executed_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name", ["current_pitches", "pitcher_workload", "pa_outcomes", "resolve_id_mapping"]
)
def test_versions_are_partially_deduplicated_before_shuffle(spark, tiny_dir, name):
    pre_shuffle_plan = get_executed_plan(QUERIES[name](spark, tiny_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_scans_prune_unused_columns(spark, tiny_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES["feed_team_seasons"](spark, tiny_dir)),
    )
    expected = {
        "game_pk",
        "at_bat_number",
        "inning_topbot",
        "home_team",
        "away_team",
        "events",
        "window_start",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected
    assert "release_speed" not in get_executed_plan(
        QUERIES["pa_outcomes"](spark, tiny_dir)
    )


def test_month_filters_are_pushed_down(spark, tiny_dir, tmp_path):
    months = [(2017, "06"), (2019, "07"), (2019, "08")]
    pitches_df = scan_months(Sources.in_folder(spark, tiny_dir).feed, months)
    assert (
        "And(GreaterThanOrEqual(window_start,2019-07-01),LessThan(window_start,2019-09-01))"
        in get_executed_plan(pitches_df)
    )
    replace_months(pitches_df, str(tmp_path / "stored"))
    retained_df = read_table(spark, str(tmp_path / "stored"), PITCHES).where(
        f"NOT {month_filter_sql(months)}"
    )
    assert "DataFilters: []" in get_executed_plan(
        retained_df
    ) and "PartitionFilters: []" not in get_executed_plan(retained_df)


@pytest.mark.parametrize(
    "name",
    [
        "normalize_pitches",
        "detail_tracking",
        "current_pitches",
        "tracking_completeness",
        "spray_directions",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, tiny_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_files_per_month_are_bounded_regardless_of_input_partitioning(spark, tmp_path):
    month_expr = (
        "IF(id % 100 < 97, '04', format_string('%02d', id % 100 - 92)) AS month"
    )
    fact_df = spark.range(400_000, numPartitions=24).selectExpr(
        "xxhash64(id) AS value", "2019 AS season", month_expr
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, small_partition_conf):
        write_table(
            repartition_for_write(fact_df, Layout()),
            str(tmp_path / "fact"),
            partitioned=True,
        )
    large_month_count, *small_month_counts = (
        len(list(month_dir.glob("*.parquet")))
        for month_dir in sorted(tmp_path.glob("fact/*/month=*"))
    )
    assert 1 < large_month_count <= 8 and small_month_counts == [1, 1, 1]


@pytest.mark.parametrize(
    ("name", "since"),
    [("ops_leaders", 2019), ("team_leaders", 2019), ("league_ops_trend", 2017)],
)
def test_leaderboards_scan_only_latest_seasons(
    spark, tiny_dir, monkeypatch, name, since
):
    monkeypatch.setattr(reports, "with_missing_names", lambda leaders, _: leaders)
    (scan,) = re.findall(
        "FileScan .*", get_executed_plan(QUERIES[name](spark, tiny_dir))
    )
    assert (
        f"GreaterThanOrEqual(window_start,{since}-01-01)" in scan
        and "player_name" not in scan
    )


def test_name_lookup_pushes_down_leader_ids(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: .*In\(batter",
        get_executed_plan(QUERIES["ops_leaders"](spark, tiny_dir)),
    )


def test_scratch_and_checkpoint_paths_use_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert scratch.new_scratch_path(spark, "any").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.ballpark.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidOptionsError):
        scratch.new_scratch_path(spark, "any")
