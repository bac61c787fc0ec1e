"""Tests for building, refreshing, resuming and publishing snapshots, and for their on-disk layout."""

import json
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ballpark import (
    BuildOptions,
    History,
    Layout,
    Outputs,
    Sample,
    Seasons,
    SnapshotStore,
    Sources,
    build_snapshot,
)
from ballpark.errors import (
    InvalidOptionsError,
    MissingColumnsError,
    PublishError,
    SnapshotNotFoundError,
)
from ballpark.operators import run_log
from ballpark.operators.normalize import normalize
from ballpark.plans.audit import audit_row_counts, summarize_storage, verify
from ballpark.plans.compaction import compact_months, get_month_file_stats
from ballpark.plans.publish import build_and_publish, publish
from ballpark.plans.refresh import plan_months
from ballpark.plans.report import describe_views, standard_report
from ballpark.plans.upsert import PitchTable
from ballpark.queries import corrections, snapshots
from ballpark.schemas import FACTS, PITCHES, PUBLISHED, RUN_MANIFESTS
from ballpark.sources.parquet import read_table, replace_months, write_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_landed_df,
    make_pitch,
    sorted_rows,
    write_sources,
)

APRIL_PITCHES = [
    make_pitch(1, 1, events="single"),
    make_pitch(1, 2, events="walk", batter=200, release_speed=None),
]
JUNE_PITCHES = [
    make_pitch(2, 1, day="2019-06-05", events="double"),
    make_pitch(2, 2, day="2019-06-05", events="strikeout"),
]
LATER_PITCHES = [
    make_pitch(9, 1, day="2019-03-30", events="triple"),
    make_pitch(2, 1, day="2019-06-05", events="field_error"),
    make_pitch(
        3, 1, day="2019-07-01", events="balk", away_team="AAA", player_name="Renamed"
    ),
]

FIRST = BuildOptions(start_season=2019, as_of="2019-06-10")
SECOND_BUILD_OPTIONS = replace(FIRST, as_of="2019-07-08")
DETAIL_ONLY = Outputs(aggregates=False)


def read_file_contents(folder) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def assert_same_tables(snapshot, other) -> None:
    assert list(snapshot.tables) == list(other.tables)
    for name in snapshot.tables:
        assert_same_rows(snapshot.read(name), other.read(name))


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    deleted_pitch = make_pitch(5, day="2019-05-05")
    ignored_correction = make_pitch(1, 1, events="home_run")
    folder = write_sources(
        tmp_path_factory.mktemp("sources"),
        pitch_feed=[*APRIL_PITCHES, deleted_pitch, *JUNE_PITCHES],
        pitch_refetch=[*LATER_PITCHES, ignored_correction],
        hist_batting=[{"playerid": "a", "yearid": 2000, "teamid": "AWY", "h": 3}],
        hist_managers=[("m", 2000, "AWY", 10, 6, 4)],
    )
    return Sources.in_folder(spark, folder)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def full(spark, sources, tmp_path_factory):
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("full")))
    return build_snapshot(
        sources, store, replace(FIRST, start_season=1990, history=History())
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: BuildOptions(start_season=2020, end_season=2019),
        lambda: BuildOptions(as_of="2019-13-01"),
        lambda: BuildOptions(trailer_months=-1),
        lambda: BuildOptions(feed_start_season=1870),
        lambda: BuildOptions(start_date="2019-04-01"),
        lambda: BuildOptions(end_date="2019-04-01"),
        lambda: BuildOptions(start_date="2019-04-02", end_date="2019-04-01"),
        lambda: Sample(max_rows=0),
        lambda: Sample(max_windows=0),
        lambda: History(Seasons(2000, 1999)),
        lambda: History(policy="both"),
        lambda: Layout(compression="zip"),
        lambda: Layout(partition_mode="day"),
        lambda: Outputs(detail=False, aggregates=False),
        lambda: Outputs(entities=()),
        lambda: Outputs(grains=()),
        lambda: Outputs(entities=("umpire",)),
        lambda: SnapshotStore(None, "root", prefix="../elsewhere"),
    ],
)
def test_invalid_options_are_rejected(make):
    with pytest.raises(InvalidOptionsError):
        make()


def test_option_values_ignore_case_and_surrounding_whitespace():
    assert Layout(" ZSTD", " Season-Month ") == Layout("zstd", "season_month")
    assert History(policy=" LAHMAN_preferred ").policy == "lahman_preferred"


def test_unavailable_codec_fails_before_any_write(sources, store):
    with pytest.raises(InvalidOptionsError, match="brotli"):
        build_snapshot(sources, store, replace(FIRST, layout=Layout("brotli")))
    assert not Path(store.root).exists()


def test_history_seasons_end_before_feed_unless_overlap_is_enabled():
    history = History(Seasons(1900, 2018))
    assert BuildOptions(1950, 2019, history=history).history_seasons == (1950, 2014)
    assert BuildOptions(
        1871, 2016, history=replace(history, overlap=True)
    ).history_seasons == (1900, 2016)
    assert BuildOptions(2015, 2019, history=history).history_seasons is None


def test_plan_months_depends_on_run_type(spark):
    def get_months(options, *state) -> list[str]:
        return [
            f"{season}-{month}"
            for season, month in sorted_rows(
                plan_months(spark, options, *state), "season", "month"
            )
        ]

    options = BuildOptions(start_season=2024, as_of="2024-06-15")
    stored_df = make_df(
        spark,
        [(2024, month) for month in ("01", "03", "04", "05")],
        season="smallint",
        month="string",
    )
    assert get_months(options, date(2024, 5, 31), stored_df) == [
        "2024-02",
        "2024-04",
        "2024-05",
        "2024-06",
    ]
    assert get_months(
        replace(options, trailer_months=0), date(2024, 5, 31), stored_df
    ) == ["2024-02", "2024-05", "2024-06"]
    assert (
        get_months(options)
        == get_months(options, date(2024, 5, 31))
        == [f"2024-0{month}" for month in range(1, 7)]
    )
    assert get_months(BuildOptions(1871, 2024, sample=Sample())) == [
        "2015-01",
        "2015-02",
    ]
    assert get_months(BuildOptions(2010, 2014, history=History())) == []
    with pytest.raises(InvalidOptionsError):
        get_months(BuildOptions(2010, 2014))
    with pytest.raises(SnapshotNotFoundError):
        get_months(replace(options, require_existing_snapshot=True))


def test_full_build_writes_expected_metadata_and_schemas(spark, full):
    assert list(full.tables) == list(PUBLISHED)
    assert full.store.latest().manifest == full.manifest
    assert datetime.strptime(full.id, "%Y%m%dT%H%M%SZ")
    assert (full.run["dataset"], full.run["datasets"]) == (
        "statcast",
        ["lahman", "statcast"],
    )
    assert full.run["lahman_mapping_quality"]["unmapped_player_ids_in_output"] == 1
    assert (
        full.store.pointer()["detail_path"] == f"baseball/snapshots/{full.id}/detail/"
    )
    assert all(
        stored_rows == manifest_rows
        for _, stored_rows, manifest_rows in sorted_rows(audit_row_counts(full))
    )
    for name, schema in PUBLISHED.items():
        first_file = next(Path(full.path(name)).rglob("*.parquet"))
        partition_cols = ("season", "month") if name in FACTS else ()
        assert spark.read.parquet(str(first_file)).dtypes == [
            field for field in schema.items() if field[0] not in partition_cols
        ]


def test_run_log_parses_generated_manifests(full):
    latest_df = run_log.latest_runs(full.store.run_log())
    assert sorted_rows(
        latest_df, "complete_runs", "snapshot_id", "high_water_mark"
    ) == [(1, full.id, date(2019, 6, 10))]


def test_tables_are_registered_as_sql_views(spark, full):
    assert dict(sorted_rows(describe_views(full), "view_name", "rows")) == {
        name: table.rows for name, table in full.tables.items()
    }
    walks_df = spark.sql("""SELECT batter, team
           FROM detail JOIN event_types USING (event_code) JOIN teams ON team_id = batting_team_id
           WHERE event = 'walk'""")
    assert sorted_rows(walks_df) == [(200, "AWY")]


def test_report_supports_alternate_column_names(full, store):
    for name, table in full.tables.items():
        if name.endswith("_metrics"):
            renamed_df = full.read(name).withColumnsRenamed(
                {"season": "game_year", "team": "team_abbrev"}
            )
            write_table(renamed_df.drop("plate_appearances"), store.resolve(table.path))
    assert_same_rows(
        standard_report(replace(full, store=store), "AWY"), standard_report(full, "AWY")
    )


def test_store_supports_non_default_file_system(spark, full, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bucket.link./data", tmp_path.as_uri()
    )
    remote_store = SnapshotStore(spark, "viewfs://bucket/data/store")
    for _ in range(2):
        publish(full, remote_store)
    assert_same_rows(remote_store.latest().read("detail"), full.read("detail"))


def test_storage_summary_matches_files_on_disk(full):
    sizes = {
        name: [file.stat().st_size for file in Path(full.path(name)).rglob("*.parquet")]
        for name in full.tables
    }
    expected = sorted(
        (name, len(file_sizes), sum(file_sizes)) for name, file_sizes in sizes.items()
    )
    assert (
        sorted_rows(summarize_storage(full), "table_name", "files", "bytes") == expected
    )
    assert full.manifest["bytes_written"] >= sum(size for *_, size in expected)


def test_verify_detects_corrupted_tables(full, store):
    # Synthetic test data: a copy of the snapshot with some tables deliberately corrupted.
    corrupted_tables = {
        "detail": full.read("detail").filter("game_pk <> 5"),
        "players": full.read("players").filter("batter <> 200"),
        "teams": full.read("teams").limit(0),
        "team_season_metrics": full.read("team_season_metrics").union(
            full.read("team_season_metrics")
        ),
    }
    for name, table in full.tables.items():
        write_table(
            corrupted_tables.get(name, full.read(name)),
            store.resolve(table.path),
            partitioned=name in FACTS,
        )
    assert verify(full).filter("violations > 0").isEmpty()
    assert sorted_rows(verify(replace(full, store=store)).filter("violations > 0")) == [
        ("detail", "batters_are_known", 1),
        ("detail", "codes_are_known", 4),
        ("detail", "rows_match_manifest", 1),
        ("detail_tracking", "games_are_in_core", 1),
        ("players", "rows_match_manifest", 1),
        ("team_career_metrics", "totals_match_seasons", 1),
        ("team_season_metrics", "key_is_unique", 2),
        ("team_season_metrics", "rows_match_manifest", 2),
        ("teams", "rows_match_manifest", 1),
    ]


def test_verify_reports_missing_tables_and_checks_remaining_tables(full, store):
    for name in full.tables.keys() - {"teams", "team_season_metrics"}:
        shutil.copytree(full.path(name), store.resolve(full.tables[name].path))
    results = sorted_rows(verify(replace(full, store=store)))
    assert [row[:2] for row in results if row[2]] == [
        ("team_season_metrics", "table_exists"),
        ("teams", "table_exists"),
    ]
    assert ("player_career_metrics", "totals_match_seasons", 0) in results


def test_verify_allows_multiple_history_ids_per_batter_without_feed(
    spark, store, tmp_path
):
    batting_rows = [
        {"playerid": player_id, "yearid": 2000, "teamid": "AWY", "h": 3}
        for player_id in "ab"
    ]
    folder = write_sources(
        tmp_path / "data",
        hist_batting=batting_rows,
        id_mapping=[(1, "a", "7"), (2, "b", "7")],
    )
    options = BuildOptions(
        1990, 2010, history=History(), outputs=Outputs(False, True, ("player",))
    )
    snapshot = build_snapshot(Sources.in_folder(spark, folder), store, options)
    assert (
        sorted_rows(snapshot.read("player_season_metrics"), "batter", "season")
        == [("7", 2000)] * 2
    )
    assert verify(snapshot).filter("violations > 0").isEmpty()


def test_snapshot_queries_on_full_build(spark, full, monkeypatch, tmp_path):
    monkeypatch.setattr(snapshots, "build", lambda *_: full)
    row_counts = dict(zip(PUBLISHED, [5, 4, 2, 1, 4, 1, 0, 3, 3, 2, 1, 1, 1]))
    assert (
        dict(
            sorted_rows(
                snapshots.publish_snapshot(spark, "", str(tmp_path)),
                "table_name",
                "stored_rows",
            )
        )
        == row_counts
    )
    assert SnapshotStore(spark, str(tmp_path)).latest().id == full.id
    assert (
        dict(sorted_rows(snapshots.adhoc_sql_views(spark, ""), "view_name", "rows"))
        == row_counts
    )
    assert (
        dict(sorted_rows(snapshots.snapshot_storage(spark, ""), "table_name", "rows"))
        == row_counts
    )
    check_results = sorted_rows(
        snapshots.verify_snapshot(spark, ""), "table_name", "violations"
    )
    assert set(check_results) == {(name, 0) for name in row_counts}


def test_only_selected_tables_are_written(sources, store):
    snapshot = build_snapshot(
        sources,
        store,
        replace(FIRST, outputs=Outputs(False, True, ("team",), ("career",))),
    )
    snapshot_dir = Path(store.resolve(store.folder(snapshot.id)))
    assert [
        str(marker.parent.relative_to(snapshot_dir))
        for marker in snapshot_dir.rglob("_SUCCESS")
    ] == ["aggregates/team_career_metrics.parquet"]
    assert list(snapshot.manifest["outputs"]) == ["aggregates"]
    assert store.pointer()["detail_path"] is None
    with pytest.raises(SnapshotNotFoundError):
        snapshot.read("detail")


def test_write_table_respects_file_and_row_group_limits(spark, tmp_path):
    fact_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id", "2019 AS season", "'04' AS month"
    )
    assert (
        write_table(
            fact_df, str(tmp_path / "fact"), Layout(" ZSTD", "season"), partitioned=True
        )
        == 600_000
    )
    footers = [
        pq.read_metadata(file)
        for file in sorted((tmp_path / "fact" / "season=2019").glob("*.parquet"))
    ]
    row_groups = [
        [footer.row_group(n).num_rows for n in range(footer.num_row_groups)]
        for footer in footers
    ]
    assert row_groups == [[250_000, 250_000], [100_000]]
    assert footers[0].row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("layout", [Layout(), Layout("none", "season")])
def test_refresh_matches_full_rebuild_and_preserves_previous_snapshot(
    spark, sources, store, tmp_path, layout
):
    previous = build_snapshot(
        sources, store, replace(FIRST, layout=layout, outputs=DETAIL_ONLY)
    )
    files_before = read_file_contents(store.resolve(store.folder(previous.id)))
    refreshed = build_snapshot(sources.refetched(), store, SECOND_BUILD_OPTIONS)
    corrected_sources = Sources.in_folder(
        spark,
        write_sources(tmp_path / "corrected", pitch_feed=APRIL_PITCHES + LATER_PITCHES),
    )
    assert_same_tables(
        refreshed,
        build_snapshot(
            corrected_sources, replace(store, prefix="rebuilt"), SECOND_BUILD_OPTIONS
        ),
    )
    assert_same_tables(
        build_snapshot(sources.refetched(), store, SECOND_BUILD_OPTIONS), refreshed
    )
    assert read_file_contents(store.resolve(store.folder(previous.id))) == files_before


@pytest.mark.parametrize(
    "partial",
    [
        {"outputs": Outputs(False, True, ("team",), ("season",))},
        {"outputs": DETAIL_ONLY, "sample": Sample(1, 12)},
    ],
)
def test_refresh_does_not_reuse_snapshot_without_complete_months(
    sources, store, partial
):
    build_snapshot(sources, store, replace(FIRST, **partial))
    assert (
        build_snapshot(
            sources, store, replace(SECOND_BUILD_OPTIONS, outputs=DETAIL_ONLY)
        )
        .tables["detail"]
        .rows
        == 5
    )


@pytest.mark.parametrize("layout", [Layout(), Layout("gzip", "season")])
def test_refresh_copies_unchanged_files_and_reuses_unchanged_seasons(
    spark, store, tmp_path, layout
):
    old_rows = [
        make_pitch(7, day="2018-05-01", events="double"),
        make_pitch(8, day="2018-06-01", events="walk", batter=None),
    ]
    refetched_rows = [
        make_pitch(2, day="2019-06-05", events="strikeout", player_name="Renamed")
    ]
    folder = write_sources(
        tmp_path / "data",
        pitch_feed=old_rows + APRIL_PITCHES + JUNE_PITCHES,
        pitch_refetch=refetched_rows,
    )
    first_options = replace(
        FIRST, start_season=2018, layout=layout, outputs=Outputs(grains=("season",))
    )
    second_options = replace(first_options, as_of=SECOND_BUILD_OPTIONS.as_of)

    previous = build_snapshot(Sources.in_folder(spark, folder), store, first_options)
    refreshed = build_snapshot(
        Sources.in_folder(spark, folder).refetched(), store, second_options
    )
    corrected_sources = Sources.in_folder(
        spark,
        write_sources(
            tmp_path / "corrected", pitch_feed=old_rows + APRIL_PITCHES + refetched_rows
        ),
    )
    assert_same_tables(
        refreshed,
        build_snapshot(
            corrected_sources, replace(store, prefix="rebuilt"), second_options
        ),
    )
    for name in FACTS:
        before, after = (
            sorted(Path(snapshot.path(name), "season=2018").rglob("*.parquet"))
            for snapshot in (previous, refreshed)
        )
        assert (
            [file.read_bytes() for file in after]
            == [file.read_bytes() for file in before]
            != []
        )
        assert [file.name for file in after] == [file.name for file in before]
        assert refreshed.tables[name].rows == refreshed.read(name).count()


def test_refresh_warns_when_previously_populated_month_is_empty(sources, store, caplog):
    for entity in ("team", "manager"):
        build_snapshot(
            sources,
            store,
            replace(FIRST, outputs=Outputs(False, True, (entity,), ("season",))),
        )
        assert store.latest().run["months_with_pitches"] == [
            "2019-04",
            "2019-05",
            "2019-06",
        ]
    assert "no pitches" not in caplog.text
    build_snapshot(
        sources.refetched(), store, replace(SECOND_BUILD_OPTIONS, outputs=DETAIL_ONLY)
    )
    assert "has no pitches for 2019-05, unlike" in caplog.text


def test_refresh_from_published_reports_previous_and_latest_snapshots(spark, tmp_path):
    july_rows = [make_pitch(3, day="2019-07-02", events="triple")]
    refetched_rows = [
        make_pitch(3, day="2019-07-02", events="strikeout"),
        make_pitch(4, day="2019-09-03", batter=300),
        make_pitch(events="x"),
    ]
    folder = write_sources(
        tmp_path, pitch_feed=APRIL_PITCHES + july_rows, pitch_refetch=refetched_rows
    )
    result_df = snapshots.refresh_from_published(spark, folder)
    row_counts = {
        "earlier": [3, 2, 2, 1, 3, 1, 0, 2, 1, 2, 1, 0, 0],
        "latest": [4, 3, 3, 1, 3, 1, 0, 3, 1, 3, 1, 0, 0],
    }
    table_names = "detail detail_tracking players teams event_types pitch_types batted_ball_types".split()
    table_names += [
        f"{entity}_{grain}_metrics"
        for grain in ("season", "career")
        for entity in ("player", "team")
    ]
    table_names += ["manager_season_metrics", "manager_career_metrics"]
    assert sorted_rows(result_df) == sorted(
        (
            snapshot,
            name,
            rows,
            rows,
            hits if name in table_names[7:11] else None,
            "statcast",
            end_date,
        )
        for snapshot, hits, end_date in [
            ("earlier", 2, date(2019, 8, 18)),
            ("latest", 1, date(2019, 9, 30)),
        ]
        for name, rows in zip(table_names, row_counts[snapshot])
    )


def test_trial_builds_do_not_replace_full_snapshot_or_affect_refresh(sources, store):
    first_options, second_options = (
        replace(options, outputs=DETAIL_ONLY)
        for options in (FIRST, SECOND_BUILD_OPTIONS)
    )
    full_snapshot = build_snapshot(sources, store, first_options)
    trial_snapshot = build_snapshot(
        sources,
        store,
        replace(second_options, sample=Sample(max_rows=1, max_windows=4)),
    )
    assert (
        trial_snapshot.run["window_end_date"],
        trial_snapshot.tables["detail"].rows,
    ) == ("2019-04-30", 1)
    build_snapshot(
        sources,
        store,
        replace(second_options, start_date="2019-06-01", end_date="2019-06-30"),
    )
    assert store.latest().id == full_snapshot.id

    store.point_at(trial_snapshot)
    build_snapshot(
        sources.refetched(),
        store,
        replace(second_options, require_existing_snapshot=True),
    )
    stored_rows = sorted_rows(store.latest().read("detail"), "game_pk", "month")
    assert stored_rows == [(1, "04"), (1, "04"), (2, "06"), (3, "07"), (9, "03")]


def test_trial_build_does_not_count_as_existing_snapshot(sources, store):
    build_snapshot(sources, store, replace(FIRST, outputs=DETAIL_ONLY, sample=Sample()))
    with pytest.raises(SnapshotNotFoundError):
        build_snapshot(
            sources,
            store,
            replace(SECOND_BUILD_OPTIONS, require_existing_snapshot=True),
        )


def test_new_working_store_refreshes_from_published_snapshot(
    spark, sources, store, tmp_path
):
    def run_build(name, sources, options, **kwargs):
        working_store = SnapshotStore(spark, str(tmp_path / name))
        return build_and_publish(
            sources,
            working_store,
            store,
            replace(options, outputs=DETAIL_ONLY),
            **kwargs,
        )

    refresh_options = replace(SECOND_BUILD_OPTIONS, require_existing_snapshot=True)
    with pytest.raises(SnapshotNotFoundError):
        run_build("early", sources, refresh_options)
    run_build("first", sources, FIRST)
    published_files = read_file_contents(store.root)
    assert (
        run_build("dry", sources.refetched(), refresh_options, upload=False)
        .tables["detail"]
        .rows
        == 5
    )
    run_build("trial", sources, replace(FIRST, sample=Sample()))
    assert read_file_contents(store.root) == published_files

    assert (
        run_build("second", sources.refetched(), refresh_options).id
        == store.latest().id
    )
    assert sorted_rows(store.latest().read("detail"), "game_pk") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (9,),
    ]


def test_sampled_build_uses_same_sample_for_all_tables(sources, store):
    options = replace(
        FIRST,
        start_date="2019-04-01",
        end_date="2019-06-30",
        sample=Sample(max_rows=1),
        outputs=Outputs(grains=("season",)),
    )
    snapshot = build_snapshot(sources, store, options)
    batter_counts_df = (
        snapshot.read("detail")
        .groupBy("batter")
        .count()
        .selectExpr("string(batter)", "count")
    )
    assert snapshot.tables["detail"].rows == 3
    assert sorted_rows(
        snapshot.read("player_season_metrics"), "batter", "plate_appearances"
    ) == sorted_rows(batter_counts_df)
    assert (snapshot.run["sample_max_rows"], snapshot.run["window_end_date"]) == (
        1,
        "2019-06-30",
    )


def test_interrupted_build_is_not_visible_to_readers(sources, store):
    def interrupt_build(table, rows):
        raise InterruptedError

    options = replace(FIRST, outputs=DETAIL_ONLY)
    with pytest.raises(InterruptedError):
        build_snapshot(sources, store, options, on_table=interrupt_build)
    (incomplete_dir,) = Path(store.resolve(store.folder(""))).iterdir()
    assert list(incomplete_dir.rglob("_SUCCESS")) and store.find_latest() is None
    with pytest.raises(SnapshotNotFoundError):
        store.open(incomplete_dir.name)
    with pytest.raises(SnapshotNotFoundError):
        build_snapshot(sources, store, replace(options, require_existing_snapshot=True))
    assert build_snapshot(sources, store, options).id > incomplete_dir.name


def test_missing_history_columns_fail_before_any_write(sources, store, tmp_path):
    (tmp_path / "people.csv").write_text("playerid\n")
    invalid_sources = replace(
        sources, paths={**sources.paths, "hist_people": str(tmp_path / "people.csv")}
    )
    with pytest.raises(MissingColumnsError, match="namefirst, namelast"):
        build_snapshot(
            invalid_sources, store, replace(FIRST, start_season=1990, history=History())
        )
    assert not Path(store.root).exists()


def test_builds_snapshot_from_history_only(sources, store):
    history_sources = replace(
        sources,
        paths={
            name: path
            for name, path in sources.paths.items()
            if name.startswith("hist_")
        },
    )
    snapshot = build_snapshot(
        history_sources, store, BuildOptions(1990, 2010, history=History())
    )
    assert (snapshot.run["datasets"], snapshot.run["window_end_date"]) == (
        ["lahman"],
        "2010-12-31",
    )
    assert snapshot.read("detail").isEmpty() and snapshot.read("teams").isEmpty()
    assert sorted_rows(
        snapshot.read("player_career_metrics"), "batter", "career_hits"
    ) == [("lahman:a", 3)]


def test_missing_pointer_or_manifest_raises(store):
    with pytest.raises(SnapshotNotFoundError, match="No latest pointer"):
        store.latest()
    Path(store.root, "baseball").mkdir(parents=True)
    Path(store.root, "baseball", "latest.json").write_text(
        json.dumps({"manifest_path": "baseball/gone.json"})
    )
    with pytest.raises(SnapshotNotFoundError, match="missing manifest"):
        store.latest()


def test_publish_resumes_after_interrupted_transfer(full, store):
    # Simulate a partial file left by an interrupted transfer.
    partial_file = Path(
        store.resolve(store.table_path(full.id, "detail")), "part-0.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("half a file")
    publish(full, store)
    assert store.latest().id == full.id and partial_file.exists()
    assert_same_tables(store.latest(), full)
    published_paths = set(read_file_contents(store.root))
    publish(full, store)
    assert set(read_file_contents(store.root)) == published_paths


def test_publish_copies_files_unchanged_and_skips_existing_files(full, store):
    def list_data_files(snapshot) -> dict[str, Path]:
        return {
            str(file.relative_to(snapshot.store.root)): file
            for file in Path(snapshot.store.root).rglob("part-*")
        }

    # Simulate a transfer that stopped after its first file.
    source_files = list_data_files(full)
    existing_file = Path(
        store.root, min(name for name in source_files if "/detail/" in name)
    )
    existing_file.parent.mkdir(parents=True)
    shutil.copy(source_files[str(existing_file.relative_to(store.root))], existing_file)
    stat_before = existing_file.stat()

    published = publish(full, store)
    assert published.tables == full.tables
    assert (existing_file.stat().st_ino, existing_file.stat().st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )
    published_files = list_data_files(published)
    assert published_files.keys() == source_files.keys()
    assert all(
        published_files[name].read_bytes() == file.read_bytes()
        for name, file in source_files.items()
    )


def test_publish_validates_access_and_row_counts_before_updating_pointer(
    spark, full, store
):
    with pytest.raises(PublishError, match="Cannot write"):
        publish(full, SnapshotStore(spark, "nowhere://bucket"))
    manifest = json.loads(json.dumps(full.manifest))
    manifest["outputs"] = {"detail": {**manifest["outputs"]["detail"], "rows": 99}}
    with pytest.raises(PublishError, match="99"):
        publish(replace(full, manifest=manifest), store)
    assert store.pointer() is None


def test_only_valid_json_objects_are_complete_manifests(spark):
    # Synthetic test data: manifests that are malformed in different ways.
    malformed_bodies = [
        None,
        "",
        "[{}]",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        "{}]",
        "{}, {}",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    expected_by_body = {
        " {}\n": (None, None),
        '{"source": "x", "generated_at_utc": "2019-01-02T03:04:05Z", "outputs": {"detail": {"rows": "5"}}}': (
            date(2019, 1, 2),
            None,
        ),
        '{"source": {"window_end_date": "2019-02-30"}, "generated_at_utc": "2019-01-02"}': (
            None,
            None,
        ),
        '{"source": {"window_end_date": "2019-02-03 "}, "outputs": {"detail": {"rows": 5.5}}}': (
            None,
            None,
        ),
        '{"source": {"window_end_date": null}, "generated_at_utc": "2019-01-02", "outputs": {"detail": {"rows": 0}}}': (
            date(2019, 1, 2),
            0,
        ),
    }
    manifests_df = make_df(
        spark,
        [(body, "set", "id", body) for body in [*malformed_bodies, *expected_by_body]],
        **RUN_MANIFESTS,
    )
    parsed_rows = sorted_rows(
        run_log.parse_manifests(manifests_df).filter("is_complete"),
        "manifest_path",
        "high_water_mark",
        "detail_rows",
    )
    assert {
        body: (high_water_mark, rows) for body, high_water_mark, rows in parsed_rows
    } == expected_by_body


def test_replace_months_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "pitches")
    replace_months(normalize(make_landed_df(spark, APRIL_PITCHES + JUNE_PITCHES)), path)
    april_files = read_file_contents(f"{path}/season=2019/month=04")
    for _ in range(2):
        replace_months(normalize(make_landed_df(spark, LATER_PITCHES)), path)
    assert (
        april_files
        and read_file_contents(f"{path}/season=2019/month=04") == april_files
    )
    assert_same_rows(
        read_table(spark, path, PITCHES),
        normalize(make_landed_df(spark, APRIL_PITCHES + LATER_PITCHES)),
    )


def test_compaction_merges_weekly_files_into_one_per_month(spark, tmp_path):
    rows = [
        make_pitch(day="2019-04-07"),
        make_pitch(day="2019-04-01"),
        make_pitch(2, day="2019-04-08", events="walk"),
        *JUNE_PITCHES,
    ]
    assert sorted_rows(
        corrections.merge_small_files(spark, write_sources(tmp_path, pitch_feed=rows))
    ) == [
        (2019, "04", 2, 3, 2, 1, 2, 1, 3),
        (2019, "06", 1, 2, 1, 2, 1, 1, 2),
    ]


def test_compaction_respects_file_row_limit_and_skips_compact_months(spark, tmp_path):
    path = str(tmp_path / "pitches")
    replace_months(normalize(make_landed_df(spark, JUNE_PITCHES)), path)
    april_df = spark.range(520_000, numPartitions=5).selectExpr(
        "7L AS game_pk", "2019S AS season", "'04' AS month"
    )
    april_df.write.parquet(path, mode="append", partitionBy=["season", "month"])
    june_files = read_file_contents(f"{path}/season=2019/month=06")
    assert [compact_months(spark, path), compact_months(spark, path)] == [
        [(2019, "04")],
        [],
    ]
    stats_df = get_month_file_stats(spark, path).selectExpr(
        "month", "rows", "files", "largest_file_rows <= 500000"
    )
    assert sorted_rows(stats_df) == [("04", 520_000, 2, True), ("06", 2, 1, True)]
    assert read_file_contents(f"{path}/season=2019/month=06") == june_files


def test_merge_moves_pitch_between_partitions_without_rewriting_others(spark, tmp_path):
    table = PitchTable(spark, str(tmp_path / "current"))
    table.merge(
        normalize(
            make_landed_df(
                spark, [*APRIL_PITCHES, make_pitch(5, day="2019-05-31"), *JUNE_PITCHES]
            ),
            keep=["fetched_at"],
        )
    )
    april_files = [file for file in table.read().inputFiles() if "2019-04" in file]
    moved_pitch = make_pitch(5, day="2019-07-01", events="single")
    stale_pitch = make_pitch(2, 1, day="2019-06-04", events="triple")
    for _ in range(2):
        table.merge(
            normalize(
                make_landed_df(spark, [moved_pitch, stale_pitch, make_pitch(None)]),
                keep=["fetched_at"],
            )
        )
        assert sorted_rows(
            table.read().filter("game_pk > 1"), "game_pk", "month", "events"
        ) == [
            (2, "06", "double"),
            (2, "06", "strikeout"),
            (5, "07", "single"),
        ]
    assert april_files and set(april_files) <= set(table.read().inputFiles())
