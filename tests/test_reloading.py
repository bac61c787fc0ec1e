"""Tests of refreshes outside the trailing window: changed months, backfills and repairs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ballpark import (
    BuildOptions,
    Layout,
    Outputs,
    SnapshotStore,
    Sources,
    build_snapshot,
)
from ballpark.cli import main
from ballpark.errors import InvalidOptionsError, SnapshotDamaged
from ballpark.operators.changes import compare_months
from ballpark.operators.normalize import normalize
from ballpark.plans.load import read_star_schema
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    make_landed_df,
    make_pitch,
    get_executed_plan,
    sorted_rows,
    settings,
    write_sources,
)

APRIL_PITCHES = [make_pitch(1, 1, events="single"), make_pitch(1, 2, events="walk")]
MAY_PITCHES = [
    make_pitch(2, 1, day="2019-05-05", events="walk"),
    make_pitch(2, 2, day="2019-05-05", events="single"),
]
JULY_PITCHES = [make_pitch(3, day="2019-07-05", events="single")]

OPTIONS = BuildOptions(
    start_season=2019,
    as_of="2019-07-08",
    outputs=Outputs(entities=("team",), grains=("season",)),
)
parametrize_partition_modes = pytest.mark.parametrize(
    "mode", ["season_month", "season"]
)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    return Sources.in_folder(
        spark,
        write_sources(
            tmp_path_factory.mktemp("sources"),
            pitch_feed=APRIL_PITCHES + MAY_PITCHES + JULY_PITCHES,
        ),
    )


@pytest.fixture(scope="module")
def sound(spark, sources, tmp_path_factory):
    return build_snapshot(
        sources, SnapshotStore(spark, str(tmp_path_factory.mktemp("sound"))), OPTIONS
    )


def get_april_file(snapshot, table_name: str) -> Path:
    (file,) = Path(snapshot.path(table_name), "season=2019", "month=04").glob(
        "*.parquet"
    )
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return file


def assert_same_tables(actual, expected) -> None:
    assert actual.run["rows_by_month"] == expected.run["rows_by_month"]
    for name in expected.tables:
        assert_same_rows(actual.read(name), expected.read(name))


def test_compare_months_detects_all_change_types_without_false_positives(
    spark, store, tmp_path
):
    pitch_1, pitch_2 = {"turn": 1}, {"turn": 2}
    # month -> (stored pitches, incoming pitches, core fact changed, tracking fact changed)
    cases = {
        "01": ([pitch_1, pitch_2, pitch_2], [pitch_2, pitch_1, pitch_2], False, False),
        "02": (
            [pitch_1],
            [{"player_name": "Renamed", "release_speed": " 9e1"}],
            False,
            False,
        ),
        "03": ([{"events": "single"}], [{"events": "balk"}], True, False),
        "04": ([pitch_1], [{"release_speed": "90.1"}], False, True),
        "05": ([pitch_1], [{"release_speed": None}], False, True),
        "06": (
            [pitch_1, pitch_1, pitch_1, pitch_2],
            [pitch_1, pitch_2, pitch_2, pitch_2],
            True,
            True,
        ),
        "07": (
            [{"balls": 1, "strikes": None, "ax": 1.0}],
            [{"balls": None, "strikes": 1, "ay": 1.0}],
            True,
            True,
        ),
        "08": (
            [{"events": "walk"}, pitch_2],
            [pitch_1, {**pitch_2, "events": "walk"}],
            True,
            False,
        ),
        "09": ([], [pitch_1], True, True),
    }
    stored_pitches, incoming_pitches = (
        [
            make_pitch(day=f"2018-{month}-02", **overrides)
            for month, case in cases.items()
            for overrides in case[side]
        ]
        for side in (0, 1)
    )
    initial_sources = Sources.in_folder(
        spark, write_sources(tmp_path, pitch_feed=stored_pitches + APRIL_PITCHES)
    )
    snapshot = build_snapshot(
        initial_sources,
        store,
        replace(OPTIONS, start_season=2018, outputs=Outputs(aggregates=False)),
    )
    # Simulate a corrupt file in a month that has no incoming data and therefore must not be read.
    get_april_file(snapshot, "detail").write_bytes(b"PAR1")
    with settings(spark, LARGE_INPUT_SETTINGS):
        diff_df = compare_months(
            read_star_schema(snapshot),
            normalize(make_landed_df(spark, incoming_pitches)),
        )
        assert (
            get_executed_plan(diff_df).count("Exchange"),
            get_executed_plan(diff_df).count("Join"),
        ) == (1, 0)
    assert sorted_rows(diff_df) == [
        (2018, month, len(stored), len(incoming), *change_flags)
        for month, (stored, incoming, *change_flags) in cases.items()
    ]
    assert compare_months(
        read_star_schema(snapshot), normalize(make_landed_df(spark, []))
    ).isEmpty()


@parametrize_partition_modes
def test_reload_changed_skips_unchanged_month_and_matches_full_build(
    spark, sources, store, tmp_path, mode
):
    options = replace(OPTIONS, layout=Layout(partition_mode=mode), reload_changed=True)
    corrected_pitches = [
        APRIL_PITCHES[0],
        make_pitch(1, 2, events="single"),
        *MAY_PITCHES[::-1],
        *JULY_PITCHES,
    ]
    updated_sources = Sources.in_folder(
        spark, write_sources(tmp_path / "later", pitch_feed=corrected_pitches)
    )
    build_snapshot(sources, store, options)
    refreshed_snapshot = build_snapshot(updated_sources, store, options)
    assert refreshed_snapshot.run["months_loaded"] == [
        f"2019-0{month}" for month in (1, 2, 3, 4, 6, 7)
    ]
    assert_same_tables(
        refreshed_snapshot,
        build_snapshot(
            updated_sources, SnapshotStore(spark, str(tmp_path / "full")), options
        ),
    )


@pytest.mark.parametrize("fact", ["detail", "detail_tracking"])
def test_missing_rows_fail_refresh_and_are_repaired_by_reload(
    sources, store, sound, fact
):
    initial_snapshot = build_snapshot(sources, store, OPTIONS)
    assert initial_snapshot.rows_by_month(fact) == {
        (2019, "04"): 2,
        (2019, "05"): 2,
        (2019, "07"): 1,
    }
    # Simulate corruption: first drop a row from the file, then truncate it.
    file = get_april_file(initial_snapshot, fact)
    pq.write_table(pq.ParquetFile(file).read()[:1], file)
    with pytest.raises(
        SnapshotDamaged,
        match=f"{fact} over from snapshot {initial_snapshot.id}: 2019-04 has 1 rows instead of 2",
    ):
        build_snapshot(sources, store, OPTIONS)
    assert store.latest().id == initial_snapshot.id
    file.write_bytes(b"PAR1")
    assert_same_tables(
        build_snapshot(sources, store, replace(OPTIONS, reload_months=("2019-04",))),
        sound,
    )


def test_metrics_only_build_fails_when_month_has_extra_rows(sources, store):
    file = get_april_file(build_snapshot(sources, store, OPTIONS), "detail")
    file.with_name("second-copy.parquet").write_bytes(file.read_bytes())
    with pytest.raises(SnapshotDamaged, match="2019-04 has 4 rows instead of 2"):
        build_snapshot(
            sources,
            store,
            replace(OPTIONS, outputs=replace(OPTIONS.outputs, detail=False)),
        )


def test_missing_core_partition_is_reloaded_without_duplicating_tracking_rows(
    sources, store, sound
):
    get_april_file(build_snapshot(sources, store, OPTIONS), "detail").unlink()
    assert_same_tables(build_snapshot(sources, store, OPTIONS), sound)


def test_snapshot_without_monthly_row_counts_can_be_refreshed(sources, store, sound):
    initial_snapshot = build_snapshot(sources, store, OPTIONS)
    store.commit(
        initial_snapshot.id,
        initial_snapshot.tables,
        {
            key: value
            for key, value in initial_snapshot.run.items()
            if key != "rows_by_month"
        },
    )
    assert_same_tables(
        build_snapshot(sources, store, replace(OPTIONS, reload_months=("2019-05",))),
        sound,
    )


def test_plan_command_previews_reload_months_and_reload_changed(
    sound, tmp_path, capsys
):
    def check_months_in_plan(*args: str) -> list[bool]:
        assert (
            main(
                [
                    "plan",
                    "--store",
                    sound.store.root,
                    "--start-season=2019",
                    "--as-of=2019-07-08",
                    *args,
                ]
            )
            == 0
        )
        output = capsys.readouterr().out
        return [month_start in output for month_start in ("2019-04-01", "2019-05-01")]

    assert check_months_in_plan("--reload-months", "2019-05") == [False, True]
    assert check_months_in_plan(
        "--reload-changed",
        "--data",
        write_sources(tmp_path, pitch_feed=APRIL_PITCHES[:1]),
    ) == [True, False]


@pytest.mark.parametrize(
    "month", ["2019-4", "2019-13", "2019-04-01", "2018-12", "2019-08", None]
)
def test_invalid_reload_months_are_rejected(month):
    with pytest.raises(InvalidOptionsError):
        replace(OPTIONS, reload_months=(month,))
