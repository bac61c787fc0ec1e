"""Tests for how streaming jobs handle late data, corrections and failures."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ballpark.operators.normalize import normalize
from ballpark.schemas import LANDED_PITCHES
from ballpark.sources.scratch import checkpoint
from ballpark.streaming import jobs, runner, versions
from ballpark.streaming.replay import replay
from ballpark.streaming.tables import UpsertTable
from ballpark.streaming.versions import ADDED, WITHDRAWN, VersionLog
from tests.support import (
    make_arrow_table,
    make_df,
    make_landed_df,
    make_pitch,
    get_executed_plan,
    sorted_rows,
    settings,
)

LATER_FETCH_TIME = datetime(2021, 1, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file, runs a job on all available data and reads its output."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(job: runner.StreamJob, *rows: dict):
        if rows:
            pq.write_table(
                make_arrow_table(LANDED_PITCHES, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        job.start(
            runner.read_landing_stream(spark, str(landing_dir)), str(tmp_path / "job")
        ).awaitTermination()
        return job.read(spark, str(tmp_path / "job"))

    return run_job


def test_deduplication_drops_late_duplicates_and_keeps_corrections(deliver):
    deliver(jobs.DISTINCT_PITCHES, *[make_pitch(pfx_x=0.0, balls=None, strikes=1)] * 3)
    duplicate = make_pitch(
        pfx_x=-0.0,
        balls=None,
        strikes=1,
        release_speed=" 9e1",
        fetched_at=LATER_FETCH_TIME,
    )
    result_df = deliver(
        jobs.DISTINCT_PITCHES, duplicate, make_pitch(pfx_x=0.0, balls=1, strikes=None)
    )
    assert sorted_rows(result_df, "balls", "strikes") == [(1, None), (None, 1)]


def test_plate_appearance_split_across_batches_is_counted_once(deliver):
    result_df = deliver(jobs.PLAYER_SEASONS, make_pitch(number=2, events="single"))
    assert sorted_rows(result_df, "plate_appearances", "hits") == [(1, 1)]
    result_df = deliver(
        jobs.PLAYER_SEASONS, make_pitch(number=1), make_pitch(number=2, events="single")
    )
    assert sorted_rows(result_df, "plate_appearances", "hits") == [(1, 2)]


def test_late_pitch_from_older_game_does_not_overwrite_player_name(deliver):
    deliver(jobs.PLAYERS, make_pitch(day="2019-05-01", player_name="New"))
    result_df = deliver(
        jobs.PLAYERS,
        make_pitch(day="2019-04-01", player_name="Old", fetched_at=LATER_FETCH_TIME),
    )
    assert sorted_rows(result_df, "player_name") == [("New",)]


def test_plate_appearance_is_updated_by_late_pitches_and_corrections(deliver):
    columns = ("pitches", "outcome", "pitch_sequence", "is_complete")
    job = jobs.PLATE_APPEARANCES
    assert sorted_rows(
        deliver(job, make_pitch(number=3, events="walk"), make_pitch(number=1)),
        *columns,
    ) == [(2, "walk", "FF-FF", False)]
    assert sorted_rows(
        deliver(job, make_pitch(number=2, pitch_type=None)), *columns
    ) == [(3, "walk", "FF-?-FF", True)]
    assert sorted_rows(
        deliver(
            job, make_pitch(number=3, pitch_type="SL", fetched_at=LATER_FETCH_TIME)
        ),
        *columns,
    ) == [(3, None, "FF-?-SL", False)]


@pytest.mark.parametrize("stored_first", [False, True])
def test_corrections_apply_exactly_once_after_crash(deliver, monkeypatch, stored_first):
    job = jobs.TEAM_SEASONS
    original_upsert = UpsertTable.upsert

    def failing_upsert(table, updates_df, batch_id):
        if stored_first:
            original_upsert(table, updates_df, batch_id)
        raise OSError("made up for the test")

    deliver(job, make_pitch(events="home_run"))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(UpsertTable, "upsert", failing_upsert)
        deliver(
            job,
            make_pitch(
                events="single", inning_topbot="Bot", fetched_at=LATER_FETCH_TIME
            ),
        )
    result_df = deliver(job, make_pitch(events="triple"))
    assert sorted_rows(result_df, "team", "pitches", "hits", "home_runs", "ops") == [
        ("HOM", 1, 1, 0, 2.0)
    ]


def test_correction_prunes_unrelated_buckets_and_uses_no_python_udfs(
    spark, tmp_path, monkeypatch
):
    log = VersionLog(str(tmp_path), ["events"])
    plans = []
    log.revise(
        normalize(
            make_landed_df(spark, [make_pitch(1, events="walk"), make_pitch(9_000)]),
            keep=["fetched_at"],
        ),
        0,
    )
    # Deliberately corrupt the other game's version file so that reading it would fail.
    (other_game_file,) = tmp_path.glob("bucket=35/*/*.parquet")
    other_game_file.write_text("damaged")
    monkeypatch.setattr(
        versions,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    correction_df = normalize(
        make_landed_df(
            spark, [make_pitch(1, events="single", fetched_at=LATER_FETCH_TIME)]
        ),
        keep=["fetched_at"],
    )
    for _ in range(2):
        assert sorted_rows(log.revise(correction_df, 1), "events", "effect") == [
            ("single", ADDED),
            ("walk", WITHDRAWN),
        ]
    assert "FileScan" in plans[0] and not re.search("Python|Pandas|Arrow", plans[0])


def test_rows_scanned_for_sparse_corrections_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    def make_batch_df(ids_df, **overrides):
        template_df = normalize(
            make_landed_df(spark, [make_pitch(**overrides)]), keep=["fetched_at"]
        ).drop("game_pk", "at_bat_number")
        return ids_df.selectExpr(
            "id div 300 AS game_pk", "smallint(id % 300) AS at_bat_number"
        ).join(template_df)

    def count_scanned_rows(name: str, num_ranges: int, games_per_range: int) -> int:
        log = VersionLog(str(tmp_path / name), ["events"])
        captured_dfs = []
        id_expr = f"id div {300 * games_per_range} * {300 * 2**18} + id % {300 * games_per_range} AS id"
        log.revise(
            make_batch_df(
                spark.range(300 * games_per_range * num_ranges).selectExpr(id_expr)
            ),
            0,
        )
        corrections_df = make_batch_df(
            spark.range(4).selectExpr(f"id * {300 * 2**18 + 301} AS id"),
            events="walk",
            fetched_at=LATER_FETCH_TIME,
        )
        with monkeypatch.context() as patcher, settings(
            spark, {"spark.sql.adaptive.enabled": "false"}
        ):
            patcher.setattr(
                versions,
                "checkpoint",
                lambda df: captured_dfs.append(df) or checkpoint(df),
            )
            assert (
                sorted_rows(log.revise(corrections_df, 1), "effect")
                == [(WITHDRAWN,)] * 4 + [(ADDED,)] * 4
            )
            captured_dfs[0].collect()
        leaves = captured_dfs[0]._jdf.queryExecution().executedPlan().collectLeaves()
        (scan,) = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        )
        return scan.metrics().apply("numOutputRows").value()

    assert (
        4 * 300
        <= count_scanned_rows("short", 4, 6)
        == count_scanned_rows("long", 12, 100)
        <= 4 * 1000
    )


@pytest.fixture
def correct(spark):
    """Return a helper that applies newer per-game outcomes to a version log and returns the change records."""

    def apply_batch(
        log: VersionLog, batch_id: int, outcomes: dict[int, str]
    ) -> set[tuple]:
        fetched_at = LATER_FETCH_TIME + timedelta(days=batch_id)
        rows = [
            make_pitch(game_pk, events=outcome, fetched_at=fetched_at)
            for game_pk, outcome in outcomes.items()
        ]
        changes_df = log.revise(
            normalize(make_landed_df(spark, rows), keep=["fetched_at"]), batch_id
        )
        changes = sorted_rows(changes_df, "game_pk", "events", "effect")
        assert len(changes) == len(set(changes))
        return set(changes)

    return apply_batch


def read_stored_outcomes(folder) -> list[list[tuple]]:
    tables = (
        pq.ParquetFile(file).read(["game_pk", "events"])
        for file in folder.glob("*.parquet")
    )
    return [list(zip(*table.to_pydict().values())) for table in tables]


def test_frequently_corrected_bucket_is_compacted_and_old_folder_is_skipped(
    correct, tmp_path
):
    log = VersionLog(str(tmp_path), ["events"], files_per_folder=2)
    other_outcomes = dict.fromkeys(range(2, 40), "walk")
    correct(log, 0, {1: "walk", **other_outcomes, -900: "walk"})
    assert read_stored_outcomes(tmp_path / "bucket=0/since=0") == [
        [(1, "walk"), *other_outcomes.items()]
    ]
    correct(log, 1, {1: "single"})
    correct(log, 2, {1: "double", -900: "single", 900: "walk"})
    assert read_stored_outcomes(tmp_path / "bucket=0/since=2") == [
        [(1, "double"), *other_outcomes.items()]
    ]
    assert sorted(
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/since=*")
    ) == [
        "bucket=-3/since=0",
        "bucket=0/since=0",
        "bucket=0/since=2",
        "bucket=3/since=2",
    ]
    # Deliberately corrupt the old folder so that reading it would fail.
    for file in tmp_path.glob("bucket=0/since=0/*.parquet"):
        file.write_text("damaged")
    assert correct(log, 3, {1: "triple", 2: "single"}) == {
        (1, "double", WITHDRAWN),
        (1, "triple", ADDED),
        (2, "walk", WITHDRAWN),
        (2, "single", ADDED),
    }


def test_batch_retry_completes_interrupted_compaction(correct, tmp_path):
    log = VersionLog(str(tmp_path), ["events"], files_per_folder=1)
    correct(log, 0, {1: "walk", 2: "walk"})
    (tmp_path / "bucket=0/since=1").mkdir()
    for _ in range(2):
        assert correct(log, 1, {1: "single"}) == {
            (1, "walk", WITHDRAWN),
            (1, "single", ADDED),
        }
    assert correct(log, 2, {1: "double", 2: "single"}) == {
        (1, "single", WITHDRAWN),
        (1, "double", ADDED),
        (2, "walk", WITHDRAWN),
        (2, "single", ADDED),
    }
    assert read_stored_outcomes(tmp_path / "bucket=0/since=2") == [
        [(1, "double"), (2, "single")]
    ]


def test_batch_exceeding_game_filter_limit_produces_same_changes(correct, tmp_path):
    log = VersionLog(str(tmp_path), ["events"], games_per_filter=1)
    correct(log, 0, {1: "walk", 2: "walk", 3: "walk"})
    assert correct(log, 1, {1: "single", 3: "double"}) == {
        (1, "walk", WITHDRAWN),
        (1, "single", ADDED),
        (3, "walk", WITHDRAWN),
        (3, "double", ADDED),
    }


def test_version_log_rejects_incompatible_layout(correct, tmp_path):
    (tmp_path / "bucket=0").mkdir()
    (tmp_path / "bucket=0/part-0.parquet").touch()
    with pytest.raises(RuntimeError, match="new folder"):
        correct(VersionLog(str(tmp_path), ["events"]), 1, {1: "walk"})


def test_batch_writes_one_file_per_small_month_partition(deliver):
    rows = [
        make_pitch(game_pk, day=day)
        for game_pk in range(40)
        for day in ("2019-04-02", "2019-05-02")
    ]
    assert len(deliver(jobs.DISTINCT_PITCHES, *rows).inputFiles()) == 2


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, monkeypatch):
    make_landed_df(spark, [make_pitch(game_pk) for game_pk in range(50)]).repartition(
        5
    ).write.parquet(str(tmp_path / "feed"))
    monkeypatch.setattr("ballpark.streaming.replay.BATCH_BYTES", 1)
    assert (
        replay(
            spark, jobs.DETAIL, [str(tmp_path / "feed")], str(tmp_path / "job")
        ).count()
        == 50
    )
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]"))) == 5


def test_append_batch_retry_is_idempotent(deliver, tmp_path):
    deliver(jobs.DETAIL, make_pitch(), make_pitch())
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert sorted_rows(
        deliver(jobs.DETAIL, make_pitch(day="2015-05-01", fetched_at=LATER_FETCH_TIME)),
        "season",
    ) == [(2015,), (2019,), (2019,)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_uses_multiple_batches_regardless_of_file_count(spark, tmp_path, files):
    rows = [make_pitch(turn=i // 3, number=i % 3, events="single") for i in range(36)]
    make_landed_df(spark, rows).repartition(files).write.parquet(str(tmp_path / "feed"))
    result_df = replay(
        spark, jobs.PLAYER_SEASONS, [str(tmp_path / "feed")], str(tmp_path / "job")
    )
    assert sorted_rows(result_df, "plate_appearances", "hits") == [(12, 36)]
    assert sorted(
        path.name
        for path in (tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]")
    ) == ["0", "1", "2"]


def test_starting_job_leaves_session_config_unchanged(spark, deliver):
    assert deliver(jobs.ARRIVALS).isEmpty()
    assert all(
        spark.conf.get(name, None) is None for name in runner.STATE_STORE_SETTINGS
    )


def test_upsert_table_preserves_rows_across_folder_rollover(spark, tmp_path):
    schema = {"key": "int", "value": "int"}
    expected = {}
    table = UpsertTable(spark, str(tmp_path), schema, ("key",), batches_per_folder=2)
    for batch_id, key in [(0, None), (1, 1), (2, 2), (2, 2), (3, 1), (4, 4)]:
        table.upsert(make_df(spark, [(key, batch_id)], **schema), batch_id)
        expected[key] = batch_id
        assert sorted(sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert all("from-batch-4" in file for file in table.read().inputFiles())
    with pytest.raises(RuntimeError):
        table.upsert(make_df(spark, [], **schema), 0)
