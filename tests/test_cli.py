"""End-to-end CLI tests, from the initial build through rollback."""

import json
from pathlib import Path

from ballpark import SnapshotStore
from ballpark.cli import main
from ballpark.queries.catalog import QUERIES
from ballpark.streaming import jobs
from tests.support import make_pitch, sorted_rows, write_sources


def test_build_refresh_query_publish_and_restore(spark, tmp_path, capsys):
    source_dir = write_sources(
        tmp_path / "data",
        pitch_feed=[make_pitch(events="single")],
        pitch_refetch=[make_pitch(2, day="2019-07-01")],
    )
    store_args = ["--store", str(tmp_path / "store")]
    remote_dir = str(tmp_path / "remote")

    def run_cli(*args: str) -> str:
        assert main([*args, *store_args]) == 0
        return capsys.readouterr().out

    first_build = json.loads(
        run_cli(
            "build",
            "--data",
            source_dir,
            "--as-of",
            "2019-06-30",
            "--publish-to",
            remote_dir,
        )
    )
    assert "Made, Up" in run_cli("report", "--team", "AWY")
    assert "is sound" in run_cli("verify")
    plan_output = run_cli("plan", "--start-season", "2019", "--as-of", "2019-07-07")
    assert "2019-07-07" in plan_output and "2019-04-01" not in plan_output

    refetch_args = ["--source", "pitch_feed", f"{source_dir}/pitch_refetch.parquet"]
    second_build = json.loads(
        run_cli(
            "build",
            *refetch_args,
            "--as-of",
            "2019-07-07",
            "--require-snapshot",
            "--no-aggregates",
        )
    )
    assert second_build["snapshot_id"] in run_cli("runs")
    assert "2 rows" in run_cli("sql", "SELECT count(*) || ' rows' AS size FROM detail")
    run_cli("restore", first_build["snapshot_id"])
    assert "1 rows" in run_cli("sql", "SELECT count(*) || ' rows' AS size FROM detail")

    assert SnapshotStore(spark, remote_dir).latest().id == first_build["snapshot_id"]
    run_cli("publish", "--snapshot", second_build["snapshot_id"], "--to", remote_dir)
    assert SnapshotStore(spark, remote_dir).latest().id == second_build["snapshot_id"]


def test_query_and_stream_commands_write_results(spark, tmp_path):
    source_dir = write_sources(tmp_path / "data", pitch_feed=[make_pitch()])
    assert (
        main(
            [
                "query",
                "player_dimension",
                "--data",
                source_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "stream",
                "players",
                "--landing",
                f"{source_dir}/pitch_f*",
                "--folder",
                str(tmp_path / "live"),
            ]
        )
        == 0
    )
    results = spark.read.parquet(str(tmp_path / "result")), jobs.PLAYERS.read(
        spark, str(tmp_path / "live")
    )
    assert [sorted_rows(result) for result in results] == [[(100, "Made, Up", "R")]] * 2


def test_build_accepts_raw_and_validated_csv_feed(spark, tmp_path, capsys):
    # Synthetic download with one valid pitch, one invalid ball-strike count and one malformed line.
    partition_dir = tmp_path / "downloads" / "window_start=2019-04-01"
    partition_dir.mkdir(parents=True)
    header = "game_date,game_pk,at_bat_number,pitch_number,batter,batting_team,outs_when_up,strikes,balls"
    (partition_dir / "a.csv").write_text(
        f"{header}\n2019-04-02,1,1,1,7,X,0,0,0\n2019-04-02,1,1,2,7,X,0,0,5\ntry again\n"
    )
    raw_feed_args = [
        "--source",
        "pitch_feed",
        str(partition_dir.parent),
        "--feed-format",
        "csv",
    ]
    assert main(["validate", *raw_feed_args, "--to", str(tmp_path)]) == 0
    assert "bad_count" in capsys.readouterr().out
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected_lines")), "line"
    ) == [("try again",)]

    validated_feed_args = [
        "--source",
        "pitch_feed",
        str(tmp_path / "pitches" / "verdict=passed"),
        "--feed-format",
        "parquet",
    ]
    for feed_args, expected_count in ((raw_feed_args, 2), (validated_feed_args, 1)):
        assert (
            main(
                [
                    "build",
                    *feed_args,
                    "--full",
                    "--no-aggregates",
                    "--store",
                    str(tmp_path / "store"),
                ]
            )
            == 0
        )
        assert (
            json.loads(capsys.readouterr().out)["outputs"]["detail"]["rows"]
            == expected_count
        )


def test_errors_are_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["build", "--store", str(tmp_path), "--trailer-months", "-1"]) == 2
    assert main(["report", "--store", str(tmp_path), "--team", "AWY"]) == 2
    assert [line.split(":")[0] for line in capsys.readouterr().err.splitlines()] == [
        "ballpark"
    ] * 2


def test_every_query_is_listed_and_documented(capsys):
    assert main(["queries"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in QUERIES.items():
        assert query.__doc__ in listing and f"`{name}`" in readme
