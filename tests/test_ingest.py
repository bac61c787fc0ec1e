"""Tests for normalizing, parsing, scanning, sampling and quarantining pitches."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime

import pytest

from ballpark import Sources
from ballpark.errors import InvalidOptionsError
from ballpark.operators.months import DateRange, month_windows, scan_months, scan_range
from ballpark.operators.normalize import normalize
from ballpark.operators.sampling import sample_per_month
from ballpark.plans.quarantine import ingest_downloads, quarantine
from ballpark.queries import ingest, presets
from ballpark.schemas import DOWNLOADS, LANDED_PITCHES, PITCHES
from ballpark.sources.downloads import parse_download_files, parse_downloads
from tests.support import (
    assert_same_rows,
    make_df,
    make_landed_df,
    make_pitch,
    read_source,
    sorted_rows,
    settings,
)

APRIL_START = date(2019, 4, 1)


def test_normalize_casts_string_columns_and_drops_unknown_columns(spark):
    raw_row = {
        "game_date": "2017-03-09",
        "game_pk": "5150",
        "zone": "5.0",
        "release_speed": "87.25",
        "month": "3",
    }
    raw_row |= {
        "inning_topbot": "Top",
        "home_team": "HOM",
        "away_team": "AWY",
        "pitch_name": "Four-seamer",
    }
    result_df = normalize(make_df(spark, [raw_row], **dict.fromkeys(raw_row, "string")))
    assert result_df.dtypes == list(PITCHES.items())
    non_null_values = {
        name: value
        for name, value in result_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "game_date": date(2017, 3, 9),
        "game_pk": 5150,
        "month": "03",
        "batting_team": "AWY",
        "zone": 5,
        "release_speed": 87.25,
    }


def test_string_ids_keep_full_64_bit_precision(spark):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        " -9223372036854775808 ": -(2**63),
        "9223372036854775808": None,
        "5.002e9": 5_002_000_000,
        "1e999999999": None,
        "9223372036854775808e0": None,
        "-92233720368547758.08E+2": -(2**63),
        "9007199254740993e0": 2**53 + 1,
        "5.00000000000000000001": None,
        "1e-400": None,
        "1e-999999999": None,
        "1200e-2": 12,
        "1250e-2": None,
        " .5e1 ": 5,
        "-0.0e99999999999": 0,
        "12.5": None,
        "1,000": None,
    }
    result_df = normalize(
        make_df(
            spark, [(text, text) for text in expected], text="string", batter="string"
        ),
        keep=["text"],
    )
    assert dict(sorted_rows(result_df, "text", "batter")) == expected


def test_normalize_casts_non_string_columns(spark):
    rows = [
        (datetime(2019, 4, 2, 19), 7.0, 91),
        (None, 7.5, None),
        (None, float("nan"), None),
    ]
    result_df = normalize(
        make_df(
            spark, rows, game_date="timestamp_ntz", batter="double", release_speed="int"
        )
    )
    assert sorted_rows(result_df, "game_date", "batter", "release_speed") == [
        (date(2019, 4, 2), 7, 91.0),
        *[(None,) * 3] * 2,
    ]


def test_existing_batting_team_is_preserved_even_if_null(spark):
    raw_df = make_df(spark, [(None, "HOM")], batting_team="string", home_team="string")
    assert sorted_rows(normalize(raw_df), "batting_team") == [(None,)]
    assert sorted_rows(normalize(raw_df.drop("batting_team")), "batting_team") == [
        ("HOM",)
    ]


def reference_parse(downloads: list[dict]) -> tuple[list[dict], list[tuple]]:
    accepted, rejected = [], []
    for download in downloads:
        lines = list(
            filter(
                None,
                (download["body"] or "")
                .removeprefix("\ufeff")
                .replace("\r\n", "\n")
                .split("\n"),
            )
        )
        for line in lines[1:]:
            header, fields = (next(csv.reader([text])) for text in (lines[0], line))
            if len(fields) != len(header) or line.count('"') % 2:
                rejected.append((download["download_id"], line))
                continue
            row = {name: field or None for name, field in zip(header, fields)}
            row.setdefault(
                "batting_team",
                row.get(
                    "away_team" if row.get("inning_topbot") == "Top" else "home_team"
                ),
            )
            accepted.append({**row, **download})
    return accepted, sorted(rejected)


def assert_parse_matches_reference(spark, downloads: list[dict], output_dir) -> None:
    accepted, rejected = reference_parse(downloads)
    raw_schema = {
        **dict.fromkeys([*LANDED_PITCHES, "batting_team"], "string"),
        "download_id": "bigint",
        "window_start": "date",
    }
    result = ingest_downloads(
        make_df(spark, downloads, **DOWNLOADS), str(output_dir / "ingested")
    )
    assert_same_rows(
        result.passed,
        normalize(make_df(spark, accepted, **raw_schema), keep=["download_id"]),
    )
    assert sorted_rows(result.quarantined, "download_id", "line") == rejected


def test_download_parsing_matches_csv_reader(spark, data_dir, tmp_path):
    assert_parse_matches_reference(
        spark, read_source(data_dir, "pitch_downloads"), tmp_path
    )


def test_edge_case_download_parsing_matches_csv_reader(spark, tmp_path):
    # Synthetic files with embedded quotes and commas, some of them deliberately truncated.
    rng = random.Random(1)
    bodies = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        "batter",
        "batter\n\n7\n",
        "events\n" + '"x,' * 9_000,
    ]
    columns = [
        "player_name",
        "events",
        "Events",
        "batting_team",
        "home_team",
        "stand",
        "des",
        "a,b",
    ]
    for _ in range(200):
        header, buffer = rng.sample(columns, rng.randint(1, 6)), io.StringIO()
        rows = [
            ["".join(rng.choices('a", \\é', k=rng.randrange(5))) for _ in header]
            for _ in range(4)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows([header, *rows])
        bodies.append(
            rng.choice(["", "\ufeff", "\n"])
            + buffer.getvalue()[: -rng.randint(1, 6)].rstrip("\r")
        )
    downloads = [
        {"download_id": download_id, "window_start": APRIL_START, "body": body}
        for download_id, body in enumerate(bodies)
    ]
    assert_parse_matches_reference(spark, downloads, tmp_path)


def test_feed_accepts_csv_or_parquet_with_different_schema(spark, tmp_path):
    partition_dir = tmp_path / "csv" / "window_start=2019-04-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text("batter,events\n1,single\n")
    (partition_dir / "b.csv").write_text("events,zone,batter\r\nwalk,4,2.0\r\n")
    partial_schema_df = make_df(
        spark,
        [("1", "single", "2019-04-02"), ("2", "walk", "2019-04-30")],
        batter="string",
        events="string",
        game_date="string",
    )
    partial_schema_df.write.parquet(str(tmp_path / "parquet"))
    for feed_format in ("csv", "parquet"):
        feed = Sources(
            spark, {"pitch_feed": str(tmp_path / feed_format)}, feed_format
        ).feed
        actual = sorted_rows(
            scan_months(feed, [(2019, "04")]), "batter", "events", "month"
        )
        assert actual == [(1, "single", "04"), (2, "walk", "04")]


def test_large_files_are_split_and_match_table_based_parsing(spark, tiny_dir, tmp_path):
    downloads = read_source(tiny_dir, "pitch_downloads")
    for download in downloads:
        partition_dir = tmp_path / f"window_start={download['window_start']}"
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / f"{download['download_id']}.csv").write_bytes(
            (download["body"] or "").encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        parsed_files_df = parse_download_files(spark, str(tmp_path)).drop("download_id")
        assert parsed_files_df.selectExpr(
            "spark_partition_id()"
        ).distinct().count() > len(downloads)
        assert_same_rows(
            parsed_files_df,
            parse_downloads(make_df(spark, downloads, **DOWNLOADS)).drop("download_id"),
        )


def test_month_windows_are_clipped_to_date_range(spark):
    assert sorted_rows(month_windows(spark, DateRange("2023-12-31", "2024-03-03"))) == [
        (2023, "12", date(2023, 12, 31), date(2023, 12, 31)),
        (2024, "01", date(2024, 1, 1), date(2024, 1, 31)),
        (2024, "02", date(2024, 2, 1), date(2024, 2, 29)),
        (2024, "03", date(2024, 3, 1), date(2024, 3, 3)),
    ]
    assert month_windows(spark, DateRange("2024-03-03", "2024-03-02")).isEmpty()


@pytest.mark.parametrize(
    "bound", ["2019-4-1", "2019-02-29", "20190401", "2019-04-01 ", "", None]
)
def test_range_bounds_must_be_dates(bound):
    with pytest.raises(InvalidOptionsError):
        DateRange(bound, "2019-05-01")


def test_late_arriving_and_undated_pitches_keep_their_delivery_window(spark):
    rows = [
        make_pitch(game=1, day="2019-04-14"),
        make_pitch(game=2, day="2019-04-30", window_start=date(2019, 5, 1)),
        make_pitch(game=3, game_date="soon"),
        make_pitch(game=4, day="2019-05-03", window_start=date(2019, 6, 1)),
    ]
    result_df = scan_range(
        make_landed_df(spark, rows), DateRange("2019-04-15", "2019-05-03")
    )
    assert sorted_rows(result_df, "game_pk", "window_label") == [
        (2, "2019-05"),
        (3, "2019-04"),
    ]


def test_sampling_returns_exact_sizes_without_replacement(spark, data_dir):
    sample = ingest.sample_per_window(spark, data_dir).toArrow()
    columns = [name for name in sample.column_names if name != "window_rows"]
    population = sorted_rows(presets.pitches(spark, data_dir), *columns)
    rows_per_month = Counter(row[:2] for row in population)
    assert Counter(sorted_rows(sample, *columns)) <= Counter(population)
    assert Counter(sorted_rows(sample, "season", "month", "window_rows")) == {
        (*month, n): min(n, 500) for month, n in rows_per_month.items()
    }


def test_sampling_is_deterministic_per_seed_regardless_of_partitioning(spark, tiny_dir):
    pitches_df = presets.pitches(spark, tiny_dir).select(
        "season", "month", "game_pk", "batter", "pfx_x"
    )
    baseline_sample = sorted_rows(sample_per_month(pitches_df, 20, seed=1))
    assert (
        sorted_rows(
            sample_per_month(pitches_df.orderBy("pfx_x").repartition(7), 20, seed=1)
        )
        == baseline_sample
    )
    assert sorted_rows(sample_per_month(pitches_df, 20, seed=2)) != baseline_sample


def test_sampling_is_uniform_across_duplicate_rows(spark):
    copies_by_label = {
        "flood": 12,
        "pair": 2,
        None: 1,
        **{f"single{n}": 1 for n in range(5)},
    }
    num_months = 3_000
    rows = [
        (season, "04", label)
        for season in range(num_months)
        for label, count in copies_by_label.items()
        for _ in range(count)
    ]
    sample_counts = Counter(
        sorted_rows(
            sample_per_month(
                make_df(
                    spark, rows, season="smallint", month="string", events="string"
                ),
                3,
            ),
            "events",
        )
    )
    for label, count in copies_by_label.items():
        assert sample_counts[label,] / (num_months * count) == pytest.approx(
            3 / 20, abs=0.02
        )


def test_quarantine_preserves_raw_values_and_reconciles_with_input(spark, tmp_path):
    rows = [
        make_pitch(1),
        make_pitch(2, zone="n/a", balls=5),
        make_pitch(3),
        make_pitch(3),
        make_pitch(None),
        make_pitch(None, game_date="2019-05-01"),
    ]
    result = quarantine(make_landed_df(spark, rows), str(tmp_path / "checked"))
    assert sorted_rows(result.quarantined, "game_pk", "zone", "reasons") == [
        (2, "n/a", "bad_count,unreadable_number"),
        (3, None, "repeated_key"),
        (3, None, "repeated_key"),
        (None, None, "incomplete_key"),
        (None, None, "incomplete_key,outside_window"),
    ]
    assert_same_rows(
        result.passed.union(result.quarantined.drop("reasons")),
        make_landed_df(spark, rows),
    )
