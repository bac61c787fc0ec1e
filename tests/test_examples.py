"""Query tests on small synthetic inputs with hand-computed results, covering ties, nulls and range boundaries."""

from datetime import date, datetime
from itertools import count

import pytest

from ballpark.queries.catalog import QUERIES
from tests.support import make_pitch, sorted_rows, write_sources

LATER_FETCH_TIME = datetime(2020, 1, 1)


def april_date(day: int) -> date:
    return date(2019, 4, day)


def make_stat_line(player: str, season: int, team: str = "AWY", **counts) -> dict:
    return {"playerid": player, "yearid": season, "teamid": team, **counts}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that selects the given columns (all by default) and rounds floats to three decimals."""
    source_dirs = (tmp_path / str(i) for i in count())

    def run_query(
        name: str, feed=(), columns: str = "", where: str = "true", **tables
    ) -> list[tuple]:
        result_df = QUERIES[name](
            spark, write_sources(next(source_dirs), pitch_feed=feed, **tables)
        ).filter(where)
        rows = sorted_rows(result_df, *columns.split())
        return [
            tuple(
                round(value, 3) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_count_outcomes_include_each_valid_count_once_per_plate_appearance(run):
    feed = [
        make_pitch(number=1),
        make_pitch(number=2, strikes=2),
        make_pitch(number=3, strikes=2, events="double"),
    ]
    feed += [
        make_pitch(turn=2),
        make_pitch(turn=2, number=2, balls=4),
        make_pitch(turn=3, balls=None, events="walk"),
    ]
    assert run("count_outcomes", feed) == [
        (2019, 0, 0, 2, 1, 1, 0, 0, 1, 1, 2, 3),
        (2019, 0, 2, 1, 1, 1, 0, 0, 1, 1, 2, 3),
    ]


def test_batting_splits_group_null_values_separately(run):
    feed = [
        make_pitch(events="single"),
        make_pitch(events="walk", stand=None),
        make_pitch(),
        make_pitch(events="triple", batter=None),
    ]
    assert run(
        "batting_splits",
        feed,
        "split split_value outcomes at_bats ops",
        "split IN ('all', 'stand')",
    ) == [
        ("all", "all", 2, 1, 2),
        ("stand", "R", 1, 1, 2),
        ("stand", None, 1, 0, 1),
    ]


def test_matchup_batter_baseline_includes_null_pitchers(run):
    feed = [
        make_pitch(events="single"),
        make_pitch(events="single"),
        make_pitch(None, game_date=None),
    ]
    feed += [make_pitch(2, day="2019-05-01", pitcher=None, events="strikeout")] * 2
    assert run("batter_pitcher_matchups", feed) == [
        (100, 900, 3, 1, 2, 2, 0, 0, 0, 2, 1, april_date(2))
    ]


def test_rolling_form_window_spans_30_calendar_days(run):
    outcomes_by_day = {
        "2019-04-01": "home_run",
        "2019-04-30": "strikeout",
        "2019-05-01": "walk",
        "2019-05-02": None,
    }
    assert run(
        "rolling_batter_form",
        [
            make_pitch(day=day, events=outcome)
            for day, outcome in outcomes_by_day.items()
        ],
    ) == [
        (100, april_date(1), 1, 1, 1, 1, 0, 1, 1, 4, 5),
        (100, april_date(30), 2, 2, 1, 1, 0, 0.5, 0.5, 2, 2.5),
        (100, date(2019, 5, 1), 2, 1, 0, 0, 1, 0, 0.5, 0, 0.5),
    ]


def test_hitting_streaks_skip_walk_only_games_and_break_ties_by_earliest_start(run):
    outcomes = ["single", "walk", "double", "strikeout", "single", "triple"]
    feed = [
        make_pitch(day, day=str(april_date(day)), events=outcome)
        for day, outcome in enumerate(outcomes, 1)
    ]
    assert run(
        "hitting_streaks", [*feed, make_pitch(batter=200, events="strikeout")]
    ) == [(100, 2, april_date(1), april_date(3))]


def test_name_history_creates_new_version_for_reverted_name(run):
    feed = [
        make_pitch(day, day=str(april_date(day)), player_name=name)
        for day, name in enumerate(["A", None, "A", "a", "A"], 1)
    ]
    assert run("player_name_history", feed) == [
        (100, 1, "A", april_date(1), april_date(4), 2),
        (100, 2, "a", april_date(4), april_date(5), 1),
        (100, 3, "A", april_date(5), None, 1),
    ]


def test_contact_quality_counts_95_mph_as_hard_hit_and_interpolates_median(run):
    batted_balls = [
        ("95", "ground_ball", 10.0),
        ("94", "popup", None),
        ("60", "popup", 50.0),
        ("111", "Ground_ball", None),
    ]
    feed = [
        make_pitch(launch_speed=speed, bb_type=bb_type, launch_angle=angle)
        for speed, bb_type, angle in batted_balls
    ]
    assert run("contact_quality", [*feed, make_pitch(launch_speed="120")]) == [
        (100, 2019, 4, 90, 94.5, 111, 30, 0.5, 0.25)
    ]


def test_heatmap_cells_are_floored_and_clamped_to_grid(run):
    pitches = [
        (-0.01, 0.25, "double"),
        (-0.25, 0.49, None),
        (99.0, -1.0, "walk"),
        (0.0, None, "single"),
    ]
    feed = [
        make_pitch(plate_x=x, plate_z=z, events=outcome) for x, z, outcome in pitches
    ]
    assert run("location_heatmap", feed) == [
        ("R", "FF", -1, 1, 2, 1, 1, 1, 2),
        ("R", "FF", 11, 0, 1, 0, 0, 0, 0),
    ]


def test_shared_plate_appearance_counts_for_both_pitchers(run):
    feed = [
        make_pitch(),
        make_pitch(number=2, pitcher=901, events="walk"),
        make_pitch(None, events="single"),
        make_pitch(pitcher=None),
    ]
    assert run(
        "pitcher_seasons", feed, "pitcher pitches games plate_appearances hits walks"
    ) == [
        (900, 2, 1, 1, 1, 0),
        (901, 1, 1, 1, 0, 1),
    ]


def test_arsenal_shares_exclude_null_pitch_types(run):
    pitches = [("FF", "90"), ("FF", "96"), ("FF", "fast"), ("ff", None), (None, "70")]
    assert run(
        "pitch_arsenal",
        [
            make_pitch(pitch_type=pitch_type, release_speed=speed)
            for pitch_type, speed in pitches
        ],
    ) == [
        (900, 2019, "FF", 3, 0.75, 93, None, None, None, 96),
        (900, 2019, "ff", 1, 0.25, None, None, None, None, None),
    ]


def test_transitions_do_not_span_missing_pitches_or_null_pitch_types(run):
    pitch_types = {1: "FF", 2: "FF", 3: "SL", 5: "CU", 6: None, 7: "FF"}
    feed = [
        *(
            make_pitch(number=number, pitch_type=pitch_type)
            for number, pitch_type in pitch_types.items()
        ),
        make_pitch(number=8, pitcher=901),
    ]
    assert run("pitch_transitions", feed) == [
        (900, "FF", "FF", 1, 0.5),
        (900, "FF", "SL", 1, 0.5),
    ]


def test_workload_deduplicates_pitches_and_windows_include_current_day(run):
    feed = [
        *(make_pitch(day, day=str(april_date(day))) for day in (1, 2, 8, 29)),
        make_pitch(1, day="2019-04-01", fetched_at=LATER_FETCH_TIME),
    ]
    assert run("pitcher_workload", feed) == [
        (900, april_date(1), 1, None, 1, 1),
        (900, april_date(2), 1, 0, 2, 2),
        (900, april_date(8), 1, 5, 2, 3),
        (900, april_date(29), 1, 20, 1, 3),
    ]


def test_completeness_counts_unparseable_and_nan_values_as_missing(run):
    feed = [
        make_pitch(release_speed=speed, ax=float("nan"))
        for speed in ("88", " 9.1e1", "88 mph", None)
    ]
    assert run(
        "tracking_completeness", feed, where="measure IN ('ax', 'release_speed')"
    ) == [
        (2019, "04", "ax", 4, 0, 0, None, None),
        (2019, "04", "release_speed", 4, 2, 0.5, 88, 91),
    ]


def test_sources_are_compared_only_in_overlapping_seasons(run):
    feed = [
        make_pitch(batter=batter, events="single") for batter in (1, 2, 3, None)
    ] + [make_pitch(day="2018-04-01")]
    stat_lines = [
        make_stat_line("a", 2019, ab=1, h=1),
        make_stat_line("b", 2019, ab=2, h=1),
        make_stat_line("d", 2019),
        make_stat_line("a", 2017),
    ]
    assert run(
        "source_disagreements",
        feed,
        hist_batting=stat_lines,
        id_mapping=[(1, "a", "1"), (2, "b", "2.0")],
    ) == [
        ("1", 2019, 1, 1, 1, 1, "equal"),
        ("2", 2019, 1, 1, 2, 1, "different"),
        ("3", 2019, 1, 1, None, None, "feed_only"),
        ("lahman:d", 2019, None, None, 0, 0, "history_only"),
    ]


def test_change_report_compares_normalized_values_within_refetched_months(run):
    feed = [
        make_pitch(turn=1),
        make_pitch(turn=2, events="single"),
        make_pitch(turn=3),
        make_pitch(2, day="2019-05-01"),
    ]
    refetch = [
        make_pitch(turn=1, release_speed="9e1"),
        make_pitch(turn=2, events="double", balls=None),
        make_pitch(turn=4),
    ]
    assert run("refetch_change_report", feed, pitch_refetch=refetch) == [
        (1, 2, 1, "changed", "balls,events", "single", "double"),
        (1, 3, 1, "removed", None, None, None),
        (1, 4, 1, "added", None, None, None),
    ]


def test_leaders_require_502_plate_appearances_but_league_average_includes_all_batters(
    run,
):
    stat_lines = [
        make_stat_line("b", 2000, ab=502, h=251),
        make_stat_line("a", 2000, ab=502, h=251),
        make_stat_line("c", 2000, ab=501, h=0),
    ]
    stat_lines += [make_stat_line("d", 2000, ab=503, h=0)]
    assert run(
        "qualified_season_leaders",
        columns="position batter ops ops_plus",
        hist_batting=stat_lines,
    ) == [
        (1, "lahman:a", 1, 300),
        (2, "lahman:b", 1, 300),
        (3, "lahman:d", 0, -100),
    ]


def test_career_totals_accumulate_across_season_gaps_and_sources(run):
    tables = {
        "hist_batting": [
            make_stat_line("a", 2013, ab=2, h=1),
            make_stat_line("a", 2014, ab=1),
        ],
        "id_mapping": [(1, "a", "100")],
    }
    assert run(
        "career_progression",
        [make_pitch(events="home_run"), make_pitch(batter=None)],
        **tables,
    ) == [
        ("100", 2013, 1, 1, 0, 1, 1, None),
        ("100", 2014, 2, 1, 0, 0.667, 0, 1),
        ("100", 2019, 3, 2, 1, 1.75, 5, None),
    ]


def test_source_share_counts_null_batter_and_merged_rows_once(run):
    tables = {
        "hist_batting": [make_stat_line("a", 2000), make_stat_line("b", 2000)],
        "id_mapping": [(1, "a", "7"), (2, "b", "7")],
    }
    feed = [make_pitch(batter=batter) for batter in (1, 1, 2, None)]
    assert run("source_share", feed, **tables) == [
        ("lahman", 1, 4, 25),
        ("statcast", 3, 4, 75),
    ]


def test_source_coverage_flags_last_ten_rows_as_tail(run):
    stat_lines = [make_stat_line("a", season) for season in range(1990, 2000)] + [
        make_stat_line("b", 1990)
    ]
    assert run(
        "source_coverage",
        [make_pitch()],
        where="season NOT BETWEEN 1992 AND 1999",
        hist_batting=stat_lines,
    ) == [
        ("player", "lahman", 1990, 2, False),
        ("player", "lahman", 1991, 1, True),
        ("player", "statcast", 2019, 1, True),
        ("team", "lahman", 1990, 1, False),
        ("team", "lahman", 1991, 1, True),
        ("team", "statcast", 2019, 1, True),
    ]


def test_refresh_summary_date_range_spans_unplanned_months(run):
    manifest = (
        "path",
        "baseball",
        "20190819T050000Z",
        '{"source": {"window_end_date": "2019-08-18"}}',
    )
    feed = [make_pitch(day=f"2019-0{month}-01") for month in (1, 4, 5, 7)]
    assert run(
        "refresh_summary", feed, where="season >= 2018", run_manifests=[manifest]
    ) == [
        (2018, 12, 8, 4, date(2018, 1, 1), date(2018, 12, 31), 12),
        (2019, 6, 5, 1, date(2019, 2, 1), date(2019, 9, 16), 8),
    ]


def test_ingest_counts_exclude_pitches_outside_windows(run):
    feed = [
        make_pitch(day="2019-08-30"),
        make_pitch(day="2019-08-01", game_date="soon"),
        make_pitch(day="2019-09-01"),
    ]
    assert run("ingest_counts", feed, where="start_date >= DATE '2019-07-01'") == [
        (2019, "07", date(2019, 7, 1), date(2019, 7, 31), 0, 0, 2),
        (2019, "08", date(2019, 8, 1), date(2019, 8, 18), 2, 1, 2),
    ]


def test_decoding_fans_out_duplicate_keys_and_keeps_pitches_without_measurements(run):
    feed = [make_pitch(None, events="walk"), make_pitch(None, release_speed="80")]
    feed += [make_pitch(batter=None, player_name="Nobody", release_speed=None)]
    assert run("decode_detail", feed, "game_pk player_name event release_speed") == [
        (1, "Nobody", None, None),
        *[
            (None, "Made, Up", outcome, speed)
            for outcome in ("walk", None)
            for speed in (80, 90)
        ],
    ]


def test_preview_selects_first_ten_core_rows_with_null_keys_last(run):
    feed = [
        make_pitch(None),
        make_pitch(1, release_speed="80"),
        *(make_pitch(game) for game in range(1, 12)),
    ]
    assert run("detail_preview", feed, "game_pk") == [
        (game,) for game in (1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    ]


def test_sequence_gaps_are_reported_in_months_with_missing_rows(run):
    feed = [
        make_pitch(1, 1, 1),
        make_pitch(1, 1, 3),
        make_pitch(1, 2, 1, day="2019-05-01"),
        make_pitch(1, 5, 2, day="2019-05-01"),
    ]
    feed += [make_pitch(2, 1, 1), make_pitch(2, 3, 1, day="2019-05-01")]
    feed += [
        make_pitch(3, 1, 1),
        make_pitch(3, 1, 1),
        make_pitch(3, 2, 1),
        make_pitch(4, 2),
    ]
    assert run("incomplete_games", feed) == [
        (1, "2019-04", "2019-04", 0, 1),
        (1, "2019-05", "2019-05", 2, 1),
        (2, "2019-04", "2019-05", 1, 0),
        (4, "2019-04", "2019-04", 1, 0),
    ]


def test_team_code_retired_before_feed_starts_is_not_reported_missing(run):
    stat_lines = [
        make_stat_line("a", 2014, "OLD"),
        make_stat_line("a", 2015, "ODD"),
        make_stat_line("a", 1990),
        make_stat_line("a", 1990, None),
    ]
    assert run(
        "team_code_coverage",
        [make_pitch(), make_pitch(away_team="NEW")],
        hist_batting=stat_lines,
    ) == [
        ("AWY", 1990, 1990, 2019, 2019, "shared"),
        ("NEW", None, None, 2019, 2019, "feed_only"),
        ("ODD", 2015, 2015, None, None, "history_only"),
        ("OLD", 2014, 2014, None, None, "ended"),
    ]


def test_refresh_impact_includes_name_changes(run):
    feed = [
        make_pitch(day="2018-04-01"),
        make_pitch(2, day="2019-08-01", events="single"),
        make_pitch(3, day="2019-08-01", batter=2),
    ]
    refetch = [
        make_pitch(2, day="2019-08-01", events="field_error", player_name="New"),
        make_pitch(4, day="2019-09-01", batter=3),
    ]
    columns = "batter season change hits_change name_after"
    assert run(
        "refresh_impact",
        [*feed, make_pitch(5, batter=4)],
        columns,
        pitch_refetch=refetch,
    ) == [
        ("100", 2018, "renamed", 0, "New"),
        ("100", 2019, "changed", -1, "New"),
        ("2", 2019, "removed", 0, None),
        ("3", 2019, "added", 0, "Made, Up"),
    ]


def test_each_download_is_parsed_with_its_own_header(run):
    bodies = [
        '\ufeffgame_pk,player_name\r\n7.0,"Up, ""M"""\r\n8',
        "player_name,game_pk\nOther,9e0\n",
        None,
    ]
    downloads = [
        (download_id, april_date(1), body) for download_id, body in enumerate(bodies)
    ]
    assert run(
        "ingest_csv_downloads",
        columns="game_pk player_name month",
        pitch_downloads=downloads,
    ) == [
        (7, 'Up, "M"', "04"),
        (9, "Other", "04"),
    ]


def test_aging_curve_is_league_adjusted_and_uses_consecutive_seasons_only(run):
    stat_lines = [
        make_stat_line("a", 2000, ab=10, h=5),
        make_stat_line("a", 2001, ab=10, h=2),
        make_stat_line("a", 2002, ab=10, h=9),
    ]
    stat_lines += [
        make_stat_line("a", 2004, ab=9),
        make_stat_line("b", 2000, ab=10, h=1),
        make_stat_line("b", 2001, ab=10, h=4),
    ]
    people = [("a", "Made", "Up", 1980), ("b", "No", "Year", None)]
    assert run("aging_curve", hist_batting=stat_lines, hist_people=people) == [
        (21, 1, -0.6, -0.6),
        (22, 1, 0.2, -0.4),
    ]


def test_park_factor_is_null_without_outcome_in_road_games(run):
    feed = [
        make_pitch(events="single"),
        make_pitch(events="walk"),
        make_pitch(events="single", away_team=None),
    ]
    feed += [
        make_pitch(home_team="XXX", away_team="HOM", events=outcome)
        for outcome in ("single", *["strikeout"] * 3)
    ]
    assert run("park_factors", feed) == [
        ("AWY", 2019, 0, 2, None, None, None, None),
        ("HOM", 2019, 2, 4, 200, None, None, 0),
        ("XXX", 2019, 4, 0, None, None, None, None),
    ]


def test_reliability_is_null_for_zero_variance_rate(run):
    hits_by_player = {"a": (1, 2), "b": (2, 4), "c": (3, 3)}
    stat_lines = [
        make_stat_line(player, 2000 + offset, ab=10, h=hits[offset])
        for player, hits in hits_by_player.items()
        for offset in (0, 1)
    ]
    assert run(
        "rate_reliability", where="rate IN ('avg', 'hr_rate')", hist_batting=stat_lines
    ) == [
        ("lahman", "avg", 3, 0.5, 0.5),
        ("lahman", "hr_rate", 3, None, None),
    ]


def test_times_through_order_uses_dense_rank_and_compares_with_baselines(
    spark, tmp_path
):
    rows = [
        make_pitch(1, 1, events="strikeout"),
        make_pitch(1, 30, events="double"),
        make_pitch(1, 30, events="double"),
    ]
    rows += [
        make_pitch(1, 2, batter=900, events="walk"),
        make_pitch(1, 40, pitcher=901),
        make_pitch(1, 3, batter=None, events="walk"),
    ]
    batter_ops, pitcher_ops = 1 / 2 + 1, 2 / 3 + 1
    assert sorted_rows(
        QUERIES["times_through_order"](spark, write_sources(tmp_path, pitch_feed=rows))
    ) == [
        (
            2019,
            1,
            3,
            1,
            0,
            1,
            1,
            0.5,
            pytest.approx((2 * batter_ops + 1) / 3),
            pytest.approx(2 * pitcher_ops / 3),
        ),
        (2019, 2, 1, 1, 1, 0, 0, 3.0, batter_ops, pytest.approx(pitcher_ops)),
    ]


def test_spray_direction_is_classified_by_angle_from_home_plate(spark, tmp_path):
    coordinates = [
        (125, 200),
        (151, 100),
        (99, 100),
        (98, 100),
        (152, 100),
        (125, 210),
        (120, 210),
        (152, 100),
        (None, 100),
    ]
    rows = [
        make_pitch(1, n, bb_type="popup", hc_x=x, hc_y=y, events="single" * (n < 4))
        for n, (x, y) in enumerate(coordinates)
    ]
    result_df = QUERIES["spray_directions"](
        spark, write_sources(tmp_path, pitch_feed=rows + rows[:2])
    )
    assert sorted_rows(result_df, "field", "batted_balls", "hits", "share") == [
        ("center", 3, 3, 3 / 8),
        ("left", 2, 1, 2 / 8),
        ("right", 3, 0, 3 / 8),
    ]
