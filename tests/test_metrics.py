"""Tests for batting metrics, historical data, the ID crosswalk and season merging, on small hand-checkable cases."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from ballpark import Sources
from ballpark.analytics import reports
from ballpark.errors import (
    DimensionOverflowError,
    InvalidOptionsError,
    MissingColumnsError,
)
from ballpark.functions.batting import build_rate_exprs
from ballpark.functions.text import normalize_name_sql
from ballpark.operators import batting, history, identity
from ballpark.operators.normalize import normalize
from ballpark.operators.players import player_dimension
from ballpark.operators.reconcile import PREFER_FEED, PREFER_HISTORY, merge_seasons
from ballpark.operators.star import StarSchema
from ballpark.queries.catalog import QUERIES
from ballpark.schemas import COUNTS, RATES
from ballpark.sources.landed import conform_crosswalk
from tests.support import (
    run_sql_definition,
    edit_distance,
    make_df,
    make_landed_df,
    make_pitch,
    read_source,
    sorted_rows,
    settings,
    write_sources,
)


def make_csv_sources(spark, folder, **csv_by_table) -> Sources:
    for table, csv_text in csv_by_table.items():
        (folder / f"{table}.csv").write_text(csv_text)
    return Sources(
        spark, {table: str(folder / f"{table}.csv") for table in csv_by_table}
    )


def test_computes_all_batting_rates(spark):
    rows = [
        make_pitch(turn=at_bat, events=event)
        for at_bat, event in enumerate(["single", "double", "walk", "home_run"])
    ]
    batting_line = batting.with_rates(
        batting.feed_team_seasons(normalize(make_landed_df(spark, rows)))
    ).first()
    assert [batting_line[column] for column in COUNTS] == [4, 3, 3, 1, 1, 0, 1, 1, 0, 0]
    expected = [1, 1, 7 / 3, 10 / 3, 1 / 4, 0, 0, 4 / 3, 2 / 3, 1 / 4, 1 / 4, 1, 1, 7]
    assert [batting_line[column] for column in RATES] == pytest.approx(expected)


def test_rates_handle_zero_inconsistent_and_large_counts(spark):
    zero_counts = dict.fromkeys(COUNTS, 0)
    inconsistent_counts = {
        **zero_counts,
        "plate_appearances": 1,
        "at_bats": 1,
        "hits": 1,
        "strikeouts": 5,
    }
    large_counts = {**zero_counts, "at_bats": 10**13, "hits": 10**12, "singles": 10**12}
    counts_df = make_df(
        spark,
        [zero_counts, inconsistent_counts, large_counts],
        **dict.fromkeys(COUNTS, "bigint"),
    )
    zero_row, inconsistent_row, large_row = counts_df.selectExpr(
        *build_rate_exprs()
    ).collect()
    assert zero_row.asDict() == {**dict.fromkeys(RATES, 0.0), "contact_rate": 1.0}
    assert (inconsistent_row.babip, inconsistent_row.contact_rate) == (0.0, 0.0)
    assert large_row.runs_created == pytest.approx(1e11)


def test_plate_appearance_and_at_bat_counting_rules(spark):
    rows = [
        make_pitch(turn=1),
        *[make_pitch(turn=2, events="single")] * 2,
        make_pitch(turn=3, events="new"),
        make_pitch(batter=None, events="single"),
    ]
    counts_df = batting.count_by_season(
        normalize(make_landed_df(spark, rows)), "batter"
    )
    assert sorted_rows(counts_df, "batter", "plate_appearances", "at_bats", "hits") == [
        (100, 3, 3, 2),
        (None, 0, 1, 1),
    ]


def test_player_name_comes_from_latest_pitch_with_null_dates_sorted_last(spark):
    rows = [
        make_pitch(batter=1, day="2019-04-02", player_name="New"),
        make_pitch(batter=1, day="2019-04-01", game=9, player_name="Old"),
        make_pitch(batter=2, day="2015-04-01", game_date=None, player_name=None),
        make_pitch(batter=2, day="2019-04-01", player_name="Dated"),
    ]
    assert sorted_rows(
        player_dimension(normalize(make_landed_df(spark, rows))),
        "batter",
        "player_name",
    ) == [(1, "New"), (2, None)]


def test_dimension_overflows_above_127_values(spark):
    pitches = normalize(
        make_landed_df(
            spark, [make_pitch(turn=i, pitch_type=f"T{i:03}") for i in range(128)]
        )
    )
    core_df = StarSchema.of(pitches.filter("at_bat_number > 0")).core
    assert sorted_rows(core_df, "at_bat_number", "pitch_type_code")[-1] == (127, 127)
    with pytest.raises(DimensionOverflowError, match="pitch_types"):
        StarSchema.of(pitches)


def test_reads_history_csvs_with_standard_headers(spark, tmp_path):
    sources = make_csv_sources(
        spark,
        tmp_path,
        hist_batting="playerID,yearID,teamID,AB,H,2B,3B,HR,BB,SO\na,2014,X,10,5,1,0,1,2,\nb,2014,X,4,1,2,0,0,0,1\n",
        hist_people="playerID,nameFirst,nameLast\na, Made ,Up\n",
        id_mapping="playerID,key_mlbam,mlbam_id\na,9,111.0\na,9,222\nb,9,\nb,9,333\n",
    )
    lines_df = history.batting_lines(sources.batting)
    seasons_df = history.player_seasons(lines_df, sources.people, sources.crosswalk)
    assert sorted_rows(
        seasons_df, "batter", "player_name", "plate_appearances", "singles"
    ) == [("111", "Made Up", 12, 3), ("lahman:b", "b", 4, 0)]
    assert sorted_rows(identity.crosswalk_coverage(sources.crosswalk, lines_df)) == [
        (4, 2, 1, 2, 1, 1)
    ]
    assert sorted_rows(
        identity.crosswalk_coverage(sources.crosswalk, lines_df.filter("season < 2000"))
    ) == [(0,) * 6]
    unmapped_df = history.player_seasons(
        lines_df, sources.people, Sources(spark, {}).crosswalk
    )
    assert sorted_rows(unmapped_df, "batter") == [("lahman:a",), ("lahman:b",)]


@pytest.mark.parametrize(
    ("table", "reader", "header", "named"),
    [
        ("hist_batting", "batting", "playerid,yearid,teamid,ab,h,h3,hr,bb", "h2, so"),
        ("hist_managers", "managers", "playerid,yearid,g,w", "teamid, l"),
        ("hist_people", "people", "playerid,namefirst", "namelast"),
        ("id_mapping", "crosswalk", "batter", "playerid"),
        (
            "id_mapping",
            "crosswalk",
            "playerid,other",
            "batter, mlbam_id, mlbamid, key_mlbam",
        ),
    ],
)
def test_error_lists_missing_columns(spark, tmp_path, table, reader, header, named):
    with pytest.raises(MissingColumnsError, match=f"{table}.* {named}$"):
        getattr(make_csv_sources(spark, tmp_path, **{table: header + "\n"}), reader)


def test_crosswalk_preserves_line_order_across_input_splits(spark, tmp_path):
    csv_text = "playerid,batter\n" + "".join(
        f"p{line % 700},{line}\n" for line in range(3_000)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        resolved_df = identity.resolve_crosswalk(
            make_csv_sources(spark, tmp_path, id_mapping=csv_text).crosswalk
        )
        assert [
            row[1] for row in sorted_rows(resolved_df, "line_no", "mapped_batter")
        ] == [str(line) for line in range(700)]


def test_crosswalk_converts_double_targets_to_string_ids(spark):
    crosswalk_df = make_df(
        spark,
        [(1, "a", 7000000061.0), (2, "b", float("nan"))],
        line_no="int",
        playerid="string",
        batter="double",
    )
    assert sorted_rows(conform_crosswalk(crosswalk_df), "target") == [
        ("7000000061",),
        (None,),
    ]


def test_merge_policy_resolves_overlapping_seasons(spark):
    schema = {
        "batter": "string",
        "season": "smallint",
        "hits": "bigint",
        "source_system": "string",
    }
    feed_df = make_df(
        spark, [("100", 2015, 10, "statcast"), ("100", 2015, 99, "elsewhere")], **schema
    )
    history_df = make_df(spark, [("100", 2015, 9, "lahman")], **schema)
    assert sorted_rows(
        merge_seasons(feed_df, history_df, "batter", PREFER_FEED), "hits"
    ) == [(10,)]
    assert sorted_rows(
        merge_seasons(feed_df, history_df, "batter", PREFER_HISTORY), "hits"
    ) == [(9,)]
    with pytest.raises(InvalidOptionsError):
        merge_seasons(feed_df, history_df, "batter", "newest")


@pytest.mark.parametrize(
    ("feed", "hits"), [([], [(1,), (2,)]), ([make_pitch()], [(1,)])]
)
def test_ids_mapped_to_same_batter_are_deduplicated_only_with_nonempty_feed(
    spark, tmp_path, feed, hits
):
    batting_rows = [
        {"playerid": "a", "yearid": 2000, "h": 1},
        {"playerid": "b", "yearid": 2000, "h": 2},
    ]
    folder = write_sources(
        tmp_path,
        pitch_feed=feed,
        hist_batting=batting_rows,
        id_mapping=[(1, "a", "7"), (2, "b", "7")],
    )
    assert (
        sorted_rows(
            QUERIES["player_season_metrics"](spark, folder).filter("batter = '7'"),
            "hits",
        )
        == hits
    )


def test_careers_are_ranked_and_include_source_lineage(spark):
    seasons = [
        ("mixed", 2014, 5, 1, "lahman"),
        ("mixed", 2015, 5, 0, "statcast"),
        ("old", 1990, 10, 2, "lahman"),
        ("blank", 1990, 11, 0, None),
    ]
    schema = {
        "batter": "string",
        "season": "smallint",
        "hits": "bigint",
        "home_runs": "bigint",
        "source_system": "string",
    }
    seasons_df = make_df(
        spark, seasons, **{**schema, **dict.fromkeys(COUNTS, "bigint")}
    )
    careers = (
        batting.aggregate_careers(seasons_df, ["batter"])
        .select("batter", "career_hits_rank", "source_system")
        .collect()
    )
    assert list(map(tuple, careers)) == [
        ("blank", 1, "unknown"),
        ("old", 2, "lahman"),
        ("mixed", 2, "mixed"),
    ]
    assert set(
        sorted_rows(
            batting.aggregate_careers(seasons_df.drop("source_system"), ["batter"]),
            "source_system",
        )
    ) == {("unknown",)}


def test_aggregates_manager_seasons_and_careers(spark, tmp_path):
    stints = [
        ("a", 2014, "X", 100, 60, 40),
        ("a", 2014, "Y", 63, 30, 32),
        ("a", 2013, "X", 1, 1, 0),
        ("b", 2014, None, None, None, None),
    ]
    sources = Sources.in_folder(spark, write_sources(tmp_path, hist_managers=stints))
    seasons_df = history.manager_seasons(sources.managers, sources.people)
    assert sorted_rows(
        seasons_df.filter("season = 2014"),
        "manager_name",
        "teams_managed",
        "games_above_500",
        "win_pct",
    ) == [
        ("a", 2, 18, 90 / 163),
        ("b", 0, 0, 0.0),
    ]
    assert sorted_rows(
        history.manager_careers(seasons_df), "career_wins_rank", "career_teams_managed"
    ) == [(1, 3), (2, 0)]


def test_reports_accept_column_aliases_and_select_available_columns(spark):
    teams_df = make_df(
        spark,
        [("A", 2019, 0.7), ("B", 2019, 0.8), ("A", 2010, 0.9)],
        team_abbrev="string",
        game_year="int",
        ops="double",
    )
    assert sorted_rows(reports.team_leaders(teams_df)) == [
        (1, "B", 2019, 0.8),
        (2, "A", 2019, 0.7),
    ]
    assert sorted_rows(reports.get_team_history(teams_df, "A")) == [
        (1, "A", 2010, 0.9),
        (2, "A", 2019, 0.7),
    ]
    assert reports.get_team_history(teams_df, "a").isEmpty()
    with pytest.raises(MissingColumnsError):
        reports.team_leaders(teams_df.drop("team_abbrev"))


def normalize_name(name: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", name).lower()
        if "a" <= char <= "z"
    )


def test_name_normalization_matches_unicodedata_for_every_character(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    result = make_df(spark, [(all_chars,)], name="string").selectExpr(
        normalize_name_sql("name")
    )
    assert sorted_rows(result) == [(normalize_name(all_chars),)]


def test_mapping_suggestions_match_brute_force_edit_distance(spark, data_dir):
    id_mapping = {
        player_id: target
        for player_id, target, _ in sorted_rows(
            run_sql_definition(data_dir, "resolve_id_mapping")
        )
        if target
    }
    recent_player_ids = {
        row["playerid"]
        for row in read_source(data_dir, "hist_batting")
        if row["yearid"] >= 2014
    }
    unmapped_players = {
        person["playerid"]: normalize_name(
            f"{person['namefirst'] or ''}{person['namelast'] or ''}"
        )
        for person in read_source(data_dir, "hist_people")
        if person["playerid"] in recent_player_ids
        and person["playerid"] not in id_mapping
    }
    unmapped_batters = {
        batter: normalize_name("".join(reversed(name.split(",", 1))))
        for batter, name, _ in sorted_rows(
            run_sql_definition(data_dir, "player_dimension")
        )
        if name and batter is not None and str(batter) not in id_mapping.values()
    }
    candidate_pairs = (
        (player_id, batter, edit_distance(player_name, batter_name))
        for player_id, player_name in unmapped_players.items()
        for batter, batter_name in unmapped_batters.items()
        if player_name and batter_name
    )
    expected = sorted(pair for pair in candidate_pairs if pair[2] <= 2)
    assert (
        expected
        and sorted_rows(QUERIES["mapping_suggestions"](spark, data_dir)) == expected
    )


def test_teammate_distances_match_breadth_first_search(spark, data_dir):
    career_hits, rosters = Counter(), defaultdict(set)
    batting_lines = run_sql_definition(data_dir, "hist_batting_lines")
    for player, season, team, hits in sorted_rows(
        batting_lines, "playerid", "season", "team", "hits"
    ):
        career_hits[player] += hits
        if team is not None:
            rosters[team, season].add(player)
    root = min(career_hits, key=lambda player: (-career_hits[player], player))
    distances, frontier, depth = {}, {root}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            player
            for roster in rosters.values()
            if roster & frontier
            for player in roster
        } - distances.keys()
        depth += 1
    assert sorted_rows(QUERIES["teammate_distance"](spark, data_dir)) == [
        (player, root, distances.get(player)) for player in sorted(career_hits)
    ]
