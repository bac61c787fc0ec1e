"""Streaming job definitions. Results are independent of micro-batch boundaries and row arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.analytics.appearances import aggregate_pitches_by_plate_appearance
from ballpark.functions.batting import (
    BOX_SCORE_COLUMNS,
    OUTCOME_COUNT_COLUMNS,
    count_outcomes,
    outcome_predicate_sql,
    build_rate_exprs,
    sum_columns,
)
from ballpark.operators.normalize import normalize
from ballpark.operators.players import player_dimension
from ballpark.schemas import (
    APPEARANCE_KEY,
    COUNTS,
    DIMENSIONS,
    PITCHES,
    RATES,
    Schema,
    select_fields,
)
from ballpark.streaming.runner import AppendJob, StreamJob, UpsertJob
from ballpark.streaming.state import deduplicate_stream
from ballpark.streaming.versions import KEPT, WITHDRAWN

LATE_AFTER_DAYS = 7
TRAILER_MONTHS = 1

_TEAM_TOTALS_SCHEMA: Schema = {
    **dict.fromkeys(("pitches", *OUTCOME_COUNT_COLUMNS), "bigint"),
    "ops": "double",
}


def _deduplicate_pitches(landed: DataFrame) -> DataFrame:
    return deduplicate_stream(normalize(landed))


def _latest_player_attributes(landed: DataFrame) -> DataFrame:
    return player_dimension(normalize(landed))


def _aggregate_player_seasons(landed: DataFrame) -> DataFrame:
    """Aggregate batting stats by batter and season.

    Each plate appearance is counted once, when its first pitch arrives. Outcomes are not deduplicated.
    """
    pitches = normalize(landed)
    plate_appearances = deduplicate_stream(
        pitches.select("batter", "season", *APPEARANCE_KEY)
    )
    outcomes = pitches.filter("events IS NOT NULL").select("batter", "season", "events")
    return (
        plate_appearances.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("batter", "season")
        .agg(
            expr("count(game_pk, at_bat_number, batter) AS plate_appearances"),
            *count_outcomes(),
        )
        .selectExpr("string(batter) AS batter", "season", *COUNTS, *build_rate_exprs())
    )


def _aggregate_team_weeks(landed: DataFrame) -> DataFrame:
    return (
        normalize(landed)
        .filter("game_date IS NOT NULL")
        .groupBy(
            expr("batting_team AS team"), expr("trunc(game_date, 'week') AS week_start")
        )
        .agg(expr("count(*) AS pitches"), *count_outcomes())
        .selectExpr("*", *build_rate_exprs(["ops"]))
    )


def _aggregate_arrivals(landed: DataFrame) -> DataFrame:
    return (
        normalize(landed, keep=["fetched_at", "window_start"])
        .selectExpr(
            "date(fetched_at) AS arrival_date",
            "datediff(arrival_date, game_date) AS delay",
            f"window_start < add_months(trunc(arrival_date, 'month'), -{TRAILER_MONTHS}) AS beyond_trailer",
        )
        .groupBy("arrival_date")
        .agg(
            expr("count(*) AS rows_landed"),
            expr("count_if(delay IS NULL) AS undated_rows"),
            expr(f"count_if(delay > {LATE_AFTER_DAYS}) AS late_rows"),
            expr("count_if(beyond_trailer) AS beyond_trailer_rows"),
            expr("max(delay) AS max_delay_days"),
        )
    )


def _normalize_with_fetch_time(landed: DataFrame) -> DataFrame:
    return normalize(landed, keep=["fetched_at"])


def _apply_revisions_to_totals(revised: DataFrame, totals: DataFrame) -> DataFrame:
    """Update team season totals by adding the counts of new versions and subtracting those of retracted ones."""
    delta_exprs = (
        f"IF({outcome_predicate_sql(column)}, effect, 0) AS {column}"
        for column in OUTCOME_COUNT_COLUMNS
    )
    return (
        revised.filter(f"effect <> {KEPT}")
        .selectExpr("batting_team AS team", "season", "effect AS pitches", *delta_exprs)
        .unionByName(totals.drop("ops"))
        .groupBy("team", "season")
        .agg(*sum_columns(("pitches", *OUTCOME_COUNT_COLUMNS)))
        .selectExpr("*", *build_rate_exprs(["ops"]))
    )


def _format_team_stats(tallies: DataFrame) -> DataFrame:
    """Drop internal count columns and exclude teams whose pitches were all retracted by corrections."""
    return tallies.filter("pitches > 0").drop(
        *(column for column in OUTCOME_COUNT_COLUMNS if column not in BOX_SCORE_COLUMNS)
    )


def _recompute_plate_appearances(revised: DataFrame, _: DataFrame) -> DataFrame:
    return aggregate_pitches_by_plate_appearance(
        revised.filter(f"effect <> {WITHDRAWN}"), ["batter"]
    )


DETAIL = AppendJob(normalize)
DISTINCT_PITCHES = AppendJob(_deduplicate_pitches)
PLAYERS = UpsertJob(
    _latest_player_attributes,
    {"batter": "bigint"},
    select_fields(DIMENSIONS["players"], ["player_name", "stand"]),
)
PLAYER_SEASONS = UpsertJob(
    _aggregate_player_seasons,
    key={"batter": "string", "season": "smallint"},
    values={**dict.fromkeys(COUNTS, "bigint"), **dict.fromkeys(RATES, "double")},
)
TEAM_WEEKS = UpsertJob(
    _aggregate_team_weeks,
    {"team": "string", "week_start": "date"},
    _TEAM_TOTALS_SCHEMA,
    present=_format_team_stats,
)
TEAM_SEASONS = UpsertJob(
    _normalize_with_fetch_time,
    {"team": "string", "season": "smallint"},
    _TEAM_TOTALS_SCHEMA,
    revises=("batting_team", "season", "events"),
    settle=_apply_revisions_to_totals,
    present=_format_team_stats,
)
PLATE_APPEARANCES = UpsertJob(
    _normalize_with_fetch_time,
    key=select_fields(PITCHES, APPEARANCE_KEY),
    values={
        "batter": "bigint",
        "pitches": "bigint",
        "outcome": "string",
        "pitch_sequence": "string",
        "is_complete": "boolean",
    },
    revises=("batter", "pitch_type", "events"),
    settle=_recompute_plate_appearances,
)
ARRIVALS = UpsertJob(
    _aggregate_arrivals,
    key={"arrival_date": "date"},
    values={
        **dict.fromkeys(
            ("rows_landed", "undated_rows", "late_rows", "beyond_trailer_rows"),
            "bigint",
        ),
        "max_delay_days": "int",
    },
)

JOBS: dict[str, StreamJob] = {
    "detail": DETAIL,
    "distinct-pitches": DISTINCT_PITCHES,
    "players": PLAYERS,
    "player-seasons": PLAYER_SEASONS,
    "team-weeks": TEAM_WEEKS,
    "team-seasons": TEAM_SEASONS,
    "plate-appearances": PLATE_APPEARANCES,
    "arrivals": ARRIVALS,
}
