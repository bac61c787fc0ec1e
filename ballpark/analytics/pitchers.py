"""Pitcher analytics: opponent batting stats, pitch mix, pitch sequencing and workload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.functions.batting import (
    OUTCOME_COUNT_COLUMNS,
    count_outcomes,
    build_rate_exprs,
    sum_columns,
)
from ballpark.schemas import COUNTS


def pitcher_seasons(pitches: DataFrame) -> DataFrame:
    """Compute opponent batting stats per pitcher and season."""
    plate_appearances = (
        pitches.filter("pitcher IS NOT NULL")
        .groupBy("pitcher", "season", "game_pk", "at_bat_number")
        .agg(expr("count(*) AS pitches"), *count_outcomes())
    )
    # Pre-aggregating by plate appearance leaves one distinct count; two would make Spark expand each pitch to three rows.
    return (
        plate_appearances.groupBy("pitcher", "season")
        .agg(
            expr("count(DISTINCT game_pk) AS games"),
            expr("count(game_pk, at_bat_number) AS plate_appearances"),
            *sum_columns(("pitches", *OUTCOME_COUNT_COLUMNS)),
        )
        .selectExpr(
            "pitcher", "season", "pitches", "games", *COUNTS, *build_rate_exprs()
        )
    )


def compute_pitch_arsenal(pitches: DataFrame) -> DataFrame:
    """Compute usage share, speed, spin and movement per pitcher, season and pitch type."""
    metric_exprs = {
        "avg_speed": "avg(release_speed)",
        "avg_spin": "avg(release_spin_rate)",
        "avg_pfx_x": "avg(pfx_x)",
        "avg_pfx_z": "avg(pfx_z)",
        "max_speed": "max(release_speed)",
    }
    usage_share_expr = (
        "pitches / sum(pitches) OVER (PARTITION BY pitcher, season) AS usage_share"
    )
    return (
        pitches.filter("pitcher IS NOT NULL AND pitch_type IS NOT NULL")
        .groupBy("pitcher", "season", "pitch_type")
        .agg(
            expr("count(*) AS pitches"),
            *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        )
        .selectExpr(
            "pitcher",
            "season",
            "pitch_type",
            "pitches",
            usage_share_expr,
            *metric_exprs,
        )
    )


def transitions(deduped_pitches: DataFrame) -> DataFrame:
    """Compute pitch type transition frequencies per pitcher. Expects input deduplicated by pitch key.

    Only consecutive pitches count, so a transition never spans a missing pitch or one with a null type.
    """
    appearance_window = (
        "OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number)"
    )
    return (
        deduped_pitches.filter("pitcher IS NOT NULL AND pitch_type IS NOT NULL")
        .selectExpr(
            "pitcher",
            "pitch_type AS from_type",
            f"lead(pitch_type) {appearance_window} AS to_type",
            f"lead(pitch_number) {appearance_window} = pitch_number + 1 AND lead(pitcher) {appearance_window} = pitcher AS follows",
        )
        .filter("follows")
        .groupBy("pitcher", "from_type", "to_type")
        .agg(expr("count(*) AS transitions"))
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY pitcher, from_type) AS share",
        )
    )


def compute_pitcher_workload(deduped_pitches: DataFrame) -> DataFrame:
    """Compute each pitcher's daily pitch count, preceding rest days, and rolling 7- and 28-day pitch totals."""
    window_spec = "PARTITION BY pitcher ORDER BY day"
    return (
        deduped_pitches.filter("pitcher IS NOT NULL AND game_date IS NOT NULL")
        .groupBy("pitcher", "game_date")
        .agg(expr("count(*) AS pitches"), expr("unix_date(game_date) AS day"))
        .selectExpr(
            "pitcher",
            "game_date",
            "pitches",
            f"day - lag(day) OVER ({window_spec}) - 1 AS rest_days",
            *(
                f"sum(pitches) OVER ({window_spec} RANGE {days - 1} PRECEDING) AS pitches_{days}d"
                for days in (7, 28)
            ),
        )
    )
