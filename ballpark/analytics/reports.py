"""Leaderboards, trends and coverage over season tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr, lit

from ballpark.errors import MissingColumnsError
from ballpark.functions.batting import (
    RATE_FORMULAS,
    SLASH_LINE_COLUMNS,
    build_rate_exprs,
    sum_columns,
)
from ballpark.operators.ranking import top_per_key
from ballpark.schemas import COUNTS
from ballpark.sources.scratch import checkpoint

# Accepted names for a season table's season and team columns, in priority order.
COLUMN_ALIASES = {
    "season": ("season", "game_year"),
    "team": ("team_name", "team", "team_abbrev", "home_team"),
}

# 3.1 plate appearances per game over a 162-game season.
QUALIFYING_APPEARANCES = 502

_REPORT_COLUMNS = ("season", "plate_appearances", *SLASH_LINE_COLUMNS)


def get_top_players(player_seasons: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top players by OPS in the latest season, with no plate appearance minimum."""
    return _get_latest_season_leaders(
        _resolve_column_aliases(player_seasons, "season"),
        ["batter", "player_name"],
        limit,
    )


def team_leaders(team_seasons: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top teams by OPS in the latest season."""
    return _get_latest_season_leaders(
        _resolve_column_aliases(team_seasons, "season", "team"), ["team"], limit
    )


def get_team_history(team_seasons: DataFrame, team: str, limit: int = 10) -> DataFrame:
    """Return a team's most recent seasons, numbered in chronological order."""
    seasons = _resolve_column_aliases(team_seasons, "season", "team")
    recent_seasons = (
        seasons.filter(col("team") == team).orderBy(desc("season")).limit(limit)
    )
    output_columns = _get_existing_columns(
        seasons, ["team", *_REPORT_COLUMNS, "source_system"]
    )
    return recent_seasons.selectExpr(
        "row_number() OVER (PARTITION BY team ORDER BY season) AS position",
        *output_columns,
    )


def compute_league_trend(team_seasons: DataFrame, limit: int = 3) -> DataFrame:
    """Compute the unweighted mean team OPS for each of the most recent seasons, oldest first."""
    seasons = _resolve_column_aliases(team_seasons, "season").filter(
        "season IS NOT NULL"
    )
    season_means = seasons.groupBy("season").agg(
        expr("avg(ops) AS league_avg_team_ops")
    )
    return season_means.orderBy(desc("season")).limit(limit).orderBy("season")


def source_share(seasons: DataFrame) -> DataFrame:
    """Compute each source system's row count and percentage of the total in a season table."""
    source_counts = seasons.groupBy("source_system").agg(expr("count(*) AS rows"))
    # The unpartitioned window is safe because there is only one row per source.
    return source_counts.selectExpr("*", "sum(rows) OVER () AS total").selectExpr(
        "*", "100D * rows / total AS percent"
    )


def source_coverage(tail: int = 10, **season_tables: DataFrame) -> DataFrame:
    """Count rows per table, source and season. ``in_tail`` flags the latest ``tail`` entries for each table."""
    labelled_dfs = (
        _resolve_column_aliases(df, "season").select(
            lit(entity).alias("entity"), "source_system", "season"
        )
        for entity, df in season_tables.items()
    )
    recency_rank_sql = "row_number() OVER (PARTITION BY entity ORDER BY season DESC, source_system DESC)"
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("entity", "source_system", "season")
        .agg(expr("count(*) AS rows"))
        .selectExpr("*", f"{recency_rank_sql} <= {tail} AS in_tail")
    )


def get_qualified_leaders(
    player_seasons: DataFrame,
    limit: int = 10,
    min_appearances: int = QUALIFYING_APPEARANCES,
) -> DataFrame:
    """Return each season's top qualified batters by OPS, with ``ops_plus`` (100 is that season's league average)."""
    output_columns = ("batter", "player_name", "plate_appearances", "ops")
    seasons = checkpoint(
        player_seasons.select(
            "season",
            "batter",
            "player_name",
            *COUNTS,
            *SLASH_LINE_COLUMNS,
            "source_system",
        )
    )
    # Safe to broadcast: one row per season, regardless of the number of players.
    league_rates = (
        seasons.groupBy("season")
        .agg(*sum_columns(COUNTS))
        .selectExpr("season", *build_rate_exprs(["obp", "slg"], "league_"))
    )
    qualified_seasons = seasons.filter(f"plate_appearances >= {min_appearances}")
    return (
        top_per_key(
            qualified_seasons, ["season"], ["ops DESC", "batter NULLS LAST"], limit
        )
        .join(broadcast(league_rates), "season")
        .selectExpr(
            "season",
            "position",
            *output_columns,
            "IF(league_obp > 0 AND league_slg > 0, 100 * (obp / league_obp + slg / league_slg - 1), NULL) AS ops_plus",
            "source_system",
        )
    )


def career_progression(player_seasons: DataFrame) -> DataFrame:
    """Compute running career totals per batter and season, with the previous calendar season's OPS."""
    career_window = "OVER (PARTITION BY batter ORDER BY season)"
    running_totals = player_seasons.filter("batter IS NOT NULL").selectExpr(
        "batter",
        "season",
        "ops",
        f"dense_rank() {career_window} AS career_year",
        f"IF(lag(season) {career_window} = season - 1, lag(ops) {career_window}, NULL) AS previous_ops",
        *(f"sum({column}) {career_window} AS {column}" for column in COUNTS),
    )
    return running_totals.selectExpr(
        "batter",
        "season",
        "career_year",
        "hits AS hits_to_date",
        "home_runs AS home_runs_to_date",
        f"{RATE_FORMULAS['ops']} AS ops_to_date",
        "ops",
        "previous_ops",
    )


def _get_latest_season_leaders(
    seasons: DataFrame, label_columns: Sequence[str], limit: int
) -> DataFrame:
    # Sorting by season first finds the latest season and its leaders in one pass; the windows run on at most ``limit`` rows.
    label_columns = _get_existing_columns(seasons, label_columns)
    top_rows = seasons.orderBy(
        desc("season"), desc("ops"), *map(asc_nulls_last, label_columns)
    ).limit(limit)
    order_by_sql = ", ".join(
        [
            "season DESC",
            "ops DESC",
            *(f"{column} NULLS LAST" for column in label_columns),
        ]
    )
    return (
        top_rows.selectExpr(
            "*",
            f"row_number() OVER (ORDER BY {order_by_sql}) AS position",
            "max(season) OVER () AS latest",
        )
        .filter("season = latest")
        .select(
            "position", *label_columns, *_get_existing_columns(seasons, _REPORT_COLUMNS)
        )
    )


def _resolve_column_aliases(df: DataFrame, *columns: str) -> DataFrame:
    """Populate each of ``columns`` from the first of its aliases present in the DataFrame."""
    for column in columns:
        existing_aliases = _get_existing_columns(df, COLUMN_ALIASES[column])
        if not existing_aliases:
            raise MissingColumnsError(
                f"The table needs one of the columns: {', '.join(COLUMN_ALIASES[column])}"
            )
        df = df.withColumn(column, expr(existing_aliases[0]))
    return df


def _get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in df.columns]
