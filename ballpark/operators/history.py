"""Season totals for players, teams and managers from the history tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ballpark.functions.batting import safe_divide_sql, sum_columns
from ballpark.functions.text import display_name_sql
from ballpark.operators.batting import select_season_counts
from ballpark.operators.identity import with_batter_ids
from ballpark.operators.ranking import with_dense_rank
from ballpark.schemas import COUNTS, HISTORY_SOURCE

_MANAGER_COLUMNS = ("manager_id", "manager_name")
_MANAGER_COUNTS = ("teams_managed", "games", "wins", "losses")


class Seasons(NamedTuple):
    """An inclusive range of seasons from ``first`` to ``last``."""

    first: int = 1871
    last: int = 2014


def filter_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    return df.filter(f"yearid >= {seasons.first} AND yearid <= {seasons.last}")


def batting_lines(batting: DataFrame, seasons: Seasons = Seasons()) -> DataFrame:
    """Derive the ten counts for each history batting line in the season range. Null counts are filled with 0."""
    return (
        filter_seasons(batting, seasons)
        .fillna(0, ["ab", "h", "h2", "h3", "hr", "bb", "so", "hbp", "sh", "sf"])
        .selectExpr(
            "playerid",
            "smallint(yearid) AS season",
            "stint",
            "teamid AS team",
            "ab + bb + hbp + sf + sh AS plate_appearances",
            "ab AS at_bats",
            "h AS hits",
            "greatest(h - h2 - h3 - hr, 0) AS singles",
            "h2 AS doubles",
            "h3 AS triples",
            "hr AS home_runs",
            "bb AS walks",
            "so AS strikeouts",
            "sf AS sac_flies",
        )
    )


def people_names(people: DataFrame) -> DataFrame:
    """Return each person's display name, falling back to their ID."""
    return people.selectExpr(
        "playerid",
        f"{display_name_sql('namefirst', 'namelast', 'playerid')} AS player_name",
    )


def player_season_counts(lines: DataFrame) -> DataFrame:
    """Sum the ten counts across stints per history ID and season."""
    return lines.groupBy("playerid", "season").agg(*sum_columns(COUNTS))


def player_seasons(
    lines: DataFrame, people: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return player season counts with feed batter IDs. History IDs mapped to the same batter are not merged."""
    seasons = with_batter_ids(
        _with_player_name(player_season_counts(lines), people), crosswalk
    )
    return select_season_counts(
        seasons, ["playerid", "batter", "player_name"], HISTORY_SOURCE
    )


def team_seasons(lines: DataFrame) -> DataFrame:
    """Aggregate player batting lines into team season counts."""
    return select_season_counts(
        lines.groupBy("team", "season").agg(*sum_columns(COUNTS)),
        ["team"],
        HISTORY_SOURCE,
    )


def manager_seasons(
    managers: DataFrame, people: DataFrame, seasons: Seasons = Seasons()
) -> DataFrame:
    """Return each manager's win-loss record per season, summed across stints."""
    records = (
        filter_seasons(managers, seasons)
        .withColumnsRenamed({"g": "games", "w": "wins", "l": "losses"})
        .groupBy("playerid", "yearid")
        .agg(
            expr("count(DISTINCT teamid) AS teams_managed"),
            *sum_columns(("games", "wins", "losses")),
        )
    )
    return _with_player_name(records, people).selectExpr(
        "playerid AS manager_id",
        "player_name AS manager_name",
        "smallint(yearid) AS season",
        *_win_record_exprs(),
        f"'{HISTORY_SOURCE}' AS source_system",
    )


def manager_careers(seasons: DataFrame) -> DataFrame:
    """Return manager career records, sorted by wins descending. A team is counted once per season managed."""
    totals = seasons.groupBy(*_MANAGER_COLUMNS).agg(
        expr("count(DISTINCT season) AS seasons"), *sum_columns(_MANAGER_COUNTS)
    )
    return (
        with_dense_rank(totals, "wins", "career_wins_rank")
        .orderBy(desc("wins"), desc("games"), "manager_id")
        .selectExpr(
            *_MANAGER_COLUMNS,
            "seasons",
            *_win_record_exprs("career_"),
            "career_wins_rank",
            f"'{HISTORY_SOURCE}' AS source_system",
        )
    )


def _win_record_exprs(prefix: str = "") -> list[str]:
    return [
        *(f"{column} AS {prefix}{column}" for column in _MANAGER_COUNTS),
        f"wins - losses AS {prefix}games_above_500",
        f"{safe_divide_sql('wins', 'games')} AS {prefix}win_pct",
    ]


def _with_player_name(totals: DataFrame, people: DataFrame) -> DataFrame:
    joined_df = totals.join(people_names(people), "playerid", "left")
    return joined_df.withColumn("player_name", expr("coalesce(player_name, playerid)"))
