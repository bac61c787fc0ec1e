"""Build the player dimension: each batter's name and stance as of their latest pitch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from ballpark.operators.joins import null_safe_join
from ballpark.operators.normalize import normalize
from ballpark.sources.scratch import checkpoint_with_metrics

_LABEL_COLUMNS = ("player_name", "stand")

# Pitches are ordered chronologically by these columns, then by position within the game. Nulls sort
# last in each column, so an undated pitch counts as the latest. The label columns break ties.
_GAME_COLUMNS = ("game_date", "season", "month", "game_pk")
_PITCH_ORDER_SQL = "coalesce(at_bat_number, 32768) * 512 + coalesce(pitch_number, 128)"


def player_dimension(pitches: DataFrame) -> DataFrame:
    """Return each batter's name and stance from their latest pitch, even if null. Supports streaming input."""
    return _latest_game_per_batter(
        _last_pitch_per_game(pitches, _LABEL_COLUMNS)
    ).select("batter", *_LABEL_COLUMNS)


def update_player_dimension(
    new_pitches: DataFrame, retained_pitches: DataFrame, previous_players: DataFrame
) -> DataFrame:
    """Rebuild the dimension from new and retained pitches; retained ones take their labels from ``previous_players``."""
    retained_games = null_safe_join(
        _latest_game_per_batter(_last_pitch_per_game(retained_pitches, ())),
        previous_players,
        ["batter"],
        "left",
    )
    return _latest_game_per_batter(
        _last_pitch_per_game(new_pitches, _LABEL_COLUMNS).unionByName(retained_games)
    ).select("batter", *_LABEL_COLUMNS)


def with_missing_names(small_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Fill null names in a small DataFrame, such as a leaderboard, with the latest feed name. Aggregates only its batters."""
    small_df, metrics = checkpoint_with_metrics(
        small_df, batters="collect_set(try_cast(batter AS bigint))"
    )
    pitches = normalize(raw).filter(
        col("batter").isin(metrics["batters"]) | col("batter").isNull()
    )
    names = player_dimension(pitches).selectExpr(
        "string(batter) AS batter", "player_name AS feed_name"
    )
    joined = null_safe_join(small_df, broadcast(names), ["batter"], "left")
    return joined.withColumn("player_name", coalesce("player_name", "feed_name")).drop(
        "feed_name"
    )


def _last_pitch_per_game(pitches: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return the last pitch position per batter, game and labels. Hash aggregation avoids sorting all pitches."""
    if pitches.isStreaming:
        # Skip the pre-aggregation: a streaming query that updates its results supports only one aggregation.
        return pitches.selectExpr(
            "batter", *_GAME_COLUMNS, f"{_PITCH_ORDER_SQL} AS place", *label_cols
        )
    games = pitches.groupBy("batter", *_GAME_COLUMNS, *label_cols).agg(
        expr(f"max({_PITCH_ORDER_SQL}) AS place")
    )
    return games.selectExpr("batter", *_GAME_COLUMNS, "place", *label_cols)


def _latest_game_per_batter(games: DataFrame) -> DataFrame:
    order = games.columns[1:]
    sort_key_sql = ", ".join(f"{column} IS NULL, {column}" for column in order)
    latest = games.groupBy("batter").agg(expr(f"max(struct({sort_key_sql})) AS game"))
    return latest.selectExpr(
        "batter", *(f"game.{column} AS {column}" for column in order)
    )
