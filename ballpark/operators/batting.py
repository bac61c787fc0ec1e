"""Season and career batting aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from ballpark.functions.batting import count_outcomes, build_rate_exprs, sum_columns
from ballpark.operators.joins import null_safe_join
from ballpark.operators.ranking import with_dense_rank
from ballpark.schemas import COUNTS, FEED_SOURCE


def count_appearances(entity_column: str) -> Column:
    """Count distinct plate appearances, with or without an outcome, excluding rows where ``entity_column`` is null.

    Spark also shuffles a distinct count on the counted columns, which avoids skew from a hot batter or team.
    """
    return expr(
        f"count(DISTINCT game_pk, at_bat_number, {entity_column}) AS plate_appearances"
    )


def select_season_counts(
    counts: DataFrame, label_exprs: Sequence[str], source_system: str
) -> DataFrame:
    """Project to the schema shared by both sources: labels, season, the ten counts and ``source_system``."""
    return counts.selectExpr(
        *label_exprs, "season", *COUNTS, f"'{source_system}' AS source_system"
    )


def with_rates(seasons: DataFrame) -> DataFrame:
    """Add rate columns to season counts for publishing. Rates are computed last to keep them out of shuffles."""
    return seasons.selectExpr(
        "* EXCEPT (source_system)", *build_rate_exprs(), "source_system"
    )


def count_by_season(pitches: DataFrame, entity_column: str) -> DataFrame:
    """Aggregate the ten counts per ``entity_column`` and season. Plate appearances are deduplicated; outcomes are not."""
    return pitches.groupBy(entity_column, "season").agg(
        count_appearances(entity_column), *count_outcomes()
    )


def feed_player_seasons(
    pitches: DataFrame, players: DataFrame, published_seasons: DataFrame | None = None
) -> DataFrame:
    """Aggregate pitches into player season counts with the latest names. IDs are cast to string to match the history.

    ``published_seasons`` supplies previously published counts for other seasons, which are appended.
    """
    counts = count_by_season(pitches, "batter")
    if published_seasons is not None:
        counts = counts.unionByName(
            published_seasons.selectExpr(
                "try_cast(batter AS bigint) AS batter", "season", *COUNTS
            )
        )
    joined_df = null_safe_join(counts, players, ["batter"], "left")
    return select_season_counts(
        joined_df, ["string(batter) AS batter", "player_name"], FEED_SOURCE
    )


def feed_team_seasons(
    pitches: DataFrame, published_seasons: DataFrame | None = None
) -> DataFrame:
    """Aggregate pitches into team season counts. A null team has 0 plate appearances but keeps its other counts."""
    counts = select_season_counts(
        count_by_season(pitches, "batting_team"), ["batting_team AS team"], FEED_SOURCE
    )
    return (
        counts
        if published_seasons is None
        else counts.union(published_seasons.select(counts.columns))
    )


def aggregate_careers(seasons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate seasons into careers, sorted by hits descending. Rates are recomputed from totals, not averaged.

    ``source_system`` is the seasons' common source, 'mixed' if there are several, or 'unknown' if there is none.
    """
    source_expr = (
        "source_system" if "source_system" in seasons.columns else "string(NULL)"
    )
    totals = seasons.groupBy(*keys).agg(
        expr("count(DISTINCT season) AS seasons"),
        *sum_columns(COUNTS),
        expr(
            f"IF(min({source_expr}) <> max({source_expr}), 'mixed', coalesce(min({source_expr}), 'unknown')) AS lineage"
        ),
    )
    return (
        with_dense_rank(totals, "hits", "career_hits_rank")
        .orderBy(desc("hits"), desc("home_runs"), *keys)
        .selectExpr(
            *keys,
            "seasons",
            *(f"{column} AS career_{column}" for column in COUNTS),
            *build_rate_exprs(prefix="career_"),
            "career_hits_rank",
            "lineage AS source_system",
        )
    )
