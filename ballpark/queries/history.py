"""Queries on historical season data and the crosswalk that maps its player IDs to feed IDs."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.analytics.teammates import compute_distance_to_hits_leader
from ballpark.functions.batting import build_rate_exprs
from ballpark.operators import history, identity
from ballpark.operators.batting import count_by_season, with_rates
from ballpark.operators.history import Seasons
from ballpark.operators.players import player_dimension
from ballpark.operators.reconcile import compare_sources, compare_team_codes
from ballpark.queries.presets import FULL_BUILD, pitches
from ballpark.sources.landed import Sources


def hist_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical batting lines from 1871 to 2014, with the same ten counting stats as the feed tables."""
    return history.batting_lines(Sources.in_folder(spark, data_dir).batting)


def batting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 14 rate stats for each historical batting line."""
    return hist_batting_lines(spark, data_dir).selectExpr(
        "playerid", "season", "stint", "team", *build_rate_exprs()
    )


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each historical player ID."""
    return history.people_names(Sources.in_folder(spark, data_dir).people)


def resolve_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each historical ID to a feed ID, along with the crosswalk row that supplied the mapping."""
    return identity.resolve_crosswalk(Sources.in_folder(spark, data_dir).crosswalk)


def hist_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical stints into player seasons, with names and feed batter IDs."""
    sources = Sources.in_folder(spark, data_dir)
    return with_rates(
        history.player_seasons(
            history.batting_lines(sources.batting), sources.people, sources.crosswalk
        )
    )


def hist_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical batting lines into team seasons."""
    return with_rates(history.team_seasons(hist_batting_lines(spark, data_dir)))


def mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six data quality metrics covering crosswalk size, conflicts and unmapped players."""
    return identity.crosswalk_coverage(
        Sources.in_folder(spark, data_dir).crosswalk,
        hist_batting_lines(spark, data_dir),
    )


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches in player at-bats and hits between the feed and history, to inform the overlap policy."""
    sources = Sources.in_folder(spark, data_dir)
    batting_df = history.batting_lines(
        sources.batting, Seasons(last=FULL_BUILD.end_season)
    )
    history_seasons_df = identity.with_batter_ids(
        history.player_season_counts(batting_df), sources.crosswalk
    )
    return compare_sources(
        count_by_season(pitches(spark, data_dir), "batter"), history_seasons_df
    )


def mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest crosswalk rows by fuzzy matching the names of unmapped historical players and feed batters."""
    sources = Sources.in_folder(spark, data_dir)
    players_df = player_dimension(pitches(spark, data_dir))
    return identity.suggest_mappings(
        sources.people, sources.batting, sources.crosswalk, players_df
    )


def team_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team codes across sources to find teams whose all-time record is split between two codes."""
    batting_df = history.batting_lines(
        Sources.in_folder(spark, data_dir).batting, Seasons(last=FULL_BUILD.end_season)
    )
    return compare_team_codes(
        pitches(spark, data_dir), batting_df, FULL_BUILD.feed_start_season
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster historical IDs by shared feed IDs to find conflicting crosswalk rows."""
    return identity.crosswalk_clusters(Sources.in_folder(spark, data_dir).crosswalk)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each historical player's distance to the all-time hits leader in the teammate graph."""
    return compute_distance_to_hits_leader(hist_batting_lines(spark, data_dir))
