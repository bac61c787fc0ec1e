"""Leaderboard, trend and coverage queries over the season tables from both sources."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.analytics import reports, trends
from ballpark.operators.history import batting_lines, player_season_counts
from ballpark.operators.normalize import normalize
from ballpark.operators.players import with_missing_names
from ballpark.plans.metrics import MetricTables
from ballpark.queries.presets import FEATURED_TEAM, FULL_BUILD, metric_tables
from ballpark.schemas import DIMENSIONS
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import empty_table


def ops_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by OPS in the latest season, with no plate appearance minimum."""
    sources = Sources.in_folder(spark, data_dir)
    unnamed_seasons_df = MetricTables.latest(sources, FULL_BUILD, 1).player_seasons(
        empty_table(spark, DIMENSIONS["players"])
    )
    return with_missing_names(reports.get_top_players(unnamed_seasons_df), sources.feed)


def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 teams by OPS in the latest season."""
    return reports.team_leaders(
        MetricTables.latest(
            Sources.in_folder(spark, data_dir), FULL_BUILD, 1
        ).team_seasons()
    )


def team_history(
    spark: SparkSession, data_dir: str, team: str = FEATURED_TEAM
) -> DataFrame:
    """Return a team's ten most recent seasons across both sources."""
    return reports.get_team_history(metric_tables(spark, data_dir).team_seasons(), team)


def league_ops_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean team OPS for each of the three most recent seasons."""
    return reports.compute_league_trend(
        MetricTables.latest(
            Sources.in_folder(spark, data_dir), FULL_BUILD, 3
        ).team_seasons()
    )


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's share of all player seasons."""
    return reports.source_share(metric_tables(spark, data_dir).player_seasons())


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player and team rows per source and season, flagging the ten most recent seasons."""
    tables = metric_tables(spark, data_dir)
    return reports.source_coverage(
        player=tables.player_seasons(), team=tables.team_seasons()
    )


def qualified_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten qualified batters per season, with OPS relative to that season's league average."""
    return reports.get_qualified_leaders(
        metric_tables(spark, data_dir).player_seasons()
    )


def career_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative career stats after each season, alongside the current and previous season's OPS."""
    return reports.career_progression(metric_tables(spark, data_dir).player_seasons())


def aging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batting aging curve from historical players' season-over-season changes."""
    sources = Sources.in_folder(spark, data_dir)
    return trends.aging_curve(
        player_season_counts(batting_lines(sources.batting)), sources.people
    )


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute park factors for hits, home runs, walks and strikeouts per team and season."""
    return trends.park_factors(
        normalize(
            Sources.in_folder(spark, data_dir).feed, keep=["home_team", "away_team"]
        )
    )


def rate_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year reliability of each published batting rate, to distinguish skill from luck."""
    return trends.rate_reliability(metric_tables(spark, data_dir).player_seasons())
