"""Season and career metric tables for players, teams and managers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ballpark.operators.history import Seasons
from ballpark.operators.reconcile import PREFER_FEED, PREFER_HISTORY
from ballpark.plans.metrics import career_table
from ballpark.plans.options import BuildOptions, History
from ballpark.queries.presets import (
    FEED_BUILD,
    FULL_BUILD,
    build,
    metric_tables,
    with_single_output,
)


def feed_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed-only batting stats per batter and season as a single-table snapshot."""
    return build(
        spark, data_dir, with_single_output(FEED_BUILD, "player", "season")
    ).read("player_season_metrics")


def feed_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed-only batting stats per team and season."""
    return metric_tables(spark, data_dir, FEED_BUILD).team_seasons()


def feed_team_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's totals across all feed seasons as a single-table snapshot."""
    return build(
        spark, data_dir, with_single_output(FEED_BUILD, "team", "career")
    ).read("team_career_metrics")


def player_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player seasons since 1871, using historical data before the feed starts and feed IDs where mapped."""
    return metric_tables(spark, data_dir).player_seasons()


def team_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team seasons since 1871, using historical data before the feed starts."""
    return metric_tables(spark, data_dir).team_seasons()


def player_career_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player career totals across both sources, ranked by hits and tagged with source lineage."""
    return career_table("player", player_season_metrics(spark, data_dir))


def team_career_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time team totals across both sources, ranked by hits and tagged with source lineage."""
    return career_table("team", team_season_metrics(spark, data_dir))


def manager_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each manager's wins and losses per season as a single-table snapshot."""
    return build(
        spark, data_dir, with_single_output(FULL_BUILD, "manager", "season")
    ).read("manager_season_metrics")


def manager_career_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish manager career records, ranked by wins, as a single-table snapshot."""
    careers_df = build(
        spark, data_dir, with_single_output(FULL_BUILD, "manager", "career")
    ).read("manager_career_metrics")
    # The table is written in this order, but Spark does not preserve file order on read.
    return careers_df.orderBy(desc("career_wins"), desc("career_games"), "manager_id")


def overlap_player_seasons(
    spark: SparkSession, data_dir: str, policy: str = PREFER_FEED
) -> DataFrame:
    """Compute player seasons from overlapping sources. By default, the feed takes precedence on conflict."""
    return metric_tables(spark, data_dir, _overlap_options(policy)).player_seasons()


def overlap_team_seasons(
    spark: SparkSession, data_dir: str, policy: str = PREFER_HISTORY
) -> DataFrame:
    """Compute team seasons from overlapping sources. By default, historical data takes precedence on conflict."""
    return metric_tables(spark, data_dir, _overlap_options(policy)).team_seasons()


def _overlap_options(policy: str) -> BuildOptions:
    return replace(
        FULL_BUILD,
        history=History(
            Seasons(last=FULL_BUILD.end_season), overlap=True, policy=policy
        ),
    )
