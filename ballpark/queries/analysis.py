"""Pitch-level analysis of batters, pitchers and plate appearances."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.analytics import appearances, batters, pitchers, sketches
from ballpark.queries.presets import read_latest_pitches, pitches
from ballpark.sources.scratch import stage


def pa_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plate appearance with its players, pitches and outcome."""
    return appearances.plate_appearances(read_latest_pitches(spark, data_dir, "events"))


def count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting outcomes per season for plate appearances that reached each ball-strike count."""
    return appearances.compute_outcomes_by_count(
        read_latest_pitches(spark, data_dir, "events")
    )


def times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batting outcomes by times facing a pitcher in a game with the baselines of the players involved."""
    return appearances.compute_outcomes_by_times_faced(
        read_latest_pitches(spark, data_dir, "events")
    )


def batting_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season splits by stance, pitch type, inning and outs."""
    return batters.batting_splits(pitches(spark, data_dir))


def batter_pitcher_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head stats for every batter and pitcher who have faced each other."""
    return batters.compute_matchups(pitches(spark, data_dir))


def rolling_batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's rolling 30-day stats for every day they played."""
    return batters.compute_rolling_batting_stats(pitches(spark, data_dir))


def hitting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's longest hitting streak and its dates."""
    return batters.find_longest_hitting_streaks(pitches(spark, data_dir))


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each batter's name history with effective date ranges (SCD Type 2)."""
    return batters.build_name_history(
        read_latest_pitches(spark, data_dir, "player_name")
    )


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exit velocity, launch angle and hard-hit rate per batter and season."""
    return batters.contact_quality(pitches(spark, data_dir))


def location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitch counts and batting outcomes by plate location bin, stance and pitch type."""
    return batters.location_heatmap(pitches(spark, data_dir))


def spray_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's batted-ball direction distribution, for spray charts and defensive positioning."""
    return batters.spray_directions(
        read_latest_pitches(spark, data_dir, "hc_x", "hc_y", having="bb_type")
    )


def pitcher_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent batting stats per pitcher and season."""
    return pitchers.pitcher_seasons(pitches(spark, data_dir))


def pitch_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, velocity, spin and movement per pitcher, season and pitch type."""
    return pitchers.compute_pitch_arsenal(pitches(spark, data_dir))


def pitch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's transition probabilities between consecutive pitch types."""
    return pitchers.transitions(read_latest_pitches(spark, data_dir, "pitch_type"))


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's daily pitch count, days of rest, and rolling one-week and four-week workloads."""
    return pitchers.compute_pitcher_workload(
        read_latest_pitches(spark, data_dir, "pitcher")
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches and use them to estimate distinct games, batters, matchups and plate appearances."""
    return sketches.roll_up_sketches(
        stage(
            sketches.build_monthly_sketches(pitches(spark, data_dir)),
            "monthly-sketches",
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of pitch velocity, spin and exit velocity per season and pitch type."""
    return sketches.compute_approx_quantiles(pitches(spark, data_dir))
