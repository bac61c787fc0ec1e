"""Ratings, forecasts and other fitted models."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.models import (
    change_points,
    contact,
    pitch_shapes,
    projection,
    ratings,
    similarity,
    uncertainty,
)
from ballpark.operators.history import batting_lines, player_season_counts
from ballpark.operators.normalize import normalize
from ballpark.queries.presets import read_latest_pitches, metric_tables, pitches
from ballpark.sources.landed import Sources
from ballpark.sources.scratch import new_scratch_path


def matchup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted on-base ratings for batters and pitchers."""
    return ratings.fit_matchup_ratings(pitches(spark, data_dir))


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each full season among other players from any era."""
    return similarity.find_similar_seasons(
        metric_tables(spark, data_dir).player_seasons()
    )


def ops_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence interval for each season's OPS, to separate true leaders from small-sample noise."""
    return uncertainty.estimate_ops_intervals(pitches(spark, data_dir))


def pitch_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest season's pitch types from flight features, alongside the feed's labels."""
    return pitch_shapes.label_latest_season(
        read_latest_pitches(spark, data_dir, *pitch_shapes.FLIGHT_COLUMNS),
        new_scratch_path(spark, "model"),
    )


def pitch_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pitches into seven clusters using only velocity, spin and movement."""
    return pitch_shapes.cluster_pitch_shapes(
        read_latest_pitches(spark, data_dir, *pitch_shapes.FLIGHT_COLUMNS)
    )


def expected_hits_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hit probability of each batted ball in the latest season, alongside the actual outcome."""
    return contact.predict_hit_probability(
        read_latest_pitches(spark, data_dir, "launch_angle"),
        new_scratch_path(spark, "model"),
    )


def hit_distance_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing batted-ball distances from exit velocity and launch angle."""
    return contact.impute_distances(
        read_latest_pitches(spark, data_dir, "hit_distance_sc")
    )


def next_season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project next-season OPS for regular players from 2000 onward, alongside their actual OPS."""
    return projection.project_ops(
        player_season_counts(batting_lines(Sources.in_folder(spark, data_dir).batting))
    )


def pitcher_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point in each pitcher's velocity, spin and release point, and its significance."""
    sources = Sources.in_folder(spark, data_dir)
    return change_points.detect_change_points(
        normalize(sources.feed.union(sources.releases))
    )
