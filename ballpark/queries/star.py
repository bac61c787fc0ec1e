"""Queries that build the star schema tables and denormalize them back into pitches."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators import players, star
from ballpark.operators.star import StarSchema
from ballpark.plans.load import read_star_schema
from ballpark.queries.presets import DETAIL_BUILD, build, pitches
from ballpark.schemas import MONTH_KEY, PITCH_KEY


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-byte codes for teams, outcomes, pitch types and batted-ball types."""
    return star.code_values(pitches(spark, data_dir))


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's name and stance as of their latest plate appearance."""
    return players.player_dimension(pitches(spark, data_dir))


def detail_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core fact table: each pitch's game context, with text columns replaced by dimension codes."""
    return StarSchema.of(pitches(spark, data_dir)).core


def detail_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking fact table: flight and contact measures for pitches that have at least one."""
    return star.tracking_fact(pitches(spark, data_dir))


def decode_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, then read it back denormalized with player names, decoded values and measures."""
    measures = ("release_speed", "launch_speed", "launch_angle")
    text_columns = ("player_name", "team", "event", "pitch_type", "bb_type")
    denormalized_df = read_star_schema(build(spark, data_dir, DETAIL_BUILD)).readable(
        measures
    )
    return denormalized_df.select(
        "game_date", *PITCH_KEY, *MONTH_KEY, "batter", *text_columns, *measures
    )


def detail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten pitches in key order, with batter name, outcome and exit velocity."""
    preview = StarSchema.of(pitches(spark, data_dir)).preview(["launch_speed"])
    return preview.select(
        "game_date",
        *PITCH_KEY,
        "batter",
        "event_code",
        "player_name",
        "event",
        "launch_speed"
    )
