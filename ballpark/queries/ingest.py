"""Pitch ingestion queries: normalization, parsing, monthly scans, sampling and validation."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators.months import DateRange, count_loaded, scan_range
from ballpark.operators.normalize import normalize
from ballpark.operators.quality import find_gaps, profile_measures
from ballpark.operators.sampling import sample_per_month
from ballpark.plans.quarantine import ingest_downloads, quarantine
from ballpark.plans.refresh import plan_months
from ballpark.queries.presets import FULL_BUILD, pitches
from ballpark.schemas import MONTH_KEY, PITCH_KEY
from ballpark.sources.downloads import parse_downloads, rejected_lines
from ballpark.sources.landed import Sources
from ballpark.sources.scratch import new_scratch_path


def normalize_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed to the typed 41-column schema. Invalid values become null and no rows are dropped."""
    return pitches(spark, data_dir)


def ingest_csv_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files of any column layout into typed pitches, quarantining lines that do not match their header."""
    return ingest_downloads(
        Sources.in_folder(spark, data_dir).downloads,
        new_scratch_path(spark, "downloads"),
    ).passed


def rejected_download_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their rejection reasons, to identify which downloads to retry."""
    return rejected_lines(parse_downloads(Sources.in_folder(spark, data_dir).downloads))


def scan_pitch_windows(
    spark: SparkSession,
    data_dir: str,
    start: str = "2016-04-15",
    end: str = "2018-06-03",
) -> DataFrame:
    """Return the pitches in a date range, each labeled with its source month window."""
    date_range = DateRange(start, end)
    return scan_range(Sources.in_folder(spark, data_dir).feed, date_range).select(
        "window_label",
        "start_date",
        "end_date",
        "game_date",
        *PITCH_KEY,
        *MONTH_KEY,
        "batter",
        "pitcher",
        "batting_team",
        "events",
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded for each month of a full build, including empty months."""
    windows_df = plan_months(spark, FULL_BUILD).select(
        *MONTH_KEY, "start_date", "end_date"
    )
    return count_loaded(pitches(spark, data_dir), windows_df)


def sample_per_window(
    spark: SparkSession, data_dir: str, cap: int = 500, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of ``cap`` pitches per month, or the whole month if it has fewer."""
    output_columns = (*PITCH_KEY, "game_date", "batter", "pitcher", "events")
    sampled_df = sample_per_month(
        pitches(spark, data_dir).select(*MONTH_KEY, *output_columns), cap, seed
    )
    return sampled_df.select(*MONTH_KEY, "window_rows", *output_columns)


def validate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantine tables, and return the quarantined keys with failure reasons."""
    validation_result = quarantine(
        Sources.in_folder(spark, data_dir).feed, new_scratch_path(spark, "validated")
    )
    return normalize(validation_result.quarantined, keep=["reasons"]).select(
        *PITCH_KEY, *MONTH_KEY, "reasons"
    )


def tracking_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly fill rate, minimum and maximum of each tracking measure to detect outages and outliers."""
    return profile_measures(pitches(spark, data_dir))


def incomplete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with missing plate appearances or pitches, and the months to backfill."""
    return find_gaps(pitches(spark, data_dir))
