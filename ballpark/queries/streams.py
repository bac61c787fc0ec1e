"""Queries that replay the landed feed through a streaming job in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ballpark.sources.landed import Sources
from ballpark.sources.scratch import new_scratch_path
from ballpark.streaming import jobs
from ballpark.streaming.replay import replay
from ballpark.streaming.runner import StreamJob


def stream_ingest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incoming pitches and append them to a table partitioned by month."""
    return _run_replay(jobs.DETAIL, spark, data_dir)


def stream_dedup_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pitches, dropping unchanged redeliveries and keeping corrections."""
    return _run_replay(jobs.DISTINCT_PITCHES, spark, data_dir)


def stream_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running batting lines per batter and season."""
    return _run_replay(jobs.PLAYER_SEASONS, spark, data_dir)


def stream_player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each batter's latest name and stance, by game order rather than arrival order."""
    return _run_replay(jobs.PLAYERS, spark, data_dir)


def stream_team_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running batting lines per team and game week (Monday to Sunday)."""
    return _run_replay(jobs.TEAM_WEEKS, spark, data_dir)


def stream_corrected_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain team season metrics over the original and refetched feeds, using each pitch's latest version."""
    return _run_replay(
        jobs.TEAM_SEASONS, spark, data_dir, tables=("pitch_feed", "pitch_refetch")
    )


def stream_pa_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain plate appearances, updating them for late and corrected pitches and flagging completed ones."""
    return _run_replay(jobs.PLATE_APPEARANCES, spark, data_dir)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per arrival date, the arrival lag and the number of pitches the weekly refresh would miss."""
    return _run_replay(jobs.ARRIVALS, spark, data_dir)


def _run_replay(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("pitch_feed",),
) -> DataFrame:
    sources = Sources.in_folder(spark, data_dir)
    return replay(
        spark,
        job,
        [sources.path(table) for table in tables],
        new_scratch_path(spark, "stream"),
    )
