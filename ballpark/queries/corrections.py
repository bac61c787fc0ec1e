"""Queries for late-arriving and corrected data: load status, refresh planning and merging later downloads."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ballpark.operators import run_log
from ballpark.operators.months import describe_months, summarize_windows
from ballpark.operators.normalize import normalize
from ballpark.operators.versions import compare_downloads
from ballpark.plans.compaction import (
    append_per_delivery,
    compact_months,
    get_month_file_stats,
)
from ballpark.plans.refresh import plan_months
from ballpark.plans.upsert import PitchTable
from ballpark.queries.presets import (
    WEEKLY_REFRESH,
    read_latest_pitches,
    read_deliveries,
)
from ballpark.schemas import MONTH_KEY, PITCHES
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import read_table, replace_months
from ballpark.sources.scratch import checkpoint, new_scratch_path


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed run and its high-water mark for each dataset."""
    return run_log.latest_runs(Sources.in_folder(spark, data_dir).manifests)


def manifest_row_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in pitch row count between runs. A decrease usually indicates missing months."""
    return run_log.row_drift(Sources.in_folder(spark, data_dir).manifests)


def refresh_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2019-09-16",
    dataset: str = "baseball",
) -> DataFrame:
    """Return the months a refresh would load on the given date, flagged as missing or trailing."""
    sources = Sources.in_folder(spark, data_dir)
    options = replace(WEEKLY_REFRESH, as_of=as_of, require_existing_snapshot=False)
    return plan_months(
        spark,
        options,
        run_log.high_water_mark(sources.manifests, dataset),
        normalize(sources.feed),
    )


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the planned refresh by year."""
    return summarize_windows(refresh_plan(spark, data_dir))


def replace_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed partitioned by month, overwrite the partitions in a later download, and summarize each month."""
    sources = Sources.in_folder(spark, data_dir)
    path = new_scratch_path(spark, "pitches")
    for download in (sources, sources.refetched()):
        replace_months(normalize(download.feed), path)
    return describe_months(read_table(spark, path, PITCHES))


def merge_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one file per arrival week, compact each month partition, and report file counts before and after."""
    path = new_scratch_path(spark, "pitches")
    deliveries_df = read_deliveries(Sources.in_folder(spark, data_dir))
    deliveries_df = deliveries_df.selectExpr(
        *PITCHES, "trunc(date(fetched_at), 'week') AS week"
    )
    append_per_delivery(deliveries_df, path, "week")
    files_before_df = checkpoint(
        get_month_file_stats(spark, path).selectExpr(
            *MONTH_KEY, "files AS files_before"
        )
    )
    compact_months(spark, path)
    monthly_stats_dfs = (
        deliveries_df.groupBy(*MONTH_KEY).agg(
            expr("count(DISTINCT week) AS arrival_weeks")
        ),
        describe_months(read_table(spark, path, PITCHES)).drop("last_game_date"),
        files_before_df,
        get_month_file_stats(spark, path).selectExpr(
            *MONTH_KEY, "files AS files_after", "largest_file_rows"
        ),
    )
    return reduce(lambda acc, df: acc.join(df, list(MONTH_KEY)), monthly_stats_dfs)


def current_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pitches, keeping the most recently fetched version of each."""
    return read_latest_pitches(spark, data_dir).drop("fetched_at")


def upsert_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the current pitches, upsert a later download by key, and return the resulting table."""
    sources = Sources.in_folder(spark, data_dir)
    table = PitchTable(spark, new_scratch_path(spark, "current-pitches"))
    for download in (sources, sources.refetched()):
        table.merge(read_deliveries(download))
    return table.read().drop("fetched_at")


def refetch_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitches inserted, deleted or updated in a later download, with the changed columns."""
    sources = Sources.in_folder(spark, data_dir)
    return compare_downloads(
        read_deliveries(sources), read_deliveries(sources.refetched())
    )
