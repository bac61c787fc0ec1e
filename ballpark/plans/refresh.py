"""Determine which months a run loads from the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballpark.errors import InvalidOptionsError, SnapshotNotFoundError
from ballpark.operators.months import (
    DateRange,
    distinct_months,
    month_filter_sql,
    month_windows,
)
from ballpark.plans.options import BuildOptions
from ballpark.schemas import MONTH_KEY


def plan_months(
    spark: SparkSession,
    options: BuildOptions,
    high_water_mark: date | None = None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the month windows to load, with ``is_missing`` and ``is_trailer`` flags.

    ``high_water_mark`` is the date the dataset is loaded through, and ``existing_df`` holds its pitches, if any.
    An incremental run loads months with no pitches, trailing months (to pick up late corrections), and explicitly
    requested months, which are never flagged as missing. Other runs load every month in their date or season range.
    """
    season_range = DateRange(
        options.feed_days.start, min(options.as_of, date(options.end_season, 12, 31))
    )
    if season_range.start > season_range.end:
        if options.history is None:
            raise InvalidOptionsError(
                "The feed has no month in these seasons; turn on the history for earlier ones"
            )
        return _plan_full_load(spark, season_range)
    if options.days:
        return _plan_full_load(spark, options.days)
    if options.is_refresh and high_water_mark is not None:
        return _plan_incremental_load(
            month_windows(spark, options.feed_days),
            existing_df,
            high_water_mark,
            options,
        )
    if options.is_refresh and options.require_existing_snapshot:
        raise SnapshotNotFoundError(
            "This run requires an earlier snapshot and there is none; run a full build first"
        )
    windows_df = _plan_full_load(spark, season_range)
    return (
        windows_df.orderBy(*MONTH_KEY).limit(options.sample.max_windows)
        if options.sample
        else windows_df
    )


def _plan_full_load(spark: SparkSession, date_range: DateRange) -> DataFrame:
    return month_windows(spark, date_range).selectExpr(
        "*", "true AS is_missing", "false AS is_trailer"
    )


def _plan_incremental_load(
    windows_df: DataFrame,
    existing_df: DataFrame | None,
    high_water_mark: date,
    options: BuildOptions,
) -> DataFrame:
    # Avoid scanning requested months: they may have been requested because their files are unreadable.
    requested_filter = month_filter_sql(options.requested)
    unrequested_df = (
        windows_df.limit(0)
        if existing_df is None
        else existing_df.filter(f"NOT {requested_filter}")
    )
    loaded_months_df = distinct_months(unrequested_df).selectExpr(
        "*", "true AS is_stored"
    )
    return (
        windows_df.join(loaded_months_df, list(MONTH_KEY), "left")
        .selectExpr(
            *windows_df.columns,
            f"is_stored IS NULL AND NOT {requested_filter} AS is_missing",
            f"start_date >= add_months(trunc(DATE '{high_water_mark}', 'month'), -{options.trailer_months}) AS is_trailer",
        )
        .filter(f"is_missing OR is_trailer OR {requested_filter}")
    )
