"""Monthly windows, the granularity at which pitches are downloaded, stored and reloaded."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ballpark.errors import InvalidOptionsError
from ballpark.operators.normalize import normalize
from ballpark.schemas import MONTH_KEY

Month = tuple[int, str]


def parse_date(value: date | str) -> date:
    """Parse a strict ``yyyy-MM-dd`` string. ``date`` values are returned unchanged."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise InvalidOptionsError(f"{value!r} is not a yyyy-MM-dd date")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise InvalidOptionsError(
            f"{value!r} is not a yyyy-MM-dd date: {error}"
        ) from None


def parse_month(label: str) -> Month:
    """Parse a strict ``yyyy-MM`` string into a (season, month) tuple."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", str(label)):
        raise InvalidOptionsError(f"{label!r} is not a yyyy-MM month")
    return int(label[:4]), label[5:]


def month_label(month: Month) -> str:
    return f"{month[0]:04d}-{month[1]}"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, which is empty if ``end`` is before ``start``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_date(self.start))
        object.__setattr__(self, "end", parse_date(self.end))

    def window_bounds(self, date_expr: str) -> list[str]:
        """Return SQL for the first and last day of the month containing ``date_expr``, clipped to the range."""
        return [
            f"greatest(trunc({date_expr}, 'month'), DATE '{self.start}') AS start_date",
            f"least(last_day({date_expr}), DATE '{self.end}') AS end_date",
        ]


def month_windows(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return season, month, start_date and end_date for each calendar month that overlaps the range."""
    month_diff = _month_number(
        date_range.end.year, date_range.end.month
    ) - _month_number(date_range.start.year, date_range.start.month)
    month_offsets = spark.range(
        month_diff + 1 if date_range.start <= date_range.end else 0, numPartitions=1
    )
    return month_offsets.selectExpr(
        f"add_months(DATE '{date_range.start}', int(id)) AS day"
    ).selectExpr(
        "smallint(year(day)) AS season",
        "date_format(day, 'MM') AS month",
        *date_range.window_bounds("day"),
    )


def scan_range(landing_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the normalized pitches in a date range, each with its window's label and bounds.

    Undated and late-arriving pitches stay in the window they were ingested with.
    """
    window_filter = f"window_start BETWEEN trunc(DATE '{date_range.start}', 'month') AND last_day(DATE '{date_range.end}')"
    return (
        normalize(
            landing_df.filter(
                window_filter if date_range.start <= date_range.end else "false"
            ),
            keep=["window_start"],
        )
        .filter(
            f"coalesce(game_date BETWEEN DATE '{date_range.start}' AND DATE '{date_range.end}', true)"
        )
        .selectExpr(
            "concat(season, '-', month) AS window_label",
            *date_range.window_bounds("window_start"),
            "*",
        )
        .drop("window_start")
    )


def scan_months(landing_df: DataFrame, months: Iterable[Month]) -> DataFrame:
    """Return the normalized pitches for the given months, filtering on date ranges to enable file skipping."""
    month_numbers = sorted({_month_number(*month) for month in months})
    consecutive_runs = (
        list(run)
        for _, run in groupby(
            enumerate(month_numbers), key=lambda item: item[1] - item[0]
        )
    )
    range_filters = [
        f"(window_start >= {_first_day_sql(run[0][1])} AND window_start < {_first_day_sql(run[-1][1] + 1)})"
        for run in consecutive_runs
    ]
    return normalize(landing_df.filter(" OR ".join(range_filters) or "false"))


def month_filter_sql(months: Iterable[Month]) -> str:
    """Build a never-null SQL predicate on ``season`` and ``month`` that enables partition pruning on fact tables."""
    season_filters = [
        f"(season = {int(season)} AND month IN ({', '.join(repr(f'{int(month):02d}') for _, month in group)}))"
        for season, group in groupby(sorted(months), key=lambda month: month[0])
    ]
    return f"(season IS NOT NULL AND month IS NOT NULL AND ({' OR '.join(season_filters) or 'false'}))"


def distinct_months(pitches: DataFrame) -> DataFrame:
    """Return the distinct non-null months that contain pitches, regardless of how the table is partitioned."""
    return pitches.select(*MONTH_KEY).dropna().distinct()


def list_months(df: DataFrame) -> list[Month]:
    """Collect the distinct months in sorted order. Safe to collect, as there are at most twelve per season."""
    return sorted(map(tuple, distinct_months(df).collect()))


def rows_by_month(df: DataFrame) -> dict[Month, int]:
    """Return row counts per month, in order. For a fact table partitioned by month, only file footers are read."""
    month_counts = df.groupBy(*MONTH_KEY).count().dropna().collect()
    return {
        (season, month): row_count for season, month, row_count in sorted(month_counts)
    }


def count_loaded(pitches: DataFrame, windows: DataFrame) -> DataFrame:
    """Add loaded and undated row counts to each window, along with the total across all windows."""
    counts = pitches.groupBy(*MONTH_KEY).agg(
        expr("count(*) AS rows_loaded"),
        expr("count_if(game_date IS NULL) AS undated_rows"),
    )
    return (
        windows.join(counts, list(MONTH_KEY), "left")
        .fillna(0, ["rows_loaded", "undated_rows"])
        .selectExpr("*", "sum(rows_loaded) OVER () AS total_rows")
    )


def describe_months(pitches: DataFrame) -> DataFrame:
    """Return the row, game and outcome counts and the last game date for each stored month."""
    return pitches.groupBy(*MONTH_KEY).agg(
        expr("count(*) AS stored_rows"),
        expr("count(DISTINCT game_pk) AS games"),
        expr("count(events) AS outcomes"),
        expr("max(game_date) AS last_game_date"),
    )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Return the total, in-season and off-season window counts and the date span for each season."""
    is_in_season = "int(month) BETWEEN 3 AND 10"
    return (
        windows.groupBy("season")
        .agg(
            expr("count(*) AS windows"),
            expr(f"count_if({is_in_season}) AS in_season"),
            expr(f"count_if(NOT {is_in_season}) AS off_season"),
            expr("min(start_date) AS first_date"),
            expr("max(end_date) AS last_date"),
        )
        .selectExpr("*", "month(last_date) - month(first_date) + 1 AS months_spanned")
    )


def _month_number(season: int, month: int | str) -> int:
    return season * 12 + int(month) - 1


def _first_day_sql(month_number: int) -> str:
    season, month = divmod(month_number, 12)
    return f"make_date({season}, {month + 1}, 1)"
