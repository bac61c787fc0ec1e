"""Change point detection for sustained shifts in a pitcher's delivery, which may indicate injury or new mechanics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, var_pop

from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key
from ballpark.sources.scratch import checkpoint

SIGNALS = ("release_speed", "release_spin_rate", "release_pos_x", "release_pos_z")

_SERIES_KEY = ("pitcher", "measure")


def detect_change_points(
    pitches: DataFrame, min_outings: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Find the best single change point in the series of outings for each pitcher and measure.

    An outing's level is the median residual from the pitcher's median for each pitch type, which makes it robust to
    outliers and changes in pitch mix. A split needs at least ``min_outings`` on each side; shorter series are omitted.
    The best split minimizes the sum of squared errors (SSE) around each side's mean, with ties going to the earliest.

    ``shift`` is the mean level from ``change_date`` onward minus the mean before it. ``error_ratio`` is the SSE with
    the split divided by the SSE without it, or 1 for a constant series. ``is_change`` is true when the absolute
    two-sample t statistic exceeds ``threshold``.
    """
    outings = checkpoint(_outing_levels(pitches))
    day_window = "OVER (PARTITION BY pitcher, measure, game_date ORDER BY game_pk)"
    splits = (
        outings.join(_running_totals(outings), [*_SERIES_KEY, "game_date"])
        .selectExpr(
            "*",
            f"earlier + row_number() {day_window} - 1 AS outings_before",
            f"earlier_sum + (sum(level) {day_window} - level) AS sum_before",
        )
        .filter(
            f"least(outings_before, outings - outings_before) >= {max(min_outings, 1)}"
        )
        .selectExpr(
            "*",
            "(whole_sum - sum_before) / (outings - outings_before) - sum_before / outings_before AS shift",
            "shift * shift * outings_before * (outings - outings_before) / outings AS explained",
        )
    )
    return first_per_key(
        splits, _SERIES_KEY, ["explained DESC", "outings_before"]
    ).selectExpr(
        *_SERIES_KEY,
        "outings",
        "outings_before",
        "game_date AS change_date",
        "shift",
        "IF(is_constant, 1D, greatest(1 - explained / unsplit_error, 0D)) AS error_ratio",
        f"error_ratio < (outings - 2) / (outings - 2 + {threshold**2}D) AS is_change",
    )


def _outing_levels(pitches: DataFrame) -> DataFrame:
    """Compute ``level`` per pitcher, measure and game. Medians are exact; tasks pre-aggregate to value counts."""
    outing_key = ("pitcher", "game_date", "game_pk")
    readings = pitches.select(*outing_key, "pitch_type", *SIGNALS).dropna(
        subset=[*outing_key, "pitch_type"]
    )
    baselines = readings.groupBy("pitcher", "pitch_type").agg(
        *(expr(f"median(double({name})) AS usual_{name}") for name in SIGNALS)
    )
    return (
        Lookup.of(baselines)
        .join_to(readings, ["pitcher", "pitch_type"])
        .groupBy(*outing_key)
        .agg(*(expr(f"median({name} - usual_{name}) AS {name}") for name in SIGNALS))
        .unpivot(outing_key, SIGNALS, "measure", "level")
        .filter("level IS NOT NULL")
    )


def _running_totals(outings: DataFrame) -> DataFrame:
    """Compute running totals over prior days and whole-series statistics for each series and day.

    Aggregating by day first bounds each window partition to one row per calendar day.
    """
    series_window = "PARTITION BY pitcher, measure"
    aggregates = {
        "n": count,
        "total": F.sum,
        "spread": var_pop,
        "low": F.min,
        "high": F.max,
    }
    daily_sse = "n * (spread + pow(total / n - whole_sum / outings, 2))"
    return (
        outings.groupBy(*_SERIES_KEY, "game_date")
        .agg(*(agg_func("level").alias(name) for name, agg_func in aggregates.items()))
        .selectExpr(
            "*",
            f"sum(n) OVER ({series_window} ORDER BY game_date) - n AS earlier",
            f"sum(total) OVER ({series_window} ORDER BY game_date) - total AS earlier_sum",
            f"sum(n) OVER ({series_window}) AS outings",
            f"sum(total) OVER ({series_window}) AS whole_sum",
            f"min(low) OVER ({series_window}) = max(high) OVER ({series_window}) AS is_constant",
        )
        .selectExpr("*", f"sum({daily_sse}) OVER ({series_window}) AS unsplit_error")
    )
