"""Aging curves, year-over-year reliability and park factors for batting stats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ballpark.functions.batting import count_outcomes, build_rate_exprs, sum_columns
from ballpark.schemas import COUNTS, RATES
from ballpark.sources.scratch import checkpoint

_PARK_FACTOR_COLUMNS = ("hits", "home_runs", "walks", "strikeouts")


def aging_curve(season_counts: DataFrame, people: DataFrame) -> DataFrame:
    """Compute the weighted mean year-over-year change in players' league-relative OPS by age, and its running sum."""
    seasons = checkpoint(season_counts)
    # Safe to broadcast: one row per season, regardless of the number of players.
    league_ops = (
        seasons.groupBy("season")
        .agg(*sum_columns(COUNTS))
        .selectExpr("season", *build_rate_exprs(["ops"], "league_"))
    )
    relative_ops = (
        seasons.selectExpr("*", *build_rate_exprs(["ops"]))
        .join(broadcast(league_ops), "season")
        .selectExpr("*", "ops - league_ops AS relative")
    )
    return (
        _pair_consecutive_seasons(relative_ops, ["playerid"], ["relative"])
        .join(people.filter("birthyear IS NOT NULL"), "playerid")
        .groupBy(expr("try_subtract(int(season), birthyear) AS age"))
        .agg(
            expr("count(*) AS pairs"),
            expr(
                "sum(weight * (later.relative - earlier.relative)) / sum(weight) AS ops_change"
            ),
        )
        # The unpartitioned window is safe because there is only one row per age.
        .selectExpr("*", "sum(ops_change) OVER (ORDER BY age) AS cumulative_change")
    )


def rate_reliability(player_seasons: DataFrame) -> DataFrame:
    """Compute the weighted ``correlation`` and ``slope`` between batters' consecutive seasons, per source and rate.

    Both are null if the rate has zero variance in either the earlier or the later seasons.
    """
    seasons = checkpoint(
        player_seasons.select(
            "batter", "source_system", "season", "plate_appearances", *RATES
        )
    )
    stack_args = ", ".join(f"'{rate}', earlier.{rate}, later.{rate}" for rate in RATES)
    season_pairs = _pair_consecutive_seasons(
        seasons, ["batter", "source_system"], RATES
    ).selectExpr(
        "source_system", "weight", f"stack({len(RATES)}, {stack_args}) AS (rate, x, y)"
    )
    # Compute the means first (one row per source and rate) to avoid losing precision on small variances.
    weighted_means = season_pairs.groupBy("source_system", "rate").agg(
        *(
            expr(f"sum(weight * {column}) / sum(weight) AS mean_{column}")
            for column in "xy"
        ),
        expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
    )
    moment_exprs = (
        expr(f"sum(weight * ({a} - mean_{a}) * ({b} - mean_{b})) AS {a}{b}")
        for a, b in ("xx", "xy", "yy")
    )
    return (
        season_pairs.join(broadcast(weighted_means), ["source_system", "rate"])
        .groupBy("source_system", "rate", "varies")
        .agg(expr("count(*) AS pairs"), *moment_exprs)
        .selectExpr(
            "source_system",
            "rate",
            "pairs",
            "IF(varies, try_divide(xy, sqrt(xx * yy)), NULL) AS correlation",
            "IF(varies, try_divide(xy, xx), NULL) AS slope",
        )
    )


def park_factors(pitches: DataFrame) -> DataFrame:
    """Compute the ratio of home to road outcome rates per team and season, scaled so that 100 is neutral.

    Batters from both teams are included. ``pitches`` must have ``home_team`` and ``away_team`` columns.
    """
    matchup_counts = (
        pitches.dropna(subset=["events", "home_team", "away_team"])
        .groupBy("season", "home_team", "away_team")
        .agg(expr("count(*) AS outcomes"), *count_outcomes())
    )
    side_column_pairs = [
        (side, column)
        for column in ("outcomes", *_PARK_FACTOR_COLUMNS)
        for side in ("home", "road")
    ]
    factor_template = "100D * try_divide(try_divide(home_{0}, home_outcomes), try_divide(road_{0}, road_outcomes)) AS {1}_factor"
    factor_exprs = (
        factor_template.format(column, column.removesuffix("s"))
        for column in _PARK_FACTOR_COLUMNS
    )
    return (
        matchup_counts.selectExpr(
            "*", "stack(2, 'home', home_team, 'road', away_team) AS (side, team)"
        )
        .groupBy("team", "season")
        .agg(
            *(
                expr(f"sum(IF(side = '{side}', {column}, 0)) AS {side}_{column}")
                for side, column in side_column_pairs
            )
        )
        .selectExpr("team", "season", "home_outcomes", "road_outcomes", *factor_exprs)
    )


def _pair_consecutive_seasons(
    seasons: DataFrame, join_keys: list[str], value_columns: Sequence[str]
) -> DataFrame:
    """Self-join consecutive calendar seasons with plate appearances into ``earlier`` and ``later`` structs.

    ``weight`` is the harmonic mean of the two plate appearance counts, so the smaller sample dominates it.
    """
    active_seasons = seasons.filter("plate_appearances > 0")
    stats_struct_sql = f"struct(plate_appearances, {', '.join(value_columns)})"
    return (
        active_seasons.selectExpr(
            *join_keys, "int(season) AS season", f"{stats_struct_sql} AS later"
        )
        .join(
            active_seasons.selectExpr(
                *join_keys, "season + 1 AS season", f"{stats_struct_sql} AS earlier"
            ),
            [*join_keys, "season"],
        )
        .selectExpr(
            "*",
            "2 / (1 / earlier.plate_appearances + 1 / later.plate_appearances) AS weight",
        )
    )
