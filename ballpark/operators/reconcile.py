"""Merge and reconcile season data from the feed and history sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ballpark.errors import InvalidOptionsError
from ballpark.operators.ranking import first_per_key
from ballpark.schemas import FEED_SOURCE, HISTORY_SOURCE
from ballpark.sources.scratch import checkpoint

PREFER_FEED = f"{FEED_SOURCE}_preferred"
PREFER_HISTORY = f"{HISTORY_SOURCE}_preferred"

# Source precedence for each overlap policy, highest first.
OVERLAP_POLICIES = {
    PREFER_FEED: (FEED_SOURCE, HISTORY_SOURCE),
    PREFER_HISTORY: (HISTORY_SOURCE, FEED_SOURCE),
}


def validate_policy(policy: str) -> None:
    if policy not in OVERLAP_POLICIES:
        raise InvalidOptionsError(
            f"Unknown overlap policy {policy!r}; choose from {tuple(OVERLAP_POLICIES)}"
        )


def merge_seasons(
    feed: DataFrame, history: DataFrame, entity_col: str, policy: str = PREFER_FEED
) -> DataFrame:
    """Return one row per ``entity_col`` and season from the preferred source; rows are never summed or combined.

    If several history rows map to the same batter, the one with the smallest ``playerid`` is kept.
    """
    validate_policy(policy)
    combined = feed.unionByName(history, allowMissingColumns=True)
    source_sql = (
        "coalesce(source_system, 'unknown')"
        if "source_system" in combined.columns
        else "'unknown'"
    )
    order = [f"source_system = '{source}' DESC" for source in OVERLAP_POLICIES[policy]]
    if "playerid" in combined.columns:
        order.append("playerid")
    return first_per_key(
        combined.withColumn("source_system", expr(source_sql)),
        [entity_col, "season"],
        order,
    ).drop("playerid")


def compare_sources(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare at-bats and hits per batter between the two sources, for the seasons that both cover."""
    source_dfs = [
        seasons.filter("batter IS NOT NULL").selectExpr(
            "string(batter) AS batter",
            "season",
            f"at_bats AS {prefix}_at_bats",
            f"hits AS {prefix}_hits",
        )
        for prefix, seasons in (("feed", feed), ("hist", history))
    ]
    count_cols = ("feed_at_bats", "feed_hits", "hist_at_bats", "hist_hits")
    batter_totals = checkpoint(
        source_dfs[0]
        .unionByName(source_dfs[1], allowMissingColumns=True)
        .groupBy("batter", "season")
        .agg(*(expr(f"sum({column}) AS {column}") for column in count_cols))
    )
    season_coverage = batter_totals.groupBy("season").agg(
        expr("count(feed_hits) > 0 AND count(hist_hits) > 0 AS shared")
    )
    # Safe to broadcast: one row per season, regardless of the number of batters.
    return batter_totals.join(
        broadcast(season_coverage.filter("shared")), "season", "semi"
    ).selectExpr(
        "batter",
        "season",
        *count_cols,
        """CASE WHEN hist_hits IS NULL THEN 'feed_only'
                WHEN feed_hits IS NULL THEN 'history_only'
                WHEN feed_at_bats = hist_at_bats AND feed_hits = hist_hits THEN 'equal'
                ELSE 'different' END AS status""",
    )


def compare_team_codes(
    pitches: DataFrame, history: DataFrame, feed_start: int
) -> DataFrame:
    """Return each team code with its first and last season in each source, and a ``status``.

    Codes are never mapped between sources. A 'history_only' code is still in use in or after ``feed_start``
    but absent from the feed, so the team probably continues under a 'feed_only' code.
    The remaining codes are 'shared', or 'ended' if they were last used before the feed began.
    """
    season_range_aggs = (
        expr(f"{agg_func}({source}) AS {source}_{suffix}")
        for source in ("history", "feed")
        for agg_func, suffix in (("min", "first"), ("max", "last"))
    )
    return (
        history.selectExpr("team", "season AS history")
        .unionByName(
            pitches.selectExpr("batting_team AS team", "season AS feed"),
            allowMissingColumns=True,
        )
        .filter("team IS NOT NULL")
        .groupBy("team")
        .agg(*season_range_aggs)
        .selectExpr(
            "*",
            f"""CASE WHEN history_last IS NULL THEN 'feed_only'
                     WHEN feed_first IS NOT NULL THEN 'shared'
                     WHEN history_last >= {feed_start} THEN 'history_only'
                     ELSE 'ended' END AS status""",
        )
    )
