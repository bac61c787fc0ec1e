"""Analyst-facing reports built from a published snapshot."""

from functools import reduce

from pyspark.sql import DataFrame

from ballpark.analytics import reports
from ballpark.schemas import PUBLISHED
from ballpark.sources.snapshots import Snapshot

_REPORTED_TABLES = (
    "player_season_metrics",
    "player_career_metrics",
    "team_season_metrics",
    "team_career_metrics",
)


def standard_report(snapshot: Snapshot, team: str) -> DataFrame:
    """Return table row counts, the latest leaders, one team's history and the league trend in long format."""
    tables = {name: _read_metric_table(snapshot, name) for name in _REPORTED_TABLES}
    players_df = tables["player_season_metrics"]
    teams_df = tables["team_season_metrics"]

    def build_section(
        name: str,
        df: DataFrame,
        label_expr: str,
        value_expr: str = "ops",
        position_expr: str = "position",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS section",
            f"{position_expr} AS position",
            f"string({label_expr}) AS label",
            "smallint(season) AS season",
            f"double({value_expr}) AS value",
        )

    row_count_sections = (
        build_section(
            "table_rows",
            df.selectExpr("NULL AS season", "count(*) AS rows"),
            f"'{name}'",
            "rows",
            str(position),
        )
        for position, (name, df) in enumerate(tables.items(), start=1)
    )
    player_label_expr = "player_name" if "player_name" in players_df.columns else "NULL"
    trend_position_expr = "row_number() OVER (ORDER BY season)"
    sections = [
        *row_count_sections,
        build_section(
            "ops_leaders", reports.get_top_players(players_df), player_label_expr
        ),
        build_section("team_leaders", reports.team_leaders(teams_df), "team"),
        build_section("team_history", reports.get_team_history(teams_df, team), "team"),
        build_section(
            "league_ops_trend",
            reports.compute_league_trend(teams_df),
            "NULL",
            "league_avg_team_ops",
            trend_position_expr,
        ),
    ]
    return reduce(DataFrame.union, sections)


def describe_views(snapshot: Snapshot) -> DataFrame:
    """Register the snapshot's tables as SQL views and return each view's columns and row count."""
    view_queries = (
        f"SELECT '{view}' AS view_name, '{', '.join(PUBLISHED[view])}' AS columns, count(*) AS rows FROM {view}"
        for view in snapshot.register_views()
    )
    return snapshot.store.spark.sql(" UNION ALL ".join(view_queries))


def _read_metric_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a table with its published schema, falling back to the stored schema if any columns are missing."""
    stored_df = snapshot.store.spark.read.parquet(snapshot.path(name))
    return (
        snapshot.read(name)
        if set(stored_df.columns) >= set(PUBLISHED[name])
        else stored_df
    )
