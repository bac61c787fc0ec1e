"""Apply, audit and extend the crosswalk from history IDs to feed batter IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.functions.text import (
    clean_id_sql,
    normalize_name_sql,
    given_name_first_sql,
)
from ballpark.operators.edit_distance import near_matches
from ballpark.operators.graph import connected_components
from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key
from ballpark.schemas import HISTORY_SOURCE
from ballpark.sources.scratch import checkpoint


def resolve_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate to one ``mapped_batter`` per history ID, keeping the first line even if it has no target."""
    deduped_df = first_per_key(
        crosswalk.filter("playerid IS NOT NULL"), ["playerid"], ["line_no"]
    )
    return deduped_df.selectExpr(
        "playerid", f"{clean_id_sql('target')} AS mapped_batter", "line_no"
    )


def with_batter_ids(seasons: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``batter``: the mapped feed ID, falling back to the history ID prefixed with its source name."""
    return (
        seasons.join(resolve_crosswalk(crosswalk), "playerid", "left")
        .withColumn(
            "batter", expr(f"coalesce(mapped_batter, '{HISTORY_SOURCE}:' || playerid)")
        )
        .drop("mapped_batter", "line_no")
    )


def crosswalk_coverage(crosswalk: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row of six metrics on crosswalk coverage of the batting lines. All are 0 if ``lines`` is empty."""
    entries = crosswalk.selectExpr(
        "playerid", "line_no", f"{clean_id_sql('target')} AS target", "false AS batted"
    )
    batters = (
        lines.select("playerid").distinct().selectExpr("playerid", "true AS batted")
    )
    player_coverage = (
        entries.unionByName(batters, allowMissingColumns=True)
        .groupBy("playerid")
        .agg(
            expr("count_if(NOT batted) AS entries"),
            expr("min(target) <> max(target) AS ambiguous"),
            expr("min_by(target, line_no) IS NOT NULL AS mapped"),
            expr("bool_or(batted) AS batted"),
        )
    )
    metric_exprs = {
        "mapping_file_rows": "sum(entries)",
        "mapping_file_player_ids": "count_if(entries > 0 AND playerid IS NOT NULL)",
        "ambiguous_player_ids": "count_if(ambiguous AND playerid IS NOT NULL)",
        "player_ids_in_output": "count_if(batted)",
        "mapped_player_ids_in_output": "count_if(batted AND mapped)",
        "unmapped_player_ids_in_output": "count_if(batted AND NOT mapped)",
    }
    return player_coverage.selectExpr(
        *(
            f"IF(bool_or(batted), {sql}, 0) AS {name}"
            for name, sql in metric_exprs.items()
        )
    )


def crosswalk_clusters(crosswalk: DataFrame) -> DataFrame:
    """Cluster history IDs that share feed IDs, directly or transitively. A clean cluster is a one-to-one mapping."""
    entries = crosswalk.filter("playerid IS NOT NULL").selectExpr(
        "playerid", f"{clean_id_sql('target')} AS target"
    )
    edges = checkpoint(entries.distinct())
    components = connected_components(
        edges.filter("target IS NOT NULL"), member="playerid", group="target"
    )

    # Assign each target to the smallest ID that maps to it, so it is counted only once.
    target_owners = (
        edges.filter("target IS NOT NULL")
        .groupBy("target")
        .agg(expr("min(playerid) AS playerid"))
    )
    player_clusters = checkpoint(
        edges.select("playerid")
        .unionByName(target_owners, allowMissingColumns=True)
        .groupBy("playerid")
        .agg(expr("count(target) AS owned"))
        .join(components, "playerid", "left")
        .selectExpr("playerid", "coalesce(component, playerid) AS cluster_id", "owned")
    )
    cluster_sizes = player_clusters.groupBy("cluster_id").agg(
        expr("count(*) AS player_ids"), expr("sum(owned) AS targets")
    )
    return (
        Lookup.of(cluster_sizes.filter("player_ids > 1"))
        .join_to(player_clusters, ["cluster_id"], "left")
        .selectExpr(
            "playerid",
            "cluster_id",
            "coalesce(player_ids, 1) AS player_ids",
            "coalesce(targets, owned) AS targets",
        )
        .selectExpr("*", "player_ids = 1 AND targets = 1 AS is_clean")
    )


def suggest_mappings(
    people: DataFrame,
    batting: DataFrame,
    crosswalk: DataFrame,
    players: DataFrame,
    active_since: int = 2014,
) -> DataFrame:
    """Fuzzy-match recent unmapped history players to unmapped feed batters by name, within an edit distance of two."""
    mappings = resolve_crosswalk(crosswalk).filter("mapped_batter IS NOT NULL")
    recent_player_ids = (
        batting.filter(f"yearid >= {active_since}").select("playerid").distinct()
    )
    mapped_batter_ids = mappings.select("mapped_batter").distinct()
    unmapped_players = (
        people.join(recent_player_ids, "playerid", "semi")
        .join(mappings, "playerid", "anti")
        .selectExpr("playerid", "concat_ws(' ', namefirst, namelast) AS name")
    )
    unmapped_batters = (
        players.filter("batter IS NOT NULL")
        .join(mapped_batter_ids, expr("string(batter) = mapped_batter"), "anti")
        .selectExpr("batter", f"{given_name_first_sql('player_name')} AS name")
    )
    normalized_dfs = (
        df.withColumn("name", expr(normalize_name_sql("name"))).filter("name <> ''")
        for df in (unmapped_players, unmapped_batters)
    )
    return near_matches(*normalized_dfs, text="name")
