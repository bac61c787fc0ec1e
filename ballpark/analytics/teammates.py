"""Teammate graph analytics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from ballpark.operators.graph import bfs_distances


def compute_distance_to_hits_leader(batting_lines: DataFrame) -> DataFrame:
    """Compute each player's shortest distance to the career hits leader in the teammate graph, or null if unreachable."""
    career_hits = batting_lines.groupBy("playerid").agg(expr("sum(hits) AS hits"))
    hits_leader = career_hits.orderBy(desc("hits"), "playerid").first()
    root_id = hits_leader.playerid if hits_leader else ""
    distances = bfs_distances(
        batting_lines.filter("team IS NOT NULL"),
        "playerid",
        ["team", "season"],
        root_id,
    )
    return career_hits.join(distances, "playerid", "left").select(
        "playerid",
        lit(root_id).alias("root_id"),
        when(col("playerid") == root_id, 0)
        .otherwise(col("distance"))
        .alias("distance"),
    )
