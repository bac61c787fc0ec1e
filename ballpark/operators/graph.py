"""Algorithms on bipartite member-group graphs that avoid generating all member pairs within a group."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import checkpoint, staging


def connected_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Label members with the smallest member of their ``component``. That smallest member is omitted from the result.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The number of iterations grows logarithmically with path length.
    """
    group_bounds = memberships.groupBy(group).agg(
        expr(f"min({member}) AS low"), expr(f"max({member}) AS top")
    )
    edges = (
        Lookup.of(group_bounds.filter("low <> top").drop("top"))
        .join_to(memberships, [group])
        .selectExpr(f"{member} AS high", "low")
    )
    with staging(memberships.sparkSession, "edges") as stage:
        while True:
            # Unlike checkpointing, writing a table also resets the size estimates, which each self-join squares.
            edges = stage(edges.filter("high <> low").distinct())
            adjacency = edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, other)"
            )
            nodes = adjacency.groupBy("node").agg(
                expr("min(other) AS least"), expr("count(*) AS degree")
            )
            nodes = Lookup.of(
                nodes.filter("least < node"), unsettled="count_if(degree > 1)"
            )
            if not nodes.measures["unsettled"]:
                return nodes.table.selectExpr(f"node AS {member}", "least AS component")
            edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = nodes.narrowed("node AS low", "least").join_to(edges, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(expr("min(low) AS least"))
    return (
        Lookup.of(min_neighbors)
        .join_to(edges, ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
    )


def bfs_distances(
    memberships: DataFrame, member: str, group: list[str], start: str
) -> DataFrame:
    """Return each reachable member's ``distance`` from ``start``, where members sharing a group are one hop apart.

    Runs a breadth-first search over the groups, expanding only the frontier. Memberships are cached partitioned
    and sorted by member, so each level shuffles only the members and groups adjacent to the frontier.
    """
    memberships = checkpoint(memberships.select(member, *group).distinct())
    is_start = col(member) == lit(start)
    levels = [Lookup.of(memberships.filter(is_start).select(*group))]
    by_member = (
        memberships.repartition(max(memberships.rdd.getNumPartitions(), 1), member)
        .sortWithinPartitions(member)
        .persist()
    )
    try:
        while levels[-1].measures["rows"]:
            frontier_members = levels[-1].join_to_few(by_member, group).select(member)
            candidates = by_member.join(
                frontier_members.hint("merge"), member, "semi"
            ).selectExpr(*group, "true AS is_new")
            # A visited group adjacent to the frontier can only be in the current or previous level.
            visited = (level.table.selectExpr("*", "false") for level in levels[-2:])
            groups = (
                reduce(DataFrame.union, visited, candidates)
                .groupBy(*group)
                .agg(expr("min(is_new) AS is_new"))
            )
            levels.append(Lookup.of(groups.filter("is_new").drop("is_new")))
    finally:
        by_member.unpersist()
    level_dfs = (
        level.table.withColumn("steps", lit(depth))
        for depth, level in enumerate(levels, start=1)
    )
    distance = when(is_start, 0).otherwise(F.min("steps"))
    reachable_groups = Lookup.of(reduce(DataFrame.union, level_dfs))
    return (
        reachable_groups.join_to(memberships, group)
        .groupBy(member)
        .agg(distance.alias("distance"))
    )
