import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from ballpark.llm.buckets import (
    build_cross_cluster_tiles,
    build_neighborhoods,
    explode_bucket_keys,
)
from ballpark.llm.components import find_connected_components
from tests.llm.support import reference_connected_components
from tests.support import make_df, sorted_rows


def test_buckets_with_same_leader_merge_into_one_neighborhood(spark):
    items_df = spark.sql("""SELECT id, 1L AS weight, keys FROM VALUES
           (1L, array(10L, 20L)), (2L, array(10L, 20L)), (3L, array(11L, 20L)), (4L, array(11L, 21L)),
           (5L, array(12L, 22L)) AS items(id, keys)""")
    members_df, has_oversized_neighborhoods = build_neighborhoods(
        explode_bucket_keys(items_df), block_weight=2
    )
    assert has_oversized_neighborhoods
    assert sorted_rows(
        members_df.selectExpr("leader", "id", "sort_array(tables)", "blocks")
    ) == [
        (1, 1, [0, 1], 2),
        (1, 2, [0, 1], 2),
        (1, 3, [1], 2),
        (3, 3, [0], 1),
        (3, 4, [0], 1),
    ]


def test_tiles_are_bounded_and_cover_each_pair_outside_largest_cluster_once(spark):
    cluster_by_id = {
        item_id: 0 if item_id < 300 else random.Random(item_id).choice([None, 1, 2])
        for item_id in range(340)
    }
    rows = [(0, item_id, 1, cluster) for item_id, cluster in cluster_by_id.items()] + [
        (7, item_id, 1, 0) for item_id in range(99)
    ]
    members_df = make_df(
        spark, rows, leader="bigint", id="bigint", weight="bigint", clan="bigint"
    )
    tiles = defaultdict(list)
    for row in build_cross_cluster_tiles(members_df, block_weight=20).collect():
        tiles[row.leader, row.low, row.high].append(row)
    pair_counts = Counter(
        frozenset([left.id, right.id])
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if (left.is_low and right.is_high) or (left.is_high and right.is_low)
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(cluster_by_id, 2) if max(pair) >= 300
    )
    assert max(map(len, tiles.values())) < 70


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    component_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        spark, [*edges, *edges[:50], (None, 1)], id="bigint", other="bigint"
    ).repartition(8)
    assert sorted_rows(find_connected_components(edges_df)) == sorted(
        pair for pair in component_by_node.items() if pair[0] != pair[1]
    )
