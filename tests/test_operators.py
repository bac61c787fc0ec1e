"""Tests of the generic operators against brute-force results, on both the small- and large-table code paths."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from ballpark.concurrency import run_concurrently
from ballpark.operators.edit_distance import near_matches
from ballpark.operators.graph import connected_components, bfs_distances
from ballpark.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    find_hot_keys,
    null_safe_join,
    salted_join,
)
from ballpark.operators.neighbors import nearest_neighbors
from ballpark.operators.ranking import with_dense_rank
from ballpark.operators.runs import consecutive_runs
from tests.support import (
    assert_same_rows,
    edit_distance,
    make_df,
    get_executed_plan,
    sorted_rows,
    settings,
)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    rows = (
        [(1, n % 3) for n in range(200)]
        + [(None, 0)] * 90
        + [(7, 0)] * 50
        + [(2, 0), (3, None)]
    )
    fact_df = make_df(spark, rows, key="int", value="int").repartition(4)
    dim_df = make_df(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (9, "e")],
        key="int",
        label="string",
    )
    hot_keys = find_hot_keys(fact_df, ["key"])
    assert sorted_rows(hot_keys, "key") == [(1,), (7,), (None,)]
    assert_same_rows(
        salted_join(fact_df, dim_df, ["key"], how, hot_keys),
        null_safe_join(fact_df, dim_df, ["key"], how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(3_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = Lookup.of(
        spark.range(3_000).selectExpr("id AS key", "1 AS label")
    ).join_to(fact_df, ["key"])
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert rows_per_partition.total() == 3_000
    assert max(rows_per_partition.values()) < 3_000 / 4


def test_lookup_is_broadcast_only_below_threshold(spark):
    fact_df = spark.range(10).selectExpr("id AS key")
    long_text_df = spark.range(70).selectExpr(
        "id AS key", "repeat('x', 1000000) AS text"
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        Lookup.of(long_text_df.limit(2)).join_to(fact_df, ["key"])
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        Lookup.of(long_text_df).join_to(fact_df, ["key"])
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("100", 100), ("2048b", 2048), ("64MB", 2**26), ("1g", 2**30)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_hot_key_threshold_is_lower_for_many_to_many_joins(spark, as_if_large):
    df = spark.range(10_000).selectExpr("greatest(id, 99) AS key")
    assert find_hot_keys(df, ["key"]) is None
    assert sorted_rows(find_hot_keys(df, ["key"], on_both_sides=True)) == [(99, 17)]


def test_failure_cancels_concurrent_jobs(spark):
    long_running_df = spark.range(10**15, numPartitions=2).selectExpr("max(hash(id))")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"endless": long_running_df.collect, "failing": lambda: 1 / 0}
        )


def test_dense_rank_handles_ties_without_gaps(spark, any_size):
    totals = (
        [0] * 500
        + random.Random(6).choices(range(-50, 3_000), k=1_000)
        + [2**63 - 1, 2**63 - 2, -(2**63)]
    )
    expected_ranks = {
        total: rank
        for rank, total in enumerate(sorted(set(totals), reverse=True), start=1)
    }
    ranked_df = with_dense_rank(
        make_df(spark, zip(totals), hits="bigint"), "hits", "rank"
    )
    assert sorted_rows(ranked_df) == [
        (total, expected_ranks[total]) for total in sorted(totals)
    ]


def test_consecutive_runs_are_merged_across_blocks(spark, any_size):
    rng = random.Random(1)
    sequences = {
        1: ["a"] * 400,
        2: rng.choices("aaab", k=500),
        3: list("ab" * 100),
        4: ["a"],
        5: ["b"] * 300 + ["a"],
    }
    rows = [
        (key, pos // 3, pos, value)
        for key, sequence in sequences.items()
        for pos, value in enumerate(sequence)
    ]
    expected = []
    for key, sequence in sequences.items():
        for run_number, (value, run) in enumerate(
            groupby(range(len(sequence)), key=sequence.__getitem__), start=1
        ):
            positions = list(run)
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    len(positions),
                    positions[0] // 3,
                    positions[-1] // 3,
                )
            )
    rng.shuffle(rows)
    df = make_df(spark, rows, key="int", day="int", place="int", value="string")
    assert (
        sorted_rows(consecutive_runs(df, "key", ["day", "place"], "value")) == expected
    )


def test_near_matches_finds_all_pairs_within_edit_distance(spark, any_size):
    rng = random.Random(2)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"abc"]) + text[pos + rng.randrange(2) :]
            )
        return text

    left = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(16), 40, 90]
        for _ in range(6)
    ] + ["abab"] * 30
    right = [add_typos(text) for text in left for _ in range(3)]
    distances = {
        (left_text, right_text): edit_distance(left_text, right_text)
        for left_text in set(left)
        for right_text in set(right)
        if abs(len(left_text) - len(right_text)) < 3
    }
    expected = [
        (left_id, right_id, distances[left_text, right_text])
        for left_id, left_text in enumerate(left)
        for right_id, right_text in enumerate(right)
        if distances.get((left_text, right_text), 3) <= 2
    ]
    left_df = make_df(spark, enumerate(left), first="int", name="string")
    right_df = make_df(spark, enumerate(right), second="int", name="string")
    assert sorted_rows(near_matches(left_df, right_df, text="name")) == expected


def test_connected_components_handles_long_chains_and_large_groups(spark, any_size):
    nodes = [f"m{i:04}" for i in range(900)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:300]
    clique = nodes[300:800]
    ring = nodes[800:890]
    isolated = nodes[890:]
    edges = [
        (node, f"chain{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "crowd") for node in clique] * 2
    edges += [
        (node, f"ring{(i + offset) % len(ring)}")
        for i, node in enumerate(ring)
        for offset in (0, 1)
    ]
    edges += [(node, group) for node, group in zip(isolated, reversed(isolated))]
    expected = sorted(
        (node, min(component))
        for component in (chain, clique, ring)
        for node in component
        if node != min(component)
    )
    assert (
        sorted_rows(
            connected_components(
                make_df(spark, edges, member="string", club="string"), "member", "club"
            )
        )
        == expected
    )


def test_bfs_distances_returns_shortest_path_lengths(spark, any_size):
    edges = [(f"m{i}", i + offset) for i in range(8) for offset in (0, 1)]
    edges += [
        ("shortcut", 1),
        ("shortcut", 6),
        ("apart", 50),
        *((f"crowd{i}", 4) for i in range(40)),
    ]
    expected = {
        "m0": 0,
        "m1": 1,
        "shortcut": 1,
        "m2": 2,
        "m5": 2,
        "m6": 2,
        "m3": 3,
        "m4": 3,
        "m7": 3,
    }
    expected |= {f"crowd{i}": 4 for i in range(40)}
    edges_df = make_df(spark, edges, member="string", club="int")
    assert (
        dict(sorted_rows(bfs_distances(edges_df, "member", ["club"], "m0"))) == expected
    )


def test_nearest_neighbors_are_exact_at_any_density(spark, any_size):
    rng = random.Random(4)
    vectors = [
        [rng.gauss(0, stddev) + mean for _ in range(3)]
        for stddev, mean in [(1, 0), (1e-5, 2)]
        for _ in range(150)
    ]
    vectors += [[0.5, 0.5, 0.5]] * 150 + [[40.0, -40.0, 0.0], [0.5, 0.5, 0.500001]]
    points = [(rng.randrange(60), i, *vector) for i, vector in enumerate(vectors)]
    points += [(99, i, -3.0, -3.0, -3.0) for i in range(40)] + [
        (98, 0, -3.0, -3.0, -3.0)
    ]
    vector_by_key = {point[:2]: point[2:] for point in points}
    points_df = make_df(
        spark, points, owner="int", number="int", x="double", y="double", z="double"
    )
    neighbors = nearest_neighbors(points_df, ["owner", "number"], ["x", "y", "z"], k=5)
    neighbors = sorted_rows(
        neighbors,
        "owner",
        "number",
        "neighbor_rank",
        "other_owner",
        "other_number",
        "distance",
    )
    assert len({(*row[:2], *row[3:5]) for row in neighbors}) == 5 * len(points)
    for key, rows in groupby(neighbors, key=lambda row: row[:2]):
        rows = list(rows)
        expected = sorted(
            math.dist(vector_by_key[key], vector)
            for other_key, vector in vector_by_key.items()
            if other_key[0] != key[0]
        )[:5]
        assert [row[5] for row in rows] == pytest.approx(expected)
        assert [
            math.dist(vector_by_key[key], vector_by_key[row[3:5]])
            for row in rows
            if row[3] != key[0]
        ] == pytest.approx(expected)


def test_nearest_neighbors_returns_all_candidates_when_fewer_than_k(spark):
    points_df = make_df(
        spark,
        [(1, 1, 0.0), (1, 2, 1.0), (2, 1, 3.0)],
        owner="int",
        number="int",
        x="double",
    )
    neighbors_df = nearest_neighbors(points_df, ["owner", "number"], ["x"], k=5)
    assert sorted_rows(neighbors_df, "owner", "number", "distance") == [
        (1, 1, 3.0),
        (1, 2, 2.0),
        (2, 1, 2.0),
        (2, 1, 3.0),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_prefiltered_join_matches_unfiltered_join(spark, as_if_large, how):
    fact_df = make_df(
        spark,
        [(None, 0), (None, 1), *((n // 2, n) for n in range(4_000))],
        key="int",
        value="int",
    )
    dim_df = make_df(
        spark,
        [(key, str(key)) for key in (None, -1, *range(0, 1_850, 37))],
        key="int",
        note="string",
    )
    lookup = Lookup.of(dim_df)
    assert_same_rows(
        lookup.join_to_few(fact_df, ["key"], how),
        null_safe_join(fact_df, dim_df, ["key"], how),
    )
    assert lookup.screen(fact_df, ["key"], "passes").filter("passes").count() < 250
