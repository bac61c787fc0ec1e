import math

import numpy as np
import pyarrow as pa
import pytest

from ballpark.llm import queries
from ballpark.llm.definitions import NEAR_DUPLICATE_EMBEDDINGS_SQL
from ballpark.llm.embeddings import (
    ProjectionHash,
    group_near_duplicate_embeddings,
    estimate_background_similarity,
)
from tests.llm.support import (
    run_duckdb_query,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    component_by_id = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, component_by_id[vec_id], component_by_id[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def test_groups_and_degrees_match_brute_force_when_large_buckets_are_split(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    cluster_specs = (
        [(1, 0)] * 100 + [(2, 0.27)] * 30 + [(25, 0.3), (200, 0.3), (60, 0.05)]
    )
    sizes, spreads = zip(*cluster_specs)
    noise_scales = np.repeat(spreads, sizes) * rng.uniform(0.3, 1.2, sum(sizes))
    centers = np.repeat(rng.standard_normal((len(sizes), 64)), sizes, axis=0)
    vectors = centers + noise_scales[:, None] * rng.standard_normal(centers.shape)
    vectors = np.concatenate([vectors, vectors[::5], vectors[::50]])
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )
    groups_df = group_near_duplicate_embeddings(
        make_embeddings_df(spark, rows), recall=1 - 1e-7, block_values=64 * 30
    )
    assert sorted_rows(groups_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("group_size", [100, 1_000_000])
def test_lsh_meets_recall_at_threshold_with_few_false_collisions_at_any_size(
    group_size,
):
    rng = np.random.default_rng(1)
    orthonormal_pairs = np.linalg.qr(rng.standard_normal((2000, 64, 2))).Q
    vectors = orthonormal_pairs[:, :, 0]
    orthogonal_vectors = orthonormal_pairs[:, :, 1]
    lsh = ProjectionHash.tuned(0.93, 0.99, {0.0: group_size})
    keys = lsh.keys(vectors)
    assert (
        keys == lsh.keys(0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal_vectors)
    ).any(axis=1).mean() >= 0.98
    assert (keys == lsh.keys(orthogonal_vectors)).mean() < 0.05 / group_size
    assert np.array_equal(keys[7:8], lsh.keys(vectors[7:8]))


def test_keys_are_unique_across_hash_tables_even_if_all_cells_are_equal():
    vectors = np.linalg.qr(np.random.default_rng(4).standard_normal((16, 16))).Q
    keys = ProjectionHash(cell=1e9, projections=3, tables=200).keys(vectors)
    assert (keys == keys[0]).all() and len(set(keys[0])) == 200


def make_correlated_vectors(
    count: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors with a shared direction and pairwise similarity near ``cosine``, plus a near duplicate of each."""
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((count, 127, 2))
    ).Q
    vectors = np.column_stack(
        [
            np.full(count, math.sqrt(cosine)),
            math.sqrt(1 - cosine) * orthonormal_pairs[:, :, 0],
        ]
    )
    return vectors, 0.9301 * vectors + math.sqrt(1 - 0.9301**2) * np.pad(
        orthonormal_pairs[:, :, 1], [(0, 0), (1, 0)]
    )


@pytest.mark.parametrize(("cosine", "most_met"), [(0.7, 0.001), (0.8, 0.01)])
def test_tuning_for_a_million_correlated_vectors_limits_false_collisions(
    cosine, most_met
):
    vectors, near_duplicates = make_correlated_vectors(150, cosine, seed=2)
    lsh = ProjectionHash.tuned(0.93, 0.97, {cosine: 1_000_000})
    keys = lsh.keys(vectors)
    assert (keys == lsh.keys(near_duplicates)).any(axis=1).mean() >= 0.9
    assert (
        np.mean(
            [
                (keys == np.roll(keys, shift, axis=0)).any(axis=1)
                for shift in range(1, 75)
            ]
        )
        < most_met
    )


def test_estimates_background_similarity_and_finds_duplicates_in_correlated_vectors(
    spark,
):
    vectors, near_duplicates = make_correlated_vectors(1500, 0.7, seed=3)
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            [*vectors.tolist(), *near_duplicates[:300].tolist()]
        )
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    similarity_histogram = estimate_background_similarity(
        embeddings_df.selectExpr(
            "vec_id AS id", "embedding AS vector", "label AS scope"
        ),
        0.93,
    )
    assert sum(similarity_histogram.values()) == pytest.approx(len(rows), rel=0.01)
    assert np.average(
        list(similarity_histogram), weights=list(similarity_histogram.values())
    ) == pytest.approx(0.68, abs=0.01)

    actual_degrees = np.array(
        sorted_rows(group_near_duplicate_embeddings(embeddings_df))
    )[:, 1]
    expected_degrees = np.array(brute_force_dedup(rows))[:, 1]
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 500


def test_edge_case_rows(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, -math.inf, 3.0],
    ]
    rows = [
        *[
            (1, valid_vector, 0),
            (1, valid_vector, 0),
            (1, valid_vector, 5),
            (2, valid_vector, 0),
            (3, [1e38, 2e38, 3e38], 0),
        ],
        *[
            (4, valid_vector, 1),
            (5, valid_vector, None),
            (6, valid_vector, None),
            (7, [*valid_vector, 0.0], 0),
            (None, valid_vector, 0),
        ],
        *[(10 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)],
    ]
    assert sorted_rows(
        group_near_duplicate_embeddings(
            with_clashing_columns(make_embeddings_df(spark, rows))
        )
    ) == [
        *[(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *[
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (4, 5, 6, 7, *range(10, 22), None)
        ],
    ]


def test_source_table_matches_all_pairs_sql(spark, data_dir):
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, data_dir),
        run_duckdb_query(data_dir, NEAR_DUPLICATE_EMBEDDINGS_SQL),
    )


def test_empty_table(spark):
    assert (
        group_near_duplicate_embeddings(make_embeddings_df(spark, [])).collect() == []
    )
