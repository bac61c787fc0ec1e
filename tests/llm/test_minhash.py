import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ballpark.errors import InvalidOptionsError
from ballpark.llm import queries
from ballpark.llm.arrays import splitmix64
from ballpark.llm.buckets import compare_tiles
from ballpark.llm.definitions import NEAR_DUPLICATE_DOCUMENTS_SQL
from ballpark.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicate_documents,
    compute_shingle_sets,
    super_minhash,
)
from ballpark.llm.prefixes import PrefixIndex, select_prefix_shingles
from ballpark.sources.scratch import checkpoint
from tests.llm.support import (
    run_duckdb_query,
    make_documents_df,
    prose,
    reference_connected_components,
    to_string_array,
    with_clashing_columns,
    replace_random_words,
)
from tests.support import assert_same_rows, sorted_rows


def shingles(text) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_dedup(rows, threshold_percent) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left
        and 100 * (overlap := len(left & right))
        >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_connected_components(dict(shingle_sets), edges)
    return sorted(
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    )


def make_near_duplicate_groups(
    seed: int, group_sizes: list[int], most_changes: int
) -> list[tuple]:
    rng, texts = random.Random(seed), []
    for size in group_sizes:
        group = [prose(rng, 150)]
        for _ in range(size - 1):
            group.append(
                replace_random_words(
                    rng, rng.choice(group[:8]), rng.randint(0, most_changes)
                )
            )
        texts += group
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_shingle_set_sizes_and_overlaps_match_reference():
    texts = [None, "", " \t\n", "a", "A", "a b", "a\x0bb", "É", "é", "a\xa0b"]
    texts += ["a a a a a a a", "a b c d e", "z A b c d e f"]
    shingle_sets = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(to_string_array(texts), 5)
    ]
    assert [[len(left & right) for left in shingle_sets] for right in shingle_sets] == [
        [len(shingles(left) & shingles(right)) for left in texts] for right in texts
    ]


def test_early_stopping_signature_matches_full_permutations():
    size, rng = 32, np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 2, 7, 40, 400)]
    for elements, signature in zip(sets, super_minhash(sets, size)):
        expected = [2**64] * size
        permutations = [list(range(size)) for _ in elements]
        states = elements
        for rank in range(size):
            states = splitmix64(states)
            for permutation, state, draw in zip(
                permutations, states.tolist(), splitmix64(states).tolist()
            ):
                swap_index = rank + ((state >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 48 | draw >> 16
                )
        assert signature.tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (600, 60), np.uint64)
    estimates = (
        super_minhash(list(unions[:, :45]), 256)
        == super_minhash(list(unions[:, 15:]), 256)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 256


def test_groups_match_brute_force_when_large_buckets_are_split_into_blocks(
    spark, as_if_large
):
    rows = make_near_duplicate_groups(1, [150, 30, 5, 2, 2, *[1] * 40], most_changes=5)
    groups_df = group_near_duplicate_documents(
        make_documents_df(spark, rows), MinHashConfig(block_shingles=6000)
    )
    assert sorted_rows(groups_df) == brute_force_dedup(rows, 80)


def make_templated_pages(seed: int, extra_word_counts: list[int]) -> list[tuple]:
    """Generate synthetic pages that share a 200-word template followed by page-specific words."""
    rng = random.Random(seed)
    template = prose(rng, 200)
    return list(
        zip(
            rng.sample(range(9999), len(extra_word_counts)),
            (f"{template} {prose(rng, n)}" for n in extra_word_counts),
        )
    )


def test_templated_page_groups_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    rows = make_templated_pages(4, [rng.randint(15, 60) for _ in range(260)])
    rows += [
        (10_000 + n, replace_random_words(rng, text, n % 7))
        for n, (_, text) in enumerate(rows[:60])
    ]
    rows += [(rows[0][0], rows[0][1].upper()), (rows[1][0], rows[2][1] + " more")]
    expected = brute_force_dedup(rows, 80)
    assert (
        sorted_rows(
            group_near_duplicate_documents(
                make_documents_df(spark, rows), MinHashConfig(block_shingles=9000)
            )
        )
        == expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected) < 220


def test_tile_replication_is_bounded_for_many_templated_pages(spark, monkeypatch):
    def compare_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return compare_tiles(tiles, *args)

    tile_row_counts = []
    rows = make_templated_pages(5, [28] * 4000)
    monkeypatch.setattr("ballpark.llm.minhash.compare_tiles", compare_tiles_spy)
    assert (
        group_near_duplicate_documents(
            make_documents_df(spark, rows), MinHashConfig(block_shingles=20_000)
        )
        .filter("NOT kept")
        .isEmpty()
    )
    assert sum(tile_row_counts) < 1.5 * len(rows)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefix_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(6)
    sets = [
        {*range(rng.randint(4, 12)), *rng.sample(range(40), rng.randint(0, 5))}
        for _ in range(150)
    ]
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }

    index = PrefixIndex(
        np.array([shingle for shingle_set in sets for shingle in shingle_set]),
        np.array(list(map(len, sets))),
        threshold,
    )
    rows = [
        (doc_id, doc_id, doc_id, list(shingle_set))
        for doc_id, shingle_set in enumerate(sets)
    ]
    df = spark.createDataFrame(rows, ["id", "digest", "clan", "shingles"])
    prefix_shingles = [set() for _ in sets]
    for doc_id, _, shingle in select_prefix_shingles(
        df, threshold, checkpoint
    ).collect():
        prefix_shingles[doc_id].add(shingle)
    assert (
        set()
        < similar_pairs
        <= {(a, b) for a, b in pairs if index.partners(a)[b]}
        < set(pairs)
    )
    assert (
        similar_pairs
        <= {(a, b) for a, b in pairs if prefix_shingles[a] & prefix_shingles[b]}
        < set(pairs)
    )


def test_near_duplicate_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir),
        run_duckdb_query(data_dir, NEAR_DUPLICATE_DOCUMENTS_SQL),
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(3)
    words = prose(rng, 24).split()
    other_words = prose(rng, 24).split()
    long_text = prose(rng, 150_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:21]).upper()),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:20])),
        *[
            (5, None),
            (6, None),
            (7, ""),
            (8, " "),
            (9, "two words"),
            (10, "Two\nwords"),
            (10, "Two\nwords"),
        ],
        *[
            (11, long_text),
            (12, replace_random_words(rng, long_text, 1000)),
            (12, "other text"),
            (13, "other text"),
        ],
    ]
    df = with_clashing_columns(make_documents_df(spark, [*rows, (None, "two words")]))
    actual = sorted_rows(
        group_near_duplicate_documents(df, MinHashConfig(threshold=0.85))
    )
    assert actual == [*brute_force_dedup(rows, 85), (None, 1, None, True)]
    assert actual[1] == (2, 17, 1, False) and actual[3] == (4, 16, 4, True)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (4, "c"),
        (5, None),
        (None, "c"),
        (None, "d"),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "A b"),
        (4, "c"),
        (5, None),
        (None, "c"),
        (None, "d"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(threshold=0), MinHashConfig(threshold=0.3, signature_size=4)],
)
def test_rejects_infeasible_config(spark, similarity):
    with pytest.raises(InvalidOptionsError):
        group_near_duplicate_documents(make_documents_df(spark, []), similarity)
