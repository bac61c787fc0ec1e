"""Near-duplicate text detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    build_list_array,
    offsets_to_row_indices,
    splitmix64,
    split_batches,
    compute_bucket_keys,
    configure_arrow_batch_size,
)
from ballpark.llm.buckets import (
    compute_cluster_block_counts,
    compare_tiles,
    build_cross_cluster_tiles,
    build_neighborhoods,
    build_intra_block_tiles,
    explode_bucket_keys,
)
from ballpark.llm.components import find_connected_components, union_pairs
from ballpark.llm.documents import drop_documents_by_id
from ballpark.llm.prefixes import PrefixIndex, select_prefix_shingles
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import Stage, checkpoint, staging

# Fixed per-document comparison overhead, measured in shingles.
_DOCUMENT_WEIGHT = 256
# A task builds a prefix index after checking this many pairs per set, which is roughly the cost of building it.
_CHECKS_BEFORE_INDEX = 8
_SIGNATURE_SCHEMA = "id long, n_shingles long, digest binary, keys array<long>"
_SHINGLE_SET_SCHEMA = "id long, clan long, digest long, shingles array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``recall`` is the minimum probability that a pair exactly at ``threshold`` is compared; it is higher for more
    similar pairs. ``block_shingles`` bounds memory use per task and never causes a match to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_size: int = 256
    recall: float = 0.9995
    block_shingles: int = 1 << 19

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def rows_per_band(self) -> int:
        """Return the largest band size that meets ``recall``, which minimizes false positives, or 0 if none does."""
        size = self.signature_size
        false_negative_rates = {
            rows: (1 - self.threshold**rows) ** (size // rows)
            for rows in range(1, size + 1)
        }
        return max(
            (
                rows
                for rows, rate in false_negative_rates.items()
                if rate <= 1 - self.recall
            ),
            default=0,
        )


def group_near_duplicate_documents(
    documents_df: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component) and ``kept`` for every row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each text is represented by its set of distinct
    ``shingle_words``-word shingles, or by a single shingle if it has fewer words. Two documents match if the Jaccard
    similarity of their full sets of 64-bit shingle hashes is at least the threshold.

    Null and blank texts match nothing. Rows that share a ``doc_id`` are treated as one document with all of their
    matches. A row with a null ID matches nothing and is kept. Texts are never truncated, other columns are ignored,
    and empty input gives empty output.
    """
    if not 0 < similarity.threshold <= 1 or not similarity.rows_per_band():
        raise InvalidOptionsError(
            "The threshold must lie in (0, 1], and the signature must be long enough for the recall"
        )
    configure_arrow_batch_size(documents_df.sparkSession)
    texts_df = documents_df.selectExpr("bigint(doc_id) AS id", "text")
    with staging(documents_df.sparkSession, "near-duplicates") as stage:
        signatures_df = stage(
            texts_df.mapInArrow(
                partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
            )
        )
        representatives_df, duplicate_edges_df = _collapse_exact_duplicates(
            signatures_df.filter("id IS NOT NULL AND n_shingles > 0")
        )
        components_df = _find_duplicate_components(
            texts_df, representatives_df, duplicate_edges_df, similarity, stage
        )
        return checkpoint(
            signatures_df.select("id", "n_shingles")
            .join(components_df, "id", "left")
            .selectExpr(
                "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
            )
            .selectExpr("*", "doc_id <=> component_id AS kept")
        )


def drop_near_duplicates(
    documents_df: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each component, with all its columns and only one row per ID."""
    duplicates_df = group_near_duplicate_documents(documents_df, similarity).filter(
        "NOT kept"
    )
    return drop_documents_by_id(documents_df, duplicates_df, one_row_per_id=True)


def _collapse_exact_duplicates(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID document for each distinct shingle set, and an edge to it from each of its duplicates.

    This prevents exact duplicates from skewing the LSH buckets.
    """
    duplicate_digests = Lookup.of(
        signatures_df.groupBy("digest")
        .agg(expr("min(id) AS other"), expr("max(id) AS last"))
        .filter("other < last")
        .drop("last")
    )
    duplicates = Lookup.of(
        duplicate_digests.join_to(signatures_df.select("id", "digest"), ["digest"])
        .filter("id <> other")
        .distinct()
    )
    return duplicates.join_to_few(
        signatures_df, ["id", "digest"], "anti"
    ), duplicates.table.drop("digest")


def _find_duplicate_components(
    texts_df: DataFrame,
    representatives_df: DataFrame,
    duplicate_edges_df: DataFrame,
    similarity: MinHashConfig,
    stage: Stage,
) -> DataFrame:
    """Return the connected components of the exact-duplicate edges and all verified edges between representatives.

    An oversized (multi-block) neighborhood of near duplicates collapses into one cluster through its members' edges to
    the leader. If the members outside that cluster still exceed one block, the neighborhood is *loose*. Comparing all
    its pairs would be quadratic, so it is rebucketed by prefix shingles instead.
    """
    block_size = similarity.block_shingles

    def join_texts(df: DataFrame, ids_df: DataFrame) -> DataFrame:
        required_texts_df = (
            Lookup.of(ids_df.select("id").distinct())
            .screen(texts_df, ["id"], "needed")
            .filter("needed")
        )
        return df.join(
            required_texts_df.repartition("id").distinct().hint("merge"), "id"
        ).drop("weight", "blocks", "needed")

    def compare_and_merge(
        tiles_df: DataFrame, ids_df: DataFrame, known_edges_df: DataFrame
    ) -> DataFrame:
        # Checkpoint the edges, since merging them in the same tasks would need a second Python worker per task.
        edges_df = checkpoint(
            compare_tiles(
                join_texts(tiles_df, ids_df),
                partial(_link_tile, similarity),
                "id long, other long",
            )
        )
        return find_connected_components(edges_df.union(known_edges_df))

    def compare_within_blocks(
        entries_df: DataFrame, known_edges_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the components after intra-block comparison, and any oversized neighborhoods with theirs as ``clan``."""
        members_df, has_oversized = build_neighborhoods(entries_df, block_size)
        if not has_oversized:
            return (
                compare_and_merge(
                    build_intra_block_tiles(members_df.selectExpr("*", "id AS clan")),
                    members_df,
                    known_edges_df,
                ),
                None,
            )
        primary_leader_expr = (
            "min(IF(blocks > 1, leader, NULL)) OVER (PARTITION BY id) AS home"
        )
        primary_members_df = members_df.selectExpr(
            "*", "id AS clan", primary_leader_expr
        ).filter("blocks = 1 OR leader IN (id, home)")
        components_df = compare_and_merge(
            build_intra_block_tiles(primary_members_df.drop("home")),
            members_df,
            known_edges_df,
        )
        oversized_df = members_df.filter("blocks > 1").join(components_df, "id", "left")
        return components_df, checkpoint(
            oversized_df.selectExpr(
                *members_df.columns, "coalesce(component, id) AS clan"
            )
        )

    items_df = representatives_df.selectExpr(
        "id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight", "keys"
    )
    components_df, oversized_df = compare_within_blocks(
        explode_bucket_keys(items_df), duplicate_edges_df
    )
    if oversized_df is None:
        return components_df
    block_counts = Lookup.of(
        compute_cluster_block_counts(oversized_df, block_size).select(
            "leader", "outer_blocks"
        ),
        loose="count_if(outer_blocks > 1)",
    )
    oversized_df = block_counts.join_to(oversized_df, ["leader"])
    if block_counts.measures["loose"] < block_counts.measures["rows"]:
        tight_df = oversized_df.filter("outer_blocks = 1").drop("outer_blocks")
        components_df = compare_and_merge(
            build_cross_cluster_tiles(tight_df, block_size), tight_df, components_df
        )
    if not block_counts.measures["loose"]:
        return components_df

    loose_df = oversized_df.filter("outer_blocks > 1").select("id", "clan").distinct()
    shingle_sets_df = stage(
        join_texts(loose_df, loose_df).mapInArrow(
            partial(_compute_shingle_batches, similarity), _SHINGLE_SET_SCHEMA
        )
    )
    prefix_shingles_df = select_prefix_shingles(
        shingle_sets_df, similarity.fraction, stage
    )
    if prefix_shingles_df.isEmpty():
        return components_df
    entries_df = prefix_shingles_df.selectExpr(
        "id", f"size + {_DOCUMENT_WEIGHT} AS weight", "0 AS table", "shingle AS key"
    )
    components_df, oversized_df = compare_within_blocks(entries_df, components_df)
    return (
        components_df
        if oversized_df is None
        else compare_and_merge(
            build_cross_cluster_tiles(oversized_df, block_size),
            oversized_df,
            components_df,
        )
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokens.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    hashes = hashes[words.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]

    # After n steps, each position holds the hash of the n-gram starting there.
    starts, lengths = offsets[:-1], np.diff(offsets)
    ngram_hashes, short_text_hashes = np.zeros(len(hashes), np.uint64), np.zeros(
        len(texts), np.uint64
    )
    for step in range(shingle_size):
        ngram_hashes = splitmix64(ngram_hashes[: len(hashes[step:])] ^ hashes[step:])
        short_text_hashes[lengths == step + 1] = ngram_hashes[
            starts[lengths == step + 1]
        ]
    return [
        (
            _deduplicate_sorted(ngram_hashes[start : start + length - shingle_size + 1])
            if length >= shingle_size
            else short_text_hashes[row : row + min(length, 1)]
        )
        for row, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist()))
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def super_minhash(sets: list[np.ndarray], signature_size: int) -> np.ndarray:
    """Compute a signature of ``signature_size`` values for each set (Ertl, "SuperMinHash", 2017).

    Each element seeds its own random permutation of the slots and generates a value between j and j + 1 for the slot
    at rank j. Because an element uses each rank only once, the slots are negatively correlated and estimates have lower
    variance than with independent hashes. Each shuffle step is vectorized across all elements. A set stops early once
    all its slots are filled, since later ranks always give larger values. Values are fixed-point numbers with 48
    fractional bits.
    """
    empty_value = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), signature_size), empty_value, np.uint64)
    rng_state = np.concatenate([np.empty(0, np.uint64), *sets])
    set_indices = offsets_to_row_indices(
        lengths_to_offsets([len(elements) for elements in sets])
    )
    active_sets = np.flatnonzero([len(elements) for elements in sets])
    permutations = row_offsets = None
    for rank in range(signature_size):
        rng_state = splitmix64(rng_state)
        swap_index = slot = rank + (
            (rng_state >> np.uint64(32)) * np.uint64(signature_size - rank)
            >> np.uint64(32)
        ).astype(np.intp)
        if rank:
            slot = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + rank]
        value = splitmix64(rng_state) >> np.uint64(16) | np.uint64(rank << 48)
        np.minimum.at(
            signatures.reshape(-1), set_indices * signature_size + slot, value
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == empty_value
        if not has_empty_slots.any():
            break
        if not rank or not has_empty_slots.all():
            active_sets = active_sets[has_empty_slots]
            is_active = np.bincount(active_sets, minlength=len(sets)).astype(bool)[
                set_indices
            ]
            rng_state = rng_state[is_active]
            set_indices = set_indices[is_active]
            if rank:
                row_offsets = row_offsets[is_active]
            else:
                # Large sets finish in the first step, so permutations are only allocated for elements of small sets.
                permutations = np.tile(
                    np.arange(
                        signature_size, dtype=np.min_scalar_type(signature_size - 1)
                    ),
                    len(rng_state),
                )
                row_offsets = np.arange(len(rng_state)) * signature_size
                permutations[row_offsets + swap_index[is_active]] = 0
    return signatures


def _compute_signature_batches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows_per_band = similarity.rows_per_band()
    num_bands = similarity.signature_size // rows_per_band
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = super_minhash(shingle_sets, similarity.signature_size)
        bucket_keys = compute_bucket_keys(
            signatures[:, : num_bands * rows_per_band].reshape(
                len(shingle_sets), num_bands, rows_per_band
            )
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "keys": build_list_array(
                    bucket_keys.reshape(-1),
                    num_bands * np.arange(len(shingle_sets) + 1),
                ),
            }
        )


def _compute_shingle_batches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_64_intdigest((text or "").encode()) >> 1
            for text in batch["text"].to_pylist()
        ]
        shingles = build_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "clan": batch["clan"],
                "digest": digests,
                "shingles": shingles,
            }
        )


def _link_tile(similarity: MinHashConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify the tile's pairs that share a band and are not yet connected, returning at most one edge per member."""
    shingle_sets = [
        shingle_set
        for batch in split_batches([tile])
        for shingle_set in compute_shingle_sets(batch["text"], similarity.shingle_words)
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    encoded_shingles = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingles = build_list_array(encoded_shingles.indices, lengths_to_offsets(sizes))
    shingle_mask = np.zeros(len(encoded_shingles.dictionary), bool)

    tables, table_offsets = flatten_lists(tile["tables"])
    in_band = np.zeros((tables.max() + 1, len(tile)), bool)
    in_band[tables, offsets_to_row_indices(table_offsets)] = True
    is_low, is_high = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("is_low", "is_high")
    )
    _, first_rows, cluster_indices = np.unique(
        tile["clan"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = initial_roots = first_rows[cluster_indices]

    numerator, denominator = similarity.fraction.as_integer_ratio()
    is_pending = is_high & (sizes > 0)
    num_checks = 0
    prefix_index = None
    for row in np.flatnonzero(is_low):
        is_pending[row] = False
        candidates = np.flatnonzero(
            is_pending & (roots != roots[row]) & in_band[in_band[:, row]].any(axis=0)
        )
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], sizes[row])
            >= numerator * np.maximum(sizes[candidates], sizes[row])
        ]
        num_checks += len(candidates)
        if len(candidates) and num_checks > _CHECKS_BEFORE_INDEX * len(tile):
            prefix_index = prefix_index or PrefixIndex(
                encoded_shingles.indices.to_numpy(), sizes, similarity.fraction
            )
            candidates = candidates[prefix_index.partners(row)[candidates]]
        if len(candidates):
            row_shingles = shingles[row].values.to_numpy()
            shingle_mask[row_shingles] = True
            hits = shingle_mask.take(shingles.take(candidates).flatten().to_numpy())
            shingle_mask[row_shingles] = False
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                denominator * intersection_sizes
                >= numerator * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]
            roots = union_pairs(roots, np.full(len(matches), row), matches)

    ids = tile["id"].to_numpy()
    merged_rows = first_rows[roots[first_rows] != initial_roots[first_rows]]
    return pa.record_batch({"id": ids[merged_rows], "other": ids[roots[merged_rows]]})
