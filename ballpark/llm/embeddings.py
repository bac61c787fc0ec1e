"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ballpark.errors import InvalidOptionsError
from ballpark.functions.hashing import uniform
from ballpark.llm.arrays import flatten_lists, build_list_array
from ballpark.llm.buckets import (
    compare_tiles,
    build_cross_cluster_tiles,
    build_neighborhoods,
    build_intra_block_tiles,
    explode_bucket_keys,
)
from ballpark.llm.components import find_connected_components, union_pairs
from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key
from ballpark.sources.scratch import Stage, checkpoint, staging

# Candidate cell widths, as multiples of the maximum distance between near-duplicate unit vectors.
_CELL_WIDTH_FACTORS = (2, 2.5, 3, 4, 5, 6)
_MAX_PROJECTIONS = 96
# Costs relative to one hash table entry: a projection, and a false-positive collision, which shuffles a full vector.
_PROJECTION_COST, _STRANGER_COST = 0.02, 16
_MEASURED_PAIRS, _PAIRS_PER_LANE = 50_000, 500
_MAX_VALUES_PER_BATCH = 1 << 21
_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(vector, x -> x <> 0)
             AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_MAX_ABS_COMPONENT_SQL = (
    "double(greatest(array_max(vector), -array_min(vector))) AS top"
)


@dataclass(frozen=True)
class ProjectionHash:
    """LSH for unit vectors: ``tables`` hashes, each combining ``projections`` quantized random Gaussian projections."""

    cell: float
    projections: int
    tables: int
    _lines: dict = field(default_factory=dict, repr=False)

    @classmethod
    def tuned(
        cls,
        threshold: float,
        recall: float,
        similarity_histogram: Mapping[float, float],
    ) -> ProjectionHash:
        """Return the lowest-cost configuration that achieves the target recall.

        ``similarity_histogram`` maps each cosine similarity to the average number of non-duplicates per vector.
        """

        def build_candidate(cell_width: float, num_projections: int) -> ProjectionHash:
            num_tables = math.log1p(-recall) / math.log1p(
                -(_collision_probability(radius, cell_width) ** num_projections)
            )
            return cls(cell_width, num_projections, math.ceil(num_tables))

        def estimate_cost(hashing: ProjectionHash) -> float:
            index_cost = hashing.tables * (1 + _PROJECTION_COST * hashing.projections)
            return index_cost + _STRANGER_COST * hashing.meetings(similarity_histogram)

        radius = _cosine_to_distance(threshold)
        param_grid = product(
            (radius * factor for factor in _CELL_WIDTH_FACTORS),
            range(1, _MAX_PROJECTIONS + 1),
        )
        return min(starmap(build_candidate, param_grid), key=estimate_cost)

    def meetings(self, similarity_histogram: Mapping[float, float]) -> float:
        """Return the expected number of false-positive bucket collisions per vector, summed over all tables."""
        probabilities = (
            _collision_probability(_cosine_to_distance(cosine), self.cell)
            ** self.projections
            for cosine in similarity_histogram
        )
        return self.tables * sum(
            count * probability
            for count, probability in zip(similarity_histogram.values(), probabilities)
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table.

        Vectors and projections are rounded to 16 fractional bits so that dot products are exact, which makes the keys
        deterministic across batches and machines. A key is a random linear function of the cell indices, modulo 2^64.
        """
        dim = unit_vectors.shape[1]
        total_projections = self.tables * self.projections
        if dim not in self._lines:
            rng = np.random.default_rng(dim)
            projection_matrix, shifts = _quantize(
                rng.standard_normal((dim, total_projections))
            ), rng.random(total_projections)
            coefficients = (
                rng.integers(-(2**63), 2**63, (self.tables, self.projections + 1)) | 1
            )
            self._lines[dim] = projection_matrix, shifts, coefficients
        projection_matrix, shifts, coefficients = self._lines[dim]

        def hash_chunk(chunk: np.ndarray) -> np.ndarray:
            projected = chunk @ projection_matrix
            projected /= self.cell
            projected += shifts
            cells = (
                np.floor(projected, out=projected)
                .astype(np.int64)
                .reshape(len(chunk), self.tables, self.projections)
            )
            return (
                np.einsum("vtp,tp->vt", cells, coefficients[:, 1:]) + coefficients[:, 0]
            )

        chunks = np.array_split(
            _quantize(unit_vectors),
            len(unit_vectors) * total_projections // _MAX_VALUES_PER_BATCH + 1,
        )
        return np.concatenate([hash_chunk(chunk) for chunk in chunks])


def group_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    block_values: int = 1 << 15,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``n_links``, ``component_id`` (the minimum id in the component) and ``kept`` for every ``vec_id``.

    Two vectors are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. ``recall`` is the probability of finding a link exactly at the threshold,
    regardless of input size; it is higher for more similar pairs. ``block_values`` limits memory use per task and does
    not affect the result.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite element.
    Vectors of different dimensions are never linked. For duplicate ids, the first row ordered by label and embedding
    is used. Rows with a null id have no links and are kept. Other columns are ignored; empty input gives empty output.
    """
    if not (0.7 <= threshold <= 1 and 0 < recall < 1):
        raise InvalidOptionsError(
            "The cosine threshold must lie in [0.7, 1] and the recall in (0, 1)"
        )
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "label", "embedding AS vector")
    vectors = first_per_key(
        rows.filter("id IS NOT NULL"), ["id"], ["label NULLS LAST", "vector NULLS LAST"]
    ).selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS scope",
        f"IF({_VALID_VECTOR_FILTER}, concat_ws(':', xxhash64(label, vector), xxhash64(1, vector, label)), NULL) AS digest",
    )
    with staging(embeddings.sparkSession, "vectors") as stage:
        vectors = stage(vectors)
        all_ids = vectors.select("id", "digest").union(
            rows.filter("id IS NULL").selectExpr("id", "NULL")
        )
        return checkpoint(
            Lookup.of(
                _find_linked_components(
                    vectors.filter("digest IS NOT NULL"),
                    threshold,
                    recall,
                    block_values,
                    stage,
                )
            )
            .join_to(all_ids, ["digest"], "left")
            .selectExpr(
                "id AS vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, id) AS component_id",
            )
            .selectExpr("*", "vec_id <=> component_id AS kept")
        )


def estimate_background_similarity(
    vectors: DataFrame, threshold: float
) -> dict[float, float]:
    """Estimate the histogram of cosine similarities below the threshold.

    Maps each rounded similarity to the average number of neighbors a ``vector`` has at it within its ``scope``.

    Real embeddings often share a common direction, so unrelated vectors cannot be assumed to be orthogonal. About
    50,000 random pairs are sampled. The estimate affects only the cost of the search, not its recall.
    """
    scope_sizes = Lookup.of(
        vectors.groupBy("scope").count(), total="coalesce(sum(count), 1)"
    )
    sample_rate = min(_MEASURED_PAIRS / scope_sizes.measures["total"], 1.0)
    salt_expr = f"pmod(hash(id), ceil(count * {sample_rate}D / {_PAIRS_PER_LANE}))"
    histogram_rows = (
        scope_sizes.join_to(
            vectors.filter(f"{uniform('id')} < {sample_rate}D"), ["scope"]
        )
        .selectExpr("*", _MAX_ABS_COMPONENT_SQL)
        .selectExpr("id", "scope", "count", "transform(vector, x -> x / top) AS vector")
        .selectExpr(
            "*",
            f"lead(vector) OVER (PARTITION BY scope, {salt_expr} ORDER BY xxhash64(1, id)) AS other",
        )
        .selectExpr("count", f"{_cosine_similarity_sql('vector', 'other')} AS cosine")
        .groupBy(expr(f"IF(cosine < {threshold}D, round(cosine, 2), NULL) AS cosine"))
        .agg(expr("sum(count - 1)"))
        .collect()
    )
    return {
        cosine: count / (sample_rate * scope_sizes.measures["total"])
        for cosine, count in histogram_rows
        if cosine is not None
    }


def _find_linked_components(
    vectors: DataFrame, threshold: float, recall: float, block_values: int, stage: Stage
) -> DataFrame:
    """Return the link count (``links``) and ``component`` of each ``digest`` that has at least one link."""
    # Deduplicate identical vectors before the search, and weight each by its number of copies.
    distinct_vectors = stage(
        vectors.groupBy("digest", "scope").agg(
            expr("min(id) AS id"),
            expr("count(*) AS copies"),
            expr("first(vector) AS vector"),
        )
    )
    hashing = ProjectionHash.tuned(
        threshold, recall, estimate_background_similarity(distinct_vectors, threshold)
    )
    edges = stage(
        _find_similarity_edges(distinct_vectors, hashing, threshold, block_values)
    )
    return (
        distinct_vectors.select("id", "digest", "copies")
        .join(edges.groupBy("id").agg(expr("sum(links) AS links")), "id", "left")
        .filter("copies > 1 OR links > 0")
        .join(find_connected_components(edges), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame,
    hashing: ProjectionHash,
    threshold: float,
    block_values: int,
) -> DataFrame:
    """Return edges from an ``id`` to an ``other`` id in the same component.

    ``links`` is a partial link count for ``id``. No link is counted twice for the same id.
    """

    def compute_bucket_keys(vectors, scopes):
        values, offsets = flatten_lists(vectors)
        keys = np.empty((len(vectors), hashing.tables), np.int64)
        for dim in np.unique(np.diff(offsets)):
            row_indices = np.flatnonzero(np.diff(offsets) == dim)
            keys[row_indices] = hashing.keys(
                _normalize_vectors(values[offsets[row_indices, None] + np.arange(dim)])
            )
        keys ^= scopes.to_numpy()[:, None]
        return build_list_array(
            keys.reshape(-1), hashing.tables * np.arange(len(keys) + 1)
        )

    keys = arrow_udf(compute_bucket_keys, "array<long>")("vector", "scope").alias(
        "keys"
    )
    weight = expr("least(greatest(size(vector), 64), 256) AS weight")
    members, has_oversized = build_neighborhoods(
        explode_bucket_keys(distinct_vectors.select("id", weight, keys)), block_values
    )
    payload = distinct_vectors.select("id", "copies", "vector")
    tiles = build_intra_block_tiles(members.filter("blocks = 1"))
    core_members = distinct_vectors.sparkSession.createDataFrame(
        [], "id long, links long, clan long"
    ).limit(0)
    if has_oversized:
        oversized_members = checkpoint(members.filter("blocks > 1"))
        core_members = _find_core_members(oversized_members, payload, threshold)
        oversized_members = checkpoint(
            oversized_members.join(core_members.drop("links"), "id", "left")
        )
        tiles = tiles.unionByName(
            build_cross_cluster_tiles(oversized_members, block_values).drop("clan")
        )

    payload = payload.join(core_members, "id", "left").selectExpr(
        *payload.columns, "coalesce(clan, id) AS clan"
    )
    tile_rows = tiles.drop("weight", "blocks").join(payload.hint("merge"), "id")
    edges = compare_tiles(
        tile_rows,
        partial(_link_tile, hashing, threshold),
        "id long, links long, other long",
    )
    return edges.unionByName(core_members.withColumnRenamed("clan", "other"))


def _find_core_members(
    oversized_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the members within half the threshold angle of their neighborhood's centroid, with their mutual ``links``.

    By the triangle inequality these members form a clique, so their links are counted without pairwise comparison.
    """
    assignments = oversized_members.groupBy("id").agg(
        expr("min_by(leader, struct(-blocks, leader)) AS home")
    )
    assigned_vectors = checkpoint(
        assignments.join(vectors, "id")
        .selectExpr("*", _MAX_ABS_COMPONENT_SQL)
        .selectExpr("id", "home", "copies", "transform(vector, x -> x / top) AS vector")
    )
    centroids = (
        assigned_vectors.selectExpr("home", "posexplode(vector) AS (axis, x)")
        .groupBy("home", "axis")
        .agg(expr("avg(x) AS x"))
        .groupBy("home")
        .agg(expr("sort_array(collect_list(struct(axis, x))).x AS mean"))
    )
    min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9
    core_members = checkpoint(
        assigned_vectors.join(checkpoint(centroids).hint("merge"), "home")
        .filter(f"{_cosine_similarity_sql('vector', 'mean')} > {min_similarity}D")
        .select("id", "home", "copies")
    )
    core_sizes = core_members.groupBy("home").agg(
        expr("sum(copies) AS total"), expr("min(id) AS clan")
    )
    return checkpoint(
        Lookup.of(core_sizes)
        .join_to(core_members, ["home"])
        .selectExpr("id", "total - copies AS links", "clan")
    )


def _link_tile(
    hashing: ProjectionHash, threshold: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Count the links in a tile and merge their endpoints with union-find.

    To avoid double counting, a pair is counted only in the first hash table where it collides.
    """
    unit_vectors = _normalize_vectors(
        tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
    )
    ids, cluster_ids, copies = (
        tile[name].to_numpy() for name in ("id", "clan", "copies")
    )
    is_low, is_high = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("is_low", "is_high")
    )
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    is_candidate = (
        is_low[left]
        & is_high[right]
        & (cluster_ids[left] != cluster_ids[right])
        & ((left < right) | ~is_high[left])
    )
    left = left[is_candidate]
    right = right[is_candidate]

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(left):
        table_indices, offsets = flatten_lists(tile["tables"])
        in_tile = np.zeros((hashing.tables, len(tile)), bool)
        in_tile[table_indices, np.repeat(roots, np.diff(offsets))] = True
        first_table = _find_first_common_table(hashing.keys(unit_vectors), left, right)
        is_first_collision = (first_table >= 0) & in_tile[first_table, left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_pairs(roots, left, right)
    return pa.record_batch(
        {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "other": ids[roots[link_counts > 0]],
        }
    )


def _find_first_common_table(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the first hash table in which each pair collides, or -1 if there is none."""
    first_tables = []
    for chunk in np.array_split(
        np.arange(len(left)), len(left) * keys.shape[1] // _MAX_VALUES_PER_BATCH + 1
    ):
        collisions = keys[left[chunk]] == keys[right[chunk]]
        first_tables.append(
            np.where(collisions.any(axis=1), collisions.argmax(axis=1), -1)
        )
    return np.concatenate(first_tables)


def _cosine_similarity_sql(left_col: str, right_col: str) -> str:
    dot = "aggregate(zip_with({}, {}, (a, b) -> a * b), 0D, (total, x) -> total + x)".format
    return f"try_divide({dot(left_col, right_col)}, sqrt({dot(left_col, left_col)} * {dot(right_col, right_col)}))"


def _cosine_to_distance(cosine: float) -> float:
    return max(math.sqrt(2 - 2 * cosine), 0.01)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 65536) / 65536


def _collision_probability(distance: float, cell_width: float) -> float:
    """Return the probability that two points at the given distance fall into the same cell of a single projection."""
    ratio = cell_width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
