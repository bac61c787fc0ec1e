"""Connected components, using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from ballpark.sources.scratch import checkpoint, staging

_EDGE_BATCH_SIZE = 1 << 20


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the given pairs. ``roots`` maps each element to the smallest member of its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``id`` with the smallest id in its ``component``, given edges between ``id`` and ``other``.

    The smallest node of each component is omitted from the result.

    Each iteration reassigns a node's edges to its smallest neighbor, which converges in a logarithmic number of
    iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each task then runs union-find
    on its local edges, which usually resolves a component immediately. Edges are stored on their larger endpoint, so
    row size does not grow with component size.
    """
    with staging(edges_df.sparkSession, "components") as stage:
        nodes_df = stage(
            _find_local_parents(edges_df.filter("id <> other").select("id", "other"))
        )
        converged = nodes_df.isEmpty()
        while not converged:
            observation = Observation()
            # Both join sides are plain tables, so Spark can split the skewed partition of a high-degree parent.
            rewired_edges_df = (
                nodes_df.selectExpr(
                    "id", "parents[0] AS least", "explode(parents) AS parent"
                )
                .selectExpr(
                    "IF(parent = least, id, parent) AS id",
                    "least",
                    "parent <> least AS merged",
                )
                .join(
                    nodes_df.selectExpr("id AS least", "parents[0] AS above"),
                    "least",
                    "left",
                )
                .observe(
                    observation, expr("count_if(merged OR above IS NOT NULL) AS links")
                )
                .selectExpr("id", "coalesce(above, least) AS other")
            )
            nodes_df = stage(_find_local_parents(rewired_edges_df))
            converged = not observation.get["links"]
        return checkpoint(nodes_df.selectExpr("id", "parents[0] AS component"))


def _find_local_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``parents``: the smallest id of its local component in each task that holds its edges."""
    star_edges_df = edges_df.mapInArrow(_contract_edges, "id long, other long")
    return star_edges_df.groupBy("id").agg(
        expr("sort_array(collect_set(other)) AS parents")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component as a star graph, with one edge from every other node to its smallest node."""
    ids, endpoint_indices = np.unique(
        np.concatenate([edges["id"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    root_ids = ids[union_pairs(np.arange(len(ids)), *np.split(endpoint_indices, 2))]
    return pa.record_batch(
        {"id": ids[root_ids != ids], "other": root_ids[root_ids != ids]}
    )
