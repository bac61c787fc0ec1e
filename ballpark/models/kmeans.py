"""K-means clustering over a full table, using a weighted grid summary of bounded size."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from ballpark.sources.scratch import checkpoint_with_metrics

_MAX_CELLS = 50_000
_CELLS_PER_CENTER = 10
_CELLS_PER_SPREAD = 8
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 100
_FULL_DATA_ITERATIONS = 2


def fit_centers(
    points: DataFrame, z_score_exprs: Mapping[str, str], k: int
) -> np.ndarray:
    """Return the best ``k`` centers over several restarts, or one per distinct point if there are fewer.

    ``z_score_exprs`` maps each feature column to the SQL for its robust z-score. All rows are aggregated into a grid
    that is fine near typical values and coarser in the tails. Iterations run on the weighted cell means, so their
    cost is independent of the row count. Only the last two iterations scan the full data.
    """
    means, weights = _aggregate_to_grid(points, z_score_exprs, k)
    if not len(weights):
        return np.zeros((1, len(z_score_exprs)))
    rng = np.random.default_rng(0)
    fits = (
        _run_lloyd(means, weights, _init_centers(means, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    )
    centers = min(
        fits,
        key=lambda centers: weights @ _squared_distances(means, centers).min(axis=1),
    )
    for _ in range(_FULL_DATA_ITERATIONS):
        assigned = assign_clusters(points, list(z_score_exprs), centers)
        for index, *mean in assigned.groupBy("center").avg(*z_score_exprs).collect():
            centers[index] = mean
    return centers


def assign_clusters(
    points: DataFrame, feature_columns: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add a ``center`` column with the index of each point's nearest center. Ties go to the lowest index."""

    def squared_distance_sql(center: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(feature_columns, center)
        )

    distances = (
        f"struct({squared_distance_sql(center)}, {index})"
        for index, center in enumerate(centers.tolist())
    )
    return points.selectExpr(
        "*", f"array_min(array({', '.join(distances)})).col2 AS center"
    )


def _aggregate_to_grid(
    points: DataFrame, z_score_exprs: Mapping[str, str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each grid cell.

    The grid is coarsened while it has too many cells, and refined while it has too few and some hold distinct points.
    """
    resolution = _CELLS_PER_SPREAD
    is_mixed = " OR ".join(f"min({name}) < max({name})" for name in z_score_exprs)
    while True:
        cell_keys = (
            expr(f"rint(asinh({sql}) * {resolution}D) AS {name}_cell")
            for name, sql in z_score_exprs.items()
        )
        cells, metrics = checkpoint_with_metrics(
            points.groupBy(*cell_keys).agg(
                *(avg(name).alias(name) for name in z_score_exprs),
                expr("double(count(*)) AS weight"),
                expr(f"{is_mixed} AS is_mixed"),
            ),
            cells="count(*)",
            mixed="count_if(is_mixed)",
        )
        if metrics["cells"] > _MAX_CELLS:
            resolution /= 2
        elif (
            metrics["cells"] < _CELLS_PER_CENTER * k
            and metrics["mixed"]
            and resolution < 2**50
        ):
            resolution *= 4
        else:
            summary = np.column_stack(
                cells.select(*z_score_exprs, "weight").toArrow().columns
            )
            summary = summary[np.lexsort(summary.T)]
            return summary[:, :-1], summary[:, -1]


def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize with greedy k-means++: each next center is the best of a few points sampled in proportion to cost."""
    centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
    min_distances = _squared_distances(points, centers)[:, 0]
    while len(centers) < k and min_distances.any():
        candidates = points[
            rng.choice(
                len(points), 4, p=weights * min_distances / (weights @ min_distances)
            )
        ]
        candidate_distances = np.minimum(
            min_distances[:, None], _squared_distances(points, candidates)
        )
        best = (weights @ candidate_distances).argmin()
        centers = np.vstack([centers, candidates[best]])
        min_distances = candidate_distances[:, best]
    return centers


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        membership = (
            _squared_distances(points, centers).argmin(axis=1)
            == np.arange(len(centers))[:, None]
        ) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        if not sizes.all() or np.array_equal(
            centers, new_centers := membership @ points / sizes
        ):
            break
        centers = new_centers
    return centers


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum(
        (values[:, None] - center_values) ** 2
        for values, center_values in zip(points.T, centers.T)
    )
