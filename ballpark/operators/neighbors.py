"""Exact k-nearest-neighbor search for low-dimensional points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ballpark.operators.joins import Lookup, null_safe_join
from ballpark.operators.ranking import top_per_key
from ballpark.sources.scratch import checkpoint, checkpoint_with_metrics

_CURVE_BITS = 60
_CURVE_EXTENT = 8.0
_FINEST_LEVEL = -24
_RADIUS_GROWTH_FACTOR = 4


def nearest_neighbors(
    points: DataFrame, id_cols: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors, excluding points with the same value of ``id_cols[0]``.

    Returns the ID columns, ``neighbor_rank``, the neighbor's ID columns prefixed ``other_``, and the Euclidean
    ``distance``. Supports up to five ``axes``; the search is fastest if they are standardized.

    Adjacent points on a Z-order curve give each point a search radius guaranteed to contain ``k`` neighbors.
    The search then probes only the cells that overlap the radius, on a grid sized to that radius. Dense regions
    thus use fine grids and sparse regions coarse grids, and the result stays exact. A point with too few
    candidates on the curve starts from the geometric mean radius, which is expanded until it has enough.
    """
    points, metrics = checkpoint_with_metrics(
        _curve_neighbors(points, id_cols, axes, k).selectExpr(
            "*", f"get(nearby, {k - 1}).distance * (1 + 1e-9) AS radius"
        ),
        reach=f"max({_euclidean_norm_sql(axes)})",
        typical="exp(avg(ln(radius)))",
        unsure="count_if(radius IS NULL)",
    )
    reference_points = _cap_duplicate_points(points, id_cols, axes, k)
    # A zero radius means the curve already found k neighbors at distance 0, so no grid search is needed.
    candidates = points.filter("radius = 0").selectExpr(*id_cols, "inline(nearby)")
    candidates = candidates.union(
        _within_radius(points.filter("radius > 0"), reference_points, id_cols, axes)
    )

    order = candidates.columns[len(id_cols) :]
    max_distance = 2 * (metrics["reach"] or 0.0) + 1
    pending = points.filter("radius IS NULL")
    num_pending = metrics["unsure"]
    radius = metrics["typical"] or max_distance / _RADIUS_GROWTH_FACTOR
    while num_pending and radius < _RADIUS_GROWTH_FACTOR * max_distance:
        neighbors = _within_radius(
            pending.withColumn("radius", lit(radius)), reference_points, id_cols, axes
        )
        neighbors = checkpoint(top_per_key(neighbors, id_cols, order, k))
        resolved = neighbors.filter(
            f"position = {k if radius < max_distance else 1}"
        ).select(*id_cols)
        candidates = candidates.union(
            null_safe_join(neighbors, resolved, id_cols, "semi").drop("position")
        )
        pending, pending_metrics = checkpoint_with_metrics(
            null_safe_join(pending, resolved, id_cols, "anti"), rows="count(*)"
        )
        num_pending = pending_metrics["rows"]
        radius = radius * _RADIUS_GROWTH_FACTOR
    return top_per_key(candidates, id_cols, order, k, "neighbor_rank")


def _within_radius(
    points: DataFrame,
    reference_points: DataFrame,
    id_cols: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    """Join each point to the ``reference_points`` within its ``radius`` that differ in ``id_cols[0]``."""
    neighbor_id_cols = [f"other_{name}" for name in id_cols]
    probes = Lookup.of(
        _explode_search_cells(points, id_cols, axes), levels="collect_set(level)"
    )
    return (
        probes.join_to_few(
            _assign_grid_cells(
                reference_points, id_cols, axes, probes.measures["levels"] or [0]
            ),
            ["cell"],
        )
        .selectExpr(
            "*",
            f"{_euclidean_norm_sql([f'{axis} - other_{axis}' for axis in axes])} AS distance",
        )
        .filter(f"distance <= radius AND NOT {id_cols[0]} <=> {neighbor_id_cols[0]}")
        .select(*id_cols, "distance", *neighbor_id_cols)
    )


def _curve_neighbors(
    points: DataFrame, id_cols: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Add ``nearby``: the ``k`` nearest points in a Z-order window, excluding those with the same ``id_cols[0]``."""
    steps = 2 ** (_CURVE_BITS // len(axes)) - 1
    quantized = (
        f"bigint(least(greatest(({axis} / {_CURVE_EXTENT} + 1) / 2, 0), 1) * {steps})"
        for axis in axes
    )
    # Interleave bits: parsing binary digits in base 2^d leaves gaps for the bits of the other axes.
    z_value_sql = " + ".join(
        f"shiftleft(bigint(conv(bin({value}), {2 ** len(axes)}, 10)), {bit_offset})"
        for bit_offset, value in enumerate(quantized)
    )
    order = ["curve", *axes, "scatter"]
    window = f"PARTITION BY block ORDER BY {', '.join(order)} ROWS BETWEEN {3 * k} PRECEDING AND {3 * k} FOLLOWING"
    distance_sql = _euclidean_norm_sql([f"{axis} - other.{axis}" for axis in axes])
    neighbor_sql = f"struct({distance_sql} AS distance, {', '.join(f'other.{name} AS other_{name}' for name in id_cols)})"
    candidates_sql = f"filter(around, other -> NOT other.{id_cols[0]} <=> {id_cols[0]})"
    return (
        points.selectExpr(
            *id_cols,
            *axes,
            f"{z_value_sql} AS curve",
            f"xxhash64({', '.join(id_cols)}) AS scatter",
        )
        .repartitionByRange(*order)
        .selectExpr("*", "spark_partition_id() AS block")
        .selectExpr(
            "*",
            f"collect_list(struct({', '.join([*id_cols, *axes])})) OVER ({window}) AS around",
        )
        .selectExpr(
            *id_cols,
            *axes,
            f"slice(sort_array(transform({candidates_sql}, other -> {neighbor_sql})), 1, {k}) AS nearby",
        )
    )


def _explode_search_cells(
    points: DataFrame, id_cols: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Explode each point into one row per cell its radius overlaps, on a grid with cells about two radii wide."""
    cells = points.selectExpr(
        *id_cols,
        *axes,
        "radius",
        f"greatest(ceil(log2(radius) + 0.5), {_FINEST_LEVEL}) AS level",
    )
    base_cols = cells.columns
    index_cols = [f"{axis}_cell" for axis in axes]
    for axis, index_col in zip(axes, index_cols):
        index_range_sql = f"sequence({_cell_index_sql(f'{axis} - radius')}, {_cell_index_sql(f'{axis} + radius')})"
        cells = cells.selectExpr("*", f"explode({index_range_sql}) AS {index_col}")
    return cells.selectExpr(
        *base_cols, f"xxhash64(level, {', '.join(index_cols)}) AS cell"
    )


def _assign_grid_cells(
    points: DataFrame,
    id_cols: Sequence[str],
    axes: Sequence[str],
    levels: Sequence[int],
) -> DataFrame:
    """Return one row per point and grid level, with the cell that contains the point."""
    points_by_level = points.selectExpr(
        "*", f"explode(array({', '.join(f'{level}L' for level in levels)})) AS level"
    )
    cell_sql = f"xxhash64(level, {', '.join(map(_cell_index_sql, axes))}) AS cell"
    return points_by_level.selectExpr(
        *(f"{name} AS other_{name}" for name in (*id_cols, *axes)), cell_sql
    )


def _cap_duplicate_points(
    points: DataFrame, id_cols: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Cap points with identical coordinates, which tie as neighbors, so ``k`` remain if any one ``id_cols[0]`` is excluded."""
    capped_per_id = top_per_key(points, [*axes, id_cols[0]], id_cols, k).drop(
        "position"
    )
    return top_per_key(capped_per_id, axes, id_cols, 2 * k).drop("position")


def _cell_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate}) / pow(2, level))"


def _euclidean_norm_sql(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
