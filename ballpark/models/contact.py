"""What usually becomes of a ball that leaves the bat at a given speed and angle."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ballpark.functions.batting import outcome_predicate_sql
from ballpark.models.holdout import mark_latest_season
from ballpark.models.scaling import (
    RobustScale,
    compute_robust_scales,
    robust_weight_sql,
)
from ballpark.schemas import PITCH_KEY
from ballpark.sources import files
from ballpark.sources.parquet import read_table
from ballpark.sources.scratch import checkpoint_with_metrics

_AXES = {"speed_cell": "launch_speed", "angle_cell": "launch_angle"}
_CELLS_PER_AXIS = 96
_BANDWIDTH_IN_CELLS = 2

# The overall mean counts as this many balls in every cell, and so fills cells with no ball near.
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class ContactSurface:
    """A kernel-smoothed mean for every cell of a grid over exit speed and launch angle.

    The grid has 9,216 cells whatever the data, so fitting is one aggregation and scoring a broadcast join. Its cells
    are narrow around the ``scales`` of the training balls and widen outward, so that they cover any reading.
    """

    scales: dict[str, RobustScale]
    cells: DataFrame

    @classmethod
    def fit(cls, balls: DataFrame, target: str) -> ContactSurface:
        """A ball weighs less the wilder its ``target``."""
        scales = compute_robust_scales(balls, {**_AXES, target: target})
        weight = robust_weight_sql(scales.pop(target).deviation(target))
        sums, overall = checkpoint_with_metrics(
            balls.groupBy(*map(expr, _grid_cell_exprs(scales))).agg(
                expr(f"sum({target} * {weight}) AS total"),
                expr(f"sum({weight}) AS weight"),
            ),
            mean="try_divide(sum(total), sum(weight))",
        )
        for axis in _AXES:
            sums = _gaussian_smooth(sums, axis)
        expected = f"(total + {_PRIOR_WEIGHT * (overall['mean'] or 0.0)!r}D) / (weight + {_PRIOR_WEIGHT}D)"
        return cls(scales, sums.selectExpr(*_AXES, f"{expected} AS expected"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContactSurface:
        scales = json.loads(files.read_text(spark, files.join(path, "scales.json")))
        cells = read_table(
            spark,
            files.join(path, "cells"),
            {**dict.fromkeys(_AXES, "int"), "expected": "double"},
        )
        return cls({axis: RobustScale(*scale) for axis, scale in scales.items()}, cells)

    def save(self, path: str) -> ContactSurface:
        """Store the surface at a new path and return the stored copy."""
        self.cells.write.parquet(files.join(path, "cells"))
        files.write_text(
            self.cells.sparkSession,
            files.join(path, "scales.json"),
            json.dumps(self.scales),
        )
        return self.load(self.cells.sparkSession, path)

    def score(self, balls: DataFrame) -> DataFrame:
        """Add ``expected`` to each ball; it is null only if the surface was fitted on nothing."""
        placed = balls.selectExpr("*", *_grid_cell_exprs(self.scales))
        return placed.join(broadcast(self.cells), list(_AXES), "left").drop(*_AXES)


def _grid_cell_exprs(scales: dict[str, RobustScale]) -> list[str]:
    return [
        f"int(rint((atan({scales[axis].deviation(measure)} / 2) / pi() + 0.5) * {_CELLS_PER_AXIS - 1})) AS {axis}"
        for axis, measure in _AXES.items()
    ]


def _gaussian_smooth(sums: DataFrame, axis: str) -> DataFrame:
    """Share each cell's sums along one axis with Gaussian weights."""
    closeness = f"exp(-0.5 * pow((near - {axis}) / {_BANDWIDTH_IN_CELLS}, 2))"
    return (
        sums.selectExpr("*", f"explode(sequence(0, {_CELLS_PER_AXIS - 1})) AS near")
        .groupBy(*(expr(f"near AS {cell}" if cell == axis else cell) for cell in _AXES))
        .agg(
            expr(f"sum(total * {closeness}) AS total"),
            expr(f"sum(weight * {closeness}) AS weight"),
        )
    )


def batted_balls(current: DataFrame) -> DataFrame:
    return current.filter(
        "bb_type IS NOT NULL AND launch_speed IS NOT NULL AND launch_angle IS NOT NULL"
    )


def predict_hit_probability(current: DataFrame, model_path: str) -> DataFrame:
    """The latest season's batted balls with their chance of a hit, learned from earlier seasons and stored."""
    shown = (*PITCH_KEY, "batter", "is_hit")
    balls = (
        batted_balls(current)
        .filter("events IS NOT NULL")
        .selectExpr("*", f"int({outcome_predicate_sql('hits')}) AS is_hit")
    )
    balls = mark_latest_season(
        balls.select(*shown, "season", "launch_speed", "launch_angle")
    )
    model = ContactSurface.fit(balls.filter("NOT is_latest"), "is_hit").save(model_path)
    return model.score(balls.filter("is_latest")).selectExpr(
        *shown, "IF(expected > 1, 1D, expected) AS hit_probability"
    )


def impute_distances(current: DataFrame) -> DataFrame:
    """Estimated distances for balls that lack one and, to show the error, for all of the latest season."""
    shown = (*PITCH_KEY, "season", "hit_distance_sc")
    balls = mark_latest_season(
        batted_balls(current).select(*shown, "launch_speed", "launch_angle")
    )
    teaches = "NOT is_latest AND hit_distance_sc IS NOT NULL"
    model = ContactSurface.fit(balls.filter(teaches), "hit_distance_sc")
    scored = model.score(balls.filter(f"NOT ({teaches})"))
    return scored.selectExpr(
        *shown, "IF(expected < 0, 0D, expected) AS predicted_distance"
    )
