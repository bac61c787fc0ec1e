"""Approximate distinct counts and quantiles using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.schemas import MONTH_KEY

DISTINCT_COUNT_KEYS = {
    "games": ("game_pk",),
    "batters": ("batter",),
    "matchups": ("batter", "pitcher"),
    "plate_appearances": ("game_pk", "at_bat_number", "batter"),
}

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 1_000


def build_monthly_sketches(pitches: DataFrame) -> DataFrame:
    """Compute each month's pitch count and a storable HyperLogLog sketch for each distinct count."""

    def build_sketch_sql(columns: Sequence[str]) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(IF({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_HLL_LG_CONFIG_K})"

    sketch_exprs = (
        expr(f"{build_sketch_sql(columns)} AS {name}")
        for name, columns in DISTINCT_COUNT_KEYS.items()
    )
    return pitches.groupBy(*MONTH_KEY).agg(expr("count(*) AS pitches"), *sketch_exprs)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by month, by season and overall, using only the monthly sketches."""
    union_exprs = (
        expr(f"hll_union_agg({name}) AS {name}") for name in DISTINCT_COUNT_KEYS
    )
    agg_exprs = [expr("coalesce(sum(pitches), 0) AS pitches"), *union_exprs]
    rollups = (
        sketches.selectExpr("'month' AS level", "*")
        .unionByName(
            sketches.groupBy("season").agg(expr("'season' AS level"), *agg_exprs),
            allowMissingColumns=True,
        )
        .unionByName(
            sketches.agg(expr("'all' AS level"), *agg_exprs), allowMissingColumns=True
        )
    )
    # An unmerged sketch's estimate depends on input order; a union with itself removes that dependence.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in DISTINCT_COUNT_KEYS
    )
    return rollups.selectExpr("level", *MONTH_KEY, "pitches", *estimate_exprs)


def compute_approx_quantiles(
    pitches: DataFrame,
    measures: Sequence[str] = ("release_speed", "release_spin_rate", "launch_speed"),
) -> DataFrame:
    """Estimate each measure's 5th, 50th and 95th percentiles per season and pitch type, within 0.1% rank error."""
    quantiles = pitches.groupBy("season", "pitch_type").agg(
        *(expr(f"count({name}) AS n_{name}") for name in measures),
        *(
            expr(
                f"percentile_approx({name}, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY}) AS q_{name}"
            )
            for name in measures
        ),
    )
    stack_args = ", ".join(
        f"'{name}', n_{name}, q_{name}[0], q_{name}[1], q_{name}[2]"
        for name in measures
    )
    unpivot_expr = (
        f"stack({len(measures)}, {stack_args}) AS (measure, n, p05, p50, p95)"
    )
    return quantiles.selectExpr("season", "pitch_type", unpivot_expr).filter("n > 0")
