"""Confidence intervals for season OPS."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.functions.batting import count_outcomes, build_rate_exprs, safe_divide_sql

# Outcome types that affect OPS, as (count expression, reached base, total bases).
# Total bases is None for outcomes that do not count as an at-bat.
_OUTCOME_TYPES = (
    ("at_bats - hits", 0, 0),
    ("singles", 1, 1),
    ("doubles", 1, 2),
    ("triples", 1, 3),
    ("home_runs", 1, 4),
    ("walks", 1, None),
)


def estimate_ops_intervals(
    pitches: DataFrame, coverage: float = 0.9, min_outcomes: int = 10
) -> DataFrame:
    """Approximate a bootstrap confidence interval for OPS per batter and season.

    Instead of resampling, the first three moments are derived analytically from each outcome type's
    influence on OPS. The bounds are Cornish-Fisher quantiles, which account for the skewness caused by
    home runs. The computation is deterministic and needs a single aggregation.
    """
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    return (
        pitches.filter("batter IS NOT NULL AND events IS NOT NULL")
        .groupBy("batter", "season")
        .agg(expr("count(*) AS outcomes"), *count_outcomes())
        .filter(f"outcomes >= {min_outcomes}")
        .selectExpr("*", *build_rate_exprs(["obp", "slg", "ops"]))
        .selectExpr(
            "*", f"{_moment_sql(2)} AS variance", f"{_moment_sql(3)} AS lopsidedness"
        )
        .selectExpr(
            "*",
            f"ops + {safe_divide_sql('lopsidedness', 'variance')} * {(z * z - 1) / 6}D AS center",
        )
        .selectExpr(
            "batter",
            "season",
            "outcomes",
            "ops",
            f"greatest(center - {z}D * sqrt(variance), 0D) AS ops_low",
            f"greatest(center + {z}D * sqrt(variance), 0D) AS ops_high",
        )
    )


def _moment_sql(order: int) -> str:
    terms = []
    for count, reached, bases in _OUTCOME_TYPES:
        influence = safe_divide_sql(f"{reached} - obp", "at_bats + walks")
        if bases is not None:
            influence += " + " + safe_divide_sql(f"{bases} - slg", "at_bats")
        terms.append(f"({count}) * pow({influence}, {order})")
    return " + ".join(terms)
