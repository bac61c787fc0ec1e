"""Standard and outlier-robust feature scaling."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ballpark.sources.scratch import checkpoint_with_metrics


def standardize(
    df: DataFrame, features: Mapping[str, str], keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns and the z-score of each named SQL feature. Constant features become 0.

    The feature values are checkpointed, so the result is cheap to reuse.
    """
    stat_exprs = {
        f"{agg}_{name}": f"{agg}({name})"
        for name in features
        for agg in ("avg", "stddev_pop", "min", "max")
    }
    features_df = df.selectExpr(
        *keep, *(f"double({sql}) AS {name}" for name, sql in features.items())
    )
    features_df, stats = checkpoint_with_metrics(features_df, **stat_exprs)

    def z_score_sql(name: str) -> str:
        if (
            stats[f"min_{name}"] == stats[f"max_{name}"]
            or not stats[f"stddev_pop_{name}"]
        ):
            return "0D"
        return (
            f"({name} - {stats[f'avg_{name}']!r}D) / {stats[f'stddev_pop_{name}']!r}D"
        )

    return features_df.selectExpr(
        *keep, *(f"{z_score_sql(name)} AS {name}" for name in features)
    )


class RobustScale(NamedTuple):
    """Outlier-robust estimates of a feature's center and spread."""

    median: float
    spread: float

    def deviation(self, value: str) -> str:
        """Return SQL for the value's signed distance from the median, in units of ``spread``."""
        return f"(({value}) - {self.median!r}D) / {self.spread!r}D"


def compute_robust_scales(
    df: DataFrame, features: Mapping[str, str]
) -> dict[str, RobustScale]:
    """Compute each SQL feature's median and interquartile range, using a wider quantile range if the IQR is 0."""
    probabilities = "array(0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1)"
    row = df.selectExpr(
        *(
            f"percentile_approx(double({sql}), {probabilities})"
            for sql in features.values()
        )
    ).first()

    def to_scale(quantiles: list[float]) -> RobustScale:
        ranges = (high - low for low, high in zip(quantiles[3::-1], quantiles[5:]))
        return RobustScale(quantiles[4], next(filter(None, ranges), 1.0))

    return {
        name: to_scale(quantiles) if quantiles else RobustScale(0.0, 1.0)
        for name, quantiles in zip(features, row)
    }


def robust_weight_sql(*deviations: str) -> str:
    """Return SQL for an observation's weight: near 1 within two spreads, then decaying faster than its error grows.

    This bounds the influence of outliers on a mean or variance without dropping or clipping any observation.
    """
    return f"1 / (1 + {' + '.join(f'pow({deviation} / 5, 4)' for deviation in deviations)})"
