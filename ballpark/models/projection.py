"""Next-season OPS projections based on career-to-date performance."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ballpark.functions.batting import build_rate_exprs
from ballpark.sources.scratch import checkpoint_with_metrics

MIN_REGULAR_APPEARANCES = 200

# Exponential decay: the weight of a season relative to the following one.
_DECAY_FACTOR = 0.85
# Number of weighted plate appearances at which a career is shrunk halfway toward the league mean.
_SHRINKAGE_APPEARANCES = 300

_FEATURES = ["trusted_form", "trust", "experience"]


def project_ops(
    season_counts: DataFrame, first_projected_season: int = 2000
) -> DataFrame:
    """Return ``ops``, actual ``next_ops`` and ``projected_ops`` for qualifying seasons from ``first_projected_season``.

    A linear regression trained on earlier seasons shrinks recency-weighted career OPS toward the league
    mean according to sample size. Features use no data after the row's own season, to avoid leakage.
    """
    career_window = "OVER (PARTITION BY playerid ORDER BY season)"
    weight = f"greatest(plate_appearances, 0) / pow({_DECAY_FACTOR}D, season - {first_projected_season})"
    decay_scale = f"pow({_DECAY_FACTOR}D, season - {first_projected_season})"
    next_season_qualifies = f"lead(season) {career_window} = season + 1 AND lead(plate_appearances) {career_window} >= {MIN_REGULAR_APPEARANCES}"
    is_training_row = f"season < {first_projected_season} AND next_ops IS NOT NULL"
    features_df, metrics = checkpoint_with_metrics(
        season_counts.selectExpr(
            "playerid", "season", "plate_appearances", *build_rate_exprs(["ops"])
        )
        .selectExpr(
            "*",
            f"IF({next_season_qualifies}, lead(ops) {career_window}, NULL) AS next_ops",
            f"sum({weight}) {career_window} * {decay_scale} AS exposure",
            f"sum({weight} * ops) {career_window} * {decay_scale} AS production",
            f"season - min(season) {career_window} AS experience",
        )
        .filter(f"plate_appearances >= {MIN_REGULAR_APPEARANCES}")
        .selectExpr(
            "playerid",
            "season",
            "ops",
            "next_ops",
            "experience",
            f"exposure / (exposure + {_SHRINKAGE_APPEARANCES}) AS trust",
            f"production / (exposure + {_SHRINKAGE_APPEARANCES}) AS trusted_form",
        ),
        lessons=f"count_if({is_training_row})",
    )
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
    scoring_df = features_df.filter(f"season >= {first_projected_season}")
    output_columns = ("playerid", "season", "ops", "next_ops")
    if not metrics["lessons"]:
        return scoring_df.selectExpr(*output_columns, "double(NULL) AS projected_ops")
    model = LinearRegression(labelCol="next_ops", solver="normal", regParam=1e-5).fit(
        features_df.filter(is_training_row)
    )
    return model.transform(scoring_df).selectExpr(
        *output_columns, "greatest(prediction, 0D) AS projected_ops"
    )
