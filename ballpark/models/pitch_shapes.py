"""Pitch type classification and unsupervised clustering based on flight measurements."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from ballpark.models.holdout import mark_latest_season
from ballpark.models.kmeans import fit_centers, assign_clusters
from ballpark.models.scaling import compute_robust_scales, robust_weight_sql
from ballpark.schemas import PITCH_KEY
from ballpark.sources.scratch import checkpoint_with_metrics

FLIGHT_COLUMNS = (
    "release_speed",
    "release_spin_rate",
    "release_pos_x",
    "pfx_x",
    "pfx_z",
)

# Mirror horizontal movement by release side so that left- and right-handers are comparable.
SHAPE_FEATURES = {
    "speed": "release_speed",
    "spin": "release_spin_rate",
    "rise": "pfx_z",
    "run": "IF(release_pos_x < 0, -pfx_x, pfx_x)",
}


def filter_tracked_pitches(pitches: DataFrame) -> DataFrame:
    """Drop pitches with any missing flight measurement."""
    return pitches.dropna(subset=list(FLIGHT_COLUMNS))


def fit_pitch_types(pitches: DataFrame) -> PipelineModel | None:
    """Fit a Gaussian naive Bayes classifier for ``pitch_type``, or return None if no pitch is labelled.

    Outliers in the shape features are downweighted so they do not distort the class distributions.
    """
    labelled = _with_shape_features(pitches.filter("pitch_type IS NOT NULL"))
    indexer = StringIndexer(
        inputCol="pitch_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled)
    if not indexer.labels:
        return None
    stages = [
        VectorAssembler(inputCols=list(SHAPE_FEATURES), outputCol="features"),
        NaiveBayes(
            modelType="gaussian",
            weightCol="trust",
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        ),
    ]
    weight = robust_weight_sql(
        *(
            scale.deviation(name)
            for name, scale in compute_robust_scales(labelled, SHAPE_FEATURES).items()
        )
    )
    return Pipeline(stages=stages).fit(
        indexer.transform(labelled).withColumn("trust", expr(weight))
    )


def predict_pitch_types(model: PipelineModel, pitches: DataFrame) -> DataFrame:
    """Return the pitches with complete flight measurements, with ``predicted_type`` added."""
    return model.transform(_with_shape_features(pitches)).select(
        *pitches.columns, "predicted_type"
    )


def label_latest_season(pitches: DataFrame, model_path: str) -> DataFrame:
    """Train on earlier seasons, save the model, and predict pitch types for the latest season."""
    tracked = mark_latest_season(
        filter_tracked_pitches(pitches).select(
            *PITCH_KEY, "season", "pitch_type", *FLIGHT_COLUMNS
        )
    )
    latest = tracked.filter("is_latest")
    model = fit_pitch_types(tracked.filter("NOT is_latest"))
    if model is None:
        return latest.selectExpr(
            *PITCH_KEY, "pitch_type", "string(NULL) AS predicted_type"
        )
    model.save(model_path)
    return predict_pitch_types(model, latest).select(
        *PITCH_KEY, "pitch_type", "predicted_type"
    )


def cluster_pitch_shapes(pitches: DataFrame, num_clusters: int = 7) -> DataFrame:
    """Assign each pitch a ``cluster`` by k-means on standardized shape features, numbered by descending mean speed."""
    features, stddevs = checkpoint_with_metrics(
        _with_shape_features(pitches).select(*PITCH_KEY, *SHAPE_FEATURES),
        **{name: f"stddev_pop({name})" for name in SHAPE_FEATURES},
    )
    robust_scales = compute_robust_scales(
        features, {name: name for name in SHAPE_FEATURES}
    )
    # Center on the median rather than the mean: distances are the same, but an outlier cannot cause precision loss.
    standard_scales = {
        name: scale._replace(spread=stddevs[name] or 1.0)
        for name, scale in robust_scales.items()
    }
    scaled = features.selectExpr(
        *PITCH_KEY,
        *(
            f"{standard_scales[name].deviation(name)} AS {name}"
            for name in SHAPE_FEATURES
        ),
    )
    z_score_exprs = {
        name: f"{name} * {standard_scales[name].spread / robust_scales[name].spread!r}D"
        for name in SHAPE_FEATURES
    }
    assigned = assign_clusters(
        scaled, list(SHAPE_FEATURES), fit_centers(scaled, z_score_exprs, num_clusters)
    )

    speeds = assigned.groupBy("center").agg(expr("avg(speed) AS speed")).collect()
    centers_by_speed = lit(
        [row.center for row in sorted(speeds, key=lambda row: (-row.speed, row.center))]
    )
    cluster = array_position(centers_by_speed.cast("array<int>"), col("center")).cast(
        "int"
    )
    return assigned.select(*PITCH_KEY, cluster.alias("cluster"))


def _with_shape_features(pitches: DataFrame) -> DataFrame:
    return filter_tracked_pitches(pitches).selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in SHAPE_FEATURES.items())
    )
