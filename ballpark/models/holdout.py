"""Hold out the latest season from training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballpark.sources.scratch import checkpoint_with_metrics


def mark_latest_season(df: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag. The input is checkpointed because both training and scoring read it."""
    df, metrics = checkpoint_with_metrics(df, latest="max(season)")
    return df.withColumn("is_latest", col("season").eqNullSafe(metrics["latest"]))
