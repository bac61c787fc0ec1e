"""Similarity search over player seasons."""

from pyspark.sql import DataFrame

from ballpark.analytics.reports import QUALIFYING_APPEARANCES
from ballpark.models.scaling import standardize
from ballpark.operators.neighbors import nearest_neighbors

PROFILE_FEATURES = ("avg", "iso", "bb_rate", "k_rate")


def find_similar_seasons(
    player_seasons: DataFrame, k: int = 5, min_appearances: int = QUALIFYING_APPEARANCES
) -> DataFrame:
    """For each qualifying season, find the ``k`` nearest seasons of other batters by standardized profile."""
    id_columns = ["batter", "season"]
    qualified_df = player_seasons.filter(f"plate_appearances >= {min_appearances}")
    scaled_df = standardize(
        qualified_df, {rate: rate for rate in PROFILE_FEATURES}, keep=id_columns
    )
    return nearest_neighbors(scaled_df, id_columns, PROFILE_FEATURES, k).selectExpr(
        *id_columns,
        "neighbor_rank",
        "other_batter AS similar_batter",
        "other_season AS similar_season",
        "distance",
    )
