"""Build option presets and input helpers shared by the predefined queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators.normalize import normalize
from ballpark.operators.versions import get_latest_versions
from ballpark.plans.build import build_snapshot
from ballpark.plans.metrics import FeedSeasons, MetricTables
from ballpark.plans.options import BuildOptions, History, Outputs
from ballpark.schemas import PITCHES
from ballpark.sources.landed import Sources
from ballpark.sources.scratch import new_scratch_path
from ballpark.sources.snapshots import Snapshot, SnapshotStore

FULL_BUILD = BuildOptions(
    start_season=1871,
    as_of="2019-08-18",
    incremental=False,
    whole_feed=True,
    history=History(),
)
FEED_BUILD = replace(FULL_BUILD, history=None)
DETAIL_BUILD = replace(FEED_BUILD, outputs=Outputs(aggregates=False))
WEEKLY_REFRESH = BuildOptions(
    as_of="2019-09-30", require_existing_snapshot=True, trailer_months=1
)

FEATURED_TEAM = "BEX"


def with_single_output(options: BuildOptions, entity: str, grain: str) -> BuildOptions:
    """Return a copy of ``options`` that writes only the metric table for the given entity and grain."""
    return replace(
        options, outputs=Outputs(detail=False, entities=(entity,), grains=(grain,))
    )


def pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize all pitches in the feed."""
    return normalize(Sources.in_folder(spark, data_dir).feed)


def read_deliveries(sources: Sources) -> DataFrame:
    """Read and normalize all pitches in the feed, retaining the ``fetched_at`` timestamp."""
    return normalize(sources.feed, keep=["fetched_at"])


def read_latest_pitches(
    spark: SparkSession,
    data_dir: str,
    *required_columns: str,
    having: str | None = None
) -> DataFrame:
    """Return the latest version of each pitch, with at least ``required_columns`` (all columns by default).

    If ``having`` names a column, return only pitches whose latest version is non-null in that column.
    """
    return get_latest_versions(
        read_deliveries(Sources.in_folder(spark, data_dir)),
        required_columns or PITCHES,
        having,
    )


def metric_tables(
    spark: SparkSession, data_dir: str, options: BuildOptions = FULL_BUILD
) -> MetricTables:
    sources = Sources.in_folder(spark, data_dir)
    return MetricTables(FeedSeasons(normalize(sources.feed)), sources, options)


def build(spark: SparkSession, data_dir: str, options: BuildOptions) -> Snapshot:
    """Build a snapshot in a new store and open it through the latest pointer, as a downstream reader would."""
    store = SnapshotStore(spark, new_scratch_path(spark, "store"))
    build_snapshot(Sources.in_folder(spark, data_dir), store, options)
    return store.latest()
