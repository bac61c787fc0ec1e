"""Spark pipelines that build versioned, queryable baseball snapshots from a raw pitch feed and season history."""

from ballpark.operators.history import Seasons
from ballpark.plans.build import build_snapshot
from ballpark.plans.options import BuildOptions, History, Outputs, Sample
from ballpark.plans.publish import build_and_publish, publish
from ballpark.session import create_session
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import Layout
from ballpark.sources.snapshots import Snapshot, SnapshotStore

__all__ = [
    "BuildOptions",
    "History",
    "Layout",
    "Outputs",
    "Sample",
    "Seasons",
    "Snapshot",
    "SnapshotStore",
    "Sources",
    "build_and_publish",
    "build_snapshot",
    "create_session",
    "publish",
]
