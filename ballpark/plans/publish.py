"""Publish a committed snapshot to another store, such as a bucket that analysts read from."""

import uuid
from functools import partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ballpark.concurrency import run_concurrently
from ballpark.errors import PublishError
from ballpark.plans.build import build_snapshot
from ballpark.plans.options import BuildOptions
from ballpark.schemas import FACTS, PUBLISHED
from ballpark.sources import files
from ballpark.sources.copying import can_copy, list_files
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import check_codec, copy_table, read_table
from ballpark.sources.snapshots import Snapshot, SnapshotStore, StoredTable

_SUCCESS_MARKER = "_SUCCESS"


def check_access(store: SnapshotStore) -> None:
    """Raise ``PublishError`` unless a file can be written to the store and read back."""
    probe_path = store.resolve(f"{store.prefix}/_ACCESS_CHECK")
    token = uuid.uuid4().hex
    try:
        files.write_text(store.spark, probe_path, token)
        readable = files.read_text(store.spark, probe_path) == token
    except Py4JJavaError as error:
        raise PublishError(
            f"Cannot write to {store.root}: {error.java_exception.toString()}"
        ) from None
    if not readable:
        raise PublishError(f"{store.root} does not return what was written to it")


def publish(snapshot: Snapshot, destination: SnapshotStore) -> Snapshot:
    """Check access, copy the tables, write the manifest, and finally update the destination's latest pointer.

    Executors copy the files without decoding them. A retry after a failure keeps
    the files that were already copied and transfers only the rest.
    """
    check_access(destination)
    transfers = {
        name: partial(_publish_table, snapshot, name, destination)
        for name in snapshot.tables
    }
    published_tables = run_concurrently(destination.spark, transfers)
    return destination.commit(
        snapshot.id,
        published_tables,
        snapshot.run,
        snapshot.manifest.get("generated_at_utc"),
    )


def build_and_publish(
    sources: Sources,
    store: SnapshotStore,
    bucket: SnapshotStore,
    options: BuildOptions,
    upload: bool = True,
) -> Snapshot:
    """Run the scheduled job: build on the snapshot in ``bucket``, write to the working ``store``, and publish.

    The working store may be new and empty. The bucket is not modified if ``upload`` is False, or for sample and
    date range runs. Returns the snapshot in the working store.
    """
    upload = upload and not (options.sample or options.days)
    check_codec(store.spark, options.layout)
    if upload:
        check_access(bucket)
    snapshot = build_snapshot(sources, store, options, continue_from=bucket)
    if upload:
        publish(snapshot, bucket)
    return snapshot


def _publish_table(
    snapshot: Snapshot, name: str, destination: SnapshotStore
) -> StoredTable:
    spark = destination.spark
    source = snapshot.path(name)
    expected_rows = snapshot.tables[name].rows
    path = _resolve_target_path(
        source, destination, destination.table_path(snapshot.id, name)
    )
    target = destination.resolve(path)
    if files.exists(spark, files.join(target, _SUCCESS_MARKER)):
        actual_rows = read_table(spark, target, PUBLISHED[name]).count()
    else:
        actual_rows = copy_table(
            spark,
            source,
            target,
            PUBLISHED[name],
            snapshot.layout,
            "true" if name in FACTS else None,
        )
    if actual_rows != expected_rows:
        raise PublishError(
            f"{target} holds {actual_rows} rows where the manifest records {expected_rows}"
        )
    files.claim(spark, files.join(target, _SUCCESS_MARKER))
    return StoredTable(path, actual_rows)


def _resolve_target_path(source: str, store: SnapshotStore, default_path: str) -> str:
    """Return ``default_path``, adding a numeric suffix if the copy there cannot be resumed. Nothing is deleted."""
    for attempt in count(1):
        path = default_path if attempt == 1 else f"{default_path.rstrip('/')}-{attempt}"
        if _is_valid_target(store.spark, source, store.resolve(path)):
            return path


def _is_valid_target(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether the target is new, complete, or a resumable copy containing only files from the source."""
    if not files.exists(spark, target) or files.exists(
        spark, files.join(target, _SUCCESS_MARKER)
    ):
        return True
    unexpected_files = list_files(spark, target).join(
        list_files(spark, source), "name", "anti"
    )
    return can_copy(spark, source, target) and unexpected_files.isEmpty()
