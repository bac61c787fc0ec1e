"""Versioned snapshots: a directory of tables and a manifest per run, plus a pointer to the latest run.

    <root>/<prefix>/latest.json
    <root>/<prefix>/snapshots/<id>/manifest.json
    <root>/<prefix>/snapshots/<id>/{detail,detail_tracking}/season=2019/month=08/
    <root>/<prefix>/snapshots/<id>/{dimensions,aggregates}/<table>.parquet/

A run writes its tables, then its manifest, and updates the pointer last. Readers and later runs only
follow the pointer, so an interrupted run is never visible and needs no cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ballpark.errors import InvalidOptionsError, SnapshotDamaged, SnapshotNotFoundError
from ballpark.operators.months import Month, parse_month
from ballpark.schemas import DIMENSIONS, FACTS, METRICS, PUBLISHED, RUN_MANIFESTS
from ballpark.sources import files
from ballpark.sources.parquet import Layout, empty_table, read_table

_ID_FORMAT = "%Y%m%dT%H%M%SZ"
_TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"

# Manifest keys for the row counts of dimension and metric tables.
_ROW_COUNT_KEYS = {
    "players": "player_rows",
    "teams": "team_rows",
    "event_types": "event_rows",
    "pitch_types": "pitch_type_rows",
    "batted_ball_types": "batted_ball_rows",
    **{table: table.replace("_metrics", "_rows") for table in METRICS},
}


class StoredTable(NamedTuple):
    """A written table's path, relative to the store root, and its row count."""

    path: str
    rows: int


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot, described by its manifest."""

    store: SnapshotStore
    manifest: dict

    @property
    def id(self) -> str:
        return self.manifest["snapshot_id"]

    @property
    def run(self) -> dict:
        """The options, sources and date bounds of the run that built the snapshot."""
        return self.manifest.get("source", {})

    @property
    def layout(self) -> Layout:
        return _get_layout(self.run)

    @property
    def is_partial(self) -> bool:
        """Whether the snapshot covers a sample or a date range rather than the full dataset."""
        return bool(self.run.get("sample_mode") or self.run.get("sample_start_date"))

    @property
    def high_water_mark(self) -> date | None:
        """The date up to which the feed is loaded: the window end date, falling back to the run date."""
        iso_date = (
            self.run.get("window_end_date")
            or self.manifest.get("generated_at_utc", "")[:10]
        )
        return date.fromisoformat(iso_date) if iso_date else None

    @property
    def tables(self) -> dict[str, StoredTable]:
        outputs = self.manifest["outputs"]
        stored_tables = {}
        for name in PUBLISHED:
            section = outputs.get(_manifest_section(name), {})
            if name in FACTS and section:
                stored_tables[name] = StoredTable(section["path"], section["rows"])
            elif name in section:
                stored_tables[name] = StoredTable(
                    section[name], section[_ROW_COUNT_KEYS[name]]
                )
        return stored_tables

    def rows_by_month(self, fact_name: str) -> dict[Month, int]:
        """Return a fact table's monthly row counts at write time, or an empty dict if the manifest has none."""
        return {
            parse_month(label): row_count
            for label, row_count in self.run.get("rows_by_month", {})
            .get(fact_name, {})
            .items()
        }

    def path(self, name: str) -> str:
        if name not in self.tables:
            raise SnapshotNotFoundError(
                f"Snapshot {self.id} holds no table {name}; it has {list(self.tables)}"
            )
        return self.store.resolve(self.tables[name].path)

    def read(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self.path(name), PUBLISHED[name])

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name, for use with ``spark.sql``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)
        return list(self.tables)


@dataclass(frozen=True)
class SnapshotStore:
    """Manages the snapshots of one dataset under ``root``, a local path or any URI that Spark can write to."""

    spark: SparkSession
    root: str
    prefix: str = "baseball"

    def __post_init__(self) -> None:
        if {"", ".", ".."} & set(self.prefix.split("/")):
            raise InvalidOptionsError(
                f"The dataset prefix must be a folder below the root, not {self.prefix!r}"
            )

    def resolve(self, path: str) -> str:
        return files.join(self.root, path)

    def folder(self, snapshot_id: str) -> str:
        return f"{self.prefix}/snapshots/{snapshot_id}"

    def table_path(self, snapshot_id: str, name: str) -> str:
        relative_path = (
            f"{name}/" if name in FACTS else f"{_manifest_section(name)}/{name}.parquet"
        )
        return f"{self.folder(snapshot_id)}/{relative_path}"

    def pointer(self) -> dict | None:
        return self._read_json(self._pointer_path)

    def find_latest(self) -> Snapshot | None:
        """Return the snapshot referenced by the latest pointer, or None if no run has finished yet."""
        pointer = self.pointer()
        if pointer is None:
            return None
        manifest = self._read_json(pointer["manifest_path"])
        if manifest is None:
            raise SnapshotNotFoundError(
                f"The latest pointer names a missing manifest: {pointer['manifest_path']}"
            )
        return Snapshot(self, manifest)

    def find_whole(self) -> Snapshot | None:
        """Return the base snapshot for a refresh: the latest, or the preceding full one if the latest is partial."""
        latest = self.find_latest()
        if latest is None or not latest.is_partial:
            return latest
        full_snapshot_id = self.pointer().get("whole_snapshot_id")
        return self.open(full_snapshot_id) if full_snapshot_id else None

    def latest(self) -> Snapshot:
        snapshot = self.find_latest()
        if snapshot is None:
            raise SnapshotNotFoundError(
                f"No latest pointer at {self.resolve(self._pointer_path)}; run a build first"
            )
        return snapshot

    def open(self, snapshot_id: str) -> Snapshot:
        """Load a snapshot by ID. Raise if its manifest was never written."""
        manifest = self._read_json(self._manifest_path(snapshot_id))
        if manifest is None:
            raise SnapshotNotFoundError(
                f"There is no finished snapshot at {self.resolve(self.folder(snapshot_id))}"
            )
        return Snapshot(self, manifest)

    def run_log(self) -> DataFrame:
        """Return the dataset's manifests as a DataFrame with the schema that ``operators.run_log`` audits."""
        if self.pointer() is None:
            return empty_table(self.spark, RUN_MANIFESTS)
        manifests_df = self.spark.read.text(
            self.resolve(self._manifest_path("*")), wholetext=True
        )
        return self.spark.sql(
            """SELECT concat(:prefix, '/snapshots/', snapshot_id, '/manifest.json') AS manifest_path,
                      :prefix AS dataset_prefix, snapshot_id, body
               FROM {runs}""",
            args={"prefix": self.prefix},
            runs=manifests_df.selectExpr(
                "split_part(_metadata.file_path, '/', -2) AS snapshot_id",
                "value AS body",
            ),
        )

    def begin(self, other_store: SnapshotStore | None = None) -> str:
        """Reserve a directory for a new run and return its snapshot ID.

        The ID is the current UTC time, advanced if needed to sort after every run in this store and ``other_store``.
        """
        directories = (
            store.resolve(store.folder("")) for store in (self, other_store) if store
        )
        existing_ids = sorted(
            name
            for directory in directories
            for name in files.list_names(self.spark, directory)
            if _is_snapshot_id(name)
        )
        timestamp = max(
            [
                _now(),
                *(
                    _parse_snapshot_id(name) + timedelta(seconds=1)
                    for name in existing_ids[-1:]
                ),
            ]
        )
        while not files.claim(
            self.spark,
            self.resolve(f"{self.folder(timestamp.strftime(_ID_FORMAT))}/_STARTED"),
        ):
            timestamp += timedelta(seconds=1)
        return timestamp.strftime(_ID_FORMAT)

    def commit(
        self,
        snapshot_id: str,
        tables: Mapping[str, StoredTable],
        run_metadata: dict,
        generated_at: str | None = None,
    ) -> Snapshot:
        """Write the manifest for the finished tables, then update the latest pointer.

        A partial snapshot never replaces a full one as the latest. Open it by ID, or promote it with ``point_at``.
        """
        manifest = {
            "snapshot_id": snapshot_id,
            "generated_at_utc": generated_at or _now().strftime(_TIME_FORMAT),
            "bytes_written": files.size_in_bytes(
                self.spark, self.resolve(self.folder(snapshot_id))
            ),
            "source": run_metadata,
            "outputs": _describe_outputs(tables, _get_layout(run_metadata)),
        }
        self._write_json(self._manifest_path(snapshot_id), manifest)
        snapshot = Snapshot(self, manifest)
        latest = self.find_latest() if snapshot.is_partial else None
        if latest is None or latest.is_partial:
            self.point_at(snapshot)
        return snapshot

    def point_at(self, snapshot: Snapshot) -> None:
        """Set the latest pointer to a committed snapshot. Passing an earlier snapshot rolls the dataset back."""
        detail = snapshot.tables.get("detail")
        full_snapshot = self.find_whole() if snapshot.is_partial else snapshot
        pointer = {
            "snapshot_id": snapshot.id,
            "whole_snapshot_id": full_snapshot.id if full_snapshot else None,
            "manifest_path": self._manifest_path(snapshot.id),
            "detail_path": detail.path if detail else None,
            "window_start_date": snapshot.run.get("window_start_date"),
            "window_end_date": snapshot.run.get("window_end_date"),
            "updated_at_utc": _now().strftime(_TIME_FORMAT),
        }
        self._write_json(self._pointer_path, pointer)

    @property
    def _pointer_path(self) -> str:
        return f"{self.prefix}/latest.json"

    def _manifest_path(self, snapshot_id: str) -> str:
        return f"{self.folder(snapshot_id)}/manifest.json"

    def _read_json(self, path: str) -> dict | None:
        text = files.read_text(self.spark, self.resolve(path))
        try:
            return None if text is None else json.loads(text)
        except json.JSONDecodeError as error:
            raise SnapshotDamaged(
                f"{self.resolve(path)} is not valid JSON: {error}"
            ) from None

    def _write_json(self, path: str, content: dict) -> None:
        files.write_text(self.spark, self.resolve(path), json.dumps(content, indent=2))


def _get_layout(run_metadata: dict) -> Layout:
    return Layout(
        run_metadata.get("parquet_compression", Layout.compression),
        run_metadata.get("partition_mode", Layout.partition_mode),
    )


def _manifest_section(name: str) -> str:
    if name in FACTS:
        return name
    return "dimensions" if name in DIMENSIONS else "aggregates"


def _describe_outputs(tables: Mapping[str, StoredTable], layout: Layout) -> dict:
    outputs: dict[str, dict] = {}
    for name in filter(tables.__contains__, PUBLISHED):
        path, row_count = tables[name]
        if name in FACTS:
            partitioning = list(layout.partition_columns)
            entry = {
                "path": path,
                "rows": row_count,
                "partitioning": partitioning,
                "compression": layout.compression,
            }
        else:
            entry = {name: path, _ROW_COUNT_KEYS[name]: row_count}
        outputs.setdefault(_manifest_section(name), {}).update(entry)
    return outputs


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _parse_snapshot_id(snapshot_id: str) -> datetime:
    return datetime.strptime(snapshot_id, _ID_FORMAT).replace(tzinfo=timezone.utc)


def _is_snapshot_id(name: str) -> bool:
    try:
        _parse_snapshot_id(name)
    except ValueError:
        return False
    return True
