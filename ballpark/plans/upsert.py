"""A persisted table of the latest pitch versions, maintained by upserting new downloads."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators.months import list_months
from ballpark.operators.versions import (
    HAS_COMPLETE_KEY,
    get_latest_versions,
    find_months_with_shared_games,
)
from ballpark.schemas import PITCHES, to_ddl
from ballpark.sources import files
from ballpark.sources.parquet import empty_table, parquet_write_options

_SCHEMA = {**PITCHES, "fetched_at": "timestamp_ntz"}
_NO_MONTH = "none"
_MONTH_LABEL_SQL = f"coalesce(concat(season, '-', month), '{_NO_MONTH}')"


@dataclass(frozen=True)
class PitchTable:
    """A copy-on-write table with one row per pitch key, partitioned by month.

    A merge writes the affected partitions to new directories and then replaces ``months.json``, the
    manifest of active partitions. Merges are therefore atomic for readers, and no data files are overwritten.
    Concurrent merges are not supported.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self._read(self._folders().values())

    def merge(self, pitches_df: DataFrame) -> None:
        """Upsert pitches by key, keeping the latest version of each. This operation is idempotent."""
        partition_dirs = self._folders()
        incoming_df = pitches_df.filter(HAS_COMPLETE_KEY).selectExpr(*_SCHEMA)
        affected_months = (
            self._touched_months(incoming_df) & partition_dirs.keys()
            if partition_dirs
            else set()
        )
        existing_df = self._read(
            [partition_dirs.pop(month) for month in affected_months]
        )

        version_dir = f"versions/{uuid.uuid4().hex}"
        merged_df = get_latest_versions(incoming_df.union(existing_df)).selectExpr(
            "*", f"{_MONTH_LABEL_SQL} AS window"
        )
        writer = merged_df.hint("rebalance", "window").write.options(
            **parquet_write_options()
        )
        writer.parquet(files.join(self.path, version_dir), partitionBy="window")
        for name in files.list_names(self.spark, files.join(self.path, version_dir)):
            if name.startswith("window="):
                partition_dirs[name.removeprefix("window=")] = f"{version_dir}/{name}"
        files.write_text(
            self.spark,
            self._listing,
            json.dumps(partition_dirs, indent=2, sort_keys=True),
        )

    def _touched_months(self, incoming_df: DataFrame) -> set[str]:
        months = [
            *list_months(incoming_df),
            *find_months_with_shared_games(self.read(), incoming_df),
        ]
        return {_NO_MONTH, *(f"{season}-{month}" for season, month in months)}

    @property
    def _listing(self) -> str:
        return files.join(self.path, "months.json")

    def _folders(self) -> dict[str, str]:
        return json.loads(files.read_text(self.spark, self._listing) or "{}")

    def _read(self, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [
            files.join(self.path, partition_dir) for partition_dir in partition_dirs
        ]
        if not paths:
            return empty_table(self.spark, _SCHEMA)
        return self.spark.read.schema(to_ddl(_SCHEMA)).parquet(
            *paths, recursiveFileLookup=True
        )
