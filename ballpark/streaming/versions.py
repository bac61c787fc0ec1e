"""Track the latest version of each pitch in a stream so that corrections can supersede it."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key
from ballpark.operators.versions import get_latest_versions, version_order
from ballpark.schemas import APPEARANCE_KEY, PITCH_KEY
from ballpark.sources import files
from ballpark.sources.scratch import checkpoint

ADDED, KEPT, WITHDRAWN = 1, 0, -1

# Game IDs are assigned in schedule order, so a batch touches few buckets. Bucket size does not grow with history.
_BUCKET_EXPR = "game_pk div 256"
_BUCKET_PATH_PATTERN = re.compile(r"bucket=(-?\d+)/since=\d+/[^/]+$")
# Files are sorted by game with roughly one game per Parquet page, so readers can skip the other games in a bucket.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


@dataclass(frozen=True)
class VersionLog:
    """An append-only log of the pitch versions that were the latest on arrival, storing the ``needed`` columns.

    Games are bucketed by ID range and appended to ``bucket=<range>/since=<batch>``. Once that directory has
    ``files_per_folder`` files, the next batch to touch the bucket compacts its current versions into a new directory.
    After that batch commits, the bucket's older directories are never read again and can be safely deleted.

    A batch reads only the directories and pages for its own games, so its cost scales with batch size, not log size.
    If more than ``games_per_filter`` of its games fall in existing buckets, it scans those buckets in full. A batch
    sees only data written by earlier batches, so retries are idempotent: they produce the same changes, and any
    duplicate versions they write are harmless.
    """

    path: str
    needed: Sequence[str]
    files_per_folder: int = 16
    games_per_filter: int = 10_000

    def revise(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new latest versions and return a changelog with the change type in ``effect``.

        For every plate appearance in the batch, each current pitch is marked ``ADDED`` or ``KEPT``, and each superseded
        version is marked ``WITHDRAWN``. Stale versions and duplicates produce no changes.
        """
        incoming = Lookup.of(
            get_latest_versions(batch_df, self.needed),
            buckets=f"collect_set({_BUCKET_EXPR})",
        )
        since_by_bucket = self._current_folders(
            batch_df.sparkSession, incoming.measures["buckets"], batch_id
        )
        candidates_df, to_compact = incoming.table.selectExpr("*", "true AS is_new"), {}
        if since_by_bucket:
            stored_df = self._read(since_by_bucket, incoming.table, batch_id)
            file_counts = Counter(
                int(_BUCKET_PATH_PATTERN.search(path)[1])
                for path in stored_df.inputFiles()
            )
            to_compact = {
                bucket: since_by_bucket[bucket]
                for bucket, count in file_counts.items()
                if count >= self.files_per_folder
            }
            pruned_df = stored_df.filter(
                self._same_games(incoming.table, since_by_bucket)
            ).selectExpr("*", "false AS is_new")
            candidates_df = candidates_df.union(
                incoming.narrowed(*APPEARANCE_KEY).join_to_few(
                    pruned_df, APPEARANCE_KEY, "semi"
                )
            )

        newest_first = [
            f"{column} DESC NULLS LAST" for column in version_order(self.needed)
        ]
        pitch_window = f"OVER (PARTITION BY {', '.join(PITCH_KEY)} ORDER BY {', '.join(newest_first)}, is_new)"
        effect_expr = f"""CASE WHEN row_number() {pitch_window} = 1 THEN IF(is_new, {ADDED}, {KEPT})
                          WHEN row_number() {pitch_window} = 2 AND lag(is_new) {pitch_window} THEN {WITHDRAWN} END"""
        changelog_df = checkpoint(
            candidates_df.selectExpr(
                "* EXCEPT (is_new)", f"{effect_expr} AS effect"
            ).filter("effect IS NOT NULL")
        )

        latest_df = changelog_df.filter(f"effect = {ADDED}").drop("effect")
        if to_compact:
            latest_df = first_per_key(
                latest_df.union(self._read(to_compact, latest_df, batch_id)),
                PITCH_KEY,
                newest_first,
            )
        self._append(
            latest_df,
            {
                bucket: since
                for bucket, since in since_by_bucket.items()
                if bucket not in to_compact
            },
            batch_id,
        )
        return changelog_df

    def _current_folders(
        self, spark: SparkSession, buckets: Iterable[int], batch_id: int
    ) -> dict[int, int]:
        """Map each bucket written by earlier batches to the ID of the batch that created its newest directory.

        A micro-batch starts only after the previous one succeeds, so these directories need no commit marker.
        """
        since_by_bucket = {}
        for bucket in buckets:
            names = files.list_names(spark, files.join(self.path, f"bucket={bucket}"))
            if any(name.endswith(".parquet") for name in names):
                raise RuntimeError(
                    f"{self.path} has versions outside since= folders; start the job in a new folder"
                )
            start_batch_ids = (
                int(name.removeprefix("since="))
                for name in names
                if name.startswith("since=")
            )
            if earlier_batch_ids := [
                since for since in start_batch_ids if since < batch_id
            ]:
                since_by_bucket[bucket] = max(earlier_batch_ids)
        return since_by_bucket

    def _read(
        self, since_by_bucket: dict[int, int], template_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Read the versions that earlier batches wrote to the given partitions, using the schema of ``template_df``."""
        paths = (
            files.join(self.path, f"bucket={bucket}", f"since={since}")
            for bucket, since in since_by_bucket.items()
        )
        stored_df = template_df.sparkSession.read.schema(
            template_df.selectExpr("*", "0L AS batch_id").schema
        ).parquet(*paths)
        return stored_df.filter(f"batch_id < {batch_id}").drop("batch_id")

    def _same_games(self, incoming_df: DataFrame, buckets: Iterable[int]) -> str:
        """Build a Parquet pushdown predicate matching the batch's games in the given buckets.

        To bound the predicate's length, fall back to ``true`` if there are more than ``games_per_filter`` games.
        """
        games = (
            incoming_df.filter(_in_predicate(_BUCKET_EXPR, buckets))
            .select("game_pk")
            .distinct()
            .head(self.games_per_filter + 1)
        )
        return (
            "true"
            if len(games) > self.games_per_filter
            else _in_predicate("game_pk", (game_pk for (game_pk,) in games))
        )

    def _append(
        self, versions_df: DataFrame, since_by_bucket: dict[int, int], batch_id: int
    ) -> None:
        """Append one sorted file per bucket, to its directory in ``since_by_bucket`` or otherwise to a new one."""
        buckets_by_since = defaultdict(list)
        for bucket, since in since_by_bucket.items():
            buckets_by_since[since].append(bucket)
        branch_exprs = [
            f"IF({_in_predicate(_BUCKET_EXPR, buckets)}, {since}L, NULL)"
            for since, buckets in buckets_by_since.items()
        ]
        since = f"coalesce({', '.join([*branch_exprs, f'{batch_id}L'])})"
        bucketed_df = versions_df.selectExpr(
            "*",
            f"{batch_id}L AS batch_id",
            f"{_BUCKET_EXPR} AS bucket",
            f"{since} AS since",
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "since", "game_pk"
        )
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
            self.path, mode="append", partitionBy=["bucket", "since"]
        )


def _in_predicate(value: str, numbers: Iterable[int]) -> str:
    return f"{value} IN ({', '.join(f'{number}L' for number in numbers)})"
