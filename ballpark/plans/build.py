"""Snapshot build job, used for initial loads, weekly refreshes, sample runs and restarts."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ballpark.concurrency import run_concurrently
from ballpark.operators.history import filter_seasons
from ballpark.operators.months import Month, month_label
from ballpark.operators.reconcile import PREFER_HISTORY
from ballpark.plans.load import FactWritePlan, LoadPlan, plan_load
from ballpark.plans.metrics import FeedSeasons, MetricTables, career_table
from ballpark.plans.options import BuildOptions
from ballpark.schemas import CODE_DIMENSIONS, FEED_SOURCE, HISTORY_SOURCE, PUBLISHED
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import check_codec, copy_table, read_table, write_table
from ballpark.sources.scratch import staging
from ballpark.sources.snapshots import Snapshot, SnapshotStore, StoredTable

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str, int], None]


def log_progress(table: str, rows: int) -> None:
    log.info("table=%s rows=%d", table, rows)


def build_snapshot(
    sources: Sources,
    store: SnapshotStore,
    options: BuildOptions,
    on_table: ProgressCallback = log_progress,
    continue_from: SnapshotStore | None = None,
) -> Snapshot:
    """Write the selected tables as a new snapshot and mark it as latest, unless it is partial and a full one exists.

    An incremental refresh builds on the last full snapshot in ``continue_from``, which defaults to ``store``.
    Existing snapshots are immutable. A row count mismatch in a carried-over month raises ``SnapshotDamaged``.
    ``on_table`` is called with the name and row count of each completed table. If it raises, or anything else fails,
    the latest pointer is not updated and the job is safe to retry.
    """
    check_codec(store.spark, options.layout)
    previous = (continue_from or store).find_whole() if options.is_refresh else None
    history_inputs = _open_history(sources, options)
    with staging(store.spark, "build") as stage:
        load = plan_load(sources, options, previous, stage)
        draft = _SnapshotWriter(
            store, store.begin(continue_from), options, load, on_table
        )
        log.info(
            "snapshot=%s windows=%d from=%s to=%s",
            draft.id,
            len(load.months),
            load.days.start,
            load.days.end,
        )

        metrics = MetricTables(FeedSeasons(load.fresh), sources, options)
        entities = options.outputs.metric_entities
        jobs = {
            FEED_SOURCE: partial(_write_batting, draft, load, sources),
            HISTORY_SOURCE: lambda: not all(df.isEmpty() for df in history_inputs),
        }
        if options.outputs.detail:
            jobs["tracking"] = lambda: draft.write_fact(
                "detail_tracking", load.tracking(options.layout)
            )
        if "player" in entities:
            jobs["crosswalk"] = metrics.crosswalk_counters
        if "manager" in entities:
            jobs["managers"] = lambda: _write_metrics(
                draft, "manager", metrics.manager_seasons()
            )
        results = run_concurrently(store.spark, jobs)

    months_with_pitches = [month_label(month) for month in results[FEED_SOURCE]]
    previous_months = previous.run.get("months_with_pitches", []) if previous else []
    if not options.outputs.need_pitches:
        months_with_pitches = previous_months
    elif emptied_months := sorted(set(previous_months) - set(months_with_pitches)):
        log.warning(
            "snapshot=%s has no pitches for %s, unlike %s",
            draft.id,
            ", ".join(emptied_months),
            previous.id,
        )

    run_metadata = {
        **options.describe(),
        "dataset": FEED_SOURCE,
        "datasets": sorted(
            source for source in (FEED_SOURCE, HISTORY_SOURCE) if results[source]
        ),
        "window_start_date": str(load.days.start),
        "window_end_date": str(load.days.end),
        "months_loaded": [month_label(month) for month in load.months],
        "months_with_pitches": months_with_pitches,
        "rows_by_month": {
            fact: {month_label(month): rows for month, rows in counts.items()}
            for fact, counts in sorted(draft.rows_by_month.items())
        },
        "lahman_mapping_quality": results.get("crosswalk"),
    }
    snapshot = store.commit(draft.id, draft.tables, run_metadata)
    log.info(
        "snapshot=%s complete bytes=%d", snapshot.id, snapshot.manifest["bytes_written"]
    )
    return snapshot


class _SnapshotWriter:
    """Writes tables to a draft snapshot directory, which is not visible to readers until it is committed."""

    def __init__(
        self,
        store: SnapshotStore,
        snapshot_id: str,
        options: BuildOptions,
        load: LoadPlan,
        on_table: ProgressCallback,
    ) -> None:
        self.store = store
        self.id = snapshot_id
        self.options = options
        self.tables: dict[str, StoredTable] = {}
        self.rows_by_month: dict[str, dict[Month, int]] = {}
        self._load = load
        self._on_table = on_table

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not rescan the sources."""
        return self._finish(
            name, write_table(table, self._folder(name), self.options.layout)
        )

    def write_fact(self, name: str, write_plan: FactWritePlan) -> DataFrame:
        path = self._folder(name)
        layout = self.options.layout
        rows = write_table(write_plan.rows, path, layout, partitioned=True)
        if write_plan.earlier_path:
            rows += copy_table(
                self.store.spark,
                write_plan.earlier_path,
                path,
                PUBLISHED[name],
                layout,
                write_plan.copied,
            )
        self.rows_by_month[name] = self._load.checked_rows(name, self._read(name))
        return self._finish(name, rows)

    def _finish(self, name: str, rows: int) -> DataFrame:
        self.tables[name] = StoredTable(self.store.table_path(self.id, name), rows)
        self._on_table(name, rows)
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self._folder(name), PUBLISHED[name])

    def _folder(self, name: str) -> str:
        return self.store.resolve(self.store.table_path(self.id, name))


def _open_history(sources: Sources, options: BuildOptions) -> list[DataFrame]:
    """Return the history rows used by the build. Opening the tables detects missing columns before any write."""
    seasons = options.history_seasons
    entities = set(options.outputs.metric_entities)
    if seasons is None:
        return []
    entities_by_table = {
        "batting": {"player", "team"},
        "managers": {"manager"},
        "people": {"player", "manager"},
        "crosswalk": {"player"},
    }
    history_dfs = [
        getattr(sources, table)
        for table, needed_by in entities_by_table.items()
        if entities & needed_by
    ]
    return [filter_seasons(df, seasons) for df in history_dfs if "yearid" in df.columns]


def _write_batting(
    draft: _SnapshotWriter, load: LoadPlan, sources: Sources
) -> list[Month]:
    """Write the core fact table and dimensions, then the player and team metrics. Return the months with pitches."""
    spark = draft.store.spark
    outputs = draft.options.outputs
    if outputs.detail:
        jobs = {
            "core": partial(_write_core, draft, load),
            "players": lambda: draft.write("players", load.players()),
        }
        pitches, players = run_concurrently(spark, jobs).values()
        months = list(draft.rows_by_month["detail"])
    else:
        pitches, players = load.pitches(), load.players()
        months = list(load.checked_rows("detail", pitches))

    if entities := {"player", "team"}.intersection(outputs.metric_entities):
        metrics = MetricTables(
            _feed_seasons(load, pitches, months), sources, draft.options
        )
        jobs = {
            "player": lambda: _write_metrics(
                draft, "player", metrics.player_seasons(players)
            ),
            "team": lambda: _write_metrics(draft, "team", metrics.team_seasons()),
        }
        run_concurrently(spark, {entity: jobs[entity] for entity in entities})
    return months


def _write_core(draft: _SnapshotWriter, load: LoadPlan) -> DataFrame:
    """Write the core fact table and code dimensions, and return the stored pitches.

    Their one-byte codes are much cheaper to aggregate than the feed's strings.
    """
    spark, encoder = draft.store.spark, load.codes()
    jobs = {
        d.table: partial(draft.write, d.table, encoder.table(spark, d))
        for d in CODE_DIMENSIONS
    }
    jobs["detail"] = lambda: draft.write_fact(
        "detail", load.core(encoder, draft.options.layout)
    )
    return encoder.pitches(run_concurrently(spark, jobs)["detail"])


def _feed_seasons(
    load: LoadPlan, pitches: DataFrame, months: list[Month]
) -> FeedSeasons:
    """Build the feed input for the season tables, reusing previous aggregates for unchanged seasons where possible."""
    previous = load.carried.earlier if load.carried else None
    # Under PREFER_HISTORY, history rows replaced some of the feed aggregates, so they cannot be reused.
    if previous is None or previous.run.get("source_overlap_policy") == PREFER_HISTORY:
        return FeedSeasons(pitches, bool(months))
    previous_metrics = {
        entity: previous.read(f"{entity}_season_metrics").filter(
            f"source_system = '{FEED_SOURCE}'"
        )
        for entity in ("player", "team")
        if f"{entity}_season_metrics" in previous.tables
    }
    changed_months = (
        [*load.carried.replaced, *set(months).intersection(load.months)]
        if previous_metrics
        else []
    )
    return FeedSeasons(
        pitches,
        bool(months),
        previous_metrics,
        tuple({season for season, _ in changed_months}),
    )


def _write_metrics(draft: _SnapshotWriter, entity: str, seasons: DataFrame) -> None:
    if "season" in draft.options.outputs.grains:
        seasons = draft.write(f"{entity}_season_metrics", seasons)
    if "career" in draft.options.outputs.grains:
        draft.write(f"{entity}_career_metrics", career_table(entity, seasons))
