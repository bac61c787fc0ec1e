"""Queries that build, refresh and publish snapshots."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ballpark.functions.batting import outcome_predicate_sql
from ballpark.operators.changes import compare_months
from ballpark.operators.months import (
    month_filter_sql,
    list_months,
    month_windows,
    scan_range,
)
from ballpark.operators.normalize import normalize
from ballpark.plans.audit import (
    audit_row_counts,
    diff_seasons,
    summarize_storage,
    verify,
)
from ballpark.plans.build import build_snapshot
from ballpark.plans.load import plan_windows, read_star_schema
from ballpark.plans.options import BuildOptions, Outputs, Sample
from ballpark.plans.publish import build_and_publish, publish
from ballpark.plans.report import describe_views, standard_report
from ballpark.queries.presets import (
    DETAIL_BUILD,
    FEATURED_TEAM,
    FEED_BUILD,
    FULL_BUILD,
    WEEKLY_REFRESH,
    build,
)
from ballpark.schemas import FACTS, MONTH_KEY
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import Layout
from ballpark.sources.scratch import new_scratch_path
from ballpark.sources.snapshots import Snapshot, SnapshotStore

_HEADLINE_TOTALS = ("hits", "career_hits", "wins", "career_wins")


class _SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately."""


def bootstrap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial build of all thirteen tables and check their row counts against the manifest."""
    snapshot = build(spark, data_dir, FULL_BUILD)
    bounds = {
        name: lit(snapshot.run[name]).cast("date")
        for name in ("window_start_date", "window_end_date")
    }
    return audit_row_counts(snapshot).withColumns(
        {**bounds, "datasets": lit(",".join(snapshot.run["datasets"]))}
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload missing and recent months from the refetched feed, reuse the rest, and return the new core fact table."""
    return _decoded_core(_refresh(build(spark, data_dir, DETAIL_BUILD), data_dir))


def changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the refetched feed with the snapshot by month, and flag the months the weekly refresh would reload."""
    snapshot = build(spark, data_dir, DETAIL_BUILD)
    sources = Sources.in_folder(spark, data_dir).refetched()
    planned_sql = month_filter_sql(
        list_months(plan_windows(sources, WEEKLY_REFRESH, snapshot))
    )
    return compare_months(
        read_star_schema(snapshot), normalize(sources.feed)
    ).selectExpr("*", f"{planned_sql} AS is_planned")


def catch_up_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, also reloading corrected months outside the lookback window, and return the new core fact table."""
    options = replace(WEEKLY_REFRESH, reload_changed=True)
    return _decoded_core(
        _refresh(build(spark, data_dir, DETAIL_BUILD), data_dir, options)
    )


def refresh_player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player career metrics after a refresh. They cover all months, not just the reloaded ones."""
    return _refresh(build(spark, data_dir, DETAIL_BUILD), data_dir).read(
        "player_career_metrics"
    )


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure mid-refresh and summarize the snapshot visible to readers before and after the retry."""

    def inject_failure(table: str, rows: int) -> None:
        raise _SimulatedFailure(f"after {rows} rows of {table}")

    store = build(spark, data_dir, DETAIL_BUILD).store
    sources = Sources.in_folder(spark, data_dir).refetched()
    with suppress(_SimulatedFailure):
        build_snapshot(sources, store, WEEKLY_REFRESH, on_table=inject_failure)
    stopped_df = _summarize_visible_snapshot(store.latest(), "stopped")
    build_snapshot(sources, store, WEEKLY_REFRESH)
    return stopped_df.union(_summarize_visible_snapshot(store.latest(), "resumed"))


def detail_only_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema without metrics; return monthly row counts for facts and totals for dimensions."""
    snapshot = build(spark, data_dir, DETAIL_BUILD)

    def count_rows(name: str) -> DataFrame:
        df = snapshot.read(name)
        table_name_sql = f"'{name}' AS table_name"
        if name in FACTS:
            return (
                df.groupBy(*MONTH_KEY)
                .count()
                .selectExpr(table_name_sql, *MONTH_KEY, "count AS stored_rows")
            )
        return df.selectExpr(
            table_name_sql,
            "smallint(NULL) AS season",
            "string(NULL) AS month",
            "count(*) AS stored_rows",
        )

    return reduce(DataFrame.union, map(count_rows, snapshot.tables))


def aggregates_only_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six metric tables without pitch detail; return each table's row count and total hits or wins."""
    snapshot = build(
        spark, data_dir, replace(FULL_BUILD, outputs=Outputs(detail=False))
    )

    def summarize_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        total_column = next(
            column for column in _HEADLINE_TOTALS if column in df.columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS stored_rows",
            f"coalesce(sum({total_column}), 0) AS total",
        )

    detail_path = lit(snapshot.store.pointer()["detail_path"]).cast("string")
    return reduce(DataFrame.union, map(summarize_table, snapshot.tables)).withColumn(
        "detail_path", detail_path
    )


def compact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pitch detail with zstd, partitioned by season; return each month's row counts and partition directory."""
    snapshot = build(
        spark, data_dir, replace(DETAIL_BUILD, layout=Layout("zstd", "season"))
    )
    rows_per_file = (
        snapshot.read("detail")
        .groupBy(*MONTH_KEY, expr("_metadata.file_path AS file"))
        .count()
    )
    months = rows_per_file.groupBy(*MONTH_KEY).agg(
        expr("sum(count) AS detail_rows"),
        expr("min(split_part(file, '/', -2)) AS folder"),
    )
    return _with_row_counts(
        months, snapshot.read("detail_tracking"), "tracking_rows"
    ).select(
        *MONTH_KEY,
        "detail_rows",
        "tracking_rows",
        "folder",
        lit(snapshot.layout.compression).alias("compression"),
    )


def sample_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seven-week sample capped at 5,000 rows per month; return source and stored row counts per window."""
    options = replace(
        FEED_BUILD,
        start_date="2018-04-15",
        end_date="2018-06-03",
        sample=Sample(max_rows=5_000, seed=42),
    )
    stored_df = build(spark, data_dir, options).read("detail")
    source_df = scan_range(Sources.in_folder(spark, data_dir).feed, options.days)
    return _with_row_counts(
        _with_row_counts(month_windows(spark, options.days), source_df, "source_rows"),
        stored_df,
        "stored_rows",
    )


def starter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard report for a published snapshot: table sizes, leaders, team history and league trend."""
    return standard_report(build(spark, data_dir, FULL_BUILD), FEATURED_TEAM)


def publish_snapshot(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish a full build to a second store (a new scratch directory by default) and audit its row counts."""
    remote_store = SnapshotStore(
        spark, destination or new_scratch_path(spark, "bucket")
    )
    publish(build(spark, data_dir, FULL_BUILD), remote_store)
    return audit_row_counts(remote_store.latest())


def refresh_from_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the published snapshot with an empty working store, and summarize both published snapshots."""
    sources = Sources.in_folder(spark, data_dir)
    remote_store = SnapshotStore(spark, new_scratch_path(spark, "bucket"))
    earlier = publish(build(spark, data_dir, FEED_BUILD), remote_store)
    build_and_publish(
        sources.refetched(),
        SnapshotStore(spark, new_scratch_path(spark, "store")),
        remote_store,
        WEEKLY_REFRESH,
    )

    def summarize_table(label: str, snapshot: Snapshot, name: str) -> DataFrame:
        df = snapshot.read(name)
        hits_sql = next(
            (
                f"coalesce(sum({c}), 0)"
                for c in ("hits", "career_hits")
                if c in df.columns
            ),
            "bigint(NULL)",
        )
        return df.selectExpr(
            f"'{label}' AS snapshot",
            f"'{name}' AS table_name",
            "count(*) AS stored_rows",
            f"{snapshot.tables[name].rows}L AS manifest_rows",
            f"{hits_sql} AS hits",
            f"'{snapshot.run['dataset']}' AS dataset",
            f"DATE '{snapshot.high_water_mark}' AS window_end_date",
        )

    snapshots = {
        "earlier": remote_store.open(earlier.id),
        "latest": remote_store.latest(),
    }
    return reduce(
        DataFrame.union,
        (
            summarize_table(label, snapshot, name)
            for label, snapshot in snapshots.items()
            for name in snapshot.tables
        ),
    )


def adhoc_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the thirteen tables of a full build as views for ``spark.sql``, and list them."""
    return describe_views(build(spark, data_dir, FULL_BUILD))


def snapshot_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, size and bytes per row of each table in a full build, for capacity planning."""
    return summarize_storage(build(spark, data_dir, FULL_BUILD))


def verify_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a stored full build for missing files, duplicate keys, unknown codes and inconsistent career totals."""
    return verify(build(spark, data_dir, FULL_BUILD))


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff player season metrics before and after a refresh, so analysts can see what changed and by how much."""
    outputs = Outputs(entities=("player",), grains=("season",))
    before = build(spark, data_dir, replace(FEED_BUILD, outputs=outputs))
    after = _refresh(before, data_dir, replace(WEEKLY_REFRESH, outputs=outputs))
    return diff_seasons(
        before.read("player_season_metrics"),
        after.read("player_season_metrics"),
        "batter",
    )


def _refresh(
    earlier: Snapshot, data_dir: str, options: BuildOptions = WEEKLY_REFRESH
) -> Snapshot:
    store = earlier.store
    build_snapshot(Sources.in_folder(store.spark, data_dir).refetched(), store, options)
    return store.latest()


def _decoded_core(snapshot: Snapshot) -> DataFrame:
    star = read_star_schema(snapshot)
    return star.codes.decode(star.core).select(*FACTS["detail"], "team", "event")


def _summarize_visible_snapshot(snapshot: Snapshot, phase: str) -> DataFrame:
    star = read_star_schema(snapshot)
    months = (
        star.codes.decode(star.core)
        .groupBy(*MONTH_KEY)
        .agg(
            expr("count(*) AS detail_rows"),
            expr(f"count_if({outcome_predicate_sql('hits', 'event')}) AS hits"),
        )
    )
    summary_df = _with_row_counts(months, star.tracking, "tracking_rows")
    return summary_df.select(
        lit(phase).alias("phase"), *MONTH_KEY, "detail_rows", "tracking_rows", "hits"
    )


def _with_row_counts(months: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` to ``months`` with the row count of ``table`` for each month."""
    counts = table.groupBy(*MONTH_KEY).agg(expr(f"count(*) AS {name}"))
    return months.join(counts, list(MONTH_KEY), "left").fillna(0, [name])
