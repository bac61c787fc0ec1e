"""Load planning: which pitches to read from the feed and which to carry over from the previous snapshot."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ballpark.errors import SnapshotDamaged
from ballpark.operators.changes import compare_months
from ballpark.operators.months import (
    DateRange,
    Month,
    month_filter_sql,
    list_months,
    month_label,
    month_windows,
    rows_by_month,
    scan_months,
    scan_range,
)
from ballpark.operators.normalize import normalize
from ballpark.operators.players import player_dimension, update_player_dimension
from ballpark.operators.sampling import sample_per_month
from ballpark.operators.star import (
    DimensionEncoder,
    StarSchema,
    code_values,
    tracking_fact,
)
from ballpark.plans.options import BuildOptions
from ballpark.plans.refresh import plan_months
from ballpark.schemas import CODE_DIMENSIONS, PITCHES
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import Layout, empty_table, repartition_for_write
from ballpark.sources.scratch import Stage
from ballpark.sources.snapshots import Snapshot


def read_star_schema(snapshot: Snapshot) -> StarSchema:
    """Read a snapshot's fact and dimension tables as a star schema."""
    dimensions = (
        snapshot.read(d.table).selectExpr(
            f"'{d.table}' AS dimension", f"{d.code} AS code", f"{d.value} AS value"
        )
        for d in CODE_DIMENSIONS
    )
    encoder = DimensionEncoder.of(reduce(DataFrame.union, dimensions))
    return StarSchema(
        snapshot.read("detail"),
        snapshot.read("detail_tracking"),
        snapshot.read("players"),
        encoder,
    )


class FactWritePlan(NamedTuple):
    """Fact table ``rows`` to write, plus an optional ``copied`` filter for partitions to copy from ``earlier_path``."""

    rows: DataFrame
    earlier_path: str | None = None
    copied: str | None = None


@dataclass(frozen=True)
class CarriedMonths:
    """Data carried over from the ``earlier`` snapshot: its ``star`` schema, excluding the ``replaced`` months."""

    earlier: Snapshot
    replaced: list[Month]
    star: StarSchema

    @classmethod
    def of(cls, previous: Snapshot, replaced: list[Month]) -> CarriedMonths:
        star = read_star_schema(previous)
        carry_filter = f"NOT {month_filter_sql(replaced)}"
        return cls(
            previous,
            replaced,
            replace(
                star,
                core=star.core.filter(carry_filter),
                tracking=star.tracking.filter(carry_filter),
            ),
        )

    def with_fresh(
        self,
        name: str,
        new_df: DataFrame,
        carried_df: DataFrame,
        layout: Layout,
        unchanged: bool,
    ) -> FactWritePlan:
        """Plan the write of new and carried rows. If the carried rows are ``unchanged``, copy partitions as files."""
        if not (
            unchanged
            and layout == self.earlier.layout
            and self.earlier.tables[name].rows
        ):
            return FactWritePlan(new_df.union(carried_df))
        if layout.partition_mode == "season_month":
            return FactWritePlan(
                new_df,
                self.earlier.path(name),
                f"NOT {month_filter_sql(self.replaced)}",
            )
        rewrite_filter = (
            " OR ".join(f"season <=> {season}" for season, _ in self.replaced)
            or "false"
        )
        return FactWritePlan(
            new_df.union(carried_df.filter(rewrite_filter)),
            self.earlier.path(name),
            f"NOT ({rewrite_filter})",
        )

    def check(self, name: str, actual_counts: dict[Month, int]) -> None:
        """Raise ``SnapshotDamaged`` if a carried month's row count differs from the previous manifest."""
        mismatches = [
            f"{month_label(month)} has {actual_counts.get(month, 0)} rows instead of {expected}"
            for month, expected in self.earlier.rows_by_month(name).items()
            if month not in self.replaced and actual_counts.get(month, 0) != expected
        ]
        if mismatches:
            raise SnapshotDamaged(
                f"Cannot carry {name} over from snapshot {self.earlier.id}: {', '.join(mismatches)}. "
                "Reload these months, or restore an earlier snapshot"
            )


@dataclass(frozen=True)
class LoadPlan:
    """A run's input: ``fresh`` pitches for the planned ``months`` (spanning ``days``), plus any ``carried`` months.

    Carried rows are already partitioned by month and skip the shuffle. Their two fact tables are never joined.
    """

    months: list[Month]
    days: DateRange
    fresh: DataFrame
    carried: CarriedMonths | None = None

    def pitches(self) -> DataFrame:
        """Return all pitches for the run. Carried rows have no player names or tracking measures."""
        if self.carried is None:
            return self.fresh
        star = self.carried.star
        return self.fresh.unionByName(
            star.codes.pitches(star.core), allowMissingColumns=True
        )

    def checked_rows(self, name: str, fact_df: DataFrame) -> dict[Month, int]:
        """Return a fact table's row counts by month, validating carried months against the previous manifest."""
        row_counts = rows_by_month(fact_df)
        if self.carried is not None:
            self.carried.check(name, row_counts)
        return row_counts

    def codes(self) -> DimensionEncoder:
        return DimensionEncoder.of(code_values(self.pitches()))

    def core(self, encoder: DimensionEncoder, layout: Layout) -> FactWritePlan:
        new_df = repartition_for_write(encoder.encode(self.fresh), layout)
        if self.carried is None:
            return FactWritePlan(new_df)
        star = self.carried.star
        reencoded_df = encoder.encode(star.codes.pitches(star.core))
        return self.carried.with_fresh(
            "detail", new_df, reencoded_df, layout, unchanged=encoder == star.codes
        )

    def tracking(self, layout: Layout) -> FactWritePlan:
        new_df = repartition_for_write(tracking_fact(self.fresh), layout)
        if self.carried is None:
            return FactWritePlan(new_df)
        return self.carried.with_fresh(
            "detail_tracking",
            new_df,
            self.carried.star.tracking,
            layout,
            unchanged=True,
        )

    def players(self) -> DataFrame:
        if self.carried is None:
            return player_dimension(self.fresh)
        return update_player_dimension(
            self.fresh, self.carried.star.core, self.carried.star.players
        )


def plan_windows(
    sources: Sources, options: BuildOptions, previous: Snapshot | None
) -> DataFrame:
    """Return the month windows to load from the feed, given the ``previous`` full snapshot.

    The feed is scanned only for change detection, and only for months that would otherwise be carried over.
    """
    spark = sources.spark
    high_water_mark = previous.high_water_mark if previous else None
    existing_df = previous.read("detail") if _has_detail(previous) else None
    windows = plan_months(spark, options, high_water_mark, existing_df)
    if existing_df is None or not (options.is_refresh and options.reload_changed):
        return windows
    carried_months = set(
        list_months(month_windows(spark, options.feed_days))
    ).difference(list_months(windows))
    comparison_df = compare_months(
        read_star_schema(previous), scan_months(sources.feed, carried_months)
    )
    changed_months = map(
        month_label,
        list_months(comparison_df.filter("core_changed OR tracking_changed")),
    )
    return plan_months(
        spark,
        replace(options, reload_months=(*options.reload_months, *changed_months)),
        high_water_mark,
        existing_df,
    )


def plan_load(
    sources: Sources, options: BuildOptions, previous: Snapshot | None, stage: Stage
) -> LoadPlan:
    """Decide which months to load from the feed and which to carry over from the ``previous`` full snapshot.

    New pitches that are expensive to recompute are materialized with ``stage``.
    """
    windows = sorted(plan_windows(sources, options, previous).collect())
    months = [(window.season, window.month) for window in windows]
    if windows:
        date_range = DateRange(windows[0].start_date, windows[-1].end_date)
    else:
        date_range = DateRange(
            date(options.start_season, 1, 1), date(options.end_season, 12, 31)
        )

    if not options.outputs.need_pitches:
        return LoadPlan(months, date_range, empty_table(sources.spark, PITCHES))
    if not (options.is_refresh and _has_detail(previous)):
        return LoadPlan(
            months,
            date_range,
            _read_new_pitches(sources, options, months, options.whole_feed, stage),
        )
    # Without a high-water mark, every month is flagged as missing even if it has pitches. A month that is missing
    # because its core files were lost still has tracking rows and aggregates, which must be replaced.
    missing = {
        (window.season, window.month)
        for window in windows
        if window.is_missing and previous.high_water_mark
    }
    new_months = missing.difference(previous.rows_by_month("detail"))
    carried = CarriedMonths.of(
        previous, [month for month in months if month not in new_months]
    )
    return LoadPlan(
        months,
        date_range,
        _read_new_pitches(sources, options, months, False, stage),
        carried,
    )


def _has_detail(snapshot: Snapshot | None) -> bool:
    return snapshot is not None and "detail" in snapshot.tables


def _read_new_pitches(
    sources: Sources,
    options: BuildOptions,
    months: list[Month],
    whole_feed: bool,
    stage: Stage,
) -> DataFrame:
    if not months:
        return empty_table(sources.spark, PITCHES)
    if options.days:
        pitches = scan_range(sources.feed, options.days).selectExpr(*PITCHES)
    else:
        pitches = (
            normalize(sources.feed)
            if whole_feed and not options.sample
            else scan_months(sources.feed, months)
        )
    # Stage CSV to avoid reparsing it for every output table. Column pruning keeps repeated Parquet scans cheap.
    if sources.feed_format == "csv":
        pitches = stage(pitches)
    if options.sample:
        pitches = stage(
            sample_per_month(
                pitches, options.sample.max_rows, options.sample.seed
            ).drop("window_rows")
        )
    return pitches
