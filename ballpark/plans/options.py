"""Snapshot build options. They are validated on construction, before any data is read."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from ballpark.errors import InvalidOptionsError
from ballpark.operators.history import Seasons
from ballpark.operators.months import DateRange, Month, parse_date, parse_month
from ballpark.operators.reconcile import PREFER_FEED, validate_policy
from ballpark.sources.parquet import Layout

ENTITIES = ("player", "team", "manager")
GRAINS = ("season", "career")

FIRST_RECORDED_SEASON = 1871
FIRST_FEED_SEASON = 2015


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidOptionsError(message)


@dataclass(frozen=True)
class Outputs:
    """Selects the tables to write: the star schema, and one metric table per entity and grain."""

    detail: bool = True
    aggregates: bool = True
    entities: tuple[str, ...] = ENTITIES
    grains: tuple[str, ...] = GRAINS

    def __post_init__(self) -> None:
        _require(
            self.detail or self.aggregates,
            "Select the detail tables, the metric tables or both",
        )
        for kind, selected, allowed in (
            ("entity", self.entities, ENTITIES),
            ("grain", self.grains, GRAINS),
        ):
            _require(
                set(selected) <= set(allowed),
                f"Unknown {kind} in {selected}; choose from {allowed}",
            )
            _require(
                bool(selected) or not self.aggregates,
                f"Metric tables need at least one {kind} of {allowed}",
            )

    @property
    def need_pitches(self) -> bool:
        return self.detail or self.metric_entities != ("manager",)

    @property
    def metric_entities(self) -> tuple[str, ...]:
        return tuple(
            entity for entity in ENTITIES if self.aggregates and entity in self.entities
        )


@dataclass(frozen=True)
class History:
    """Adds the season history to the metric tables. Seasons covered by the feed are included only with ``overlap``."""

    seasons: Seasons = Seasons()
    overlap: bool = False
    policy: str = PREFER_FEED

    def __post_init__(self) -> None:
        _require(
            self.seasons.first <= self.seasons.last,
            "The history's first season lies after its last",
        )
        object.__setattr__(self, "policy", self.policy.strip().lower())
        validate_policy(self.policy)


@dataclass(frozen=True)
class Sample:
    """Limits for a sample run: caps the rows per month and, unless dates are given, loads only the first months."""

    max_rows: int = 20_000
    max_windows: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.max_rows, self.max_windows) >= 1, "Sample caps must be at least 1"
        )


@dataclass(frozen=True)
class BuildOptions:
    """Configures what a build loads and writes.

    Attributes:
        start_season, end_season: the seasons to cover; the end defaults to the year of ``as_of``.
        as_of: the logical run date; defaults to today.
        feed_start_season: the first season for which the pitch feed exists.
        incremental: reload only missing and trailing months if a previous snapshot exists. Sample and date range
            runs are never incremental.
        require_existing_snapshot: fail instead of falling back from an incremental run to a full build.
        trailer_months: the lookback, in months before the last loaded month, to reload for late-arriving corrections.
        reload_months: additional months, as ``yyyy-MM``, to reload during a refresh for backfill or repair.
        reload_changed: also reload every month in which the feed differs from the snapshot. Requires scanning both.
        whole_feed: in a full build, load every landed pitch, including those outside the planned months.
        start_date, end_date: load exactly this date range instead of planning months; set both or neither.
    """

    start_season: int = FIRST_FEED_SEASON
    end_season: int | None = None
    as_of: date | str = field(default_factory=lambda: datetime.now(timezone.utc).date())
    feed_start_season: int = FIRST_FEED_SEASON
    incremental: bool = True
    require_existing_snapshot: bool = False
    trailer_months: int = 1
    reload_months: tuple[str, ...] = ()
    reload_changed: bool = False
    whole_feed: bool = False
    start_date: date | str | None = None
    end_date: date | str | None = None
    sample: Sample | None = None
    history: History | None = None
    layout: Layout = Layout()
    outputs: Outputs = Outputs()

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", parse_date(self.as_of))
        if self.end_season is None:
            object.__setattr__(self, "end_season", self.as_of.year)
        _require(
            1 <= self.start_season <= self.end_season <= 9999,
            "Seasons must be years, the first one first",
        )
        _require(
            self.feed_start_season >= FIRST_RECORDED_SEASON,
            f"No feed begins before {FIRST_RECORDED_SEASON}",
        )
        _require(
            self.trailer_months >= 0, "The number of trailer months cannot be negative"
        )
        _require(
            (self.start_date is None) == (self.end_date is None),
            "Give a start and an end date, or neither",
        )
        _require(
            not self.days or self.days.start <= self.days.end,
            "The start date lies after the end date",
        )
        first = (self.feed_days.start.year, "01")
        last = (self.as_of.year, f"{self.as_of.month:02d}")
        _require(
            all(first <= month <= last for month in self.requested),
            "A month to reload lies outside the feed",
        )

    @property
    def requested(self) -> list[Month]:
        return [parse_month(label) for label in self.reload_months]

    @property
    def feed_days(self) -> DateRange:
        """The date range that a refresh keeps up to date."""
        return DateRange(
            date(max(self.start_season, self.feed_start_season), 1, 1), self.as_of
        )

    @property
    def days(self) -> DateRange | None:
        return (
            None
            if self.start_date is None
            else DateRange(self.start_date, self.end_date)
        )

    @property
    def is_refresh(self) -> bool:
        return self.incremental and not (self.sample or self.days)

    @property
    def history_seasons(self) -> Seasons | None:
        """The season range to load from the history, or None if the history is disabled or the range is empty."""
        if self.history is None:
            return None
        first = max(self.start_season, self.history.seasons.first)
        last = min(self.end_season, self.history.seasons.last)
        if not self.history.overlap:
            last = min(last, self.feed_start_season - 1)
        return Seasons(first, last) if first <= last else None

    def describe(self) -> dict:
        """Serialize the options for the snapshot manifest."""
        sample = self.sample or Sample()
        history = self.history or History()
        return {
            "start_season": self.start_season,
            "end_season": self.end_season,
            "as_of": str(self.as_of),
            "statcast_start_season": self.feed_start_season,
            "incremental_mode": self.is_refresh,
            "trailer_months": self.trailer_months,
            "reload_months": list(self.reload_months),
            "reload_changed": self.reload_changed,
            "whole_feed": self.whole_feed,
            "sample_mode": self.sample is not None,
            "sample_start_date": str(self.days.start) if self.days else None,
            "sample_end_date": str(self.days.end) if self.days else None,
            "sample_max_rows": sample.max_rows,
            "sample_max_windows": sample.max_windows,
            "sample_seed": sample.seed,
            "lahman_enabled": self.history is not None,
            "lahman_start_season": history.seasons.first,
            "lahman_end_season": history.seasons.last,
            "lahman_include_overlap": history.overlap,
            "source_overlap_policy": history.policy,
            "partition_mode": self.layout.partition_mode,
            "parquet_compression": self.layout.compression,
            "include_detail_dataset": self.outputs.detail,
            "include_aggregate_datasets": self.outputs.aggregates,
            **{
                f"include_{entity}_aggregates": entity in self.outputs.entities
                for entity in ENTITIES
            },
            **{
                f"include_{grain}_aggregates": grain in self.outputs.grains
                for grain in GRAINS
            },
        }
