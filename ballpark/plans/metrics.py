"""Build the six metric tables from the pitch feed and, when enabled, the season history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ballpark.operators import batting, history
from ballpark.operators.identity import crosswalk_coverage
from ballpark.operators.normalize import normalize
from ballpark.operators.players import player_dimension
from ballpark.operators.reconcile import merge_seasons
from ballpark.plans.options import BuildOptions
from ballpark.schemas import KEYS, METRICS
from ballpark.sources.landed import Sources
from ballpark.sources.parquet import empty_table


@dataclass(frozen=True)
class FeedSeasons:
    """Feed input for the season tables: the ``pitches`` and an optional ``has_rows`` flag that avoids a scan.

    ``settled`` maps each entity to its existing feed aggregates, so only the ``changed`` seasons are recomputed.
    """

    pitches: DataFrame
    has_rows: bool | None = None
    settled: Mapping[str, DataFrame] = field(default_factory=dict)
    changed: tuple[int, ...] = ()

    def split(self, entity: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the pitches to aggregate and the existing aggregates, if any, for all other seasons."""
        if entity not in self.settled:
            return self.pitches, None
        is_changed = col("season").isin(*self.changed).eqNullSafe(True)
        return self.pitches.filter(is_changed), self.settled[entity].filter(~is_changed)

    def is_empty(self) -> bool:
        return self.pitches.isEmpty() if self.has_rows is None else not self.has_rows


class MetricTables:
    """Builds lazy metric DataFrames from the ``feed`` and the history from ``min_season`` onward."""

    def __init__(
        self,
        feed: FeedSeasons,
        sources: Sources,
        options: BuildOptions,
        min_season: int = 0,
    ) -> None:
        self._feed = feed
        self._sources = sources
        self._options = options
        first, last = options.history_seasons or (1, 0)
        self._history_seasons = (
            history.Seasons(max(first, min_season), last)
            if max(first, min_season) <= last
            else None
        )

    @classmethod
    def latest(
        cls, sources: Sources, options: BuildOptions, num_seasons: int
    ) -> MetricTables:
        """Build tables for the latest seasons only. Finding them scans one column; older files are then skipped."""

        def get_latest_seasons(df: DataFrame) -> list[int]:
            seasons = df.select("season").dropna().distinct()
            return [
                row.season for row in seasons.orderBy(desc("season")).take(num_seasons)
            ]

        seasons = feed_seasons = get_latest_seasons(normalize(sources.feed))
        history_range = options.history_seasons
        if history_range and (
            len(feed_seasons) < num_seasons or min(feed_seasons) <= history_range.last
        ):
            seasons = sorted(
                {
                    *feed_seasons,
                    *get_latest_seasons(
                        history.batting_lines(sources.batting, history_range)
                    ),
                }
            )[-num_seasons:]
        min_season = min(seasons, default=1)
        recent_pitches = normalize(
            sources.feed.filter(f"window_start >= make_date({min_season}, 1, 1)")
        )
        return cls(
            FeedSeasons(recent_pitches, has_rows=bool(feed_seasons)),
            sources,
            options,
            min_season,
        )

    def player_seasons(self, players: DataFrame | None = None) -> DataFrame:
        """Return player season metrics, with the latest names from ``players`` or, by default, from the pitches."""
        pitches, existing_df = self._feed.split("player")
        players = player_dimension(self._feed.pitches) if players is None else players
        seasons = batting.feed_player_seasons(pitches, players, existing_df)
        if self._history_seasons:
            history_df = history.player_seasons(
                self._lines, self._sources.people, self._sources.crosswalk
            )
            # An empty feed skips the merge, so history IDs that map to the same batter are not deduplicated.
            seasons = (
                history_df.drop("playerid")
                if self._feed.is_empty()
                else self._merged(seasons, history_df, "batter")
            )
        return batting.with_rates(seasons)

    def team_seasons(self) -> DataFrame:
        seasons = batting.feed_team_seasons(*self._feed.split("team"))
        if self._history_seasons:
            seasons = self._merged(seasons, history.team_seasons(self._lines), "team")
        return batting.with_rates(seasons)

    def manager_seasons(self) -> DataFrame:
        """Return manager season metrics. The table is empty without the history, the only source of manager data."""
        if self._history_seasons is None:
            return empty_table(self._sources.spark, METRICS["manager_season_metrics"])
        return history.manager_seasons(
            self._sources.managers, self._sources.people, self._history_seasons
        )

    def crosswalk_counters(self) -> dict[str, int] | None:
        """Return crosswalk coverage counts for the players in the history, or None if no history is used."""
        if self._history_seasons is None:
            return None
        return crosswalk_coverage(self._sources.crosswalk, self._lines).first().asDict()

    def _merged(
        self, feed_df: DataFrame, history_df: DataFrame, entity: str
    ) -> DataFrame:
        return merge_seasons(feed_df, history_df, entity, self._options.history.policy)

    @cached_property
    def _lines(self) -> DataFrame:
        return history.batting_lines(self._sources.batting, self._history_seasons)


def career_table(entity: str, seasons: DataFrame) -> DataFrame:
    """Aggregate an entity's season table into its career table.

    Player careers are keyed by ID and name, so a name spelled differently across sources produces separate rows.
    """
    if entity == "manager":
        return history.manager_careers(seasons)
    return batting.aggregate_careers(seasons, KEYS[f"{entity}_career_metrics"])
