"""The star schema: a core fact, a tracking fact, a player dimension and four code dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    get,
    lit,
    posexplode,
)

from ballpark.errors import DimensionOverflowError
from ballpark.operators.joins import Lookup, find_hot_keys, null_safe_join, salted_join
from ballpark.operators.players import player_dimension
from ballpark.operators.ranking import top_per_key
from ballpark.schemas import (
    CODE_DIMENSIONS,
    FACTS,
    MEASURES,
    MONTH_KEY,
    PITCH_KEY,
    CodeDimension,
)
from ballpark.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_CODE = 127

_FACT_KEY = (*PITCH_KEY, *MONTH_KEY)


def code_values(pitches: DataFrame) -> DataFrame:
    """Number each dimension's distinct values in code point order, returning ``dimension``, ``code`` and ``value``."""
    stack_args = ", ".join(f"'{d.table}', {d.source}" for d in CODE_DIMENSIONS)
    values = pitches.selectExpr(
        f"stack({len(CODE_DIMENSIONS)}, {stack_args}) AS (dimension, value)"
    )
    numbered = top_per_key(
        values.filter("value IS NOT NULL").distinct(),
        ["dimension"],
        ["value"],
        MAX_CODE + 1,
    )
    overflow_error_sql = f"raise_error('Dimension ' || dimension || ' has more than {MAX_CODE} values to give a code')"
    return numbered.selectExpr(
        "dimension",
        f"IF(position > {MAX_CODE}, {overflow_error_sql}, tinyint(position)) AS code",
        "value",
    )


@dataclass(frozen=True)
class DimensionEncoder:
    """Dictionary encoder holding the values of each code dimension, in code order.

    Each dimension has at most 127 values, so they are inlined as literals and encoding needs no join.
    """

    values: dict[str, list[str]]

    @classmethod
    def of(cls, codes: DataFrame) -> DimensionEncoder:
        """Build an encoder by collecting a DataFrame with the schema that ``code_values`` returns."""
        try:
            rows = codes.collect()
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise DimensionOverflowError(
                error.getMessageParameters()["errorMessage"]
            ) from None

        def get_ordered_values(table: str) -> list[str]:
            value_by_code = {
                row.code: row.value for row in rows if row.dimension == table
            }
            return [
                value_by_code.get(code)
                for code in range(1, max(value_by_code, default=0) + 1)
            ]

        return cls(
            {
                dimension.table: get_ordered_values(dimension.table)
                for dimension in CODE_DIMENSIONS
            }
        )

    def table(self, spark: SparkSession, dimension: CodeDimension) -> DataFrame:
        """Return one dimension table in its storage schema."""
        numbered = spark.range(1, numPartitions=1).select(
            posexplode(self._array(dimension))
        )
        return numbered.selectExpr(
            f"tinyint(pos + 1) AS {dimension.code}", f"col AS {dimension.value}"
        )

    def encode(self, pitches: DataFrame) -> DataFrame:
        """Build the core fact: one row per pitch, with categorical strings replaced by codes."""
        codes = {
            d.fact_code: array_position(self._array(d), col(d.source)).cast("tinyint")
            for d in CODE_DIMENSIONS
        }
        return pitches.withColumns(codes).selectExpr(*FACTS["detail"])

    def decode(self, core: DataFrame) -> DataFrame:
        """Add the decoded ``team``, ``event``, ``pitch_type`` and ``bb_type`` columns to core fact rows."""
        return core.withColumns(
            {
                d.value: get(self._array(d), expr(f"{d.fact_code} - 1"))
                for d in CODE_DIMENSIONS
            }
        )

    def pitches(self, core: DataFrame) -> DataFrame:
        """Decode core fact rows back into pitches, without player names or measures."""
        decoded = self.decode(core).drop(*(d.fact_code for d in CODE_DIMENSIONS))
        return decoded.withColumnsRenamed({d.value: d.source for d in CODE_DIMENSIONS})

    def _array(self, dimension: CodeDimension) -> Column:
        return lit(self.values[dimension.table]).cast("array<string>")


def tracking_fact(pitches: DataFrame) -> DataFrame:
    """Return the key and measures of every pitch with at least one non-null measure."""
    # A plain filter would be pushed below the 22 casts and duplicate them all, in a generated method
    # too large for the JVM to compile. Filtering with explode instead is three times as fast.
    explode_filter_sql = (
        f"explode(IF(coalesce({', '.join(MEASURES)}) IS NULL, NULL, array(1))) AS once"
    )
    return pitches.selectExpr(*FACTS["detail_tracking"], explode_filter_sql).drop(
        "once"
    )


@dataclass(frozen=True)
class StarSchema:
    """The star schema tables, stored or computed, with methods to build denormalized views."""

    core: DataFrame
    tracking: DataFrame
    players: DataFrame
    codes: DimensionEncoder

    @classmethod
    def of(cls, pitches: DataFrame) -> StarSchema:
        encoder = DimensionEncoder.of(code_values(pitches))
        return cls(
            encoder.encode(pitches),
            tracking_fact(pitches),
            player_dimension(pitches),
            encoder,
        )

    def readable(self, measures: Sequence[str] = MEASURES) -> DataFrame:
        """Decode core rows and left-join names and measures: one row per matching tracking row, or one if none match."""
        tracking = self.tracking.select(*_FACT_KEY, *measures)
        hot_keys = find_hot_keys(self.core, _FACT_KEY, on_both_sides=True)
        with_measures = salted_join(self.core, tracking, _FACT_KEY, "left", hot_keys)
        name_lookup = Lookup.of(self.players.drop("stand"))
        return self.codes.decode(
            name_lookup.join_to(with_measures, ["batter"], "left", keys_from=self.core)
        )

    def preview(
        self, measures: Sequence[str] = MEASURES, num_rows: int = 10
    ) -> DataFrame:
        """Denormalize the first ``num_rows`` core rows in key order. The fact tables are scanned but never shuffled."""
        order = (*_FACT_KEY, "game_date", "batter", "event_code")
        first_rows, metrics = checkpoint_with_metrics(
            self.core.orderBy(*map(asc_nulls_last, order)).limit(num_rows),
            last_game="coalesce(max(game_pk), 0)",
        )
        # Safe to broadcast: these rows and their matching players are each limited to ``num_rows``.
        first_rows = broadcast(first_rows)
        players = null_safe_join(
            self.players.drop("stand"), first_rows.select("batter"), ["batter"], "semi"
        )
        # The join alone is sufficient, but pushing down a game_pk predicate lets the scan skip nearly every row group.
        tracking = self.tracking.filter(
            f"game_pk <= {metrics['last_game']} OR game_pk IS NULL"
        )
        tracking = null_safe_join(
            tracking, first_rows.select(*_FACT_KEY), _FACT_KEY, "semi"
        )
        tracking = checkpoint(tracking.select(*_FACT_KEY, *measures))
        unmatched = null_safe_join(
            first_rows, tracking.select(*_FACT_KEY).distinct(), _FACT_KEY, "anti"
        )
        with_measures = null_safe_join(first_rows, tracking, _FACT_KEY).unionByName(
            unmatched, allowMissingColumns=True
        )
        return self.codes.decode(
            null_safe_join(with_measures, broadcast(players), ["batter"], "left")
        )
