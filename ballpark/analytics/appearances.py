"""Aggregations from pitch level to plate appearance level.

These functions expect input deduplicated by pitch key. Pitch numbers are one byte wide, so each plate
appearance then has at most 256 rows, regardless of how many duplicates the feed delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from ballpark.functions.batting import (
    OUTCOME_COUNT_COLUMNS,
    SLASH_LINE_COLUMNS,
    bases_earned_sql,
    count_outcomes,
    outcome_predicate_sql,
    build_rate_exprs,
)
from ballpark.schemas import APPEARANCE_KEY

_OUTCOME_AGG_SQL = (
    "max_by(events, pitch_number) FILTER (WHERE events IS NOT NULL) AS outcome"
)
_FLAG_TO_COUNT_COLUMN = {
    "is_at_bat": "at_bats",
    "is_hit": "hits",
    "is_walk": "walks",
    "is_strikeout": "strikeouts",
}


def aggregate_pitches_by_plate_appearance(
    deduped_pitches: DataFrame, last_pitch_columns: Sequence[str]
) -> DataFrame:
    """Aggregate pitches to one row per plate appearance.

    Returns the key, ``last_pitch_columns`` taken from the last pitch, ``pitches``, ``outcome``,
    ``pitch_sequence`` and ``is_complete``.
    """
    pitch_struct_sql = (
        f"struct(pitch_number, pitch_type, events, {', '.join(last_pitch_columns)})"
    )
    return (
        _group_by_plate_appearance(deduped_pitches)
        .agg(expr(f"sort_array(collect_list({pitch_struct_sql})) AS thrown"))
        .selectExpr(
            *APPEARANCE_KEY,
            *(
                f"element_at(thrown, -1).{column} AS {column}"
                for column in last_pitch_columns
            ),
            "bigint(size(thrown)) AS pitches",
            "try_element_at(array_compact(thrown.events), -1) AS outcome",
            "array_join(thrown.pitch_type, '-', '?') AS pitch_sequence",
            """thrown[0].pitch_number = 1 AND element_at(thrown, -1).pitch_number = size(thrown)
               AND element_at(thrown, -1).events IS NOT NULL AS is_complete""",
        )
    )


def plate_appearances(deduped_pitches: DataFrame) -> DataFrame:
    """Return one row per plate appearance with its outcome, outcome flags, total bases and pitch sequence."""
    context_columns = ("season", "game_date", "batter", "pitcher", "batting_team")
    return aggregate_pitches_by_plate_appearance(
        deduped_pitches, context_columns
    ).selectExpr(
        *APPEARANCE_KEY,
        *context_columns,
        "pitches",
        "outcome",
        *(
            f"IF({outcome_predicate_sql(count_column, 'outcome')}, 1, 0) AS {flag}"
            for flag, count_column in _FLAG_TO_COUNT_COLUMN.items()
        ),
        f"{bases_earned_sql('outcome')} AS total_bases",
        "pitch_sequence",
    )


def compute_outcomes_by_count(deduped_pitches: DataFrame) -> DataFrame:
    """Aggregate the outcomes of the plate appearances that reached each ball-strike count, per season."""
    is_valid_count = "balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2"
    plate_appearances = _group_by_plate_appearance(deduped_pitches).agg(
        expr("max_by(season, pitch_number) AS season"),
        expr(_OUTCOME_AGG_SQL),
        expr(
            f"bit_or(IF({is_valid_count}, shiftleft(1, 3 * balls + strikes), 0)) AS counts_seen"
        ),
    )
    return (
        plate_appearances.selectExpr("*", "explode(sequence(0, 11)) AS bit")
        .filter("getbit(counts_seen, bit) = 1")
        .groupBy(
            "season",
            expr("tinyint(bit DIV 3) AS balls"),
            expr("tinyint(bit % 3) AS strikes"),
        )
        .agg(expr("count(*) AS plate_appearances"), *count_outcomes("outcome"))
        .selectExpr(
            "season",
            "balls",
            "strikes",
            "plate_appearances",
            *_FLAG_TO_COUNT_COLUMN.values(),
            *build_rate_exprs(SLASH_LINE_COLUMNS),
        )
    )


def compute_outcomes_by_times_faced(deduped_pitches: DataFrame) -> DataFrame:
    """Aggregate outcomes by season and by how many times the batter has faced the pitcher in the game.

    Better batters and pitchers face each other more often, so the mean season OPS of the batters and pitchers involved
    is returned alongside ``ops`` to expose that selection bias. Plate appearances are pre-aggregated per player and
    times faced to avoid skew from sending all of a player's rows to one task.
    """
    season_player_columns = ("season", "batter", "pitcher")
    count_columns = ("plate_appearances", *OUTCOME_COUNT_COLUMNS)
    plate_appearances = _group_by_plate_appearance(deduped_pitches).agg(
        *(expr(f"max_by({c}, pitch_number) AS {c}") for c in season_player_columns),
        expr(_OUTCOME_AGG_SQL),
    )
    times_faced_expr = "row_number() OVER (PARTITION BY game_pk, pitcher, batter ORDER BY at_bat_number) AS meeting"
    season_total_exprs = (
        f"sum({column}) OVER (PARTITION BY season, role, person) AS {column}"
        for column in count_columns
    )
    sum_for_role_sql = "sum({}) FILTER (WHERE role = '{}')".format
    return (
        plate_appearances.filter("batter IS NOT NULL AND pitcher IS NOT NULL")
        .selectExpr(*season_player_columns, "outcome", times_faced_expr)
        .unpivot(
            ["season", "meeting", "outcome"], ["batter", "pitcher"], "role", "person"
        )
        .groupBy("season", "meeting", "role", "person")
        .agg(expr("count(*) AS plate_appearances"), *count_outcomes("outcome"))
        .selectExpr(
            "season",
            "meeting",
            "role",
            f"struct({', '.join(count_columns)}) AS own",
            *season_total_exprs,
        )
        .selectExpr(
            "season", "meeting", "role", "own", *build_rate_exprs(["ops"], "usual_")
        )
        .groupBy("season", "meeting")
        .agg(
            *(
                expr(f"{sum_for_role_sql(f'own.{column}', 'batter')} AS {column}")
                for column in count_columns
            ),
            *(
                expr(
                    f"{sum_for_role_sql('own.plate_appearances * usual_ops', role)} AS {role}"
                )
                for role in season_player_columns[1:]
            ),
        )
        .selectExpr(
            "season",
            "meeting",
            "plate_appearances",
            *_FLAG_TO_COUNT_COLUMN.values(),
            *build_rate_exprs(["ops"]),
            *(
                f"{role} / plate_appearances AS {role}_ops"
                for role in season_player_columns[1:]
            ),
        )
    )


def _group_by_plate_appearance(deduped_pitches: DataFrame) -> GroupedData:
    """Repartition and group by the plate appearance key.

    Deduplication spreads a plate appearance's pitches across partitions, so partial aggregation before
    the shuffle would not reduce the data.
    """
    return deduped_pitches.repartition(*APPEARANCE_KEY).groupBy(*APPEARANCE_KEY)
