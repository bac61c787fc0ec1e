"""Data quality checks that validate raw pitches against the assumptions of the metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.operators.joins import Lookup
from ballpark.operators.normalize import normalize, working_column_exprs
from ballpark.operators.versions import HAS_COMPLETE_KEY
from ballpark.schemas import MEASURES, MONTH_KEY, PITCH_KEY

_NUMERIC_TEXT_COLUMNS = ("zone", "release_speed", "launch_speed")
_VALIDATED_COLUMNS = (
    *PITCH_KEY,
    *MONTH_KEY,
    "game_date",
    "balls",
    "strikes",
    "outs_when_up",
    "batter",
    "batting_team",
)

# A pitch violates a rule if its condition is true. ``clean_x`` is the normalized value of column ``x``.
RULES = {
    "bad_count": """(clean_balls BETWEEN 0 AND 3 AND clean_strikes BETWEEN 0 AND 2
                     AND clean_outs_when_up BETWEEN 0 AND 2) IS NOT TRUE""",
    "bad_date": "clean_game_date IS NULL",
    "incomplete_key": " OR ".join(f"clean_{column} IS NULL" for column in PITCH_KEY),
    "no_batter": "clean_batter IS NULL",
    "no_team": "clean_batting_team IS NULL",
    "outside_window": "year(clean_game_date) <> clean_season OR month(clean_game_date) <> int(clean_month)",
    "repeated_key": "deliveries > 1",
    "unreadable_number": "lost_number",
}


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Return the raw rows unchanged, plus ``reasons``: the rules each row violates, or null if it is valid."""
    normalized_exprs = working_column_exprs(raw)
    cast_failure_conditions = [
        f"({column} IS NOT NULL AND {normalized_exprs[column]} IS NULL)"
        for column in _NUMERIC_TEXT_COLUMNS
        if column in raw.columns
    ]
    with_clean_cols = raw.selectExpr(
        "*",
        *(
            f"{normalized_exprs[column]} AS clean_{column}"
            for column in _VALIDATED_COLUMNS
        ),
        f"{' OR '.join(cast_failure_conditions) or 'false'} AS lost_number",
    )
    key_renames = {column: f"clean_{column}" for column in PITCH_KEY}
    duplicate_keys = (
        normalize(raw)
        .filter(HAS_COMPLETE_KEY)
        .groupBy(*PITCH_KEY)
        .agg(expr("count(*) AS deliveries"))
        .filter("deliveries > 1")
        .withColumnsRenamed(key_renames)
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return (
        Lookup.of(duplicate_keys)
        .join_to_few(with_clean_cols, list(key_renames.values()), "left")
        .selectExpr(
            *raw.columns, f"nullif(concat_ws(',', {violations_sql}), '') AS reasons"
        )
    )


def profile_measures(pitches: DataFrame) -> DataFrame:
    """Compute the non-null count, fill rate, minimum and maximum of each tracking measure per month."""
    monthly_stats = pitches.groupBy(*MONTH_KEY).agg(
        expr("count(*) AS pitches"),
        *(
            expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in MEASURES
            for agg_func in ("count", "min", "max")
        ),
    )
    stack_args = ", ".join(
        f"'{name}', count_{name}, min_{name}, max_{name}" for name in MEASURES
    )
    unpivot_sql = f"stack({len(MEASURES)}, {stack_args}) AS (measure, filled, min_value, max_value)"
    return monthly_stats.selectExpr(*MONTH_KEY, "pitches", unpivot_sql).selectExpr(
        *MONTH_KEY,
        "measure",
        "pitches",
        "filled",
        "filled / pitches AS filled_share",
        "min_value",
        "max_value",
    )


def find_gaps(pitches: DataFrame) -> DataFrame:
    """Count missing plate appearances and pitches per game and month, based on gaps in their sequence numbers.

    ``window_label`` is the month to download again: the one containing the pitches around the gap. If the game was
    suspended at the gap, those pitches span two months, and ``until_label`` is the later one. A plate appearance with
    no outcome is not a gap, since an inning can end that way.
    """
    game_window = "OVER (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number)"
    return (
        pitches.filter("game_pk IS NOT NULL AND at_bat_number > 0 AND pitch_number > 0")
        .groupBy(*PITCH_KEY)
        .agg(expr("min(make_date(season, month, 1)) AS delivered"))
        .selectExpr(
            "*",
            f"lag(struct(at_bat_number, pitch_number, delivered)) {game_window} AS before",
        )
        .selectExpr(
            "game_pk",
            "least(before.delivered, delivered) AS earliest",
            "greatest(before.delivered, delivered) AS latest",
            "at_bat_number - coalesce(before.at_bat_number, 0) AS turns_on",
            "pitch_number - IF(turns_on = 0, before.pitch_number, 0) AS pitches_on",
        )
        .filter("turns_on > 1 OR pitches_on > 1")
        .groupBy("game_pk", expr("date_format(earliest, 'yyyy-MM') AS window_label"))
        .agg(
            expr("date_format(max(latest), 'yyyy-MM') AS until_label"),
            expr("sum(greatest(turns_on - 1, 0)) AS lost_turns"),
            expr("sum(pitches_on - 1) AS lost_pitches"),
        )
    )
