"""Batting outcome counts and the rate statistics derived from them.

Event matching is case- and whitespace-sensitive. All metric tables share these definitions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ballpark.schemas import RATES

# Values of the feed's ``events`` column.
HIT_EVENTS = ("single", "double", "triple", "home_run")
WALK_EVENTS = ("walk", "intent_walk")
STRIKEOUT_EVENTS = ("strikeout", "strikeout_double_play")
NON_AT_BAT_EVENTS = (
    *WALK_EVENTS,
    "hit_by_pitch",
    "sac_bunt",
    "sac_fly",
    "catcher_interf",
)


def _to_sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


# Any event outside NON_AT_BAT_EVENTS counts as an at-bat, including unknown values and empty strings.
_OUTCOME_PREDICATES = {
    "at_bats": f"NOT IN {_to_sql_list(NON_AT_BAT_EVENTS)}",
    "hits": f"IN {_to_sql_list(HIT_EVENTS)}",
    "singles": "= 'single'",
    "doubles": "= 'double'",
    "triples": "= 'triple'",
    "home_runs": "= 'home_run'",
    "walks": f"IN {_to_sql_list(WALK_EVENTS)}",
    "strikeouts": f"IN {_to_sql_list(STRIKEOUT_EVENTS)}",
    "sac_flies": "= 'sac_fly'",
}

OUTCOME_COUNT_COLUMNS = tuple(_OUTCOME_PREDICATES)
BOX_SCORE_COLUMNS = ("at_bats", "hits", "home_runs", "walks", "strikeouts")
SLASH_LINE_COLUMNS = ("avg", "obp", "slg", "ops")


def batting_team_sql(inning_half: str, away_team: str, home_team: str) -> str:
    """Return SQL for the batting team: the away team if the inning half is exactly 'Top', else the home team."""
    return f"IF({inning_half} = 'Top', {away_team}, {home_team})"


def outcome_predicate_sql(count_name: str, event_col: str = "events") -> str:
    """Return a SQL predicate for whether the event counts toward ``count_name``. A null event yields null."""
    return f"{event_col} {_OUTCOME_PREDICATES[count_name]}"


def bases_earned_sql(event_col: str = "events") -> str:
    """Return SQL for the number of bases earned by the event: 1 to 4 for a hit, otherwise 0."""
    branches = " ".join(
        f"WHEN '{hit}' THEN {bases}" for bases, hit in enumerate(HIT_EVENTS, start=1)
    )
    return f"CASE {event_col} {branches} ELSE 0 END"


def count_outcomes(event_col: str = "events") -> list[Column]:
    """Return aggregate expressions for the nine outcome counts. The counts are never null."""
    return [
        expr(f"count_if({outcome_predicate_sql(name, event_col)}) AS {name}")
        for name in OUTCOME_COUNT_COLUMNS
    ]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that sum each column under its original name, defaulting to 0."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 unless the denominator is positive and the numerator is non-null."""
    return f"coalesce(IF({denominator} > 0, ({numerator}) / ({denominator}), NULL), 0D)"


TOTAL_BASES_SQL = "singles + 2 * doubles + 3 * triples + 4 * home_runs"

_AVG_SQL = safe_divide_sql("hits", "at_bats")
_OBP_SQL = safe_divide_sql("hits + walks", "at_bats + walks")
_SLG_SQL = safe_divide_sql(TOTAL_BASES_SQL, "at_bats")
_WALK_RATE_SQL = safe_divide_sql("walks", "plate_appearances")
_STRIKEOUT_RATE_SQL = safe_divide_sql("strikeouts", "plate_appearances")

# Published metric definitions. Note that on-base percentage excludes hit-by-pitch and sacrifice flies.
RATE_FORMULAS = {
    "avg": _AVG_SQL,
    "obp": _OBP_SQL,
    "slg": _SLG_SQL,
    "ops": f"{_OBP_SQL} + {_SLG_SQL}",
    "bb_rate": _WALK_RATE_SQL,
    "k_rate": _STRIKEOUT_RATE_SQL,
    "k_bb_ratio": safe_divide_sql("strikeouts", "walks"),
    "iso": f"{_SLG_SQL} - {_AVG_SQL}",
    "xbh_rate": safe_divide_sql("doubles + triples + home_runs", "hits"),
    "hr_rate": safe_divide_sql("home_runs", "plate_appearances"),
    "bb_minus_k_rate": f"{_WALK_RATE_SQL} - {_STRIKEOUT_RATE_SQL}",
    "babip": safe_divide_sql(
        "hits - home_runs", "at_bats - strikeouts - home_runs + sac_flies"
    ),
    "contact_rate": f"least(greatest(1 - {_STRIKEOUT_RATE_SQL}, 0D), 1D)",
    "runs_created": safe_divide_sql(
        f"double(hits + walks) * ({TOTAL_BASES_SQL})", "at_bats + walks"
    ),
}


def build_rate_exprs(rate_names: Iterable[str] = RATES, prefix: str = "") -> list[str]:
    """Return aliased SQL expressions for the given rates. The input count columns must be unprefixed."""
    return [f"{RATE_FORMULAS[name]} AS {prefix}{name}" for name in rate_names]
