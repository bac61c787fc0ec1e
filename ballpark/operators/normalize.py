"""Normalize raw pitches with any source schema to the canonical schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballpark.functions.batting import batting_team_sql
from ballpark.functions.coercion import coerce_sql
from ballpark.schemas import PITCHES

_TWO_DIGIT_MONTHS = ", ".join(f"'{month:02d}'" for month in range(1, 13))


def normalize(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast batch or streaming rows to the canonical schema, preceded by the raw columns named in ``keep``.

    Missing columns and unparseable values become null, and unknown columns are dropped.
    """
    return raw.selectExpr(
        *keep, *(f"{sql} AS {name}" for name, sql in working_column_exprs(raw).items())
    )


def working_column_exprs(raw: DataFrame) -> dict[str, str]:
    """Map each canonical column to the SQL expression that derives it from the columns of ``raw``."""
    source_types = dict(raw.dtypes)

    def cast_sql(name: str, target_type: str) -> str:
        return (
            coerce_sql(name, source_types[name], target_type)
            if name in source_types
            else f"CAST(NULL AS {target_type})"
        )

    exprs = {name: cast_sql(name, target_type) for name, target_type in PITCHES.items()}
    if "batting_team" not in source_types:
        team_exprs = (
            cast_sql(name, "string")
            for name in ("inning_topbot", "away_team", "home_team")
        )
        exprs["batting_team"] = batting_team_sql(*team_exprs)

    # Assign each pitch to the month of its download window, regardless of its game date.
    month = cast_sql("month", "tinyint")
    if "window_start" in source_types:
        window_start = cast_sql("window_start", "date")
        exprs["season"], month = (
            f"try_cast(year({window_start}) AS smallint)",
            f"month({window_start})",
        )
    exprs["month"] = f"get(array({_TWO_DIGIT_MONTHS}), {month} - 1)"
    return exprs
