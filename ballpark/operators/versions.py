"""Deduplicate pitches that were delivered more than once and detect changes between downloads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ballpark.operators.months import Month, month_filter_sql, list_months
from ballpark.operators.ranking import first_per_key_in_slices
from ballpark.schemas import MEASURES, MONTH_KEY, PITCH_KEY, PITCHES

HAS_COMPLETE_KEY = " AND ".join(f"{column} IS NOT NULL" for column in PITCH_KEY)


def version_order(required_cols: Iterable[str] = PITCHES) -> list[str]:
    """Return the columns that rank the versions of a pitch, to be sorted descending with nulls last.

    The latest ``fetched_at`` ranks first, and the canonical columns break ties in schema order. Columns after the
    last of ``required_cols`` are omitted, since they only order versions that are identical to the caller.
    """
    columns = list(PITCHES)
    tiebreakers = columns[: max(columns.index(column) for column in required_cols) + 1]
    return [
        "fetched_at",
        *(column for column in tiebreakers if column not in PITCH_KEY),
    ]


def get_latest_versions(
    pitches: DataFrame,
    required_cols: Iterable[str] = PITCHES,
    non_null_col: str | None = None,
) -> DataFrame:
    """Return the latest record for each complete pitch key, including its ``fetched_at``.

    Specifying ``required_cols`` prunes most other columns from the scan and the shuffle.

    With ``non_null_col``, only pitches whose latest version is non-null in that column are returned. Versions where it
    is null are still ranked, since they may supersede a non-null one. The two cannot tie beyond that column, so the
    null versions' trailing measures are pruned from the shuffle and the sort. This takes one scan for each group.
    """
    order = version_order(
        [*required_cols, non_null_col] if non_null_col else required_cols
    )
    output_cols = [
        column
        for column in (*PITCHES, "fetched_at")
        if column in order or column in PITCH_KEY
    ]
    versions = pitches.filter(HAS_COMPLETE_KEY).selectExpr(*output_cols)
    trailing_measures = (
        [
            column
            for column in order[order.index(non_null_col) + 1 :]
            if column in MEASURES
        ]
        if non_null_col in order
        else []
    )
    if trailing_measures:
        # Packing preserves the sort order: measures come last, and arrays compare element by element with null lowest.
        non_null_rows = versions.filter(f"{non_null_col} IS NOT NULL").selectExpr(
            "*", f"array({', '.join(trailing_measures)}) AS _later"
        )
        null_rows = versions.filter(f"{non_null_col} IS NULL").selectExpr(
            "*", "NULL AS _later"
        )
        versions, order = non_null_rows.drop(*trailing_measures).union(
            null_rows.drop(*trailing_measures)
        ), [*order[: -len(trailing_measures)], "_later"]
    latest = first_per_key_in_slices(
        versions, PITCH_KEY, [f"{column} DESC NULLS LAST" for column in order]
    )
    unpack_exprs = {
        column: f"_later[{index}] AS {column}"
        for index, column in enumerate(trailing_measures)
    }
    latest = latest.selectExpr(
        *(unpack_exprs.get(column, column) for column in output_cols)
    )
    return latest.filter(f"{non_null_col} IS NOT NULL") if non_null_col else latest


def find_months_with_shared_games(
    pitches: DataFrame, other_pitches: DataFrame
) -> list[Month]:
    """Return the months in which ``pitches`` has a game that also appears in ``other_pitches``.

    Versions of a pitch may fall in different months. This scan of a few columns finds the months that may hold
    another version of ``other_pitches``, so the remaining months need not be read in full.
    """
    game_months = pitches.select("game_pk", *MONTH_KEY).distinct()
    return list_months(
        game_months.join(other_pitches.select("game_pk").distinct(), "game_pk")
    )


def compare_downloads(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the pitches that a later download added, removed or changed, within the months it covers."""
    month_filter = month_filter_sql(list_months(get_latest_versions(later, MONTH_KEY)))
    candidates = earlier.filter(
        month_filter_sql(
            find_months_with_shared_games(earlier, earlier.filter(month_filter))
        )
    )
    old = get_latest_versions(candidates).filter(month_filter)

    value_cols = sorted(column for column in PITCHES if column not in PITCH_KEY)
    values_sql = f"struct({', '.join(value_cols)})"
    changed_cols_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')" for column in value_cols
    )
    return (
        old.selectExpr(*PITCH_KEY, f"{values_sql} AS old")
        .join(
            get_latest_versions(later).selectExpr(*PITCH_KEY, f"{values_sql} AS new"),
            list(PITCH_KEY),
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *PITCH_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"IF(change = 'changed', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
            "old.events AS old_event",
            "new.events AS new_event",
        )
    )
