"""Data quality checks for a stored snapshot, and comparisons with the previous snapshot."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.batting import sum_columns
from ballpark.operators.joins import null_safe_join
from ballpark.plans.load import read_star_schema
from ballpark.schemas import (
    CODE_DIMENSIONS,
    COUNTS,
    DIMENSIONS,
    FACTS,
    FEED_SOURCE,
    KEYS,
    METRICS,
    MONTH_KEY,
)
from ballpark.sources import files
from ballpark.sources.snapshots import Snapshot


def audit_row_counts(snapshot: Snapshot) -> DataFrame:
    """Return each table's actual row count alongside the count recorded in the manifest."""

    def count_rows(name: str, manifest_rows: int) -> DataFrame:
        columns = (
            f"'{name}' AS table_name",
            "count(*) AS stored_rows",
            f"{manifest_rows}L AS manifest_rows",
        )
        return snapshot.read(name).selectExpr(*columns)

    return reduce(
        DataFrame.union,
        (count_rows(name, table.rows) for name, table in snapshot.tables.items()),
    )


def summarize_storage(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, file count and size in bytes, without reading any file contents."""

    def summarize_table(name: str, row_count: int) -> DataFrame:
        files_df = snapshot.store.spark.read.load(
            snapshot.path(name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            f"'{name}' AS table_name",
            f"{row_count}L AS rows",
            "count(*) AS files",
            "coalesce(sum(length), 0) AS bytes",
            f"try_divide(sum(length), {row_count}L) AS bytes_per_row",
        )

    return reduce(
        DataFrame.union,
        (summarize_table(name, table.rows) for name, table in snapshot.tables.items()),
    )


def verify(snapshot: Snapshot) -> DataFrame:
    """Run the integrity checks and return the number of ``violations`` per ``table_name`` and applicable ``rule``.

    A table with a missing directory fails ``table_exists``. Rules that depend on it are skipped; the rest still run.
    """
    spark = snapshot.store.spark
    present = [
        name for name in snapshot.tables if files.exists(spark, snapshot.path(name))
    ]
    values_sql = ", ".join(
        f"('{name}', 'table_exists', {int(name not in present)}L)"
        for name in snapshot.tables
    )
    results = [
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS checks(table_name, rule, violations)"
        )
    ]
    for name in present:
        count_diff_expr = f"abs(count(*) - {snapshot.tables[name].rows}L)"
        results.append(
            snapshot.read(name).selectExpr(
                f"'{name}'", "'rows_match_manifest'", count_diff_expr
            )
        )
    for check_fn in (_key_checks, _star_schema_checks, _career_checks):
        for table, rule, violations_df in check_fn(snapshot, present):
            results.append(
                violations_df.selectExpr(f"'{table}'", f"'{rule}'", "count(*)")
            )
    return reduce(DataFrame.union, results)


def diff_seasons(before: DataFrame, after: DataFrame, entity: str) -> DataFrame:
    """Return the season rows that differ between two table versions, with count deltas and old and new name and OPS.

    Each row is labeled 'added', 'removed', 'changed' if any count differs, or 'renamed' if the name differs instead.
    """

    def select_signed_counts(df: DataFrame, sign: str, suffix: str) -> DataFrame:
        name_col = "player_name" if "player_name" in df.columns else entity
        count_exprs = (f"{sign}{count} AS {count}" for count in COUNTS)
        return df.selectExpr(
            entity,
            "season",
            *count_exprs,
            f"ops AS ops_{suffix}",
            f"{name_col} AS name_{suffix}",
        )

    comparison_cols = ("ops_before", "ops_after", "name_before", "name_after")
    change_expr = f"""CASE WHEN ops_before IS NULL THEN 'added'
                      WHEN ops_after IS NULL THEN 'removed'
                      WHEN {" OR ".join(f"{count} <> 0" for count in COUNTS)} THEN 'changed'
                      WHEN NOT name_before <=> name_after THEN 'renamed' END AS change"""
    return (
        select_signed_counts(before, "-", "before")
        .unionByName(
            select_signed_counts(after, "+", "after"), allowMissingColumns=True
        )
        .groupBy(entity, "season")
        .agg(
            *sum_columns(COUNTS),
            *(F.max(column).alias(column) for column in comparison_cols),
        )
        .selectExpr(
            entity,
            "season",
            change_expr,
            *(f"{count} AS {count}_change" for count in COUNTS),
            *comparison_cols,
        )
        .filter("change IS NOT NULL")
    )


def _key_checks(
    snapshot: Snapshot, present: list[str]
) -> Iterator[tuple[str, str, DataFrame]]:
    # Without feed data no merge runs, so history IDs that map to the same batter produce valid duplicate keys.
    exempt_tables = (
        []
        if FEED_SOURCE in snapshot.run.get("datasets", [FEED_SOURCE])
        else ["player_season_metrics"]
    )
    for name in present:
        if name in KEYS and name not in exempt_tables:
            yield name, "key_is_unique", snapshot.read(name).groupBy(
                *KEYS[name]
            ).count().filter("count > 1")


def _star_schema_checks(
    snapshot: Snapshot, present: list[str]
) -> Iterator[tuple[str, str, DataFrame]]:
    if not {*FACTS, *DIMENSIONS}.issubset(present):
        return
    star = read_star_schema(snapshot)
    unknown_code_filter = " OR ".join(
        f"({d.fact_code} IS NOT NULL AND {d.value} IS NULL)" for d in CODE_DIMENSIONS
    )
    yield "detail", "codes_are_known", star.codes.decode(star.core).filter(
        unknown_code_filter
    )

    batters = star.core.select("batter").distinct()
    yield "detail", "batters_are_known", null_safe_join(
        batters, star.players, ["batter"], "anti"
    )

    game_key = [*MONTH_KEY, "game_pk"]
    signed_df = star.tracking.selectExpr(*game_key, "1 AS surplus").union(
        star.core.selectExpr(*game_key, "-1")
    )
    yield "detail_tracking", "games_are_in_core", signed_df.groupBy(*game_key).agg(
        *sum_columns(["surplus"])
    ).filter("surplus > 0")


def _career_checks(
    snapshot: Snapshot, present: list[str]
) -> Iterator[tuple[str, str, DataFrame]]:
    for name in present:
        season_table = name.replace("career", "season")
        if season_table != name and season_table in present:
            count_cols = [
                column
                for column, dtype in METRICS[season_table].items()
                if dtype == "bigint"
            ]
            negated_careers = snapshot.read(name).selectExpr(
                *(f"-career_{count}" for count in count_cols)
            )
            diff_df = (
                snapshot.read(season_table)
                .select(*count_cols)
                .union(negated_careers)
                .agg(*sum_columns(count_cols))
            )
            yield name, "totals_match_seasons", diff_df.filter(
                " OR ".join(f"{count} <> 0" for count in count_cols)
            )
