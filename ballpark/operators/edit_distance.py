"""String similarity join that finds all pairs within a Levenshtein distance of two."""

from itertools import combinations, product

from pyspark.sql import DataFrame

from ballpark.operators.joins import Lookup

_MAX_EDITS = 2
_SEGMENTS = 7


def near_matches(left: DataFrame, right: DataFrame, text: str) -> DataFrame:
    """Join rows whose ``text`` columns differ by at most two insertions, deletions or substitutions.

    Returns the other columns of both sides and the ``distance``. Strings on the larger side are split
    into seven segments. Two edits affect at most two segments, so a match is identical in the rest.
    Hashes of the remaining segments are the join keys, and the smaller side probes every possible length
    change of the two removed segments. The number of keys per string is independent of its length, and
    strings are deduplicated before comparison.
    """
    lookups = {
        text_column: Lookup.of(df.withColumnRenamed(text, text_column))
        for text_column, df in (("one_text", left), ("other_text", right))
    }
    smaller, larger = sorted(
        lookups, key=lambda text_column: lookups[text_column].measures["rows"]
    )
    index_df = _deletion_hashes(lookups[larger].table, larger, growth=[0])
    probe_df = _deletion_hashes(lookups[smaller].table, smaller, growth=[-1, 0, 1])
    matches = (
        Lookup.of(index_df)
        .join_to(probe_df, ["remainder"])
        .selectExpr(
            *lookups, f"levenshtein({smaller}, {larger}, {_MAX_EDITS}) AS distance"
        )
        .filter("distance >= 0")
        .distinct()
    )
    for text_column in (smaller, larger):
        matches = Lookup.of(matches).join_to(lookups[text_column].table, [text_column])
    return matches.select(
        *(column for column in (*left.columns, *right.columns) if column != text),
        "distance",
    )


def _deletion_hashes(df: DataFrame, text: str, growth: list[int]) -> DataFrame:
    """Hash each distinct string with every pair of segments removed, for each segment length change in ``growth``."""
    variants = ", ".join(
        f"struct({first}, {second}, {first_growth}, {second_growth})"
        for (first, second), first_growth, second_growth in product(
            combinations(range(_SEGMENTS), 2), growth, growth
        )
    )

    def offset_sql(segment: str) -> str:
        return f"int(size * ({segment}) DIV {_SEGMENTS})"

    prefix = f"left({text}, {offset_sql('one')})"
    middle = f"substring({text}, {offset_sql('one + 1')} + one_growth + 1, {offset_sql('two')} - {offset_sql('one + 1')})"
    suffix = f"right({text}, size - {offset_sql('two + 1')})"
    return (
        df.select(text)
        .distinct()
        .selectExpr(
            text, f"inline(array({variants})) AS (one, two, one_growth, two_growth)"
        )
        .selectExpr("*", f"length({text}) - one_growth - two_growth AS size")
        .selectExpr(
            text, f"xxhash64(size, one, two, {prefix}, {middle}, {suffix}) AS remainder"
        )
    )
