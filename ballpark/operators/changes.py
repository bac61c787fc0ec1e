"""Checksum-based change detection between source and stored months, without a row-level join.

Rows are hashed during the scan. Source hashes are added and stored hashes subtracted, so a month sums to zero when
both sides have the same rows, including duplicates, in any order. Each task shuffles only one row per month.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.operators.months import month_filter_sql, list_months
from ballpark.operators.star import StarSchema, tracking_fact
from ballpark.schemas import MONTH_KEY


def compare_months(stored: StarSchema, pitches: DataFrame) -> DataFrame:
    """Return ``stored_rows``, ``source_rows``, ``core_changed`` and ``tracking_changed`` per month in ``pitches``.

    Months absent from the source are neither read nor treated as deleted. Encoded columns are compared by decoded
    value. Names and stances are not stored per pitch and are ignored. The chance of missing a change is 1 in 2^64.
    """
    month_filter = month_filter_sql(list_months(pitches))
    stored_core = stored.codes.pitches(stored.core.filter(month_filter))
    hash_dfs = (
        _signed_hashes(stored_core, "core", -1),
        _signed_hashes(pitches.select(*stored_core.columns), "core", 1),
        _signed_hashes(stored.tracking.filter(month_filter), "tracking", -1),
        _signed_hashes(tracking_fact(pitches), "tracking", 1),
    )
    by_month = reduce(DataFrame.union, hash_dfs).groupBy(*MONTH_KEY)
    return by_month.agg(
        expr("count_if(fact = 'core' AND sign < 0) AS stored_rows"),
        expr("count_if(fact = 'core' AND sign > 0) AS source_rows"),
        *(
            expr(f"sum(IF(fact = '{fact}', sign * hash, 0)) <> 0 AS {fact}_changed")
            for fact in ("core", "tracking")
        ),
    ).dropna(subset=MONTH_KEY)


def _signed_hashes(df: DataFrame, fact: str, sign: int) -> DataFrame:
    # Spark's hash skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
    hash_expr = f"CAST(xxhash64({hash_inputs}) AS decimal(19)) AS hash"
    return df.selectExpr(*MONTH_KEY, f"'{fact}' AS fact", f"{sign} AS sign", hash_expr)
