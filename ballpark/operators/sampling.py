"""Deterministic random sampling with exact sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ballpark.errors import InvalidOptionsError
from ballpark.functions.hashing import row_hash_sql, uniform
from ballpark.operators.joins import Lookup, null_safe_join
from ballpark.operators.ranking import top_per_key
from ballpark.schemas import MONTH_KEY

_ROW_HASH_COLUMNS = ("identity", "second_hash")


def sample_per_month(
    pitches: DataFrame, max_rows: int = 20_000, seed: int = 42
) -> DataFrame:
    """Sample up to ``max_rows`` rows per month without replacement, adding the month's row count as ``window_rows``.

    Each row gets a pseudorandom sample key (``ticket``) from the seed and its values, and the lowest keys are
    selected, so the result is independent of input order and partitioning. A histogram of the keys identifies
    the bucket containing each month's cutoff, and only keys up to that bucket are sorted. Rows are represented
    by a 128-bit hash during selection, and a second scan fetches the selected rows.
    """
    if max_rows < 1:
        raise InvalidOptionsError("The sample cap must be at least 1")
    hash_exprs = (
        f"{row_hash_sql(pitches.columns, salt)} AS {name}"
        for name, salt in zip(_ROW_HASH_COLUMNS, (seed, ~seed))
    )
    hashed = pitches.selectExpr("*", *hash_exprs)
    sample_keys = _assign_sample_keys(hashed, max_rows).selectExpr(
        "*", "floor(4 * log2(ticket)) AS band"
    )
    month_window = "PARTITION BY season, month"
    candidate_buckets = (
        sample_keys.groupBy(*MONTH_KEY, "band")
        .agg(expr("count(*) AS tickets"), expr("sum(IF(copy = 1, copies, 0)) AS rows"))
        .selectExpr(
            *MONTH_KEY,
            "band",
            f"sum(rows) OVER ({month_window}) AS window_rows",
            f"sum(tickets) OVER ({month_window} ORDER BY band) - tickets AS lower_tickets",
        )
        .filter(f"lower_tickets < {max_rows}")
    )
    # Safe to broadcast: a month has at most a few hundred buckets, regardless of its row count.
    candidates = null_safe_join(
        sample_keys, broadcast(candidate_buckets), [*MONTH_KEY, "band"]
    )
    sampled_hashes = (
        top_per_key(
            candidates, MONTH_KEY, ["ticket", *_ROW_HASH_COLUMNS, "copy"], max_rows
        )
        .groupBy(*_ROW_HASH_COLUMNS, "window_rows")
        .agg(expr("int(count(*)) AS drawn"))
    )
    return (
        Lookup.of(sampled_hashes)
        .join_to_few(hashed, _ROW_HASH_COLUMNS)
        .distinct()
        .selectExpr(
            *pitches.columns, "explode(array_repeat(window_rows, drawn)) AS window_rows"
        )
    )


def _assign_sample_keys(hashed: DataFrame, max_rows: int) -> DataFrame:
    """Assign an independent uniform sample key (``ticket``) to each copy of a row.

    If a row has more than ``max_rows`` copies, only its lowest ``max_rows`` keys can be selected. Those are
    uniform below the next order statistic, which is drawn directly from exponential spacings, so even a row
    duplicated a billion times generates at most ``max_rows`` keys.
    """
    spacing_sql = f"ln({uniform('identity', '-step')}) / (copies - step)"
    upper_bound_sql = f"-expm1(aggregate(sequence(0, {max_rows}), 0D, (total, step) -> total + {spacing_sql}))"
    return (
        hashed.groupBy(*MONTH_KEY, *_ROW_HASH_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .selectExpr("*", f"IF(copies > {max_rows}, {upper_bound_sql}, 1D) AS ceiling")
        .selectExpr(
            "*", f"explode(sequence(1, int(least(copies, {max_rows})))) AS copy"
        )
        .selectExpr("*", f"ceiling * {uniform('identity', 'copy')} AS ticket")
    )
