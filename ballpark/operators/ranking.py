"""Top-N per key and global ranking, without sorting a large table in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from ballpark.errors import InvalidOptionsError
from ballpark.operators.joins import Lookup, null_safe_join
from ballpark.sources.scratch import checkpoint, stage

ROWS_PER_SORT_SETTING = "spark.ballpark.rowsPerSort"

_DEFAULT_ROWS_PER_SORT = "400000"
_SAMPLES_PER_SLICE = 1_000
_HOT_SHARE_OF_SLICE = 0.1


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows per key, sorted by the SQL expressions in ``order`` and numbered from 1.

    For counts up to 1,000, Spark applies the per-key limit in each task before the shuffle,
    so hot keys do not cause skew.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS {position}"
    return rows.selectExpr("*", row_number_sql).filter(f"{position} <= {count}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row according to the SQL expressions in ``order``."""
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def first_per_key_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key`` to a large, wide table while bounding the size of each sort.

    Map-side deduplication sorts each input split in full, at many times its size on disk. To avoid that, rows are
    first repartitioned by key into slices of about ``spark.ballpark.rowsPerSort`` rows and sorted only there. Hot
    keys, which would skew a partition, are salted across many, and only their first row in each is shuffled by key.
    A table that fits in one slice is not repartitioned. Partitions are enlarged, up to half an input split, when
    that keeps the shuffle from buffering entire splits.

    This call eagerly scans the keys once to sample them. The sample affects only partitioning: every row is ranked.
    Rows with hot keys, if any, are staged in the shared directory.
    """
    spark = rows.sparkSession
    rows_per_slice = int(spark.conf.get(ROWS_PER_SORT_SETTING, _DEFAULT_ROWS_PER_SORT))
    if rows_per_slice < 1:
        raise InvalidOptionsError(f"{ROWS_PER_SORT_SETTING} must be at least 1")
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        rows.select(*keys)
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_split", spark_partition_id())
    )
    key_sizes = sample.groupBy(*keys).agg(
        expr(f"count(*) / {samples_per_slice} AS _slices"),
        expr("max(_split) AS _split"),
    )
    slices, max_key_slices, splits = key_sizes.selectExpr(
        "coalesce(sum(_slices), 0)", "max(_slices)", "max(_split) + 1"
    ).first()
    if slices <= 1:
        return first_per_key(rows, keys, order)

    num_partitions = _num_sort_tasks(spark, math.ceil(slices), splits)
    if max_key_slices <= _HOT_SHARE_OF_SLICE:
        return first_per_key(rows.repartition(num_partitions, *keys), keys, order)
    hot_keys = checkpoint(
        key_sizes.filter(f"_slices > {_HOT_SHARE_OF_SLICE}").drop("_split")
    )
    regular_rows, hot_rows = (
        null_safe_join(rows, broadcast(hot_keys), keys, how)
        for how in ("anti", "inner")
    )
    # A random salt spreads even exact duplicates. Materializing it keeps partitioning deterministic on task retries.
    salted = hot_rows.selectExpr(
        "*", f"bigint(rand(0) * _slices * {samples_per_slice}) AS _salt"
    ).drop("_slices")
    rebalanced = (
        stage(salted, "hot-keys")
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )
    return first_per_key(
        regular_rows.repartition(num_partitions, *keys), keys, order
    ).union(first_per_key(rebalanced, keys, order))


def _num_sort_tasks(spark: SparkSession, slices: int, splits: int) -> int:
    """Choose the number of sort tasks for a table with the given numbers of ``slices`` and input ``splits``.

    Spark streams rows to shuffle files only up to the bypass merge threshold. With more partitions, each map task
    buffers its entire split. Capping at the threshold uses less memory as long as a task gets at most half a split,
    because it may hold its rows twice: once for the sort and once for the next shuffle.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        min(slices, bypass_threshold) if 2 * splits <= bypass_threshold else slices,
        spark.sparkContext.defaultParallelism,
    )


def with_dense_rank(rows: DataFrame, total: str, rank_col: str) -> DataFrame:
    """Add a dense rank by the count column ``total``, descending; ties share a rank and leave no gaps.

    Only distinct totals are ranked, in logarithmic buckets that are sorted independently. There are about
    a thousand possible buckets, and their cumulative sizes give each bucket's rank offset.
    """
    rows = checkpoint(rows)
    totals = Lookup.of(
        rows.select(total)
        .distinct()
        .selectExpr(
            total, f"int(sign({total}) * 8 * log2(abs(double({total})) + 1)) AS band"
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY band ORDER BY {total} DESC) AS place",
            "count(*) OVER (PARTITION BY band) AS size",
        ),
        bands="collect_list(IF(place = 1, struct(band, size), NULL))",
    )
    buckets = sorted(totals.measures["bands"], reverse=True)
    offsets = accumulate((size for _, size in buckets), initial=0)
    offsets_sql = ", ".join(
        f"{bucket}, {offset}L" for (bucket, _), offset in zip(buckets, offsets)
    )
    ranks = totals.narrowed(
        total,
        f"place + CAST(map({offsets_sql}) AS map<int, bigint>)[band] AS {rank_col}",
    )
    return ranks.join_to(rows, [total])
