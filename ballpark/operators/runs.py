"""Find runs of consecutive equal values (gaps and islands), for keys with any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from ballpark.sources.scratch import checkpoint


def consecutive_runs(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal ``value_col`` values per key. ``order`` must have no ties within a key.

    Returns the key, ``run`` (numbered from 1), the value, ``length``, and ``opened`` and ``closed``,
    the run's minimum and maximum of the first order column. The key and value must not be null.

    A window partitioned by key would put all of a key's rows in one task. Instead, the rows are range-partitioned
    evenly, runs are found within each partition, and runs that span a partition boundary are merged.
    """
    partition_window = f"PARTITION BY block, {key} ORDER BY {', '.join(order)}"
    # Range boundaries come from sampling, so checkpoint to ensure both consumers below see the same partitioning.
    partial_runs = checkpoint(
        df.select(key, *order, value_col)
        .repartitionByRange(key, *order)
        .selectExpr("*", "spark_partition_id() AS block")
        .selectExpr(
            "*",
            f"NOT {value_col} <=> lag({value_col}) OVER ({partition_window}) AS opens",
        )
        .selectExpr(
            "*",
            f"count_if(opens) OVER ({partition_window} ROWS UNBOUNDED PRECEDING) AS piece",
        )
        .groupBy("block", key, "piece", value_col)
        .agg(
            expr("count(*) AS length"),
            F.min(order[0]).alias("opened"),
            F.max(order[0]).alias("closed"),
        )
    )

    key_window = f"PARTITION BY {key} ORDER BY block"
    offsets = (
        partial_runs.groupBy(key, "block")
        .agg(
            expr("count(*) AS pieces"),
            expr(f"min_by({value_col}, piece) AS head"),
            expr(f"max_by({value_col}, piece) AS tail"),
        )
        .selectExpr("*", f"int(head <=> lag(tail) OVER ({key_window})) AS continues")
        .selectExpr(
            key,
            "block",
            f"sum(pieces - continues) OVER ({key_window}) - pieces AS earlier_runs",
        )
        .filter("earlier_runs > 0")
    )
    # Safe to broadcast: only a partition's first key can have earlier runs, so there is at most one offset per partition.
    return (
        partial_runs.join(broadcast(offsets), [key, "block"], "left")
        .groupBy(key, expr("piece + coalesce(earlier_runs, 0) AS run"), value_col)
        .agg(
            expr("sum(length) AS length"),
            expr("min(opened) AS opened"),
            expr("max(closed) AS closed"),
        )
    )
