"""Small-file compaction for a month-partitioned pitch table that receives frequent appends."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ballpark.errors import InvalidOptionsError
from ballpark.operators.months import Month, month_filter_sql
from ballpark.schemas import MONTH_KEY, PITCHES
from ballpark.sources import files
from ballpark.sources.copying import can_copy, copy_files, list_files
from ballpark.sources.parquet import (
    MAX_ROWS_PER_FILE,
    Layout,
    check_codec,
    parquet_write_options,
    overwrite_months,
    read_table,
)
from ballpark.sources.scratch import temporary_directory

# Files should be at least half full on average. Compaction splits a month into buckets that each fit in one file.
_MIN_ROWS_PER_FILE = MAX_ROWS_PER_FILE // 2
_TARGET_ROWS_PER_FILE = MAX_ROWS_PER_FILE * 9 // 10


def append_per_delivery(pitches: DataFrame, path: str, delivery_col: str) -> None:
    """Append multiple deliveries to a month-partitioned table, writing separate files for each delivery."""
    spark = pitches.sparkSession
    partition_cols = [*MONTH_KEY, delivery_col]
    with temporary_directory(spark, "deliveries") as staging_dir:
        pitches.hint("rebalance", *partition_cols).write.options(
            **parquet_write_options()
        ).parquet(staging_dir, "append", partition_cols)
        if can_copy(spark, staging_dir, path):
            rename_expr = (
                f"regexp_replace(name, '/{delivery_col}=([^/]*)/', '/delivery-$1-')"
            )
            copy_files(list_files(spark, staging_dir), staging_dir, path, rename_expr)
            return
        staged_df = spark.read.schema(pitches.schema).parquet(staging_dir)
        for (value,) in staged_df.select(delivery_col).distinct().collect():
            delivery_df = staged_df.filter(col(delivery_col).eqNullSafe(value)).drop(
                delivery_col
            )
            delivery_df.write.options(**parquet_write_options()).parquet(
                path, "append", list(MONTH_KEY)
            )


def get_month_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return ``rows``, ``files`` and ``largest_file_rows`` for each month. Only Parquet footers are read."""
    return (
        read_table(spark, path, PITCHES)
        .groupBy(*MONTH_KEY, "_metadata.file_path")
        .count()
        .groupBy(*MONTH_KEY)
        .agg(
            expr("sum(count) AS rows"),
            expr("count(*) AS files"),
            expr("max(count) AS largest_file_rows"),
        )
    )


def compact_months(
    spark: SparkSession, path: str, compression: str = "snappy"
) -> list[Month]:
    """Compact months with too many or oversized files in place, and return those months. The data is unchanged.

    Other months keep their files, so a second run is a no-op. Spark replaces each month's partition directory when the
    job commits; concurrent writes to those months are not safe.
    """
    layout = Layout(compression)
    check_codec(spark, layout)
    if files.exists(spark, files.join(path, "_spark_metadata")):
        raise InvalidOptionsError(
            f"{path} belongs to a stream, whose log would still name the files that a merge replaces"
        )
    needs_compaction = f"files > ceil(rows / {_MIN_ROWS_PER_FILE}) OR largest_file_rows > {MAX_ROWS_PER_FILE}"
    month_stats = (
        get_month_file_stats(spark, path).filter(needs_compaction).dropna().collect()
    )
    target_file_counts = {
        (row.season, row.month): ceil(row.rows / _TARGET_ROWS_PER_FILE)
        for row in month_stats
    }
    if target_file_counts:
        map_entries = ", ".join(
            f"'{season}-{month}', {count}"
            for (season, month), count in target_file_counts.items()
        )
        # Assign each input file's rows to buckets round-robin, so a large month splits evenly regardless of data skew.
        bucket_expr = f"pmod(_metadata.row_index + hash(_metadata.file_name), map({map_entries})[season || '-' || month]) AS part"
        df = (
            read_table(spark, path, PITCHES)
            .filter(month_filter_sql(target_file_counts))
            .selectExpr("*", bucket_expr)
        )
        overwrite_months(df.repartition(*MONTH_KEY, "part").drop("part"), path, layout)
    return sorted(target_file_counts)
