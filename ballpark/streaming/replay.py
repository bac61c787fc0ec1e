"""Replay previously ingested pitches through a streaming job to test it or validate its results."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ballpark.schemas import LANDED_PITCHES
from ballpark.sources import files
from ballpark.sources.parquet import read_table
from ballpark.sources.scratch import temporary_directory
from ballpark.streaming.runner import BATCH_BYTES, StreamJob, read_landing_stream

_SPLITS_PER_BATCH = 4


def replay(
    spark: SparkSession,
    job: StreamJob,
    table_paths: Sequence[str],
    job_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream landing tables through the job in roughly ``num_batches`` micro-batches and return its output table.

    Batch size is capped, so large tables need more batches. The job is stopped after its first batch and restarted,
    so the replay also exercises checkpoint recovery.
    """
    with temporary_directory(spark, "replay") as scratch_dir:
        streams = (
            _read_in_micro_batches(
                spark, job, path, files.join(scratch_dir, i), num_batches
            )
            for i, path in enumerate(table_paths)
        )
        source_df = reduce(DataFrame.union, streams)

        initial_query = job.start(source_df, job_dir, every="365 days")
        try:
            while (
                initial_query.lastProgress is None
                and not initial_query.awaitTermination(0.02)
            ):
                continue
        finally:
            initial_query.stop()
        job.start(source_df, job_dir).awaitTermination()
    return job.read(spark, job_dir)


def _read_in_micro_batches(
    spark: SparkSession, job: StreamJob, path: str, scratch_dir: str, num_batches: int
) -> DataFrame:
    """Stream a table's files in place.

    A micro-batch reads whole files, so a table with too few is first rewritten as smaller files in ``scratch_dir``.
    """
    file_count, total_bytes, max_file_bytes = _get_file_stats(spark, path)
    if file_count < num_batches:
        df = read_table(spark, path, LANDED_PITCHES).drop(*job.unread)
        rows_per_file = ceil(df.count() / (num_batches * _SPLITS_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(scratch_dir)
        path, (file_count, total_bytes, max_file_bytes) = scratch_dir, _get_file_stats(
            spark, scratch_dir
        )
    return read_landing_stream(
        spark,
        path,
        min(total_bytes // num_batches + max_file_bytes // 2 + 1, BATCH_BYTES),
    )


def _get_file_stats(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a table's file count, total size and largest file size, with sizes in bytes."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
    ).first()
