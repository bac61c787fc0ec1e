"""Quarantine invalid input records so that they can be inspected and reprocessed.

Both jobs write ``verdict=passed`` and ``verdict=quarantined`` partitions under a new path. A single write
produces both, so every input row ends up in exactly one of them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ballpark.operators.normalize import normalize
from ballpark.operators.quality import with_rejection_reasons
from ballpark.sources.downloads import parse_downloads, rejected_lines
from ballpark.sources.parquet import parquet_write_options


class QuarantineResult(NamedTuple):
    """The passed and quarantined rows, read back from storage."""

    passed: DataFrame
    quarantined: DataFrame


def quarantine(raw_df: DataFrame, path: str) -> QuarantineResult:
    """Split pitches into valid rows and rows that fail a data quality rule, with their rejection ``reasons``.

    Both keep their raw values and the landing layout, so valid or repaired rows can be used as build input.
    """
    return _store(with_rejection_reasons(raw_df), "reasons", path)


def ingest_downloads(downloads: DataFrame, path: str) -> QuarantineResult:
    """Write downloaded CSV files as typed pitches, quarantining lines that do not match their header as raw text."""
    typed_df = normalize(
        parse_downloads(downloads),
        keep=["download_id", "window_start", "fault", "line"],
    )
    passed, quarantined = _store(typed_df, "fault", path)
    return QuarantineResult(
        passed.drop("window_start", "line"), rejected_lines(quarantined)
    )


def _store(df: DataFrame, error_col: str, path: str) -> QuarantineResult:
    labeled_df = df.selectExpr(
        "*", f"IF({error_col} IS NULL, 'passed', 'quarantined') AS verdict"
    )
    labeled_df.write.options(**parquet_write_options()).parquet(
        path, partitionBy="verdict"
    )
    stored_df = df.sparkSession.read.schema(labeled_df.schema).parquet(path)
    passed, quarantined = (
        stored_df.filter(f"verdict = '{verdict}'").drop("verdict")
        for verdict in QuarantineResult._fields
    )
    return QuarantineResult(passed.drop(error_col), quarantined)
