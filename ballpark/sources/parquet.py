"""Read and write the library's Parquet tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ballpark.errors import InvalidOptionsError
from ballpark.schemas import MONTH_KEY, Schema, to_ddl, select_fields
from ballpark.sources.copying import can_copy, copy_files, list_files

log = logging.getLogger(__name__)

# Parquet compression codecs supported for snapshots.
CODECS = ("none", "snappy", "gzip", "brotli", "lz4", "zstd")
PARTITION_MODES = {"season": ("season",), "season_month": MONTH_KEY}

MAX_ROWS_PER_FILE = 500_000
MAX_ROWS_PER_ROW_GROUP = 250_000

# Each task commits its own output files, so the driver has none to rename at job commit.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


@dataclass(frozen=True)
class Layout:
    """Compression and partitioning options for stored tables.

    The layout does not affect data values. Option values are trimmed and case-insensitive.
    """

    compression: str = "snappy"
    partition_mode: str = "season_month"

    def __post_init__(self) -> None:
        codec = self.compression.strip().lower()
        object.__setattr__(
            self, "compression", "none" if codec in ("", "uncompressed") else codec
        )
        object.__setattr__(
            self,
            "partition_mode",
            self.partition_mode.strip().lower().replace("-", "_"),
        )
        if self.compression not in CODECS:
            raise InvalidOptionsError(
                f"Unknown compression {self.compression!r}; choose from {CODECS}"
            )
        if self.partition_mode not in PARTITION_MODES:
            raise InvalidOptionsError(
                f"Unknown partition mode {self.partition_mode!r}; choose from {tuple(PARTITION_MODES)}"
            )

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return PARTITION_MODES[self.partition_mode]


def check_codec(spark: SparkSession, layout: Layout) -> None:
    """Raise if the layout's codec is not on Spark's classpath. Brotli requires an additional JAR."""
    codecs = spark._jvm.org.apache.parquet.hadoop.metadata.CompressionCodecName
    codec_name = layout.compression
    if (
        codec_name != "none"
        and codecs.fromConf(codec_name).getHadoopCompressionCodecClass() is None
    ):
        raise InvalidOptionsError(
            f"This Spark has no library for {codec_name} compression; add it with --jars"
        )


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with an explicit schema, which keeps ``month=03`` as a string and supports empty tables."""
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items())
    )


def repartition_for_write(fact_df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance a fact table by its partition columns to avoid writing many small files.

    Adaptive query execution uses the shuffle statistics to split skewed partitions and coalesce small ones.
    """
    return fact_df.hint("rebalance", *layout.partition_columns)


def write_table(
    df: DataFrame, path: str, layout: Layout = Layout(), partitioned: bool = False
) -> int:
    """Write a new table and return the row count observed during the write. Raise if the path already exists."""
    return _write(
        df,
        path,
        "error",
        layout.partition_columns if partitioned else (),
        parquet_write_options(layout),
    )


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    schema: Schema,
    layout: Layout,
    partition_filter: str | None = None,
) -> int:
    """Append a stored table to another with the same layout and return the number of rows added.

    For a fact table, ``partition_filter`` is a SQL predicate selecting the partitions to copy. Executors copy the files
    directly. If either file system is accessible only through Spark, the rows are read and rewritten instead. Neither
    approach shuffles the rows.
    """
    partition_columns, predicate = (
        (layout.partition_columns, partition_filter)
        if partition_filter
        else ((), "true")
    )
    if can_copy(spark, source, target):
        return copy_files(
            list_files(spark, source, select_fields(schema, partition_columns)).filter(
                predicate
            ),
            source,
            target,
        )
    log.warning(
        "Tasks cannot copy files from %s to %s with PyArrow, so Spark rewrites them",
        source,
        target,
    )
    source_df = read_table(spark, source, schema).filter(predicate)
    return _write(
        source_df,
        target,
        "append",
        partition_columns,
        parquet_write_options(layout) | _COMMIT_IN_TASKS,
    )


def _write(
    df: DataFrame,
    path: str,
    mode: str,
    partition_columns: tuple[str, ...],
    options: dict,
) -> int:
    observation = Observation()
    writer = df.observe(observation, expr("count(*) AS rows")).write.options(**options)
    writer.parquet(path, mode=mode, partitionBy=list(partition_columns) or None)
    return observation.get["rows"]


def replace_months(pitches: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write pitches partitioned by season and month, overwriting only the partitions present in the input."""
    layout = Layout(compression)
    overwrite_months(repartition_for_write(pitches, layout), path, layout)


def overwrite_months(pitches: DataFrame, path: str, layout: Layout) -> None:
    """Like ``replace_months``, but for pitches that have already been repartitioned for writing."""
    writer = pitches.write.options(
        partitionOverwriteMode="dynamic", **parquet_write_options(layout)
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(MONTH_KEY))


def parquet_write_options(layout: Layout = Layout()) -> dict[str, str | int]:
    return {
        "compression": layout.compression,
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
        "parquet.block.row.count.limit": MAX_ROWS_PER_ROW_GROUP,
    }
