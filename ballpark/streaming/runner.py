"""Append and upsert streaming jobs. Each writes to ``<job_dir>/table`` and checkpoints to ``<job_dir>/checkpoint``.

Restarting a job with the same directory resumes from its checkpoint without data loss or duplicates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ballpark.operators.versions import version_order
from ballpark.schemas import (
    LANDED_PITCHES,
    MEASURES,
    MONTH_KEY,
    PITCH_KEY,
    PITCHES,
    Schema,
    to_ddl,
)
from ballpark.sources import files
from ballpark.sources.parquet import parquet_write_options, read_table
from ballpark.streaming.tables import UpsertTable
from ballpark.streaming.versions import VersionLog

BATCH_BYTES = 64 << 30

# Route a month's rows from each group of 16 input partitions to one writer, with at most 64 writers per month per batch.
_WRITER_ID_EXPR = "pmod(spark_partition_id() div 16, 64) AS writer"

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state in RocksDB on local disk and upload only each batch's changelog, unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Renames are already atomic on a mounted file system; the default checkpoint file manager would fork a shell for each.
MOUNTED_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Starting a query touches the session config and PySpark's callback server, both of which are shared across threads.
_QUERY_START_LOCK = Lock()

# Each job lists the source columns it does not use in ``unread``, so a replay can skip copying them.
_UNUSED_COLUMNS = ("game_year", "pitch_name", "des")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream raw pitches from the Parquet files in a landing directory, splitting any backlog into bounded batches."""
    return (
        spark.readStream.schema(to_ddl(LANDED_PITCHES))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


@dataclass(frozen=True)
class AppendJob:
    """Appends pitches exactly once to a table partitioned by season and month."""

    pitches: Callable[[DataFrame], DataFrame]
    unread: tuple[str, ...] = _UNUSED_COLUMNS

    def start(
        self, source_df: DataFrame, job_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval. If unset, process the available data and stop."""
        repartitioned_df = (
            self.pitches(source_df)
            .selectExpr("*", _WRITER_ID_EXPR)
            .repartition(*MONTH_KEY, "writer")
            .drop("writer")
        )
        writer = (
            repartitioned_df.writeStream.format("parquet")
            .partitionBy(*MONTH_KEY)
            .options(**parquet_write_options())
        )
        return _start_query(
            source_df.sparkSession,
            writer.option("path", files.join(job_dir, "table")),
            job_dir,
            every,
        )

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        return read_table(spark, files.join(job_dir, "table"), PITCHES)


@dataclass(frozen=True)
class UpsertJob:
    """Maintains a table with one up-to-date row per ``key``.

    ``changes`` transforms source rows into a stream of updates. If set, ``settle`` builds the rows
    to upsert from a batch of updates and the table's previous state, and ``present`` hides internal
    state from readers. If ``revises`` lists pitch columns to track for corrections, the updates are
    pitch versions, and ``settle`` receives a changelog of added, unchanged and retracted versions.
    """

    changes: Callable[[DataFrame], DataFrame]
    key: Schema
    values: Schema
    revises: tuple[str, ...] = ()
    settle: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None
    unread: tuple[str, ...] = (*_UNUSED_COLUMNS, "bb_type", "zone", *MEASURES)

    def start(
        self, source_df: DataFrame, job_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval. If unset, process the available data and stop."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = self._table(batch_df.sparkSession, job_dir)
            if self.revises:
                batch_df = VersionLog(
                    files.join(job_dir, "versions"), self.revises
                ).revise(batch_df, batch_id)
            table.upsert(
                (
                    self.settle(batch_df, table.after(batch_id - 1))
                    if self.settle
                    else batch_df
                ),
                batch_id,
            )

        updates_df = self.changes(source_df)
        if self.revises:
            # Spark cannot prune columns through foreachBatch, so select the required ones here.
            updates_df = updates_df.select(*PITCH_KEY, *version_order(self.revises))
        with _QUERY_START_LOCK:
            writer = updates_df.writeStream.outputMode("update").foreachBatch(
                upsert_batch
            )
        return _start_query(source_df.sparkSession, writer, job_dir, every)

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        df = self._table(spark, job_dir).read()
        return self.present(df) if self.present else df

    def _table(self, spark: SparkSession, job_dir: str) -> UpsertTable:
        return UpsertTable(
            spark,
            files.join(job_dir, "table"),
            {**self.key, **self.values},
            tuple(self.key),
        )


StreamJob = AppendJob | UpsertJob


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = STATE_STORE_SETTINGS | (
        MOUNTED_FS_SETTINGS if files.is_local_path(spark, job_dir) else {}
    )
    if spark.sparkContext.master.startswith("local"):
        # Spark never coalesces state store partitions, and the default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
        return writer.option(
            "checkpointLocation", files.join(job_dir, "checkpoint")
        ).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
