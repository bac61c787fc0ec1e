"""Byte-for-byte copy of a table's files, run on the executors and written directly to the destination paths.

Spark has no writer for whole files, so tasks access both stores through PyArrow, which supports mounted directories,
HDFS and object stores. Copies within one object storage service are server-side. The number of driver calls does not
depend on the number of files.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ballpark.schemas import Schema
from ballpark.sources import files

# Pickle this module by value so that executors need PyArrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Table readers ignore directories with a leading underscore.
_STAGING_FOLDER = "_incoming"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps PyArrow S3 options to the equivalent Hadoop S3A config keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


@dataclass(frozen=True)
class StorageLocation:
    """Serializable connection details for opening a directory with PyArrow on an executor."""

    uri: str
    scheme: str
    path: str
    is_object_store: bool
    s3_options: dict[str, str] | None = field(repr=False)

    def open(self) -> fs.SubTreeFileSystem:
        if self.scheme == "file":
            return fs.SubTreeFileSystem(self.path, fs.LocalFileSystem())
        if self.s3_options is not None:
            return fs.SubTreeFileSystem(self.path, fs.S3FileSystem(**self.s3_options))
        base_fs, path = fs.FileSystem.from_uri(self.uri)
        return fs.SubTreeFileSystem(path, base_fs)


def address_of(spark: SparkSession, folder: str) -> StorageLocation:
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    s3_options = None
    if uri.getScheme() in ("s3", "s3a"):
        s3_options = {
            name: value
            for name, key in _S3_SETTINGS.items()
            if (value := hadoop_fs.getConf().get(key))
        }
    path = (uri.getAuthority() or "") + uri.getPath()
    return StorageLocation(
        uri.toString(),
        uri.getScheme(),
        path,
        uri.getScheme() in files.OBJECT_STORES,
        s3_options,
    )


def list_files(
    spark: SparkSession, table: str, partitions: Schema | None = None
) -> DataFrame:
    """List each data file's ``name`` relative to the table root, its ``length`` and its partition values."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, table)
    name_sql = f"substring(path, {len(hadoop_fs.makeQualified(hadoop_path).toString()) + 2}) AS name"
    # Partition discovery does not work on a table with no files, so parse the values from the paths instead.
    partition_exprs = (
        f"try_cast(nullif(regexp_extract(name, '(?:^|/){column}=([^/]*)/'), '{_NULL_PARTITION}') AS {dtype}) AS {column}"
        for column, dtype in (partitions or {}).items()
    )
    files_df = spark.read.load(table, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(name_sql, "length").selectExpr("*", *partition_exprs)


def can_copy(spark: SparkSession, source: str, target: str) -> bool:
    """Check, with a single probe task, that PyArrow on an executor can see both directories and write to ``target``."""
    if files.is_local_path(spark, source) and files.is_local_path(spark, target):
        return True
    with files.temporary_folder(spark, target, _STAGING_FOLDER) as probe_dir:
        locations = [address_of(spark, folder) for folder in (source, probe_dir)]

        def probe_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            try:
                filesystems = [location.open() for location in locations]
                has_access = all(
                    filesystem.get_file_info("").type == fs.FileType.Directory
                    for filesystem in filesystems
                )
                if has_access:
                    filesystems[1].open_output_stream("trial").close()
            except (OSError, pa.ArrowException):
                has_access = False
            yield pa.record_batch({"works": [has_access]})

        return (
            spark.range(1, numPartitions=1)
            .mapInArrow(probe_access, "works boolean")
            .collect()[0]
            .works
        )


def copy_files(
    files_df: DataFrame, source: str, target: str, target_name_sql: str = "name"
) -> int:
    """Copy the Parquet files from ``list_files(source)`` and return the total row count from the copies' footers.

    ``target_name_sql`` is a SQL expression for each file's path relative to ``target``. Each file is written
    atomically, and files that already exist with the expected size are skipped. The copy is therefore idempotent:
    a retried task or job creates no duplicates and copies only the remaining files.
    """
    spark = files_df.sparkSession
    source_location = address_of(spark, source)
    target_location = address_of(spark, target)

    def copy_partition(
        staging_name: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        source_fs = source_location.open()
        target_fs = target_location.open()
        row_count = 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            final_path = file["new_name"]
            if target_fs.get_file_info(final_path).size != file["length"]:
                # Object store uploads are atomic. Elsewhere, stage the file and rename it to hide partial writes.
                write_path = (
                    final_path
                    if target_location.is_object_store
                    else f"{staging_name}/{uuid.uuid4().hex}"
                )
                target_fs.base_fs.create_dir(
                    posixpath.dirname(target_fs.base_path + final_path)
                )
                _copy_file(source_fs, file["name"], target_fs, write_path)
                if write_path != final_path:
                    target_fs.move(write_path, final_path)
            row_count += pq.read_metadata(final_path, filesystem=target_fs).num_rows
        yield pa.record_batch({"rows": [row_count]})

    with files.temporary_folder(spark, target, _STAGING_FOLDER) as staging_dir:
        to_copy_df = files_df.selectExpr(
            "name", "length", f"{target_name_sql} AS new_name"
        )
        row_counts_df = to_copy_df.mapInArrow(
            partial(copy_partition, posixpath.basename(staging_dir)), "rows long"
        )
        return row_counts_df.selectExpr("coalesce(sum(rows), 0)").collect()[0][0]


def _copy_file(
    source_fs: fs.SubTreeFileSystem,
    name: str,
    target_fs: fs.SubTreeFileSystem,
    target_name: str,
) -> None:
    if source_fs.base_fs.equals(target_fs.base_fs):
        source_fs.base_fs.copy_file(
            source_fs.base_path + name, target_fs.base_path + target_name
        )
        return
    # Closing a stream commits even a partial write, so read the whole file first. Rows per file are capped,
    # which bounds memory use.
    with source_fs.open_input_file(name) as source_file:
        content = source_file.read_buffer()
    with target_fs.open_output_stream(target_name, compression=None) as target_file:
        target_file.write(content)
