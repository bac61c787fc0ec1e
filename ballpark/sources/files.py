"""Helpers for small files and directories, using the Spark session's Hadoop file systems and credentials."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# On these stores uploads are atomic, while a rename is a copy followed by a delete.
OBJECT_STORES = frozenset({"s3", "s3a", "gs", "oss", "cosn"})


def join(*parts: str) -> str:
    """Join path parts with slashes, keeping a URI's scheme intact."""
    return "/".join(str(part).rstrip("/") for part in parts)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # The local file system stores checksums in a sidecar file, which cannot be renamed atomically with the data file.
    if is_instance_of(
        spark.sparkContext._gateway,
        hadoop_fs,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        hadoop_fs = hadoop_fs.getRawFileSystem()
    return hadoop_fs, hadoop_path


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, as opposed to HDFS or an object store."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the ``with`` block exits."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        hadoop_fs.delete(hadoop_path, True)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see a partial write."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    is_object_store = hadoop_fs.getUri().getScheme() in OBJECT_STORES
    write_path = (
        hadoop_path
        if is_object_store
        else hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    )
    stream = hadoop_fs.create(write_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not is_object_store and not hadoop_fs.rename(write_path, hadoop_path):
        _rename_with_overwrite(spark, hadoop_fs, write_path, hadoop_path)


def _rename_with_overwrite(spark: SparkSession, system, source, target) -> None:
    """Rename over an existing file. HDFS does this atomically, but requires the explicit ``OVERWRITE`` option."""
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        system.getUri(), system.getConf()
    )
    context.rename(source, target, options)


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
