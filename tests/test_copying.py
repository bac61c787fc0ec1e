"""Tests for copying a table's files on the executors."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from ballpark.operators.normalize import normalize
from ballpark.plans.compaction import append_per_delivery, get_month_file_stats
from ballpark.sources import copying
from ballpark.sources.copying import StorageLocation, can_copy, copy_files, list_files
from ballpark.sources.parquet import Layout, copy_table, read_table
from tests.support import make_landed_df, make_pitch, sorted_rows

SCHEMA = {"game_pk": "bigint", "season": "smallint", "month": "string"}


def write_table_files(table_dir: Path, num_files: int) -> str:
    for i in range(num_files):
        partition_dir = table_dir / "season=2019" / f"month=0{4 + i % 3}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"game_pk": [i, i]}), partition_dir / f"part-{i}.parquet"
        )
    return str(table_dir)


def read_file_contents(table_dir) -> dict[str, bytes]:
    return {
        str(path.relative_to(table_dir)): path.read_bytes()
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that Spark can open but PyArrow cannot."""
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.t{id(tmp_path)}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://t{id(tmp_path)}/data"


def test_copies_matching_partitions_with_original_file_names_and_no_extra_files(
    spark, tmp_path
):
    source = write_table_files(tmp_path / "100% é source", 9)
    target = tmp_path / "a target"
    assert (
        copy_table(spark, source + "/", str(target), SCHEMA, Layout(), "month <> '05'")
        == 12
    )
    assert read_file_contents(target) == {
        name: data
        for name, data in read_file_contents(source).items()
        if "month=05" not in name
    }
    assert [path.name for path in target.iterdir()] == ["season=2019"]


def test_fact_table_without_files_is_copied_as_empty_table(spark, tmp_path):
    (tmp_path / "source").mkdir()
    assert (
        copy_table(
            spark,
            str(tmp_path / "source"),
            str(tmp_path / "target"),
            SCHEMA,
            Layout(),
            "season = 2019",
        )
        == 0
    )
    assert read_table(spark, str(tmp_path / "target"), SCHEMA).isEmpty()


def test_driver_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )

    def count_py4j_calls(num_files: int) -> int:
        source = write_table_files(tmp_path / f"source-{num_files}", num_files)
        commands.clear()
        assert (
            copy_table(
                spark,
                source,
                str(tmp_path / f"target-{num_files}"),
                SCHEMA,
                Layout(),
                "true",
            )
            == 2 * num_files
        )
        return sum(command.startswith("c\n") for command in commands)

    assert 0 < count_py4j_calls(3) >= count_py4j_calls(600)


def test_concurrent_copies_of_same_files_are_idempotent(spark, tmp_path):
    source = write_table_files(tmp_path / "source", 40)
    target = str(tmp_path / "target")
    files_df = list_files(spark, source).coalesce(1)
    assert (
        copy_files(files_df.union(files_df).union(files_df), source, target) == 3 * 80
    )
    assert read_file_contents(target) == read_file_contents(source)


@pytest.mark.parametrize("is_object_store", [False, True])
def test_retry_completes_partial_copy(spark, tmp_path, monkeypatch, is_object_store):
    original_address_of = copying.address_of
    monkeypatch.setattr(
        copying,
        "address_of",
        lambda *args: replace(
            original_address_of(*args), is_object_store=is_object_store
        ),
    )
    source = write_table_files(tmp_path / "source", 6)
    target = str(tmp_path / "target")
    copy_files(
        list_files(spark, source).filter("name NOT LIKE '%=06/%'"), source, target
    )
    # Simulate a truncated upload.
    Path(target, "season=2019/month=04/part-0.parquet").write_bytes(b"PAR1")
    assert copy_files(list_files(spark, source), source, target) == 12
    assert read_file_contents(target) == read_file_contents(source)


def test_copies_files_across_filesystem_types(tmp_path):
    relative_path = "season=2019/month=04/part-0.parquet"
    mock_fs = fs._MockFileSystem()
    mock_fs.create_dir("bucket")
    source_fs = fs.SubTreeFileSystem(
        write_table_files(tmp_path, 1), fs.LocalFileSystem()
    )
    copying._copy_file(
        source_fs, relative_path, fs.SubTreeFileSystem("bucket", mock_fs), "copy.gz"
    )
    assert (
        mock_fs.open_input_file("bucket/copy.gz").read()
        == read_file_contents(tmp_path)[relative_path]
    )


def test_s3_location_uses_credentials_and_omits_them_from_repr():
    # These are dummy credentials.
    options = {
        "access_key": "made-up",
        "secret_key": "not-a-secret",
        "region": "nowhere-1",
    }
    location = StorageLocation(
        "s3a://bucket/store", "s3a", "bucket/store", True, options
    )
    assert (location.open().base_path, location.open().base_fs) == (
        "bucket/store/",
        fs.S3FileSystem(**options),
    )
    assert "secret" not in repr(location)


def test_hadoop_only_filesystem_falls_back_to_spark_rewrite(
    spark, tmp_path, hadoop_only, caplog
):
    source = write_table_files(tmp_path / "source", 6)
    assert not can_copy(spark, source, f"{hadoop_only}/target")
    assert (
        copy_table(
            spark, source, f"{hadoop_only}/target", SCHEMA, Layout(), "month = '04'"
        )
        == 4
    )
    assert sorted_rows(read_table(spark, str(tmp_path / "target"), SCHEMA)) == [
        (n, 2019, "04") for n in (0, 0, 3, 3)
    ]
    assert "rewrites" in caplog.text

    deliveries_df = normalize(
        make_landed_df(spark, [make_pitch(1), make_pitch(2), make_pitch(2)])
    ).selectExpr("*", "game_pk AS delivery")
    append_per_delivery(deliveries_df, f"{hadoop_only}/pitches", "delivery")
    assert sorted_rows(get_month_file_stats(spark, str(tmp_path / "pitches"))) == [
        (2019, "04", 3, 2, 2)
    ]
