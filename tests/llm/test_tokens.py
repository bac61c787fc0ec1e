import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from ballpark.errors import SnapshotNotFoundError
from ballpark.llm import queries
from ballpark.llm.token_files import OrcLayout, TokenFiles, write_token_files
from ballpark.llm.tokens import Encoder
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    prose,
    to_string_array,
    vocabulary_path,
    with_clashing_columns,
)
from tests.support import get_executed_plan, read_source, sorted_rows, settings


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name):
    rng = random.Random(0)
    fragments = [
        *" \n\n\t\r.,!%|_'\"-09aZéß×÷œж日😀\x00\x1c\x7f\x85\xa0\u2003\u3000\u0301"
    ]
    fragments += ["  ", "'s", "'ll", "the", "<|endoftext|>"]
    encoder = Encoder(vocabulary_path(name).read_text("utf-8"), remembered_ids=5000)
    batches = [
        [None, *("".join(rng.choices(fragments, k=size % 30)) for size in range(3000))]
        for _ in range(4)
    ]
    actual = []
    for texts in [*batches, [None], []]:
        ids, offsets = encoder.encode(to_string_array(texts))
        actual += [row.tolist() for row in np.split(ids, offsets[1:])[:-1]]
    assert actual == reference_token_ids([*sum(batches, []), None], name)


def test_source_table_round_trips(spark, tiny_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_source(tiny_dir, "documents")
    )
    expected_ids = [
        [*token_ids, 0] for token_ids in reference_token_ids(text for _, text in rows)
    ]
    assert sorted_rows(queries.stored_token_ids(spark, tiny_dir)) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _), token_ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]


def test_edge_case_rows_are_stored_in_order_with_contiguous_offsets(
    spark, as_if_large, vocabulary, tmp_path
):
    rows = [
        (5, "same"),
        (5, "same"),
        (5, "other"),
        (-3, None),
        (None, "no id"),
        (2**62, ""),
        (0, "long " * 200_000),
    ]
    write_token_files(
        with_clashing_columns(make_documents_df(spark, rows)), str(tmp_path), vocabulary
    )
    stored_rows = (
        TokenFiles.open(spark, str(tmp_path)).read().orderBy("start").collect()
    )
    assert [row.doc_id for row in stored_rows] == [None, -3, 0, 5, 5, 5, 2**62]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    assert sorted(row.ids for row in stored_rows) == sorted(
        [*ids, 0] for ids in reference_token_ids(text for _, text in rows)
    )
    doc_ids_per_shard = [
        orc.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("shards/*.orc"))
    ]
    assert sum(doc_ids_per_shard, []) == [row.doc_id for row in stored_rows]


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_read_in_parallel_and_lookups_are_pruned(
    spark, vocabulary, tmp_path
):
    rng = random.Random(1)
    words = prose(rng, 500).split()
    rows = [(2 * i, " ".join(rng.choices(words, k=60))) for i in range(8000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files = write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            vocabulary,
            layout=OrcLayout(1 << 20),
        )
    (file,) = Path(tmp_path).glob("shards/*.orc")
    assert orc.ORCFile(file).nstripes > 1
    assert file.stat().st_size < 2.2 * token_files.manifest["shards"][0]["tokens"]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            token_files.read().selectExpr("spark_partition_id()").distinct().count() > 1
        )
        assert token_files.lookup([5000]).first().ids == [
            *reference_token_ids([rows[2500][1]])[0],
            0,
        ]
        assert 0 < count_scanned_rows(token_files.lookup([5000])) <= 1000
        # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows(token_files.lookup([5001])) == 0
        assert "ids" not in get_executed_plan(
            token_files.read().select("doc_id", "start")
        )


def test_empty_table_missing_manifest_and_existing_output(spark, vocabulary, tmp_path):
    with pytest.raises(SnapshotNotFoundError):
        TokenFiles.open(spark, str(tmp_path))
    assert (
        write_token_files(make_documents_df(spark, []), str(tmp_path), vocabulary)
        .read()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, ["text"]), str(tmp_path), vocabulary)
