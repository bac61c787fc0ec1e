"""ORC storage for a tokenized corpus, supporting parallel reads and point lookups from training jobs.

Token ids are stored as run-length encoded integers in stripes, the unit of read parallelism. Each stripe has a row
index with the min and max ``doc_id`` of each row group, and a Bloom filter on ``doc_id``::

    FOLDER/shards/part-*.orc    documents sorted by ascending doc_id, within and across files
    FOLDER/manifest.json        tokenizer, end id and the size of each shard; written last
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from ballpark.errors import SnapshotNotFoundError
from ballpark.llm.arrays import BATCH_BYTES, build_list_array, split_batches
from ballpark.llm.tokens import END_ID, Vocabulary
from ballpark.sources import files

_SHARD_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Smaller stripes increase read parallelism; a smaller index stride reduces lookup I/O."""

    stripe_bytes: int = 32 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
            # Format 0.12 uses RLE v2, which adds bit packing and delta encoding.
            "orc.write.format": "0.12",
            # Rows are large, so the writer must check the stripe size more often than the default.
            "orc.rows.between.memory.checks": "256",
            "orc.row.batch.size": "256",
        }


@dataclass(frozen=True)
class TokenFiles:
    """A fully written tokenized corpus."""

    spark: SparkSession
    folder: str
    manifest: dict

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        manifest_json = files.read_text(spark, files.join(folder, "manifest.json"))
        if manifest_json is None:
            raise SnapshotNotFoundError(f"No complete token files in {folder}")
        return cls(spark, folder, json.loads(manifest_json))

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``.

        Files are split across tasks by stripe. Filters on ``doc_id`` are pushed down to the file statistics,
        row indexes and Bloom filters, and ``ids`` is read only if it is selected.
        """
        shards = self.manifest["shards"]
        offsets = accumulate((shard["tokens"] for shard in shards), initial=0)
        shard_offsets = pa.table(
            {
                "shard": [shard["shard"] for shard in shards],
                "before": list(offsets)[:-1],
            }
        )
        return (
            _read_shards(self.spark, self.folder)
            .join(
                broadcast(
                    self.spark.createDataFrame(shard_offsets, "shard int, before long")
                ),
                "shard",
            )
            .selectExpr("doc_id", "before + shard_start AS start", "n_tokens", "ids")
        )

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the given documents, skipping row groups ruled out by the row index or Bloom filter."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    layout: OrcLayout = OrcLayout(),
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new folder, sorted by ``doc_id``.

    Null text is treated as empty and stored as just the end id. Every row is written: null ids sort first, and rows
    with duplicate ids are ordered by a hash of their text. Empty input produces a corpus with no shards. A text is
    never split across rows. Other columns are ignored. The write fails if the folder already contains shards; they
    are never overwritten.
    """
    spark = documents.sparkSession

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing, since text is smaller to shuffle than token ids. The secondary keys reduce skew
    # by letting even duplicates of a single row spread across shards.
    sort_keys = ["doc_id", "digest", "origin"]
    (
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", "text"
        )
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
        .write.options(**layout.options())
        .orc(files.join(folder, "shards"))
    )
    shard_sizes = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(expr("count(*) AS documents"), expr("sum(n_tokens) AS tokens"))
    )
    manifest = {
        "tokenizer": vocabulary.version,
        "end_id": end_id,
        "shards": [row.asDict() for row in sorted(shard_sizes.collect())],
    }
    files.write_text(
        spark, files.join(folder, "manifest.json"), json.dumps(manifest, indent=1)
    )
    return TokenFiles(spark, folder, manifest)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(files.join(folder, "shards"))
