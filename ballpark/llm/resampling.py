"""Select documents that resemble a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. A bucket's *log ratio* is the log of its probability in the
target over its probability in the corpus, and a document's weight is the mean log ratio of its features. Adding Gumbel
noise and taking the top scores samples without replacement in proportion to the exponentiated weights. All logs are
fixed-point integers (thousandths), so sums are exact and independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, lit, ln, struct, when

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    expand_spans,
    flatten_texts,
    configure_arrow_batch_size,
)
from ballpark.llm.crc import span_crc32
from ballpark.llm.documents import seeded_uint32
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import stage

_FIXED_POINT_SCALE = 1000
_MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes each space-joined n-gram of 1 to ``max_words`` words to its CRC-32 modulo ``buckets``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= _MAX_BUCKETS:
            raise InvalidOptionsError(
                f"Features need at least one word, and 1 to {_MAX_BUCKETS} buckets"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_words``, yield the buckets of all n-grams and each text's offsets into them."""
        data, byte_offsets, text_offsets = _tokenize_to_buffer(texts)
        for n in range(1, self.max_words + 1):
            counts = np.maximum(np.diff(text_offsets) - n + 1, 0)
            starts = expand_spans(text_offsets[:-1], counts)
            yield span_crc32(
                data, byte_offsets[starts], byte_offsets[starts + n] - 1
            ) % np.uint32(self.buckets), lengths_to_offsets(counts)

    def histogram(self, df: DataFrame) -> np.ndarray:
        """Count the features of the ``text`` column per bucket. Each task emits at most one row per bucket."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in split_batches(batches):
                for buckets, _ in self.of(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        configure_arrow_batch_size(df.sparkSession)
        totals = (
            df.select("text")
            .mapInArrow(count_buckets, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts


def compute_importance_weights(
    documents_df: DataFrame,
    target_df: DataFrame,
    featurizer: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the floored mean log ratio) for every row.

    Both distributions are estimated from the full text of all rows with add-one smoothing, so an empty target is
    uniform. Null texts and texts without words have weight 0. Duplicate rows are counted each time and preserved, other
    columns are ignored, and empty input gives empty output. The corpus is scanned twice and never shuffled.
    """
    corpus_counts, target_counts = (
        featurizer.histogram(df) + 1.0 for df in (documents_df, target_df)
    )
    log_ratios = np.array(
        [
            math.floor(_FIXED_POINT_SCALE * math.log(ratio))
            for ratio in target_counts
            * corpus_counts.sum()
            / (corpus_counts * target_counts.sum())
        ]
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts, totals = [], 0
            for buckets, offsets in featurizer.of(batch["text"]):
                counts.append(np.diff(offsets))
                totals = totals + np.diff(
                    lengths_to_offsets(log_ratios[buckets])[offsets]
                )
            columns = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": totals // np.maximum(sum(counts), 1),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts_df = documents_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    weights_df: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a noisy ``score`` to the output of ``compute_importance_weights``, and a 1-based ``rank`` for sampled rows.

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are sampled, with ties
    going to the smaller id. The noise is determined by the seed and the id, so duplicate rows get consecutive ranks.
    Rows with a null id have no score and are ineligible. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise InvalidOptionsError("The percentage to draw must lie between 0 and 100")
    noise = floor(
        -_FIXED_POINT_SCALE * ln(-ln((seeded_uint32(seed, "doc_id") + 0.5) / 2**32))
    )
    score = when(col("doc_id").isNotNull(), col("weight") + noise)
    scored_df = stage(
        weights_df.select(
            "doc_id", "n_words", "n_features", "weight", score.alias("score")
        ),
        "scores",
    )
    is_eligible = (col("n_words") >= min_words) & col("score").isNotNull()

    # Safe to collect: counts below 2^63 allow fewer than 120,000 distinct scores, regardless of corpus size.
    histogram = (
        scored_df.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    rank_offsets = lengths_to_offsets(histogram["count"].to_numpy())
    sample_size = int(percent * int(rank_offsets[-1]) // 100)
    top_scores = pa.table(
        {"score": histogram["score"], "higher": rank_offsets[:-1]}
    ).filter(rank_offsets[:-1] < sample_size)
    is_candidate = (
        is_eligible & (col("score") >= top_scores["score"][-1].as_py())
        if sample_size
        else lit(False)
    )

    # The noise limits window partition skew: even with identical texts, no score has more than 1 in 2,700 of the ids.
    rank_expr = "higher + row_number() OVER (PARTITION BY score ORDER BY doc_id, n_words, n_features)"
    ranked_df = (
        scored_df.filter(is_candidate)
        .join(broadcast(scored_df.sparkSession.createDataFrame(top_scores)), "score")
        .selectExpr(
            *scored_df.columns,
            f"IF({rank_expr} <= {sample_size}, {rank_expr}, NULL) AS rank",
        )
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_candidate.eqNullSafe(True)), allowMissingColumns=True
    )


def filter_sampled_documents(
    documents_df: DataFrame, resampled_df: DataFrame
) -> DataFrame:
    """Return the rows, with all their columns, whose ``doc_id`` has a rank in the output of ``resample``.

    Rows that share an id are kept or dropped together, rows with a null id are dropped, and empty input gives empty
    output. Texts are not inspected, and few of the unsampled rows are shuffled.
    """
    sampled_ids = Lookup.of(
        resampled_df.filter("rank IS NOT NULL").select("doc_id").distinct()
    )
    keyed_df = documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    return sampled_ids.join_to_few(keyed_df, ["doc_id"]).select("row.*")


def _tokenize_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their byte offsets (plus the end), and each text's word offsets."""
    data, offsets = flatten_texts(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    data[ends], in_word[ends] = ord(" "), True
    return (
        data[in_word],
        lengths_to_offsets(ends - starts + 1),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )
