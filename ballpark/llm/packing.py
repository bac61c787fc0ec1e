"""Pack documents into fixed-capacity training sequences with few splits and little padding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    build_list_array,
    offsets_to_row_indices,
    split_batches,
)
from ballpark.llm.patterns import plan_slots
from ballpark.llm.tokens import END_ID, Vocabulary, compute_checksums
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import Stage, stage

DEFAULT_SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SALT_BUCKETS_PER_TASK = 4


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = END_ID,
    with_ids: bool = False,
    store: Stage = partial(stage, label="pieces"),
) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and ``offset``, with no gaps within a sequence.

    Each document is encoded as the token IDs of its ``text`` followed by ``end_id``; null text is treated as empty.
    Only documents longer than ``capacity`` are split, and every piece but the first is full length. Each piece has a
    ``doc_id``, its index ``piece``, its ``start`` offset in the document, ``length``, ``ids_crc32`` and, if
    ``with_ids`` is set, the token ``ids``.

    Every row is packed, including duplicates and rows with a null ID. Other columns are ignored, and empty input gives
    empty output. ``store`` materializes the pieces so the texts are tokenized only once.
    """
    if capacity < 1:
        raise InvalidOptionsError("A sequence must have room for at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            token_ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            split_points = np.concatenate(
                [
                    [0],
                    doc_offsets[doc_indices + 1]
                    - capacity
                    * (
                        piece_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
                    ),
                ]
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (
                    np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ).astype(np.int32),
                "start": split_points[:-1] - doc_offsets[doc_indices],
                "length": np.diff(split_points),
                "ids_crc32": compute_checksums(token_ids, split_points),
            }
            yield pa.record_batch(
                columns | {"ids": build_list_array(token_ids, split_points)}
                if with_ids
                else columns
            )

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    pieces_df = documents_df.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_and_split, schema
    )
    return _assign_slots(store(pieces_df), capacity)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    The input must have been packed with ``with_ids=True``.
    """
    return (
        packed_df.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _assign_slots(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Number the pieces by length and assign the n-th piece to the n-th position in the packing plan."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    slots = plan_slots(histogram)
    slot_starts = lengths_to_offsets(slots["sequences"] * slots["repeat"])

    def locate_pieces(piece_numbers):
        piece_numbers = piece_numbers.to_numpy()
        slot_index = np.searchsorted(slot_starts, piece_numbers, side="right") - 1
        slot = slots[slot_index]
        sequence_index, repeat_index = np.divmod(
            piece_numbers - slot_starts[slot_index], slot["repeat"]
        )
        positions = [
            slot["first_sequence"] + sequence_index,
            slot["offset"] + repeat_index * slot["length"],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return (
        _number_pieces_by_length(pieces_df, histogram)
        .withColumn(
            "place", arrow_udf(locate_pieces, "sequence_id long, offset long")("number")
        )
        .select(*pieces_df.columns, "place.*")
    )


def _number_pieces_by_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``number`` ordered by ``length``. Frequent lengths are salted (``lane``) to avoid skew."""
    num_partitions = int(
        pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = 1 + histogram * (_SALT_BUCKETS_PER_TASK * num_partitions) // max(
        histogram.sum(), 1
    )
    salt_count_expr = f"from_json('{salt_counts.tolist()}', 'array<int>')[int(length)]"
    pieces_df = pieces_df.selectExpr(
        "*", f"pmod(hash(doc_id, piece), {salt_count_expr}) AS lane"
    )
    shorter_count_expr = f"from_json('{lengths_to_offsets(histogram).tolist()}', 'array<long>')[int(length)]"
    bucket_offset_expr = f"{shorter_count_expr} + sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS first"
    bucket_offsets_df = (
        pieces_df.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", bucket_offset_expr)
    )
    number_expr = "first - 1 + row_number() OVER (PARTITION BY length, lane ORDER BY doc_id, piece, ids_crc32) AS number"
    return (
        Lookup.of(bucket_offsets_df)
        .join_to(pieces_df, ["length", "lane"])
        .selectExpr("*", number_expr)
    )
