import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from ballpark.llm import queries
from ballpark.llm.packing import assemble_sequences, pack_documents
from ballpark.llm.patterns import (
    _SHARES,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_slots,
)
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    prose,
    with_clashing_columns,
)
from tests.support import read_source, sorted_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, capacity) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = [*ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(end - capacity, 0) : end]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                )
            )
    return sorted(
        pieces, key=lambda piece: (piece[0] is None, piece[0] or 0, piece[1:])
    )


def count_sequences(placements, capacity) -> int:
    """Count the sequences used by (sequence, offset, length) placements, asserting none has gaps or exceeds capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, total = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and total <= capacity
    return len(sequences)


def count_planned_sequences(lengths, capacity) -> int:
    slots = plan_slots(np.bincount(lengths, minlength=capacity + 1))
    placements = [
        (first_sequence_id + sequence_index, offset + repeat_index * length, length)
        for length, first_sequence_id, num_sequences, offset, num_repeats in slots.tolist()
        for sequence_index in range(num_sequences)
        for repeat_index in range(num_repeats)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    return count_sequences(placements, capacity)


def test_enumerates_all_full_patterns_of_up_to_three_pieces():
    expected = {
        parts[::-1]
        for parts in combinations_with_replacement(range(21), 3)
        if sum(parts) == 20
    }
    assert sorted(
        map(tuple, enumerate_full_patterns(np.full(21, 3)).T.tolist())
    ) == sorted(expected)


def test_fit_satisfies_nnls_optimality_conditions():
    histogram = np.concatenate([[0], np.random.default_rng(0).integers(3, 200, 24)])
    patterns = enumerate_full_patterns(histogram)
    matrix = np.array([np.bincount(pattern, minlength=25) for pattern in patterns.T]).T
    repeats = fit_repeat_counts(patterns, histogram, steps=5000)
    gradient = matrix.T @ ((np.arange(25) / 24) ** 2 * (matrix @ repeats - histogram))
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.01
        and np.abs(gradient[repeats > 0]).max() < 0.01
    )


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    assert count_planned_sequences([41] * 300 + [30] * 300 + [29] * 300, 100) == 300


@pytest.mark.parametrize("typical", [5, 40, 90])
def test_plan_is_within_one_percent_of_lower_bound(typical):
    lengths = (
        np.random.default_rng(typical)
        .lognormal(math.log(typical), 0.8, 20_000)
        .astype(int)
        % 256
        + 1
    ).tolist()
    assert count_planned_sequences(lengths, 256) <= 1.01 * sum(lengths) / 256 + 1


@pytest.mark.parametrize("seed", range(4))
def test_additional_fits_never_increase_sequence_count(monkeypatch, seed):
    lengths = (
        np.random.default_rng(seed).lognormal(math.log(60), 1, 20_000).astype(int) % 256
        + 1
    ).tolist()
    sequence_counts = []
    for num_fits in range(1, len(_SHARES) + 1):
        monkeypatch.setattr("ballpark.llm.patterns._SHARES", _SHARES[:num_fits])
        sequence_counts.append(count_planned_sequences(lengths, 256))
    assert sequence_counts == sorted(sequence_counts, reverse=True)


@pytest.mark.parametrize(
    ("lengths", "capacity", "sequences"),
    [([1, 1], 1, 2), ([6] * 7, 10, 7), ([3] * 7, 10, 3)],
)
def test_plans_without_a_full_pattern(lengths, capacity, sequences):
    assert count_planned_sequences(lengths, capacity) == sequences


def test_packed_sequences_query_matches_reference(spark, tiny_dir):
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in read_source(tiny_dir, "documents")],
        2048,
    )
    packed = queries.packed_sequences(spark, tiny_dir).toArrow()
    assert sorted_rows(packed, *PIECE_COLUMNS) == expected
    lower_bound = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        count_sequences(sorted_rows(packed, "sequence_id", "offset", "length"), 2048)
        <= lower_bound + 1
    )


def test_packing_round_trips_edge_case_rows_and_skewed_lengths(
    spark, as_if_large, vocabulary
):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, rng.randint(0, 20)) if doc_id % 2 else "a b c")
        for doc_id in range(400)
    ]
    rows += [
        (0, "a b c"),
        (None, "no id"),
        (500, None),
        (501, " a" * 31),
        (502, " a" * 32),
        (503, prose(rng, 3000)),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)),
        vocabulary,
        capacity=32,
        with_ids=True,
    )
    assert sorted_rows(packed_df, *PIECE_COLUMNS) == expected_pieces(rows, 32)
    sequences = dict(sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    placements = sorted_rows(packed_df, "sequence_id", "offset", "length", "ids")
    assert count_sequences([placement[:3] for placement in placements], 32) == len(
        sequences
    )
    assert all(
        sequences[sequence_id][offset : offset + length] == ids
        for sequence_id, offset, length, ids in placements
    )


def test_empty_input(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []
