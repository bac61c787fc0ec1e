"""Benchmark decontamination. The items and their deliberately corrupted copies are made up for the tests."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ballpark.errors import InvalidOptionsError
from ballpark.llm import queries
from ballpark.llm.cgk import WindowShape, EditTolerance
from ballpark.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    normalized,
    substring_edit_distance,
)
from ballpark.llm.window_screen import WindowPrefilter, compute_tiles
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import make_arrow_table, make_df, read_source, sorted_rows


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id="bigint", text="string")


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        row = [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_byte != pattern_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def apply_random_edits(rng: random.Random, text: bytes, num_edits: int) -> bytes:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(1, b""), (0, b"x"), (1, b"y")])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def test_bit_vector_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 70)))
            for min_length in (1, 0)
        )
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def brute_force_distances(patterns: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Return the substring edit distance of each pattern (row) to each text (column), via full dynamic programming."""
    width = max(map(len, texts))
    padded_texts = np.frombuffer(
        b"".join(text.ljust(width, b"\xff") for text in texts), np.uint8
    ).reshape(-1, width)
    offsets = np.arange(width + 1, dtype=np.int16)
    distances = []
    for pattern in patterns:
        prev_row = np.zeros((len(texts), width + 1), np.int16)
        for pattern_byte in pattern:
            row = prev_row + 1
            row[:, 1:] = np.minimum(
                row[:, 1:], prev_row[:, :-1] + (padded_texts != pattern_byte)
            )
            prev_row = np.minimum.accumulate(row - offsets, axis=1) + offsets
        distances.append(prev_row.min(axis=1))
    return np.array(distances)


def make_benchmark_item(rng: random.Random, length: int) -> bytes:
    return prose(rng, length).encode()[: length - 1] + b"e"


def build_window_screen(
    items: list[bytes], tolerance: EditTolerance
) -> WindowPrefilter:
    windows = (tolerance.windows(len(item)) for item in items)
    tiles = [
        compute_tiles(
            item, np.array(offsets), np.full(len(offsets), item_index), shape
        ).reshape(-1)
        for item_index, (item, (shape, offsets)) in enumerate(zip(items, windows))
    ]
    return WindowPrefilter.of(np.unique(np.concatenate(tiles)))


def test_finds_all_exact_copies_and_meets_recall_at_max_edits(spark):
    rng = random.Random(0)
    lengths = np.repeat([16, 23, 24, 45, 100, 230, 399, 1000], 200)
    items = [make_benchmark_item(rng, length).replace(b" ", b"z") for length in lengths]
    edit_counts = [0] * len(items) + [
        EditTolerance().edits(length) for length in lengths
    ]
    paddings = [prose(rng, rng.randint(0, 9)).encode() for _ in edit_counts]
    texts = [
        padding + apply_random_edits(rng, item, num_edits) + padding
        for padding, item, num_edits in zip(paddings, items * 2, edit_counts)
    ]
    docs_df = make_documents_df(spark, [text.decode() for text in texts])
    matches = sorted_rows(
        find_benchmark_items(
            docs_df,
            make_benchmark_df(spark, enumerate(item.decode() for item in items)),
        )
    )
    assert all(
        doc_id % len(items) == item_id and distance <= edit_counts[doc_id]
        for doc_id, item_id, distance, _ in matches
    )
    exact_match_counts, fuzzy_match_counts = np.bincount(
        [doc_id // 200 for doc_id, *_ in matches]
    ).reshape(2, -1)
    assert exact_match_counts.min() == 200 and fuzzy_match_counts.min() >= 185
    assert all(
        distance == reference_edit_distance(items[item_id], texts[doc_id])
        for doc_id, item_id, distance, _ in matches[1650::100]
    )


@pytest.mark.parametrize("edit_rate", [0, 0.05, 0.08])
def test_prefilter_keeps_window_of_every_edited_copy(edit_rate):
    rng = random.Random(4)
    tolerance = EditTolerance(edit_rate)
    items = [
        bytes(rng.choices(range(128, 250), k=length))
        for length in range(1, 401)
        for _ in range(3)
    ]
    starts = [rng.randrange(30) for _ in items]
    texts = [
        b"." * start + apply_random_edits(rng, item, tolerance.edits(len(item)))
        for start, item in zip(starts, items)
    ]
    candidate_windows = {
        (row, start + offset, shape)
        for row, start, shape, span in build_window_screen(items, tolerance).stretches(
            texts
        )
        for offset in range(len(span) - WindowShape.of(shape).width + 1)
    }
    for row, (item, text) in enumerate(zip(items, texts)):
        first_unedited_offset = len(text) - len(text.lstrip(b".xy"))
        shape = tolerance.windows(len(item))[0].code
        assert any(
            (row, start, shape) in candidate_windows
            for start in range(starts[row], first_unedited_offset + 1)
        )


def test_prefilter_has_few_false_positives_on_large_benchmark():
    rng = random.Random(5)
    items = [
        make_benchmark_item(rng, length)
        for length in (20, 60, 200)
        for _ in range(3000)
    ]
    clean_texts = [prose(rng, 2000).encode() for _ in range(100)]
    assert (
        len(list(build_window_screen(items, EditTolerance()).stretches(clean_texts)))
        < 10
    )


def test_scans_corpus_once_for_large_benchmark(spark, as_if_large):
    words_expr = (
        "transform(sequence(1, 3 + int(id % 70)), n -> left(md5(id || '-' || n), 6))"
    )
    items_df = spark.range(40_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert items_df.selectExpr("sum(length(text))").first()[0] > 10_000_000
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    contaminated_df = items_df.filter("item_id % 99 = 0").selectExpr(
        "item_id AS doc_id", "'before ' || text || ' after' AS text"
    )
    matches_df = find_benchmark_items(
        contaminated_df.mapInArrow(count_rows, contaminated_df.schema), items_df
    )
    assert sorted_rows(matches_df, "doc_id", "item_id") == [
        (item_id, item_id) for item_id in range(0, 40_000, 99)
    ]
    assert rows_scanned.value == 405


def test_ignores_partial_and_edited_copies_beyond_tolerance(spark):
    item = make_benchmark_item(random.Random(1), 200).replace(b" ", b"z").decode()
    texts = [
        item[:100],
        item[100:],
        item[:189],
        item[:95] + "q" * 11 + item[106:],
        item[:190],
    ]
    assert sorted_rows(
        find_benchmark_items(
            make_documents_df(spark, texts), make_benchmark_df(spark, [(7, item)])
        )
    ) == [(4, 7, 10, 200)]


def test_edge_case_rows_across_multiple_prefilters(spark):
    rng = random.Random(2)
    first_item = prose(rng, 30)
    second_item = prose(rng, 30)
    chinese_item = "数据" * 3 + "集里的一个问题和它的答案"
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, chinese_item),
        (4, None),
        (5, ""),
        (5, "?!"),
    ]
    items += [(6, "Q"), (7, "z" * 300)]
    rows = [
        *[
            (1, first_item.upper().replace(" ", ",\n  ")),
            (2, f"{second_item} {first_item} {second_item}"),
            (2, second_item),
        ],
        *[
            (3, prose(rng, 300_000) + second_item),
            (4, f"这是{chinese_item}吗"),
            (None, first_item),
        ],
        *[
            (5, None),
            (6, ""),
            (7, "quiz"),
            (8, prose(rng, 100)),
            (8, None),
            (9, "z" * 200_000),
        ],
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    items = with_clashing_columns(make_benchmark_df(spark, items))
    matches = sorted_rows(
        find_benchmark_items(docs_df, items, screen_tiles=20), "doc_id", "item_id"
    )
    assert matches == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (4, None),
        (7, 6),
        (9, 7),
        (None, 1),
    ]
    clean_df = drop_contaminated(docs_df, items, min_item_length=16)
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df, "doc_id") == [(5,), (6,), (7,), (8,), (8,)]


def test_query_matches_brute_force_on_injected_edits(spark, tiny_dir, tmp_path):
    rng = random.Random(6)
    items = [row["text"] for row in read_source(tiny_dir, "benchmark")][:24]
    items += [
        item[5 : 5 + length]
        for item, length in zip(items, [1, 2, 3, 5, 7, 9, 12, 15, 19, 22, 30, 50])
    ]
    texts = [row["text"][:300] for row in read_source(tiny_dir, "documents")][:150]
    for doc_id in range(130):
        edited_chars = list(rng.choice(items))
        for _ in range(round(rng.uniform(0, 0.06) * len(edited_chars))):
            edited_chars[rng.randrange(len(edited_chars))] = rng.choice(["", "x", "xy"])
        texts[doc_id] = (
            texts[doc_id][:doc_id] + "".join(edited_chars) + texts[doc_id][doc_id:]
        )
    for table_name, id_column, rows in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        pq.write_table(
            make_arrow_table({id_column: "bigint", "text": "string"}, enumerate(rows)),
            tmp_path / f"{table_name}.parquet",
        )

    patterns = list(map(normalized, items))
    expected = {
        (doc_id, item_id, int(distance), len(patterns[item_id]))
        for (item_id, doc_id), distance in np.ndenumerate(
            brute_force_distances(patterns, list(map(normalized, texts)))
        )
        if patterns[item_id]
        and distance <= EditTolerance().edits(len(patterns[item_id]))
    }
    actual = set(sorted_rows(queries.contaminated_documents(spark, str(tmp_path))))
    fuzzy_matches = {match for match in expected if match[2]}
    assert expected - fuzzy_matches <= actual <= expected
    assert len(actual & fuzzy_matches) >= 0.95 * len(fuzzy_matches) > 30


def test_source_table_yields_only_its_exact_matches(spark, data_dir):
    items = [
        (row["item_id"], normalized(row["text"]))
        for row in read_source(data_dir, "benchmark")
    ]
    texts = [
        (row["doc_id"], normalized(row["text"]))
        for row in read_source(data_dir, "documents")
    ]
    expected = sorted(
        (doc_id, item_id, 0, len(item))
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    )
    assert (
        sorted_rows(queries.contaminated_documents(spark, data_dir)) == expected != []
    )


def test_empty_tables(spark):
    item = prose(random.Random(3), 30)
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, item)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [item]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
