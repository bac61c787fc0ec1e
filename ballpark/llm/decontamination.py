"""Benchmark decontamination: find exact and fuzzy matches of benchmark items to exclude them from training data.

1. Hash each item's windows with sampled CGK random walks (``cgk``). The hashes form an index table of any size.
2. Scan the corpus once, keeping the few item-sized windows that a prefilter (``window_screen``) cannot rule out.
3. Hash each distinct substring covered by those windows once, and join its hashes to the index.
4. Verify each candidate pair of distinct text and item by computing the exact edit distance.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ballpark.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    split_batches,
    expand_spans,
    configure_arrow_batch_size,
)
from ballpark.llm.cgk import WindowShape, EditTolerance, RandomWalks
from ballpark.llm.documents import drop_documents_by_id
from ballpark.llm.window_screen import MAX_RUN_LENGTH, WindowPrefilter, compute_tiles
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import Stage, checkpoint, staging

PREFILTER_MAX_TILES = 1 << 23

_SUBSTRING_BATCH_SIZE = 512
_WINDOWS_SCHEMA = "item long, item_id long, pattern binary, offset long, tiles array<long>, hashes array<long>"
_PREFILTERED_SCHEMA = "doc_id long, digest binary, text binary, stretches array<struct<start: long, shape: long, bytes: binary>>"
_MATCHES_SCHEMA = "digest binary, item_id long, edit_distance long, item_length long"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    screen_tiles: int = PREFILTER_MAX_TILES,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document's ``text`` contains a match of the item's.

    Matching ignores case, ASCII punctuation and repeated whitespace. ``item_length`` is the normalized length in
    bytes, and ``edit_distance`` is the exact distance to the closest substring at the candidate positions.

    Every item that is non-empty after normalization is searched for, and texts are never truncated. Null texts, empty
    texts and empty tables produce no matches. Duplicate rows produce a single row, null ids are reported as null, and
    other columns are ignored.

    Only the prefilter is broadcast. ``screen_tiles`` caps its size, at eight bytes per tile, and does not affect the
    result. The default covers about 100 MB of items; larger benchmarks need one extra scan per additional prefilter.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    with staging(documents.sparkSession, "decontamination") as stage:
        windows = stage(
            items.mapInArrow(
                partial(_index_benchmark_batches, tolerance), _WINDOWS_SCHEMA
            )
        )
        candidate_docs = _prefilter_documents(texts, windows, screen_tiles, stage)
        verified_matches = (
            _find_candidates(candidate_docs, windows, tolerance)
            .join(
                candidate_docs.select("digest", "text").distinct().hint("merge"),
                "digest",
            )
            .mapInArrow(partial(_verify_candidates, tolerance), _MATCHES_SCHEMA)
        )
        return checkpoint(
            Lookup.of(verified_matches)
            .join_to(candidate_docs.select("doc_id", "digest"), ["digest"])
            .groupBy("doc_id", "item_id")
            .agg(expr("min(struct(edit_distance, item_length)) AS closest"))
            .select("doc_id", "item_id", "closest.*")
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    screen_tiles: int = PREFILTER_MAX_TILES,
    min_item_length: int = 1,
) -> DataFrame:
    """Drop all rows whose ``doc_id`` matches a benchmark item, and return the remaining rows unchanged.

    Rows with a null id are treated as one document: if any of them matches, all are dropped.
    Very short items can match any text by chance; raise ``min_item_length`` to ignore those matches.
    """
    matches = find_benchmark_items(documents, benchmark, tolerance, screen_tiles)
    matches = matches.filter(col("item_length") >= min_item_length)
    if not matches.filter("doc_id IS NULL").isEmpty():
        documents = documents.filter("doc_id IS NOT NULL")
    return drop_documents_by_id(documents, matches)


def normalized(text: str | None) -> bytes:
    return b" ".join(
        (text or "").casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()
    )


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-vector algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical
    and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for byte in text:
        xv = match_masks[byte] | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = vn | ~(d0 | vp) & full_mask, vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def _prefilter_documents(
    texts: DataFrame, windows: DataFrame, screen_tiles: int, stage: Stage
) -> DataFrame:
    """Return the documents that have at least one window passing the prefilter.

    Each row holds the normalized ``text`` and, in ``stretches``, the substrings that passed.
    """
    num_shards = math.ceil(
        (windows.selectExpr("sum(size(tiles))").first()[0] or 1) / screen_tiles
    )

    def scan_with_shard(shard: int) -> DataFrame:
        tiles = (
            windows.filter(f"pmod(hash(item), {num_shards}) = {shard}")
            .selectExpr("explode(tiles)")
            .toArrow()
        )
        prefilter = texts.sparkSession.sparkContext.broadcast(
            tuple(WindowPrefilter.of(tiles[0].unique().to_numpy()))
        )
        try:
            return stage(
                texts.mapInArrow(
                    partial(_prefilter_batches, prefilter), _PREFILTERED_SCHEMA
                )
            )
        finally:
            prefilter.destroy()

    return reduce(DataFrame.union, map(scan_with_shard, range(num_shards)))


def _find_candidates(
    candidate_docs: DataFrame, windows: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """For each distinct text, return the ``items`` that share a window hash with it and their candidate starts."""
    substrings = candidate_docs.selectExpr("digest", "inline(stretches)").selectExpr(
        "*", "xxhash64(shape, bytes) AS stretch"
    )
    collisions = Lookup.of(
        substrings.select("stretch", "shape", "bytes")
        .distinct()
        .sortWithinPartitions("shape")
        .mapInArrow(partial(_walk, tolerance), "stretch long, hash long")
        .join(
            windows.selectExpr("item", "offset", "explode(hashes) AS hash").hint(
                "merge"
            ),
            "hash",
        )
        .select("stretch", "item", "offset")
        .distinct()
    )
    candidate_starts = (
        collisions.join_to(substrings.select("digest", "start", "stretch"), ["stretch"])
        .groupBy("digest", "item")
        .agg(expr("sort_array(collect_set(start - offset)) AS starts"))
    )
    return (
        Lookup.of(windows.filter("offset = 0").select("item", "item_id", "pattern"))
        .join_to(candidate_starts, ["item"])
        .groupBy("digest")
        .agg(expr("collect_list(struct(item_id, pattern, starts)) AS items"))
    )


def _index_benchmark_batches(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per item window. Only an item's first window stores its normalized text in ``pattern``."""
    for batch in split_batches(batches):
        rows_by_shape = defaultdict(list)
        for item_id, pattern in zip(
            batch["item_id"].to_pylist(), map(normalized, batch["text"].to_pylist())
        ):
            if pattern:
                (shape, offsets), item_hash = (
                    tolerance.windows(len(pattern)),
                    xxhash.xxh3_64_intdigest(pattern) >> 1,
                )
                rows_by_shape[shape] += [
                    (
                        item_hash,
                        item_id,
                        None if offset else pattern,
                        offset,
                        pattern[offset : offset + shape.width],
                    )
                    for offset in offsets
                ]
        for shape, rows in rows_by_shape.items():
            item_hashes, item_ids, patterns, offsets, windows = zip(*rows)
            text = b"".join(windows)
            starts = shape.width * np.arange(len(rows))
            yield pa.record_batch(
                {
                    "item": np.array(item_hashes),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "pattern": pa.array(patterns, pa.binary()),
                    "offset": np.array(offsets),
                    "tiles": _matrix_to_list_array(
                        compute_tiles(text, starts, np.array(item_hashes), shape)
                    ),
                    "hashes": _matrix_to_list_array(
                        RandomWalks(shape, tolerance).hashes(text, starts)
                    ),
                }
            )


def _prefilter_batches(
    screen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    substring_type = pa.struct(
        {"start": pa.int64(), "shape": pa.int64(), "bytes": pa.binary()}
    )
    for batch in split_batches(batches):
        texts, substrings_by_row = [
            normalized(text) for text in batch["text"].to_pylist()
        ], defaultdict(list)
        for row, *substring_fields in WindowPrefilter(*screen.value).stretches(texts):
            substrings_by_row[row].append(tuple(substring_fields))
        if substrings_by_row:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(substrings_by_row)),
                    "digest": [
                        xxhash.xxh3_128_digest(texts[row]) for row in substrings_by_row
                    ],
                    "text": [texts[row] for row in substrings_by_row],
                    "stretches": pa.array(
                        substrings_by_row.values(), pa.list_(substring_type)
                    ),
                }
            )


def _walk(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every window of each substring with CGK random walks, and emit the distinct hashes per substring."""
    for chunk in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_SUBSTRING_BATCH_SIZE)
    ):
        for shape in map(WindowShape.of, chunk["shape"].unique().to_pylist()):
            shape_rows = chunk.filter(chunk["shape"].to_numpy() == shape.code)
            substrings = shape_rows["bytes"].to_pylist()
            offsets = lengths_to_offsets([len(substring) for substring in substrings])
            window_counts = np.diff(offsets) - shape.width + 1
            hashes = RandomWalks(shape, tolerance).hashes(
                b"".join(substrings), expand_spans(offsets[:-1], window_counts)
            )
            distinct_hashes = [
                np.unique(hashes[start:end])
                for start, end in pairwise(lengths_to_offsets(window_counts))
            ]
            substring_keys = np.repeat(
                shape_rows["stretch"].to_numpy(),
                [len(group) for group in distinct_hashes],
            )
            yield pa.record_batch(
                {"stretch": substring_keys, "hash": np.concatenate(distinct_hashes)}
            )


def _verify_candidates(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matches = []
        for row, (text, items) in enumerate(
            zip(batch["text"].to_pylist(), batch["items"].to_pylist())
        ):
            for item_id, pattern, starts in map(dict.values, items):
                max_edits = tolerance.edits(len(pattern))
                excerpts = _extract_excerpts(
                    text, starts, max_edits, MAX_RUN_LENGTH + len(pattern) + max_edits
                )
                if (
                    distance := _min_edit_distance(pattern, excerpts, max_edits)
                ) <= max_edits:
                    matches.append((row, item_id, distance, len(pattern)))
        if matches:
            row_indices, *columns = (
                pa.array(column, pa.int64()) for column in zip(*matches)
            )
            column_names = ["digest", "item_id", "edit_distance", "item_length"]
            yield pa.record_batch(
                [batch["digest"].take(row_indices), *columns], column_names
            )


def _extract_excerpts(
    text: bytes, starts: list[int], bytes_before: int, bytes_after: int
) -> set[bytes]:
    """Return the text around each start position, merging overlapping ranges. ``starts`` must be sorted."""
    ranges: list[list[int]] = []
    for start in starts:
        if ranges and start - bytes_before <= ranges[-1][1]:
            ranges[-1][1] = start + bytes_after
        else:
            ranges.append([max(start - bytes_before, 0), start + bytes_after])
    return {text[low:high] for low, high in ranges}


def _min_edit_distance(pattern: bytes, excerpts: set[bytes], max_edits: int) -> int:
    """Return the minimum ``substring_edit_distance`` over the excerpts.

    The result is exact up to ``max_edits``; beyond that it is only guaranteed to exceed ``max_edits``.
    """
    if any(pattern in excerpt for excerpt in excerpts):
        return 0
    # Pigeonhole filter: max_edits edits leave at least one of the max_edits + 1 segments intact.
    segment_bounds = pairwise(
        len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
    )
    segments = [pattern[start:end] for start, end in segment_bounds]
    candidates = (
        excerpt
        for excerpt in excerpts
        if any(segment in excerpt for segment in segments)
    )
    return min(
        (substring_edit_distance(pattern, excerpt) for excerpt in candidates),
        default=max_edits + 1,
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        matrix.reshape(-1), matrix.shape[1] * np.arange(len(matrix) + 1)
    )
