"""A q-gram prefilter that discards nearly all corpus windows, so only candidates need the CGK embedding.

Each benchmark item's window is split into *tiles*: non-overlapping q-grams of a few bytes. An edit changes at most
one tile and shifts the others by at most one byte (Ukkonen, 1992). Each occurrence of a tile in a text therefore
votes for the implied start of its window, and a window can match only if enough votes fall close together. Votes are
grouped by window shape and by one of 64 item hash buckets (*lots*), which keeps the filter selective on large
benchmarks.

A tile is packed into one integer: a 36-bit hash, then the window shape, the item's bucket and its index in the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ballpark.llm.arrays import lengths_to_offsets, expand_spans
from ballpark.llm.cgk import EDIT_BITS, WindowShape

MAX_RUN_LENGTH = 64

_HASH_BITS = 36
_SHAPE_BITS = 15
_LOT_BITS = 6
_PLACE_BITS = 6
_TAG_BITS = _SHAPE_BITS + _LOT_BITS + _PLACE_BITS
_START_BITS = 42
_CHUNK_SIZE = 1 << 16
# Must exceed the window width plus twice the allowed edits.
_MARGIN = 512
# This byte never occurs in UTF-8, so no tile can match across a text boundary.
_TEXT_SEPARATOR = b"\xff"


def choose_tile_size(shape: WindowShape) -> int:
    """Choose a long tile size that leaves two tiles intact after edits, or else the longest that leaves one."""
    choices = [(12, 2), (8, 2), (12, 1), (10, 1), (8, 1), (4, 1), (2, 1), (1, 1)]
    return next(
        size
        for size, min_intact in choices
        if shape.width // size - shape.edits >= min_intact
    )


def compute_tiles(
    text: bytes, starts: np.ndarray, item_hashes: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return packed tiles with one row per window and one column per tile, given each window's item hash."""
    tile_size = choose_tile_size(shape)
    indices = np.arange(shape.width // tile_size)
    tags = shape.code << _LOT_BITS | item_hashes[:, None] % (1 << _LOT_BITS)
    return (
        _rolling_hashes(text, tile_size)[starts[:, None] + tile_size * indices]
        << _TAG_BITS
        | tags << _PLACE_BITS
        | indices
    )


class WindowPrefilter(NamedTuple):
    """An index of sorted ``tiles``, their distinct ``sizes``, and a bitmap of their ``known`` hash prefixes."""

    tiles: np.ndarray
    sizes: list[int]
    known: np.ndarray

    @classmethod
    def of(cls, tiles: np.ndarray) -> WindowPrefilter:
        prefix_bits = min(len(tiles).bit_length() + 7, 26)
        bitmap = np.zeros(1 << prefix_bits, bool)
        bitmap[tiles >> _TAG_BITS + _HASH_BITS - prefix_bits] = True
        shapes = np.flatnonzero(
            np.bincount((tiles >> _LOT_BITS + _PLACE_BITS) % (1 << _SHAPE_BITS))
        )
        return cls(
            np.sort(tiles),
            sorted(
                {choose_tile_size(WindowShape.of(code)) for code in shapes.tolist()}
            ),
            bitmap,
        )

    def stretches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield (text index, start offset, shape code, bytes) for each run of consecutive candidate windows."""
        joined = _TEXT_SEPARATOR.join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        for chunk_start in range(0, len(joined), _CHUNK_SIZE):
            for tile_size in self.sizes:
                windows = self._windows(joined, offsets, chunk_start, tile_size)
                run_indices = np.flatnonzero(np.diff(windows, prepend=0) != 1)
                shapes, starts = np.divmod(windows[run_indices], 1 << _START_BITS)
                rows = np.searchsorted(offsets, starts, side="right") - 1
                runs = np.column_stack(
                    [
                        rows,
                        starts - offsets[rows],
                        shapes,
                        np.diff(run_indices, append=len(windows)),
                    ]
                )
                for row, run_start, shape, count in runs.tolist():
                    for start in range(run_start, run_start + count, MAX_RUN_LENGTH):
                        length = (
                            min(run_start + count - start, MAX_RUN_LENGTH)
                            + WindowShape.of(shape).width
                            - 1
                        )
                        yield row, start, shape, texts[row][
                            start : start + length
                        ].ljust(length, b"\0")

    def _windows(
        self, joined: bytes, offsets: np.ndarray, chunk_start: int, tile_size: int
    ) -> np.ndarray:
        """Return the sorted windows with enough votes for one chunk and tile size, packed as (shape, start)."""
        positions, tiles = self._sightings(
            joined,
            max(chunk_start - _MARGIN, 0),
            chunk_start + _CHUNK_SIZE + _MARGIN,
            tile_size,
        )
        if not len(positions):
            return positions
        tags, tile_indices = np.divmod(tiles % (1 << _TAG_BITS), 1 << _PLACE_BITS)
        starts, rows = (
            positions - tile_size * tile_indices,
            np.searchsorted(offsets, positions, side="right") - 1,
        )
        vote_keys = (tags << _START_BITS) + 2 * _MARGIN * (rows + 1) + starts
        vote_keys, first_indices, votes = np.unique(
            vote_keys, return_index=True, return_counts=True
        )
        starts, rows, shapes = (
            starts[first_indices],
            rows[first_indices],
            tags[first_indices] >> _LOT_BITS,
        )
        widths, edits = np.divmod(shapes, 1 << EDIT_BITS)

        cumulative_votes = lengths_to_offsets(votes)
        threshold_indices = np.searchsorted(
            cumulative_votes[1:], cumulative_votes[:-1] + widths // tile_size - edits
        )
        spread = (
            np.append(vote_keys, np.iinfo(np.int64).max)[threshold_indices] - vote_keys
        )
        is_candidate = (spread <= edits) & (
            np.maximum(starts, 0) // _CHUNK_SIZE == chunk_start // _CHUNK_SIZE
        )
        # If all tiles vote for the same start, no edit has shifted the window.
        max_shift = np.where(votes < widths // tile_size, edits, 0)
        min_starts, max_starts = (
            np.clip(start, offsets[rows], offsets[rows + 1] - 2)[is_candidate]
            for start in (
                starts + spread * is_candidate - max_shift,
                starts + max_shift,
            )
        )
        return np.unique(
            expand_spans(
                shapes[is_candidate] << _START_BITS | min_starts,
                max_starts - min_starts + 1,
            )
        )

    def _sightings(
        self, joined: bytes, start: int, end: int, tile_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and tile of every hash match in ``joined[start:end]``, as parallel arrays."""
        hashes = _rolling_hashes(joined[start:end], tile_size)
        positions = np.flatnonzero(
            self.known.take(hashes >> _HASH_BITS + 1 - len(self.known).bit_length())
        )
        lower_bounds = hashes[positions] << _TAG_BITS
        first_indices = np.searchsorted(self.tiles, lower_bounds)
        counts = (
            np.searchsorted(
                self.tiles, lower_bounds | (1 << _TAG_BITS) - 1, side="right"
            )
            - first_indices
        )
        return (
            start + np.repeat(positions, counts),
            self.tiles[expand_spans(first_indices, counts)],
        )


def _rolling_hashes(text: bytes, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position. ``size`` must be at most 16."""
    words = np.ndarray(len(text) + 8, "<u8", text + 16 * _TEXT_SEPARATOR, strides=(1,))
    if size > 8:
        hashes = words[:-8] * np.uint64(0xBF58476D1CE4E5B9)
        hashes += words[size - 8 :][: len(text)]
    else:
        hashes = words[:-8] | np.uint64(2**64 - 256**size)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes >>= np.uint64(64 - _HASH_BITS)
    return hashes.view(np.int64)
