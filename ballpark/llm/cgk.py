"""Locality-sensitive hashing of text windows for edit distance, using bit sampling of the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step emits the byte at
the pointer, and a random bit determined by the step and the byte decides whether the pointer advances. Two walks
resynchronize soon after an edit, so a small edit distance maps to a small Hamming distance. Each repetition hashes a
few sampled steps of one such walk.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import splitmix64

EDIT_BITS = 6

_WINDOW_WIDTHS = (1, 2, 4, 8, 12, 16, 20, 24, 32, 40, *range(48, 400, 12))
_MAX_PASSAGE_LENGTH = 400
_WALK_BATCH_SIZE = 1 << 16


class WindowShape(NamedTuple):
    """A window's width in bytes and its maximum number of edits. Only windows of the same shape are compared."""

    width: int
    edits: int

    @classmethod
    def of(cls, code: int) -> WindowShape:
        return cls(*divmod(code, 1 << EDIT_BITS))

    @property
    def code(self) -> int:
        return self.width << EDIT_BITS | self.edits


@dataclass(frozen=True)
class EditTolerance:
    """Fuzzy matching settings: an item matches with up to ``edit_rate`` edits per byte of its normalized text.

    ``recall`` is the probability of detecting a match at that limit. It is higher with fewer edits, and 1 for an exact
    match. Increasing ``sampled_steps`` per hash means fewer exact checks but more repetitions.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    sampled_steps: int = 6

    def __post_init__(self):
        if not (
            0 <= self.edit_rate <= 0.08
            and 0 < self.recall < 1
            and 1 <= self.sampled_steps <= 8
        ):
            raise InvalidOptionsError(
                "Give an edit rate of 0 to 0.08, a recall between 0 and 1, and 1 to 8 sampled steps"
            )

    def edits(self, length: int) -> int:
        return int(self.edit_rate * length)

    def windows(self, length: int) -> tuple[WindowShape, list[int]]:
        """Return the shape and offsets of an item's windows, using the largest predefined width that fits.

        Long items get one window per passage. At least one passage has no more than its share of the edits.
        """
        num_passages = math.ceil(length / _MAX_PASSAGE_LENGTH)
        width = max(
            width for width in _WINDOW_WIDTHS if width <= length // num_passages
        )
        return WindowShape(width, self.edits(length) // num_passages), [
            length * i // num_passages for i in range(num_passages)
        ]

    def repetitions(self, shape: WindowShape) -> int:
        """Return the number of walks needed to reach the target recall.

        After an edit, the distance between the two pointers is a lazy random walk. The hashes still match if it returns
        to zero before the next sampled step. That probability is given by the first-passage generating function.
        """
        if not shape.edits:
            return 1
        p_unsampled = 1 - self.sampled_steps / (2 * shape.width)
        p_match_indel = (2 - p_unsampled - 2 * math.sqrt(1 - p_unsampled)) / p_unsampled
        p_match_substitution = (
            p_unsampled**2 * (1 + 2 * p_match_indel / (2 - p_match_indel)) / 3
        )
        return math.ceil(
            math.log1p(-self.recall)
            / math.log1p(-(min(p_match_indel, p_match_substitution) ** shape.edits))
        )


class RandomWalks:
    """The CGK walks for one window shape, seeded deterministically so that they are identical in every task."""

    def __init__(self, shape: WindowShape, tolerance: EditTolerance):
        self.count = tolerance.repetitions(shape)
        self._shape = shape
        rng = np.random.default_rng(shape.code)
        num_steps = 2 * shape.width
        # Each step's random bit is the top bit of a * byte + b, which is pairwise independent across byte values.
        self._coins = rng.integers(0, 256, (num_steps, 2, self.count, 1), np.uint8)
        num_samples = tolerance.sampled_steps if shape.edits else num_steps
        self._sampling = list(
            map(
                np.flatnonzero,
                rng.random((num_steps, self.count)).argsort(axis=0) < num_samples,
            )
        )

    def hashes(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per text window and one column per walk."""
        data = np.frombuffer(text + bytes(2 * self._shape.width), np.uint8)
        chunks = np.array_split(
            starts, len(starts) * self.count // _WALK_BATCH_SIZE + 1
        )
        return np.concatenate([self._walk(data, chunk).T for chunk in chunks]).view(
            np.int64
        )

    def _walk(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Run all walks (rows) over all windows (columns) at once. A walk emits zeros past the end of its window."""
        pointers = np.tile(starts, (self.count, 1))
        ends = starts + self._shape.width
        seeds = splitmix64(
            np.arange(self.count, dtype=np.uint64) | np.uint64(self._shape.code << 32)
        )
        hashes = np.repeat(seeds[:, None], len(starts), axis=1)
        for (multiplier, addend), sampled_walks in zip(self._coins, self._sampling):
            values = data.take(pointers)
            if len(sampled_walks):
                hashes[sampled_walks] = hashes[sampled_walks] * np.uint64(257) + values[
                    sampled_walks
                ] * (pointers[sampled_walks] < ends)
            values *= multiplier
            values += addend
            pointers += values >> 7
        return hashes
