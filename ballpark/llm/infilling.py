"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): split a text in three and move the middle to the end.

Split points fall between *units*, where a unit is a run of ASCII letters or any other single character. Units are never
materialized. The bytes are divided into fixed-size blocks, a Fenwick tree sums the units and code points that start in
each, and a tree descent finds the block containing a split point. Only that block is then scanned byte by byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import (
    flatten_texts,
    iter_text_slices,
    configure_arrow_batch_size,
)
from ballpark.llm.documents import seeded_uint32

PLAIN_FORMAT = "plain"

# Segment order for each FIM format.
_FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_OUTPUT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text")
_BLOCK_BYTES = 64
_UNITS, _CHARS = 0, 1


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use SPM order.

    ``prefix``, ``suffix`` and ``middle`` are the sentinel tokens that precede each segment.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise InvalidOptionsError("A percentage must lie between 0 and 100")
        tokens = self.sentinels().values()
        has_nested_token = any(a in b for a, b in permutations(tokens, 2))
        if has_nested_token or any(
            b.startswith(a[i:])
            for a, b in product(tokens, repeat=2)
            for i in range(1, len(a))
        ):
            raise InvalidOptionsError(
                "Sentinels must differ and must not be able to overlap, or texts cannot be restored"
            )

    def sentinels(self) -> dict[str, str]:
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}

    def restore(self, text: Column, fim_format: Column) -> Column:
        """Reconstruct the original text from the output of ``apply_fill_in_middle``."""
        restored = when(fim_format == PLAIN_FORMAT, text)
        for name, order in _FIM_FORMATS.items():
            first, second, third = (self.sentinels()[segment] for segment in order)
            before_third = substring_index(text, third, 1)
            extracted = (
                substr(substring_index(text, second, 1), lit(len(first) + 1)),
                substring_index(before_third, second, -1),
                substring_index(text, third, -1),
            )
            segments = dict(zip(order, extracted))
            restored = restored.when(
                fim_format == name,
                concat(segments["prefix"], segments["middle"], segments["suffix"]),
            )
        return restored


def apply_fill_in_middle(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM ``text`` for each row.

    ``form`` is ``psm``, ``spm`` or ``plain``; plain rows have null lengths and unchanged text. The format and both
    split points are derived deterministically from the seed and ``doc_id``. Equal split points give an empty middle.
    Columns in ``keep`` are passed through; a name that collides with an output column is rejected. No shuffle is needed.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain. Long texts are split as a
    whole, without chunking. Duplicate rows give duplicate results, a null ``doc_id`` is hashed as the empty string,
    other columns are dropped, and empty input gives empty output.
    """
    if conflicting_cols := [name for name in keep if name.lower() in _OUTPUT_COLUMNS]:
        raise InvalidOptionsError(
            f"The result has its own {', '.join(conflicting_cols)}; rename what is to be kept"
        )

    def compute_splits(texts, first_rand, second_rand):
        random_values = np.column_stack([first_rand.to_numpy(), second_rand.to_numpy()])
        results = [
            compute_split_lengths(texts[rows], random_values[rows])
            for rows in iter_text_slices(texts)
        ]
        columns = np.concatenate([np.empty((0, 3), np.int64), *results]).T
        return pa.StructArray.from_arrays(
            list(columns), ["n_units", "prefix_chars", "middle_chars"]
        )

    configure_arrow_batch_size(documents.sparkSession)
    text = col("text")
    sentinels = config.sentinels()
    first_rand, second_rand, fim_rand, format_rand = (
        seeded_uint32(config.seed, "doc_id", i) for i in range(4)
    )
    is_plain = reduce(
        or_,
        map(text.contains, sentinels.values()),
        (text == "") | (fim_rand % 100 >= config.percent),
    )
    fim_format = (
        when(is_plain, PLAIN_FORMAT)
        .when(format_rand % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    lengths = arrow_udf(
        compute_splits, "n_units long, prefix_chars long, middle_chars long"
    )(text, first_rand, second_rand)

    prefix_chars = col("cut.prefix_chars")
    middle_chars = col("cut.middle_chars")
    segments = {
        "prefix": substr(text, lit(1), prefix_chars),
        "middle": substr(text, prefix_chars + 1, middle_chars),
        "suffix": substr(text, prefix_chars + middle_chars + 1),
    }
    fim_text = when(col("form") == PLAIN_FORMAT, text)
    for name, order in _FIM_FORMATS.items():
        parts = (
            part
            for segment in order
            for part in (lit(sentinels[segment]), segments[segment])
        )
        fim_text = fim_text.when(col("form") == name, concat(*parts))
    is_fim = col("form") != PLAIN_FORMAT
    passthrough = struct(*(f"`{name}`" for name in keep))
    return (
        documents.select(
            "doc_id", expr("coalesce(text, '') AS text"), passthrough.alias("kept")
        )
        .select("*", fim_format.alias("form"), lengths.alias("cut"))
        .select(
            "doc_id",
            "cut.n_units",
            "form",
            when(is_fim, prefix_chars).alias("prefix_chars"),
            when(is_fim, middle_chars).alias("middle_chars"),
            fim_text.alias("text"),
            "kept.*",
        )
    )


def compute_split_lengths(texts: pa.Array, random_values: np.ndarray) -> np.ndarray:
    """Return each text's unit count and its prefix and middle lengths in code points.

    The two split points of a text are its ``random_values`` modulo (unit count + 1).
    """
    data, offsets = flatten_texts(texts)
    block_index = _TextBlockIndex(data, offsets)
    cumulative_counts = block_index.counts_before(offsets)
    unit_counts = np.diff(cumulative_counts[:, _UNITS])
    split_units = (
        np.sort(random_values % (unit_counts[:, None] + 1), axis=1)
        + cumulative_counts[:-1, [_UNITS]]
    )
    middle_start, middle_end = (
        block_index.chars_before_unit(split_units.reshape(-1)).reshape(-1, 2).T
    )
    return np.column_stack(
        [
            unit_counts,
            middle_start - cumulative_counts[:-1, _CHARS],
            middle_end - middle_start,
        ]
    )


class FenwickTree:
    """Prefix sums over the columns of ``counts`` (Fenwick, 1994), with vectorized queries.

    Node i holds the sum of the lowbit(i) rows ending at row i, where lowbit(i) is the value of i's lowest set bit.
    """

    def __init__(self, counts: np.ndarray):
        self._nodes = np.zeros((len(counts) + 1, counts.shape[1]), np.int64)
        self._nodes[1:] = counts
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def totals(self, row_counts: np.ndarray) -> np.ndarray:
        """Return the column sums of the first n rows for each n in ``row_counts``."""
        sums = np.zeros((len(row_counts), self._nodes.shape[1]), np.int64)
        while row_counts.any():
            sums += self._nodes[row_counts]
            row_counts = row_counts & (row_counts - 1)
        return sums

    def descend(self, column: int, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest prefix whose ``column`` sum is within each limit, using binary lifting.

        Returns the row count and column sums of each prefix.
        """
        row_counts = np.zeros(len(limits), np.int64)
        sums = np.zeros((len(limits), self._nodes.shape[1]), np.int64)
        for step in reversed(self._steps):
            candidate_sums = sums + self._nodes.take(
                row_counts + step, axis=0, mode="clip"
            )
            can_advance = (row_counts + step < len(self._nodes)) & (
                candidate_sums[:, column] <= limits
            )
            row_counts[can_advance] += step
            sums[can_advance] = candidate_sums[can_advance]
        return row_counts, sums


class _TextBlockIndex:
    """Index of unit and code point starts: a 64-bit mask of each per block, plus a Fenwick tree of their counts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        is_start = np.zeros((2, (len(data) // _BLOCK_BYTES + 1) * _BLOCK_BYTES), bool)
        is_start[:, : len(data)] = data & 0xC0 != 0x80
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_start[_UNITS, 1 : len(data)] &= ~(is_letter[1:] & is_letter[:-1])
        # Start a unit at every text boundary, so words never span texts and a split can fall at the last text's end.
        is_start[_UNITS, offsets] = True
        self._masks = np.packbits(is_start, axis=1, bitorder="little").view("<u8").T
        self._tree = FenwickTree(np.bitwise_count(self._masks))
        self._below = (
            np.uint64(1) << np.arange(_BLOCK_BYTES, dtype=np.uint64)
        ) - np.uint64(1)

    def counts_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte position."""
        block, offset = np.divmod(positions, _BLOCK_BYTES)
        return self._tree.totals(block) + np.bitwise_count(
            self._masks[block] & self._below[offset, None]
        )

    def chars_before_unit(self, unit_indices: np.ndarray) -> np.ndarray:
        """Count the code points before each zero-based unit index."""
        block, prefix_sums = self._tree.descend(_UNITS, unit_indices)
        units_before_byte = np.bitwise_count(
            self._masks[block, _UNITS, None] & self._below
        )
        offset = (
            units_before_byte <= (unit_indices - prefix_sums[:, _UNITS])[:, None]
        ).sum(axis=1) - 1
        return prefix_sums[:, _CHARS] + np.bitwise_count(
            self._masks[block, _CHARS] & self._below[offset]
        )
