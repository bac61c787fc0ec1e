"""Exact prefix filtering to prune pairs that are similar but below the threshold, such as pages sharing a template.

With all shingles in one global order, rarest first, the overlap of two sets cannot exceed the length of either set's
suffix starting at their first shared shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). A set therefore only needs to be looked up by its *prefix* shingles: those whose suffix is long enough to reach
the threshold against the smallest set with the same shingle as a candidate. Template shingles are frequent and sort
last, so they are rarely part of a prefix.

There are two implementations: Spark for candidate groups of any size, and NumPy for the sets within a single task.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.llm.arrays import lengths_to_offsets, offsets_to_row_indices, expand_spans
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import Stage


def select_prefix_shingles(
    sets_df: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Return the prefix shingles of each set as rows of ``id``, ``size`` and ``shingle``.

    The input has columns ``id``, ``digest``, ``clan`` and ``shingles``. Any two sets with different ``clan`` values
    whose Jaccard similarity reaches the threshold share at least one of the returned shingles.
    """
    numerator, denominator = threshold.as_integer_ratio()
    exploded_df = sets_df.selectExpr(
        "id", "digest", "clan", "bigint(size(shingles)) AS size", "shingles"
    ).selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
    suffix_length_expr = "row_number() OVER (PARTITION BY id, digest ORDER BY count DESC, shingle) AS left"
    candidates_df = stage(
        Lookup.of(exploded_df.groupBy("shingle").count().filter("count > 1"))
        .join_to_few(exploded_df, ["shingle"])
        .selectExpr("id", "clan", "size", "shingle", suffix_length_expr)
        .filter(f"{denominator}L * left >= {numerator} * size")
    )
    shared_shingles_df = (
        candidates_df.groupBy("shingle")
        .agg(
            expr("min(size) AS smallest"), expr("min(clan) < max(clan) AS is_contested")
        )
        .filter("is_contested")
    )
    return stage(
        Lookup.of(shared_shingles_df)
        .join_to(candidates_df, ["shingle"])
        .filter(f"{denominator + numerator}L * left >= {numerator} * (size + smallest)")
        .select("id", "size", "shingle")
    )


class PrefixIndex:
    """Inverted index of prefix shingles, built from a flat array of small integer shingle ids and the set sizes."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        (numerator, denominator), offsets = (
            threshold.as_integer_ratio(),
            lengths_to_offsets(sizes),
        )
        frequency_ranks = np.bincount(shingles).argsort(kind="stable").argsort()
        rows = offsets_to_row_indices(offsets)
        ranks = np.sort(rows << 32 | frequency_ranks[shingles]) & 0xFFFFFFFF
        suffix_lengths = offsets[rows + 1] - np.arange(len(rows))

        candidates = np.flatnonzero(
            denominator * suffix_lengths >= numerator * sizes[rows]
        )
        rows = rows[candidates]
        ranks = ranks[candidates]
        suffix_lengths = suffix_lengths[candidates]
        min_sizes = np.full(len(frequency_ranks), sizes.max())
        np.minimum.at(min_sizes, ranks, sizes[rows])
        in_prefix = (denominator + numerator) * suffix_lengths >= numerator * (
            sizes[rows] + min_sizes[ranks]
        )
        rows = rows[in_prefix]
        self._ranks = ranks[in_prefix]

        self._row_bounds = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
        self._holders = rows[np.argsort(self._ranks)]
        self._holder_bounds = lengths_to_offsets(np.bincount(self._ranks))

    def partners(self, row: int) -> np.ndarray:
        """Return a boolean mask of the sets that share a prefix shingle with the set at ``row``."""
        prefix_ranks = self._ranks[self._row_bounds[row] : self._row_bounds[row + 1]]
        starts = self._holder_bounds[prefix_ranks]
        mask = np.zeros(len(self._row_bounds) - 1, bool)
        mask[
            self._holders[
                expand_spans(starts, self._holder_bounds[prefix_ranks + 1] - starts)
            ]
        ] = True
        return mask
