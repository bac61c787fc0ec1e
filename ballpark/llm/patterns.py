"""Build a sequence packing plan from a length histogram using non-negative least squares.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. Time and memory depend only on
the sequence capacity, not on the number of chunks, so the plan is computed on the driver.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

# Fraction of the fitted counts applied in each round. The next round corrects the rounding error.
_SHARES = (0.7, 0.7, 0.7, 0.7, 1.0, 1.0)
_DESCENT_STEPS = 300

# A slot holds ``repeat`` chunks of one ``length``, starting at ``offset``, in each of a range of consecutive sequences.
SLOT_DTYPE = np.dtype(
    [
        ("length", "i4"),
        ("first_sequence", "i8"),
        ("sequences", "i8"),
        ("offset", "i4"),
        ("repeat", "i4"),
    ]
)


def plan_slots(histogram: np.ndarray) -> np.ndarray:
    """Return ``SLOT_DTYPE`` records, sorted by length, that give every chunk exactly one position.

    ``histogram[n]`` is the number of chunks of length n, and its last index is the capacity. The number of slots is at
    most ``capacity**2 / 4``, plus a few for each length.

    Later fits can consume the short chunks needed to fill gaps when packing the remainder. The remainder is therefore
    packed after every fit, and the plan with the fewest sequences is kept.
    """
    lower_bound = -(-int(histogram @ np.arange(len(histogram))) // (len(histogram) - 1))
    best = None
    for counts, remaining in _iter_pattern_fits(histogram):
        slots = np.fromiter(
            chain(
                _iter_pattern_slots(counts),
                _pack_best_fit_decreasing(remaining, counts.total()),
            ),
            SLOT_DTYPE,
        )
        if best is None or _count_sequences(slots) < _count_sequences(best):
            best = slots
        if _count_sequences(best) == lower_bound:
            break
    return best[np.argsort(best["length"], kind="stable")]


def _iter_pattern_fits(histogram: np.ndarray) -> Iterator[tuple[Counter, list[int]]]:
    """Fit the unassigned chunks in rounds, yielding cumulative pattern counts and the remaining histogram each time."""
    remaining = histogram.tolist()
    pattern_counts = Counter()
    for fraction in _SHARES:
        patterns = enumerate_full_patterns(np.array(remaining))
        # Round the cumulative sum to preserve the total of many small counts that would each round to zero.
        fitted = fraction * fit_repeat_counts(patterns, np.array(remaining))
        repeats = np.diff(np.rint(np.cumsum(fitted)), prepend=0).astype(np.int64)
        for pattern, target in zip(
            zip(*patterns[:, repeats > 0].tolist()), repeats[repeats > 0].tolist()
        ):
            if n_sequences := min(
                target,
                *(
                    remaining[length] // pattern.count(length)
                    for length in pattern
                    if length
                ),
            ):
                pattern_counts[pattern] += n_sequences
                for length in filter(None, pattern):
                    remaining[length] -= n_sequences
        yield pattern_counts, remaining
        if not patterns.size:
            return


def _count_sequences(slots: np.ndarray) -> int:
    return int((slots["first_sequence"] + slots["sequences"]).max(initial=0))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per way to fill a sequence exactly with up to three available lengths; 0 means no chunk."""
    capacity = len(histogram) - 1
    available = np.concatenate([[2], histogram[1:]])
    lengths = np.flatnonzero(available)
    columns = [np.empty((3, 0), np.intp)]
    for longest in lengths[3 * lengths >= capacity][::-1]:
        middle = lengths[
            (2 * lengths >= capacity - longest)
            & (lengths <= min(longest, capacity - longest))
        ]
        candidates = np.stack(
            [np.full_like(middle, longest), middle, capacity - longest - middle]
        )
        required = (candidates[:, None] == candidates).sum(axis=0)
        columns.append(candidates[:, (available[candidates] >= required).all(axis=0)])
    return np.ascontiguousarray(np.concatenate(columns, axis=1))


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _DESCENT_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by weighted least squares.

    Residuals are measured in tokens, since leftover short chunks are easy to place and long ones are not. The matrix
    has three entries per column, which suits accelerated projected gradient descent (Beck and Teboulle, 2009).
    """
    weights = np.arange(len(histogram)) ** 2.0

    def count_by_length(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )

    def sum_by_pattern(values: np.ndarray) -> np.ndarray:
        return sum(values[lengths] for lengths in patterns)

    # The initial estimate splits each length's count evenly across its patterns. It also scales the step sizes.
    even_split = histogram / np.maximum(count_by_length(np.ones(patterns.shape[1])), 1)
    repeats = lookahead = even_split[patterns[0]]
    step_size = repeats / sum_by_pattern(weights * count_by_length(repeats))
    for iteration in range(steps):
        updated = np.maximum(
            lookahead
            - step_size
            * sum_by_pattern(weights * (count_by_length(lookahead) - histogram)),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _iter_pattern_slots(pattern_counts: Counter) -> Iterator[tuple]:
    first_sequence = 0
    for pattern, n_sequences in pattern_counts.items():
        offset = 0
        for length in filter(None, pattern):
            yield length, first_sequence, n_sequences, offset, 1
            offset += length
        first_sequence += n_sequences


def _pack_best_fit_decreasing(
    histogram: list[int], first_sequence: int
) -> Iterator[tuple]:
    """Yield slots using best-fit decreasing. Sequences with identical contents are filled together as one run."""
    capacity = len(histogram) - 1
    runs = [(capacity, first_sequence, sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, run_start, run_size = runs.pop(bisect_left(runs, (length,)))
            repeat = min(free_space // length, remaining)
            n_sequences = min(run_size, remaining // repeat)
            yield length, run_start, n_sequences, capacity - free_space, repeat
            remaining -= n_sequences * repeat
            insort(runs, (free_space - repeat * length, run_start, n_sequences))
            if n_sequences < run_size:
                insort(
                    runs, (free_space, run_start + n_sequences, run_size - n_sequences)
                )
