"""Deterministic row hashes that are independent of partitioning and row order."""

from collections.abc import Sequence


def row_hash_sql(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of the columns.

    ``xxhash64`` skips nulls, so null flags are hashed as well to distinguish (1, null) from (null, 1).
    """
    null_flags = ", ".join(f"{column} IS NULL" for column in columns)
    return f"xxhash64({seed}L, {', '.join(columns)}, {null_flags})"


def uniform(*values: str) -> str:
    """Return SQL for a deterministic pseudorandom number in the open interval (0, 1), seeded by the values."""
    return f"((shiftrightunsigned(xxhash64({', '.join(values)}), 12) + 0.5D) / {2**52})"
