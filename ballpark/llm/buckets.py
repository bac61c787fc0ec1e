"""Partition locality-sensitive hashing (LSH) buckets into bounded work units without materializing candidate pairs.

A bucket's *leader* is its smallest id, and all buckets with the same leader form a *neighborhood*. Similar items
share many buckets but few leaders, which keeps replication low. Each neighborhood is split into *blocks* of bounded
weight, and a task compares one *tile* at a time: a block paired with itself or with another block.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.llm.arrays import iter_sorted_groups
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import checkpoint

_TILE_KEY_COLUMNS = ("leader", "low", "high")
_TILES_PER_BATCH = 64


def explode_bucket_keys(items_df: DataFrame) -> DataFrame:
    """Explode ``keys`` (one per hash table) into rows of ``id``, ``weight``, ``table`` and ``key``."""
    return items_df.selectExpr("id", "weight", "posexplode(keys) AS (table, key)")


def build_neighborhoods(
    entries_df: DataFrame, block_weight: int
) -> tuple[DataFrame, bool]:
    """Group the output of ``explode_bucket_keys`` by bucket leader.

    Returns one row per member: ``leader``, ``id``, ``weight``, the hash ``tables`` in which it has that leader, and
    the neighborhood's number of ``blocks``. Also returns whether any neighborhood is oversized (has multiple blocks).
    """
    leaders_df = (
        entries_df.groupBy("key")
        .agg(expr("min(id) AS leader"), expr("max(id) AS last"))
        .filter("leader < last")
        .drop("last")
    )
    members_df = checkpoint(
        Lookup.of(leaders_df)
        .join_to_few(entries_df, ["key"])
        .groupBy("leader", "id")
        .agg(expr("max(weight) AS weight"), expr("collect_set(table) AS tables"))
    )
    oversized_lookup = Lookup.of(
        members_df.groupBy("leader")
        .agg(expr(f"int(ceil(sum(weight) / {block_weight})) AS blocks"))
        .filter("blocks > 1")
    )
    if not oversized_lookup.measures["rows"]:
        return members_df.selectExpr("*", "1 AS blocks"), False
    return (
        oversized_lookup.join_to(members_df, ["leader"], "left").fillna({"blocks": 1}),
        True,
    )


def build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per block, including the leader in each. This covers all pairs of a single-block neighborhood."""
    block_expr = "explode(IF(id = leader, sequence(0, blocks - 1), array(pmod(hash(id), blocks)))) AS low"
    return members_df.selectExpr("*", block_expr).selectExpr(
        "*", "low AS high", "true AS is_low", "true AS is_high"
    )


def compute_cluster_block_counts(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Find each neighborhood's largest cluster by weight, and count the blocks needed inside and outside it.

    The ``clan`` column identifies a cluster, whose members need not be compared with each other. It is null for
    unclustered members. Neighborhoods with no members outside their largest cluster are omitted.
    """
    largest_cluster_expr = "max(IF(clan IS NULL, NULL, struct(weight, clan)))"
    return (
        members_df.groupBy("leader", "clan")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("leader")
        .agg(expr("sum(weight) AS total"), expr(f"{largest_cluster_expr} AS main"))
        .selectExpr(
            "leader",
            "main.clan AS main_clan",
            f"int(ceil(coalesce(main.weight, 0) / {block_weight})) AS inner_blocks",
            f"int(ceil((total - coalesce(main.weight, 0)) / {block_weight})) AS outer_blocks",
        )
        .filter("outer_blocks > 0")
    )


def build_cross_cluster_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover each pair in a neighborhood once, skipping pairs within its largest cluster (``clan``).

    The cost of a large near-duplicate cluster is therefore proportional to its size times the number of outer blocks.
    """
    # Outer blocks (members outside the largest cluster) are numbered first, so every tile's low block is an outer one.
    block_expr = "IF(clan = main_clan, outer_blocks + pmod(hash(id), inner_blocks), pmod(hash(id), outer_blocks)) AS block"
    partner_expr = "explode(sequence(0, outer_blocks + IF(block < outer_blocks, inner_blocks, 0) - 1)) AS partner"
    return (
        Lookup.of(compute_cluster_block_counts(members_df, block_weight))
        .join_to(members_df, ["leader"])
        .selectExpr("*", block_expr)
        .selectExpr("*", partner_expr)
        .selectExpr(
            *members_df.columns,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block <= partner AS is_low",
            "block >= partner AS is_high",
        )
    )


def compare_tiles(
    tiles_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to each tile's rows, sorted by ``id``. A pair is one ``is_low`` and one ``is_high`` row."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(
            len, map(compare_fn, iter_sorted_groups(batches, _TILE_KEY_COLUMNS))
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return (
        tiles_df.repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "id")
        .mapInArrow(compare_partition, schema)
    )
