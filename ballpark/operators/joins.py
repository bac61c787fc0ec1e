"""Join strategies for skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ballpark.sources.scratch import checkpoint_with_metrics

HOT_KEY_SAMPLE_SETTING = "spark.ballpark.hotKeySample"

_DEFAULT_SAMPLE = "0.01"
_MIN_SAMPLED_ROWS = 10
_SLICES_PER_TASK = 4
_KEYS_PER_FILTER_WORD = 5
_MAX_FILTER_WORDS = 1 << 22


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, salting the ``hot_keys`` of ``facts`` to reduce skew.

    Only the ``lookup_df`` rows with a hot key are replicated. Hot keys affect partitioning only: the result
    is the same whether or not ``find_hot_keys`` detected a key.
    """
    if hot_keys is None:
        return null_safe_join(facts, lookup_df.hint("merge"), keys, how)

    # Hashing the partition ID spreads duplicate rows across salts and, unlike a random number, is stable on retry.
    salt_expr = f"IF(_salts IS NULL, 0, pmod(hash(spark_partition_id(), {', '.join(facts.columns)}), _salts)) AS _salt"
    all_salts_expr = "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    salted_df = null_safe_join(facts, broadcast(hot_keys), keys, "left").selectExpr(
        *facts.columns, salt_expr
    )
    replicated_df = null_safe_join(
        lookup_df, broadcast(hot_keys), keys, "left"
    ).selectExpr(*lookup_df.columns, all_salts_expr)
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], on_both_sides: bool = False
) -> DataFrame | None:
    """Sample ``df`` to find keys that exceed one slice of the estimated join cost. Return None if there are none.

    The total cost is split into four slices per shuffle partition, which bounds the number of hot keys. ``_salts``
    is the number of slices a key needs. With ``on_both_sides``, a key's cost is quadratic in its row count.
    """
    conf = df.sparkSession.conf
    fraction = float(conf.get(HOT_KEY_SAMPLE_SETTING, _DEFAULT_SAMPLE))
    cost_expr = f"count * (1 + (count - 1) / {fraction}D)" if on_both_sides else "count"
    key_counts, metrics = checkpoint_with_metrics(
        df.selectExpr(*keys).sample(fraction, seed=0).groupBy(*keys).count(),
        total=f"coalesce(sum({cost_expr}), 0)",
        most=f"coalesce(max(IF(count >= {_MIN_SAMPLED_ROWS}, {cost_expr}, 0)), 0)",
    )
    slice_cost = metrics["total"] / (
        _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    )
    if metrics["most"] <= slice_cost:
        return None
    num_salts_expr = f"int(ceil({cost_expr} / {slice_cost}D)) AS _salts"
    return (
        key_counts.filter(f"count >= {_MIN_SAMPLED_ROWS}")
        .selectExpr(*keys, num_salts_expr)
        .filter("_salts > 1")
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size metrics, for joining to a larger table whose keys may be skewed."""

    table: DataFrame
    measures: dict

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> Lookup:
        """Checkpoint a DataFrame with a flat schema, collecting its size and any additional SQL ``aggregates``."""
        length_exprs = (
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        )
        row_bytes = " + ".join([f"{8 * len(df.columns) + 8}L", *length_exprs])
        return cls(
            *checkpoint_with_metrics(
                df,
                rows="count(*)",
                bytes=f"coalesce(sum({row_bytes}), 0)",
                **aggregates,
            )
        )

    def narrowed(self, *expressions: str) -> Lookup:
        """Project to fewer columns, keeping the measured size as an upper bound."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Null-safe join ``facts`` to this table, using a broadcast join if it is small enough, else a salted join.

        If ``facts`` is expensive to compute, pass a cheaper DataFrame as ``keys_from`` to sample for hot keys.
        """
        if self.fits_broadcast():
            return null_safe_join(facts, broadcast(self.table), keys, how)
        return salted_join(
            facts,
            self.table,
            keys,
            how,
            find_hot_keys(facts if keys_from is None else keys_from, keys),
        )

    def screen(
        self, facts: DataFrame, keys: Sequence[str], flag_column: str
    ) -> DataFrame:
        """Add ``flag_column`` to ``facts`` without shuffling it: true if the row's key may be in this table.

        Uses a blocked Bloom filter with all bits of a key in one word. The filter is broadcast, so its size is capped;
        beyond tens of millions of keys the false positive rate rises. Key types must match on both sides.
        """
        num_words = min(
            self.measures["rows"] // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS
        )
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = f"pmod(shiftright({key_hash}, 24), {num_words}) AS _word"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        bloom_filter = self.table.groupBy(expr(word_index)).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        return (
            facts.selectExpr("*", word_index)
            .join(broadcast(bloom_filter), "_word", "left")
            .withColumn(flag_column, expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"))
            .drop("_word", "_bits")
        )

    def join_to_few(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like ``join_to``, for selective joins: a Bloom filter keeps most unmatched ``facts`` out of the shuffle.

        A ``left`` or ``anti`` join retains the unmatched rows, which requires a second scan of ``facts``.
        """
        if self.fits_broadcast():
            return self.join_to(facts, keys, how)
        flagged_df = self.screen(facts, keys, "_possible")
        joined_df = self.join_to(
            flagged_df.filter("_possible").drop("_possible"), keys, how
        )
        if how in ("left", "anti"):
            return joined_df.unionByName(
                flagged_df.filter("NOT _possible").drop("_possible"),
                allowMissingColumns=True,
            )
        return joined_df

    def fits_broadcast(self) -> bool:
        return self.measures["bytes"] <= get_broadcast_threshold(
            self.table.sparkSession
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
