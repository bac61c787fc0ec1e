"""Helpers for deterministic per-document random numbers and for filtering document tables with arbitrary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    sha2,
    struct,
    substring,
)

from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key


def seeded_uint32(seed: int, key_col: str, word_index: int = 0) -> Column:
    """Return one of the eight unsigned 32-bit words of the SHA-256 of ``<seed>:<key>``.

    The key is read from ``key_col``. A null key is treated as an empty string.
    """
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col(key_col).cast("string"), lit(""))), 256
    )
    return conv(substring(digest, 8 * word_index + 1, 8), 16, 10).cast("long")


def drop_documents_by_id(
    documents: DataFrame, ids_to_drop: DataFrame, one_row_per_id: bool = False
) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_to_drop``, unchanged. Rows with a null id are kept.

    Only candidates for removal are shuffled. The input columns are packed into a struct to avoid name collisions.
    """
    rows = documents.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    drop_flags = ids_to_drop.selectExpr("bigint(doc_id) AS id", "true AS goes")
    if one_row_per_id:
        duplicate_ids = rows.groupBy("id").count().filter("count > 1")
        drop_flags = drop_flags.unionByName(
            duplicate_ids.selectExpr("id", "false AS goes")
        )
    drop_flags = Lookup.of(
        drop_flags.filter("id IS NOT NULL").groupBy("id").agg(expr("max(goes) AS goes"))
    )

    flagged_rows = drop_flags.screen(rows, ["id"], "listed")
    is_candidate = "listed AND id IS NOT NULL"
    retained_candidates = flagged_rows.filter(is_candidate).join(
        drop_flags.table.filter("goes"), "id", "left_anti"
    )
    if one_row_per_id:
        retained_candidates = first_per_key(
            retained_candidates, ["id"], ["string(row)"]
        )
    return (
        flagged_rows.filter(f"NOT ({is_candidate})")
        .unionByName(retained_candidates)
        .select("row.*")
    )
