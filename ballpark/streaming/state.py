"""Stateful stream deduplication.

Duplicates can arrive arbitrarily late, so there is no watermark. State is stored in RocksDB, and each micro-batch
accesses only the entries for its own rows.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from ballpark.functions.hashing import row_hash_sql


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once. The state store holds a 128-bit hash per row instead of the full row.

    Spark does no map-side reduction before a stateful operator, so rows are first deduplicated within each Arrow batch
    to reduce the shuffle.
    """

    def is_first_in_batch(hash_1: pd.Series, hash_2: pd.Series) -> pd.Series:
        return ~pd.DataFrame({"first": hash_1, "second": hash_2}).duplicated()

    hash_exprs = {f"hash_{seed}": row_hash_sql(df.columns, seed) for seed in (1, 2)}
    hashed_df = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in hash_exprs.items())
    )
    is_first_udf = pandas_udf(is_first_in_batch, "boolean").asNondeterministic()
    return (
        hashed_df.where(is_first_udf(*hash_exprs))
        .dropDuplicates(list(hash_exprs))
        .drop(*hash_exprs)
    )
