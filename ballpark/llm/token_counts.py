"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each batch is aggregated to one signed delta per key and no recount is needed::

    FOLDER/tables/<name>/     immutable table of one batch's deltas, or the totals of many batches
    FOLDER/commits/<id>.json  points to a batch's table; the batch is committed once this file exists
    FOLDER/rollup.json        points to the latest stored totals and lists the batches they include
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ballpark.errors import InvalidOptionsError
from ballpark.llm.tokens import Vocabulary
from ballpark.sources import files

KEY_COLUMNS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the key columns and ``n_tokens`` for each row.

    Null text has zero tokens, and long text is not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input produces a no-op batch.
    """
    version = lit(vocabulary.version).alias("tokenizer_version")
    return documents.select(
        "doc_id", "source", "lang", version, vocabulary.count("text").alias("n_tokens")
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for new documents from their ``count_tokens`` output. Rows are not deduplicated."""
    return counts.selectExpr(
        *KEY_COLUMNS, "1L AS n_docs", "coalesce(n_tokens, 0L) AS n_tokens"
    )


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas that reverse ``build_insert_deltas(counts)``."""
    return build_insert_deltas(counts).selectExpr(
        *KEY_COLUMNS, "-n_docs AS n_docs", "-n_tokens AS n_tokens"
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose text, source, language or tokenizer changed. No join is needed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenCountStore:
    """Token totals stored in a folder. Commits are idempotent and may run concurrently or out of order."""

    spark: SparkSession
    folder: str

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch of deltas. Return False without reading them if ``batch_id`` is already committed.

        Commits are atomic: an interrupted job applies either the whole batch or none of it, so it is safe to retry.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(batch_id)):
            raise InvalidOptionsError(
                f"A batch id may hold only letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        commit_path = self._path("commits", f"{batch_id}.json")
        if files.exists(self.spark, commit_path):
            return False
        files.write_text(
            self.spark, commit_path, json.dumps({"table": self._store(deltas)})
        )
        batch_ids, tables = self._current()
        rollup = {"table": self._store(self._read(tables)), "batches": batch_ids}
        files.write_text(self.spark, self._path("rollup.json"), json.dumps(rollup))
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each key with a nonzero total. Source and language may be null."""
        return _aggregate_changes(self._read(self._current()[1]))

    def rollups(self) -> DataFrame:
        """Return totals by source and language, by source, by language and overall, labelled by ``level``.

        Counts are never summed across tokenizer versions.
        """
        level = "array('source and language', 'source', 'language', 'all')[int(grouping_id()) div 2] AS level"
        grouping_sets = [
            [*columns, "tokenizer_version"]
            for columns in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEY_COLUMNS)
            .agg(expr(level), *_count_aggregates())
        )

    def batches(self) -> list[str]:
        names = files.list_names(self.spark, self._path("commits"))
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def _current(self) -> tuple[list[str], list[str]]:
        """Return all committed batch ids and the tables covering them: the rollup plus any batches not yet in it."""
        rollup = self._record("rollup.json") or {"batches": []}
        batch_ids = self.batches()
        unmerged = (
            self._record("commits", f"{batch_id}.json")
            for batch_id in set(batch_ids) - set(rollup["batches"])
        )
        return batch_ids, [
            record["table"] for record in (rollup, *unmerged) if "table" in record
        ]

    def _store(self, deltas: DataFrame) -> str:
        name = uuid.uuid4().hex
        _aggregate_changes(deltas).write.parquet(self._path("tables", name))
        return name

    def _read(self, tables: list[str]) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(self._path("tables", name) for name in tables)
        )

    def _record(self, *path: str) -> dict | None:
        return json.loads(files.read_text(self.spark, self._path(*path)) or "null")

    def _path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)


def _count_aggregates() -> list:
    return [
        expr(f"bigint(coalesce(sum({name}), 0)) AS {name}")
        for name in ("n_docs", "n_tokens")
    ]


def _aggregate_changes(deltas: DataFrame) -> DataFrame:
    keys = (col(name).cast("string").alias(name) for name in KEY_COLUMNS)
    return (
        deltas.groupBy(*keys)
        .agg(*_count_aggregates())
        .filter("n_docs <> 0 OR n_tokens <> 0")
    )
