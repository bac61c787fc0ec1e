"""A keyed Parquet table that supports upserts from streaming micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators.ranking import first_per_key
from ballpark.schemas import Schema
from ballpark.sources import files
from ballpark.sources.parquet import empty_table, read_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest row per key.

    Retries are idempotent: a retried batch appends the same rows again, and they are deduplicated on read.
    Every ``batches_per_folder`` batches, the current rows are compacted into a new directory to keep reads fast.
    All but the two most recent directories can then be safely deleted.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...]
    batches_per_folder: int = 100

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.after(self._last_batch())

    def after(self, batch_id: int) -> DataFrame:
        """Return the table as of the given batch, inclusive."""
        if batch_id < 0:
            return empty_table(self.spark, self.schema)
        df = read_table(
            self.spark, self._folder(batch_id), {**self.schema, "batch_id": "bigint"}
        )
        return first_per_key(
            df.filter(f"batch_id <= {batch_id}"), self.key, ["batch_id DESC"]
        ).drop("batch_id")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changed rows, one per key, then update the commit marker to make them visible."""
        if not 0 <= batch_id - self._last_batch() <= 1:
            raise RuntimeError(
                f"Batch {batch_id} does not continue {self.path}; is this the right checkpoint?"
            )
        output_df = updates_df.selectExpr(*self.schema, f"{batch_id}L AS batch_id")
        if batch_id and batch_id % self.batches_per_folder == 0:
            output_df = output_df.union(
                self.after(batch_id - 1).selectExpr("*", f"{batch_id - 1}L AS batch_id")
            )
        output_df.write.parquet(self._folder(batch_id), mode="append")
        files.write_text(self.spark, self._marker, str(batch_id))

    def _folder(self, batch_id: int) -> str:
        return files.join(
            self.path, f"from-batch-{batch_id - batch_id % self.batches_per_folder}"
        )

    @property
    def _marker(self) -> str:
        return files.join(self.path, "_LAST_BATCH")

    def _last_batch(self) -> int:
        return int(files.read_text(self.spark, self._marker) or -1)
