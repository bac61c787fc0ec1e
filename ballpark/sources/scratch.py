"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ballpark.errors import InvalidOptionsError
from ballpark.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_SETUP_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    context = spark.sparkContext
    with _SETUP_LOCK:
        current_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_dir
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise InvalidOptionsError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ballpark-")
        if not current_dir:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def temporary_directory(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a temporary directory under the checkpoint directory and delete it when the ``with`` block exits."""
    return files.temporary_folder(spark, get_checkpoint_dir(spark), label)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame once for reuse by multiple consumers or the next loop iteration."""
    get_checkpoint_dir(frame.sparkSession)
    # toDF assigns new attribute IDs, avoiding ambiguous columns when the result is joined back to its sources.
    return frame.toDF(*frame.columns).checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but stored as Parquet, which is smaller and supports column pruning."""
    return _read_back(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the ``with`` block exits."""
    with temporary_directory(spark, label) as staging_dir:
        yield lambda frame: _read_back(frame, files.join(staging_dir, uuid.uuid4().hex))


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
