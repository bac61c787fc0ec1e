"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballpark.queries import (
    analysis,
    corrections,
    history,
    ingest,
    metrics,
    models,
    reports,
    snapshots,
    star,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingest,
        star,
        history,
        metrics,
        reports,
        snapshots,
        corrections,
        analysis,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
