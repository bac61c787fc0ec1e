"""Concurrent submission of independent Spark jobs."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run the jobs concurrently, so that small jobs can use cores that large ones leave idle.

    Returns the results keyed by job name. The first failure cancels the remaining jobs and is re-raised
    once they have all stopped.
    """
    job_tag = f"ballpark-{uuid.uuid4().hex}"

    def run_with_tag(job: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for name, job in jobs.items()
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        finally:
            # A job that is between two Spark actions misses the cancellation, so retry until all jobs have stopped.
            while wait(futures.values(), timeout=0.1).not_done:
                spark.sparkContext.cancelJobsWithTag(job_tag)
    return {name: future.result() for name, future in futures.items()}
