"""Tests that jobs return the same results when stages are recomputed after executor loss."""

import pytest

import corpus_pipeline
from ballpark.llm import queries
from tests.support import losing_executors, sorted_rows


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, queries.stored_token_ids, queries.near_duplicate_embeddings],
)
def test_results_are_unchanged_after_shuffle_data_loss(spark, tiny_dir, job):
    expected = sorted_rows(job(spark, tiny_dir))
    with losing_executors(spark):
        actual = sorted_rows(job(spark, tiny_dir))
    assert actual == expected != []
