"""Pipeline from raw documents to packed training sequences. Each stage consumes the previous stage's full output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA RESULT

RESULT holds one Parquet row per sequence, including its token ids. Every stage processes full texts of any length and
returns an empty table for empty input. All stages but the last only filter rows and preserve any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ballpark.llm.decontamination import drop_contaminated
from ballpark.llm.language import filter_by_language_score, train_language_model
from ballpark.llm.minhash import drop_near_duplicates
from ballpark.llm.packing import assemble_sequences, pack_documents
from ballpark.llm.queries import HELD_OUT_FILTER, read_table
from ballpark.llm.tokens import Vocabulary
from ballpark.session import create_session
from ballpark.sources.scratch import Stage, stage, staging


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. If there is no labelled training data, all texts are dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(f"NOT {HELD_OUT_FILTER}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster that shares at least 80% of its five-word shingles.

    The smallest id is kept, and rows that share an id are deduplicated. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null or empty texts and items never match. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. A null text yields only the end-of-text token."""
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("language_id", identify_languages),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    Only the final output is kept in the shared directory, because each intermediate is nearly as large as the corpus.
    """
    final_stage_name, final_stage_fn = STAGES[-1]
    with staging(spark, "filtered-documents") as store:
        return stage(
            final_stage_fn(spark, _apply_filter_stages(spark, sf_dir, store), sf_dir),
            final_stage_name,
        )


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like ``run``, but write training-ready output: each sequence's ``ids``, ``doc_ids`` and their ``offsets``.

    Texts are tokenized only once. ``output_path`` must not already exist.
    """
    with staging(spark, "filtered-documents") as store:
        chunks_df = pack_documents(
            _apply_filter_stages(spark, sf_dir, store),
            Vocabulary.load(spark),
            with_ids=True,
            store=store,
        )
        assemble_sequences(chunks_df).write.parquet(output_path)


def _apply_filter_stages(spark: SparkSession, sf_dir: str, store: Stage) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = store(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="a new folder for the sequences")
    arguments = parser.parse_args()
    write_sequences(create_session(), arguments.data, arguments.result)
