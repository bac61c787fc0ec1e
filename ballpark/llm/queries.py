"""Queries that run the corpus operators with production settings, given a SparkSession and a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from ballpark.llm.decontamination import find_benchmark_items
from ballpark.llm.embeddings import group_near_duplicate_embeddings
from ballpark.llm.extraction import (
    extract_main_text,
    create_synthetic_training_pages,
    train_extractor,
)
from ballpark.llm.infilling import InfillingConfig, apply_fill_in_middle
from ballpark.llm.language import identify_languages, train_language_model
from ballpark.llm.minhash import MinHashConfig, group_near_duplicate_documents
from ballpark.llm.packing import pack_documents
from ballpark.llm.resampling import HashedNgrams, compute_importance_weights, resample
from ballpark.llm.token_files import write_token_files
from ballpark.llm.tokens import Vocabulary, ids_checksum
from ballpark.sources import files
from ballpark.sources.scratch import new_scratch_path

# Hold out a quarter of the documents from training so that accuracy can be measured on them.
HELD_OUT_FILTER = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages_df = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages_df, train_extractor(create_synthetic_training_pages(spark))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, from a model trained without the ``held_out`` rows."""
    documents_df = read_table(spark, folder, "documents")
    model = train_language_model(documents_df.filter(f"NOT {HELD_OUT_FILTER}"))
    predictions_df = identify_languages(documents_df.select("doc_id", "text"), model)
    return predictions_df.selectExpr(
        "doc_id", f"({HELD_OUT_FILTER}) IS TRUE AS held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity of at least 0.85 on five-word shingles."""
    return group_near_duplicate_documents(
        read_table(spark, folder, "documents"), MinHashConfig(threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's group and neighbour count, at a cosine similarity of at least 0.93 within its label."""
    return group_near_duplicate_embeddings(read_table(spark, folder, "embeddings"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and how closely it matches."""
    return find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of every chunk."""
    return pack_documents(
        read_table(spark, folder, "documents"), Vocabulary.load(spark)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    documents_df = read_table(spark, folder, "documents")
    tokens_df = write_token_files(
        documents_df, new_scratch_path(spark, "tokens"), Vocabulary.load(spark)
    ).read()
    return tokens_df.select(
        "doc_id", "start", "n_tokens", ids_checksum(col("ids")).alias("ids_crc32")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against benchmark unigrams, and its rank if it is in the 10% sample."""
    documents_df, target_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    resampled_df = resample(
        compute_importance_weights(documents_df, target_df, HashedNgrams(max_words=1))
    )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle to each document, returning split points and hashes of the output and restored text."""
    config = InfillingConfig()
    return apply_fill_in_middle(read_table(spark, folder, "documents"), config).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(config.restore(col("text"), col("form")), 256).alias("restored_sha256"),
    )
