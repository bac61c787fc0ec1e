"""Main text extraction from HTML: a conditional random field labels each leaf block as article or boilerplate."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, length, xxhash64

from ballpark.functions.hashing import uniform
from ballpark.llm.arrays import iter_text_slices
from ballpark.llm.crf import LinearChainCRF
from ballpark.llm.html_blocks import parse_page
from ballpark.llm.page_features import extract_block_features
from ballpark.llm.page_layouts import generate_synthetic_pages
from ballpark.sources.scratch import checkpoint

BLOCK_SEPARATOR = "\n\n"

_TRAINING_CHAIN_LENGTH = 48


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Replace the ``html`` column with the main ``text`` and its length in code points, ``n_chars``.

    Each page is parsed in full, in linear time. Character references are decoded, whitespace is collapsed, and blocks
    are joined in page order with a blank line between them. Null pages and pages with no main text produce an empty
    string. Rows are processed independently, so duplicates are preserved and empty input gives empty output. Existing
    ``text`` or ``n_chars`` columns are overwritten.
    """

    def extract_batch(html_batch):
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in html_batch], pa.string()
        )

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batch, "string")("html")
    ).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str | None, model: LinearChainCRF) -> str:
    page = parse_page(html)
    labels = model.decode(extract_block_features(page))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = 2000
) -> LinearChainCRF:
    """Train a model on pages with ``html`` and the expected ``main_text``. Rows where either is null are ignored.

    Long pages are split into chains of 48 blocks. Training uses at most ``max_chains`` chains, sampled by hash.
    If there are no labelled pages, the model classifies every block as boilerplate.
    """

    def build_chain_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chain_type = pa.list_(
            pa.struct({"features": pa.list_(pa.string()), "label": pa.bool_()})
        )
        for batch in batches:
            for row_slice in iter_text_slices(batch["html"]):
                chains = [
                    chain
                    for page in batch[row_slice].to_pylist()
                    for chain in _build_labelled_chains(*page.values())
                ]
                yield pa.record_batch({"chain": pa.array(chains, chain_type)})

    sample = (
        _sample_pages(labelled_pages.select("html", "main_text").dropna(), max_chains)
        .mapInArrow(
            build_chain_batches,
            "chain array<struct<features: array<string>, label: boolean>>",
        )
        .orderBy(xxhash64("chain"))
        .limit(max_chains)
        .toArrow()
    )
    return LinearChainCRF.fit(
        [
            [tuple(item.values()) for item in chain]
            for chain in sample["chain"].to_pylist()
        ]
    )


def create_synthetic_training_pages(
    spark: SparkSession, num_pages: int = 660
) -> DataFrame:
    """Generate labelled pages in common layouts. Union them with your own pages to adapt the model to your sites."""
    rows = [
        {"html": html, "main_text": text}
        for html, text in generate_synthetic_pages(num_pages)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"html": pa.string(), "main_text": pa.string()})
        )
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return up to ``max_pages`` distinct pages with the lowest hashes.

    The scan filters the input down to about twice that many rows before the shuffle.
    """
    sample_key = uniform("html")
    candidates = pages.filter(
        f"{sample_key} * {pages.count()} < {2 * max_pages}"
    ).distinct()
    return checkpoint(candidates.orderBy(expr(sample_key)).limit(max_pages))


def _build_labelled_chains(html: str, main_text: str) -> list[list[tuple]]:
    page = parse_page(html)
    remaining_counts = Counter(
        " ".join(part.split()) for part in main_text.split(BLOCK_SEPARATOR)
    )
    labels = [False] * len(page.blocks)
    # A menu may repeat a heading, so among blocks with identical text, prefer the one with the lowest link density.
    for index, block in sorted(
        enumerate(page.blocks), key=lambda item: item[1].link_share
    ):
        remaining_counts[block.text] -= 1
        labels[index] = remaining_counts[block.text] >= 0
    # Omit the word features of markup names for half of the pages, so the model generalizes to sites with unseen names.
    items = list(
        zip(extract_block_features(page, with_words=len(html) % 2 == 0), labels)
    )
    return [
        items[start : start + _TRAINING_CHAIN_LENGTH]
        for start in range(0, len(items), _TRAINING_CHAIN_LENGTH)
    ]
