"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a tree of byte contexts up to a fixed order, used as in prediction by partial matching (PPM; Cleary
and Witten, 1984; method C with exclusions, Moffat, 1990). A byte is encoded in the longest context it was seen in,
after an escape from every longer one. Counts are frozen after training, so a text's code length is a simple sum.

An n-gram (a context and its next byte) is packed into one integer: a leading 1 followed by its bytes, oldest first.
Contexts that end in the same byte form one *branch* of a tree. Encoding a byte needs only its branch and the root, so
any number of trees of any size can be processed one *shard* of branches at a time, without pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, col, expr, lit, struct

from ballpark.errors import InvalidOptionsError
from ballpark.llm.arrays import (
    SLICE_BYTES,
    build_list_array,
    flatten_texts,
    iter_text_slices,
    configure_arrow_batch_size,
)
from ballpark.sources.scratch import Stage, stage, staging

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can safely pad the start of a text.
_PADDING_BYTE = 0xFF
_MAX_ORDER = 6
_ROOT_BRANCH = -1


def train_language_model(
    labelled_df: DataFrame, order: int = 3, shard_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting n-grams in the full ``text`` of rows with a ``lang``. Duplicates are counted again.

    The counts are staged in shared storage. The driver and tasks load one shard at a time, made of whole branches
    with up to ``shard_grams`` n-grams. Sharding does not affect code lengths. If there is no labelled text, as with
    empty input, the model has no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise InvalidOptionsError(f"The order must lie between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, _ in _iter_ngram_blocks(texts, order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    configure_arrow_batch_size(labelled_df.sparkSession)
    suffix_exprs = ", ".join(
        f"gram & {_length_marker_bit(length) - 1}L | {_length_marker_bit(length)}L"
        for length in range(1, order + 2)
    )
    counts_df = stage(
        labelled_df.filter("lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .selectExpr("lang", f"explode(array({suffix_exprs})) AS gram", "n")
        .groupBy("lang", "gram")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "*",
            f"IF(gram < {_length_marker_bit(2)}, {_ROOT_BRANCH}, int(shiftright(gram, 8) & 255)) AS branch",
        ),
        "gram-counts",
    )
    shards, shard_size = [{}], 0
    for language, branch, branch_size in sorted(
        counts_df.groupBy("lang", "branch").count().collect()
    ):
        if shard_size and shard_size + branch_size > shard_grams:
            if language in shards[-1]:
                shards[-1][language] = range(shards[-1][language].start, branch)
            shards.append({})
            shard_size = 0
        shards[-1].setdefault(language, range(max(branch, 0), 256))
        shard_size += branch_size
    return LanguageModel(order, counts_df, shards)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and the ``code_lengths`` of each ``text`` in the model's ``languages``.

    The score is the predicted language's probability for the full text, normalized over all languages plus a baseline
    of 8 bits per byte, so it is near 0 for a text that no language compresses. Ties go to the first language by name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows are preserved, existing columns with those three names are replaced, and empty input gives empty
    output. No shuffle is needed; each shard after the first adds one pass over a staged copy of the rows.
    """
    row = col("row")
    for name in ("lang_pred", "score", "code_lengths"):
        row = row.withField(name, col("found")[name])
    return (
        _compute_code_lengths(documents, model).select(row.alias("row")).select("row.*")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` scores at least ``min_score`` in one of the model's languages."""
    is_identified = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return _compute_code_lengths(documents, model).filter(is_identified).select("row.*")


def _compute_code_lengths(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum code lengths over all shards, returning the input as a ``row`` struct and the prediction as ``found``."""
    spark = documents.sparkSession

    def apply_shards(num_shards: int, stage_result: Stage) -> DataFrame:
        """Apply the first ``num_shards`` shards, deleting each staged result as soon as the next is written."""
        if not num_shards:
            initial_lengths = array_repeat(lit(0.0), len(model.languages)).alias(
                "code_lengths"
            )
            return documents.select(
                struct("*").alias("row"), struct(initial_lengths).alias("found")
            )
        with staging(spark, "code-lengths") as stage_previous:
            previous_df = apply_shards(num_shards - 1, stage_previous)
            return stage_result(model.shard(num_shards - 1).added_to(previous_df))

    configure_arrow_batch_size(spark)
    previous_df = apply_shards(
        len(model.shards) - 1, partial(stage, label="code-lengths")
    )
    return model.shard(-1).added_to(previous_df)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the n-gram ``counts`` and, for each of the ``shards``, its branch range per language."""

    order: int
    counts: DataFrame
    shards: list[dict[str, range]]

    @property
    def languages(self) -> list[str]:
        return sorted(set().union(*self.shards))

    def shard(self, index: int) -> ModelShard:
        branches = self.shards[index]
        lang_col = col("lang")
        branch_col = col("branch")
        shard_df = self.counts.filter(lang_col.isin(*branches))
        for language, branch_range in branches.items():
            if branch_range != range(256):
                shard_df = shard_df.filter(
                    (lang_col != language)
                    | (branch_col == _ROOT_BRANCH)
                    | branch_col.between(branch_range.start, branch_range.stop - 1)
                )
        table = shard_df.select("lang", "gram", "n").toArrow()
        trees = {}
        for language in branches:
            lang_counts = table.filter(pc.equal(table["lang"], language)).sort_by(
                "gram"
            )
            trees[language] = ContextTree.from_counts(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), self.order
            )
        return ModelShard(self.order, self.languages, trees, branches)


@dataclass(frozen=True)
class ModelShard:
    """The context ``trees`` for a subset of ``languages``, each limited to its root and the given ``branches``."""

    order: int
    languages: list[str]
    trees: dict[str, ContextTree]
    branches: dict[str, range]

    def added_to(self, df: DataFrame) -> DataFrame:
        def add_code_lengths(texts, previous_lengths):
            bits = (
                previous_lengths.flatten()
                .to_numpy()
                .reshape(len(texts), len(self.languages))
            )
            predictions = [
                self._judged(texts[rows], bits[rows])
                for rows in iter_text_slices(texts)
            ]
            return pa.concat_arrays(predictions or [self._judged(texts, bits)])

        predict_udf = arrow_udf(
            add_code_lengths,
            "lang_pred string, score double, code_lengths array<double>",
        )
        return df.select(
            "row", predict_udf("row.text", "found.code_lengths").alias("found")
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits per text (row) and language (column) for the bytes in this shard's branches."""
        bits = np.zeros((len(texts), len(self.languages)))
        for ngrams, offsets in _iter_ngram_blocks(texts, self.order):
            ngrams = pa.array(ngrams).dictionary_encode()
            unique_ngrams = ngrams.dictionary.to_numpy()
            indices = ngrams.indices.to_numpy().astype(np.intp)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            branch = unique_ngrams >> 8 & 255
            for language, branch_range in self.branches.items():
                ngram_bits = np.zeros(len(unique_ngrams))
                in_shard = (branch_range.start <= branch) & (branch < branch_range.stop)
                ngram_bits[in_shard] = self.trees[language].bits(
                    unique_ngrams[in_shard]
                )
                bits[nonempty_rows, self.languages.index(language)] += np.add.reduceat(
                    ngram_bits[indices], offsets[nonempty_rows]
                )
        return bits

    def _judged(self, texts: pa.Array, previous_bits: np.ndarray) -> pa.StructArray:
        bits = previous_bits + self.code_lengths(texts)
        best_index = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            candidate_bits = np.column_stack(
                [bits, 8.0 * np.diff(flatten_texts(texts)[1])]
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            best_index = has_letter * (bits.argmin(axis=1) + 1)
            score = has_letter * np.exp2(
                -np.logaddexp2.reduce(
                    bits.min(axis=1, keepdims=True) - candidate_bits, axis=1
                )
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_index)
        lengths = build_list_array(
            bits.reshape(-1), bits.shape[1] * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(score), lengths], ["lang_pred", "score", "code_lengths"]
        )


@dataclass(frozen=True)
class ContextTree:
    """One language's PPM model: sorted n-grams with their symbol costs and contexts with their escape costs, in bits."""

    order: int
    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        contexts, first_indices, context_indices, num_symbols = np.unique(
            ngrams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        mass = np.bincount(context_indices, counts) + num_symbols

        # An escape excludes this context's symbols from the next shorter context, making the remaining ones likelier.
        # That gain is folded into the escape probability. The empty context backs off to 256 bytes with one count each.
        length_markers = np.array(
            [_length_marker_bit(length) for length in range(order + 2)]
        )
        parent_markers = length_markers[
            np.searchsorted(length_markers, ngrams, side="right") - 2
        ]
        parent_indices = np.searchsorted(
            ngrams, ngrams & (parent_markers - 1) | parent_markers
        )
        excluded_mass = np.bincount(
            context_indices, np.where(parent_markers > 1, counts[parent_indices], 1)
        )
        parent_mass = np.where(
            parent_markers > 1, mass[context_indices[parent_indices]], 256
        )[first_indices]
        escape_prob = num_symbols / mass * parent_mass / (parent_mass - excluded_mass)
        return cls(
            order,
            ngrams,
            -np.log2(counts / mass[context_indices]),
            contexts,
            -np.log2(escape_prob),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            suffixes = ngrams[pending] & (
                _length_marker_bit(length) - 1
            ) | _length_marker_bit(length)
            indices, ngram_found = _search_sorted_keys(self.grams, suffixes)
            bits[pending[ngram_found]] += self.symbol_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                self.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


def _length_marker_bit(num_bytes: int) -> int:
    return 1 << 8 * num_bytes


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in blocks of bounded size, with the text offsets within each block."""
    data, offsets = flatten_texts(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _PADDING_BYTE)
    num_emitted = 0
    for start in range(0, len(padded) - order, SLICE_BYTES):
        block = padded[start : start + SLICE_BYTES + order]
        ngrams = np.ones(len(block) - order, np.int64)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= block[i : i + len(ngrams)]
        ngrams = ngrams[block[order:] != _PADDING_BYTE]
        if len(ngrams):
            yield ngrams, np.clip(offsets - num_emitted, 0, len(ngrams))
        num_emitted += len(ngrams)
