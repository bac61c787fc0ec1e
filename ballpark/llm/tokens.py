"""Tokenize texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ballpark.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    flatten_lists,
    build_list_array,
    flatten_texts,
    iter_text_slices,
    configure_arrow_batch_size,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

_MAX_CACHED_IDS = 12_000_000
_WORDS_PER_BATCH = 1000
_SPECIAL_TOKEN_MARKERS = b"|_>]"
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, loaded on the driver and broadcast to the executors."""

    version: str
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load the vocabulary at ``path``, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``.

        The version combines the file's name and checksum, so counts from a modified file are tracked separately.
        """
        configure_arrow_batch_size(spark)
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        content = file.read_bytes()
        broadcast = spark.sparkContext.broadcast({"definition": content.decode()})
        return cls(f"{file.stem}@{zlib.crc32(content):08x}", broadcast)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text if given.

        Runs inside a task. Null text is treated as empty. No special tokens are added.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, text: Column | str) -> Column:
        """Return the token count of a text column, or 0 for null."""

        def count_batch(texts):
            counts = [
                np.diff(self.encode(texts[rows])[1])
                for rows in iter_text_slices(texts, BATCH_BYTES)
            ]
            return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

        return arrow_udf(count_batch, "long")(text)


class Encoder:
    """A tokenizer wrapper that produces identical ids but caches them per word when that is known to be safe.

    With a byte-level tokenizer, a token never spans a word and the space or symbol after it. Texts are split at
    those boundaries, and most of the pieces are cache hits. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str, remembered_ids: int = _MAX_CACHED_IDS):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._limit = remembered_ids
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            rows = [self._ask([text or ""]) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(rows), np.int32), lengths_to_offsets(
                [len(row) for row in rows]
            )

        data, text_offsets = flatten_texts(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        pa.default_memory_pool().release_unused()
        ids = (
            build_list_array(self._ids, self._bounds)
            .take(cache_indices)
            .take(words.indices)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._ids) > self._limit:
            # Evict the newest entries, since the words cached first tend to be the most frequent.
            num_retained = (
                int(np.searchsorted(self._bounds, self._limit // 2, side="right")) - 1
            )
            self._words, self._bounds = (
                self._words[:num_retained],
                self._bounds[: num_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]

        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        missing = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(missing), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        missing = np.concatenate([missing[is_plain], missing[~is_plain]])
        cache_indices[missing] = len(self._words) + np.arange(len(missing))

        new_words = words.take(missing)
        plain = _batch_words(new_words[: is_plain.sum()])
        mixed = _batch_words(new_words[is_plain.sum() :])
        ids = np.fromiter(
            chain.from_iterable(
                chain(map(self._ask_model, plain), map(self._ask, mixed))
            ),
            np.int32,
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_texts(new_words)[1][1:]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + end_offsets], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask(self, pieces: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _ask_model(self, words: list[str]) -> list[int]:
        """Apply the BPE model directly to words the pre-tokenizer would not split, which takes half the time."""
        ((byte_encoded, _),) = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(",".join(words))
        tokenize = self._tokenizer.model.tokenize
        return [
            token.id for word in byte_encoded.split(",") for token in tokenize(word)
        ]


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_BATCH):
        yield words[start : start + _WORDS_PER_BATCH].to_numpy(
            zero_copy_only=False
        ).tolist()


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if splitting into words could change the ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens") or []
    if (
        definition.get("normalizer")
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(_is_splittable(token["content"]) for token in added_tokens)
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


def _is_splittable(token: str) -> bool:
    return (
        token.split() != [token]
        or len(_word_bounds(*flatten_texts(pa.array([token])))) > 2
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed token boundaries, where splitting changes no token on either side.

    These fall at text boundaries, before a space or newline that follows a visible character, before a digit or
    symbol that follows a letter, and on both sides of a newline that directly precedes a word.
    """
    is_newline = data == ord("\n")
    is_space = is_newline | (data == ord(" "))
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_symbol = reduce(
        np.logical_and,
        (data != byte for byte in _SPECIAL_TOKEN_MARKERS),
        is_visible & ~is_letter,
    )
    # No two-byte character from U+00C0 on is whitespace, and up to U+00FF all are letters except U+00D7 and U+00F7.
    is_two_byte_lead = data - np.uint8(0xC3) <= 0xDF - 0xC3
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & np.uint8(0x1F) != 0x17)
    is_visible[1:] |= is_two_byte_lead[:-1]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    newline_before_word = (
        is_newline[:-1] & (is_letter | is_two_byte_lead)[1:] & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (
        (is_visible[:-1] & is_space[1:])
        | (is_letter[:-1] & is_symbol[1:])
        | newline_before_word
    )
    is_boundary[:-2] |= newline_before_word
    return np.flatnonzero(is_boundary)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the unsigned CRC-32 of each row of ids, with the ids encoded as little-endian 32-bit integers."""
    int32_ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(int32_ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def ids_checksum(ids: Column | str) -> Column:
    """Apply ``compute_checksums`` to a column of token id arrays."""
    return arrow_udf(
        lambda id_lists: compute_checksums(*flatten_lists(id_lists)), "long"
    )(ids)
