import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ballpark.llm import queries
from ballpark.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    make_documents_df,
    prose,
    to_string_array,
    with_clashing_columns,
)
from tests.support import make_df, read_source, sorted_rows

# Two synthetic languages with different alphabets.
LATIN_TEXTS = [prose(random.Random(seed), 80) for seed in range(10)]
GREEK_TEXTS = [
    text.translate(str.maketrans("etaoinshrdlu", "εταοινσηρδλυ"))
    for text in LATIN_TEXTS
]
LABELLED_ROWS = [
    *(("la", text) for text in LATIN_TEXTS),
    *(("el", text) for text in GREEK_TEXTS),
    (None, "zzz"),
    ("xx", None),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(make_labelled_df(spark, LABELLED_ROWS))
    )


def iter_byte_contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [padded[pos - size : pos] for size in range(order, -1, -1)]


def build_reference_tree(
    training_texts: list[str], order: int = 3
) -> dict[bytes, Counter]:
    tree = defaultdict(Counter)
    for byte, contexts in (
        entry for text in training_texts for entry in iter_byte_contexts(text, order)
    ):
        for context in contexts:
            tree[context][byte] += 1
    return tree


def reference_code_length(
    tree: dict[bytes, Counter], text: str, order: int = 3
) -> float:
    """Return the code length in bits, computed byte by byte using PPM method C with exclusions."""
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text, order):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            denominator = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / denominator)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def assert_code_lengths_match_reference(
    spark, model, training_texts: dict[str, list[str]], texts: list[str]
) -> None:
    trees = [
        build_reference_tree(training_texts[language], model.order)
        for language in sorted(training_texts)
    ]
    expected = [
        [reference_code_length(tree, text, model.order) for tree in trees]
        for text in texts
    ]
    actual = sorted_rows(
        identify_languages(make_documents_df(spark, texts), model),
        "doc_id",
        "code_lengths",
    )
    assert model.languages == sorted(training_texts)
    assert np.array([bits for _, bits in actual]) == pytest.approx(
        np.array(expected), rel=1e-11
    )


@pytest.mark.parametrize(
    ("order", "shard_grams", "least_shards"), [(3, 10**6, 1), (3, 2000, 4), (0, 1, 2)]
)
def test_code_lengths_match_reference_regardless_of_sharding(
    spark, order, shard_grams, least_shards
):
    model = train_language_model(
        make_labelled_df(spark, LABELLED_ROWS), order, shard_grams
    )
    texts = [
        "",
        "e",
        LATIN_TEXTS[0],
        prose(random.Random(99), 40),
        GREEK_TEXTS[1][:30] + " quiz 日本",
        "",
        "\x00!",
    ]
    assert len(model.shards) >= least_shards
    assert_code_lengths_match_reference(
        spark, model, {"el": GREEK_TEXTS, "la": LATIN_TEXTS}, texts
    )


def test_200_languages_match_reference_with_bounded_shard_size(spark):
    def translate(language_id: int, text: str) -> str:
        letters = random.Random(language_id).sample(
            "abcdefghijklmnopqrstuvwxyzäöüéñαβγ", 12
        )
        return text.translate(str.maketrans("etaoinshrdlu", "".join(letters)))

    training_texts = {
        f"l{n:03d}": [translate(n, text) for text in LATIN_TEXTS[: 1 + n % 2]]
        for n in range(200)
    }
    rows = [
        (language, text) for language, texts in training_texts.items() for text in texts
    ]
    model = train_language_model(make_labelled_df(spark, rows), shard_grams=90_000)
    shard_sizes = [
        sum(len(tree.grams) for tree in model.shard(n).trees.values())
        for n in range(len(model.shards))
    ]
    assert (
        max(shard_sizes) <= 90_000 + 256
        and sum(shard_sizes) >= model.counts.count() > 2 * 90_000
    )
    assert_code_lengths_match_reference(
        spark,
        model,
        training_texts,
        [translate(n, LATIN_TEXTS[9][:60]) for n in (0, 77, 199)],
    )


def test_long_text_is_scored_without_truncation(model):
    single_bits, double_bits, long_bits = model.shard(0).code_lengths(
        to_string_array(["the rain ", "the rain " * 2, "the rain " * 300_000])
    )
    assert long_bits == pytest.approx(
        single_bits + 299_999 * (double_bits - single_bits)
    )


def test_probabilities_sum_to_one_for_each_context(model):
    trees = model.shard(0).trees
    for context in (b"eta", b" se", b"zze", b"\xff\xff\xff", "ε".encode() + b"\xcf"):
        ngrams = (int.from_bytes(b"\x01" + context, "big") << 8) + np.arange(256)
        assert [
            np.exp2(-tree.bits(ngrams)).sum() for tree in trees.values()
        ] == pytest.approx([1, 1])


def test_filters_out_texts_without_letters_or_in_unknown_scripts(spark, model):
    texts = [
        LATIN_TEXTS[0],
        LATIN_TEXTS[0],
        GREEK_TEXTS[0],
        None,
        "",
        "12 + 3!",
        "これは知らない言語の文章です",
    ]
    df = with_clashing_columns(make_documents_df(spark, texts))
    predictions = sorted_rows(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:6]] == [
        ("la", 1.0),
        ("la", 1.0),
        ("el", 1.0),
        *[("und", 0.0)] * 3,
    ]
    assert predictions[6][2] < 0.01
    filtered_df = filter_by_language_score(df, model)
    assert (filtered_df.columns, sorted_rows(filtered_df, "doc_id")) == (
        df.columns,
        [(0,), (1,), (2,)],
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("b", LATIN_TEXTS[0]), ("a", LATIN_TEXTS[0])])
    )
    predictions_df = identify_languages(
        make_documents_df(spark, LATIN_TEXTS[:1]), tied_model
    )
    assert sorted_rows(predictions_df, "lang_pred", "score") == [
        ("a", pytest.approx(0.5))
    ]


def test_empty_inputs(spark, model):
    assert filter_by_language_score(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert sorted_rows(
        identify_languages(make_documents_df(spark, ["text"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_document_languages_query_matches_reference(spark, tiny_dir):
    rows = read_source(tiny_dir, "documents")
    training_texts = defaultdict(list)
    for row in rows:
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 != 2:
            training_texts[row["lang"]].append(row["text"])
    trees = {
        language: build_reference_tree(texts)
        for language, texts in sorted(training_texts.items())
    }
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in queries.document_languages(spark, tiny_dir).collect()
    }
    for row in sorted(rows, key=lambda row: len(row["text"]))[:80]:
        bits = {
            language: reference_code_length(tree, row["text"])
            for language, tree in trees.items()
        }
        best_language, candidate_lengths = min(bits, key=bits.get), [
            *bits.values(),
            8 * len(row["text"].encode()),
        ]
        score = 1 / sum(
            2.0 ** min(bits[best_language] - code_length, 999)
            for code_length in candidate_lengths
        )
        has_letter = any(map(str.isalpha, row["text"]))
        assert predictions[row["doc_id"]] == (
            (best_language, pytest.approx(score)) if has_letter else ("und", 0)
        )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_source(data_dir, "documents")
        if row["text"] and row["lang"]
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.98
    )
