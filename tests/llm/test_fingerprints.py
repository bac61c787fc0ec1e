"""I-Match fingerprints. All texts written out here are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from ballpark.errors import InvalidOptionsError
from ballpark.llm.fingerprints import IMatch, Lexicon, with_fingerprint
from tests.llm.support import (
    make_documents_df,
    prose,
    with_clashing_columns,
    replace_random_words,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_df,
    get_executed_plan,
    read_source,
    sorted_rows,
    settings,
)


def terms_of(text) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def compute_fingerprints(spark, texts, lexicon) -> list[str]:
    return [
        fingerprint
        for _, fingerprint in sorted_rows(
            with_fingerprint(make_documents_df(spark, texts), lexicon),
            "doc_id",
            "fingerprint",
        )
    ]


@pytest.fixture(scope="module")
def corpus(tiny_dir) -> list[str]:
    return [row["text"] for row in read_source(tiny_dir, "documents")]


@pytest.fixture(scope="module")
def lexicon(spark, corpus) -> Lexicon:
    return Lexicon.of(
        with_clashing_columns(make_documents_df(spark, corpus)), IMatch(max_idf=5)
    )


def test_lexicon_contains_exactly_the_terms_in_idf_range(corpus, lexicon):
    doc_freqs = Counter(term for text in corpus for term in terms_of(text))
    expected = sorted(
        (term,)
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(corpus) / count) <= 5
    )
    assert sorted_rows(lexicon.terms.table, "term") == expected
    assert 0 < len(expected) < len(doc_freqs)


def test_signatures_match_iff_subset_terms_match(spark, corpus, lexicon):
    rng = random.Random(0)
    texts = corpus + [
        replace_random_words(rng, text, 1) for text in corpus if text.strip()
    ]
    vocabulary_df = make_df(
        spark, [(term,) for term in set().union(*map(terms_of, texts))], term="string"
    )
    method = lexicon.method
    subset_by_term = dict(
        sorted_rows(
            vocabulary_df.select("term", method.subset_of(method.code_of(col("term"))))
        )
    )
    lexicon_terms, signature_pairs = {
        term for (term,) in sorted_rows(lexicon.terms.table, "term")
    }, set()
    for text, fingerprint in zip(texts, compute_fingerprints(spark, texts, lexicon)):
        selected_terms, subsets = terms_of(text) & lexicon_terms, defaultdict(set)
        selected_terms = selected_terms if len(selected_terms) >= 5 else terms_of(text)
        for term in selected_terms:
            subsets[subset_by_term[term]].add(term)
        full_signature, *subset_signatures = fingerprint.split("-")
        assert [int(signature[:2], 16) for signature in subset_signatures] == sorted(
            subsets
        )
        signature_pairs |= {
            (full_signature, (None, *sorted(selected_terms))),
            *zip(
                subset_signatures, ((n, *sorted(subsets[n])) for n in sorted(subsets))
            ),
        }
    assert (
        len(signature_pairs)
        == len({signature for signature, _ in signature_pairs})
        == len({terms for _, terms in signature_pairs})
    )


def test_fingerprint_ignores_word_order_case_stopwords_and_typos(
    spark, corpus, lexicon
):
    text = max(corpus, key=len)
    (stopword, _), *_ = Counter(
        term for document in corpus for term in terms_of(document)
    ).most_common(1)
    variants = [
        text,
        " ".join(reversed(text.split())),
        text.replace("e", "E") * 2,
        f"{stopword}, qqxqq! {text}",
    ]
    assert len(set(compute_fingerprints(spark, variants, lexicon))) == 1


@pytest.mark.parametrize("size", [60, 3000])
def test_similarity_estimates_jaccard_for_short_and_long_texts(spark, size):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(start, start + size))

    shifts = [0, size // 10, size // 2, size]
    rows = [
        (shift, make_text(pair_id, 0), make_text(pair_id, shift))
        for pair_id in range(30)
        for shift in shifts
    ]
    df = make_df(spark, rows, shift="int", text="string", other="string")
    method = IMatch()
    empty_lexicon = Lexicon.of(make_documents_df(spark, []), method)
    fingerprinted_df = with_fingerprint(
        with_fingerprint(df, empty_lexicon), empty_lexicon, "other", "theirs"
    )
    means = sorted_rows(
        fingerprinted_df.groupBy("shift").agg(
            avg(method.likeness("fingerprint", "theirs"))
        )
    )
    assert np.array(means)[:, 1] == pytest.approx(
        [(size - shift) / (size + shift) for shift in shifts], abs=0.07
    )
    assert (means[0][1], means[-1][1]) == (1, 0)


def test_broadcast_and_sort_merge_join_paths_match_on_edge_case_rows(
    spark, corpus, lexicon
):
    edge_case_texts = [
        None,
        "",
        "?!",
        "未知 の 言葉",
        "другие слова",
        prose(random.Random(1), 200_000),
        "x" * 1_000_000,
    ]
    rows = [
        *enumerate(edge_case_texts + corpus[:40]),
        *[(99, corpus[0])] * 30,
        (None, corpus[0]),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "fingerprint", lit(0)
    )
    broadcast_df = with_fingerprint(df, lexicon)
    broadcast_rows = sorted_rows(broadcast_df, "doc_id", "fingerprint")
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = with_fingerprint(df, replace(lexicon, broadcast_bytes=1000))
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert sorted_rows(joined_df, "doc_id", "fingerprint") == broadcast_rows
    assert broadcast_df.columns == joined_df.columns == df.columns
    fingerprints = [fingerprint for _, fingerprint in broadcast_rows]
    assert (
        len(fingerprints),
        len(set(fingerprints[:3])),
        len(set(fingerprints[:7])),
    ) == (len(rows), 1, 5)
    assert set(fingerprints[-31:]) == {fingerprints[7]}


def test_parquet_fingerprint_plan_has_no_shuffle_udf_or_json_parsing(
    spark, tiny_dir, lexicon
):
    fingerprinted_df = with_fingerprint(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), lexicon
    )
    assert not re.search(
        "Exchange|Python|Arrow|Pandas|from_json", get_executed_plan(fingerprinted_df)
    )


def test_reloaded_lexicon_produces_same_fingerprints(spark, corpus, tmp_path):
    saved = Lexicon.of(
        make_documents_df(spark, corpus[:100]), IMatch(max_idf=4, subsets=20, seed=7)
    )
    saved.save(str(tmp_path))
    loaded = Lexicon.load(spark, str(tmp_path))
    new_texts = [None, *corpus[90:]]
    assert loaded.method == saved.method
    assert compute_fingerprints(spark, new_texts, loaded) == compute_fingerprints(
        spark, new_texts, saved
    )
    (tmp_path / "method.json").unlink()
    with pytest.raises(InvalidOptionsError, match="no complete lexicon"):
        Lexicon.load(spark, str(tmp_path))


def test_similarity_of_null_and_empty_inputs(spark, corpus, lexicon):
    empty, non_empty = compute_fingerprints(spark, ["", corpus[0]], lexicon)
    pairs_df = make_df(
        spark,
        [(0, empty, empty), (1, empty, non_empty), (2, None, non_empty)],
        n="int",
        one="string",
        other="string",
    )
    assert sorted_rows(
        pairs_df.select("n", lexicon.method.likeness("one", "other"))
    ) == [(0, 1), (1, 0), (2, None)]


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert with_fingerprint(empty_df, Lexicon.of(empty_df)).collect() == []


@pytest.mark.parametrize(
    "changes", [{"min_idf": 10}, {"subsets": 0}, {"subsets": 257}, {"shrinkage": 1}]
)
def test_rejects_invalid_config(changes):
    with pytest.raises(InvalidOptionsError):
        IMatch(**changes)
