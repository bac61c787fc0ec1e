"""Fill-in-the-middle examples. All texts written out here are made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ballpark.errors import InvalidOptionsError
from ballpark.llm import queries
from ballpark.llm.definitions import INFILLING_EXAMPLES_SQL
from ballpark.llm.infilling import (
    FenwickTree,
    InfillingConfig,
    compute_split_lengths,
    apply_fill_in_middle,
)
from tests.llm.support import (
    run_duckdb_query,
    make_documents_df,
    prose,
    to_string_array,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "Zz",
    "word" * 40,
    " ",
    "\n",
    "é",
    "日本",
    "😀",
    "@",
    "[",
    "`",
    "{",
    "7",
    "<",
    "<S",
    "M>",
    "\x00",
]


def split_units(text) -> list[str]:
    return re.findall("[A-Za-z]+|[^A-Za-z]", text or "")


def reference_infill(doc_id, text) -> tuple:
    units, text = split_units(text), text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first_split_draw, second_split_draw, fim_draw, form_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(
        draw % (len(units) + 1) for draw in (first_split_draw, second_split_draw)
    )
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if form_draw % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.mark.parametrize("size", [1, 2, 7, 64, 100])
def test_fenwick_tree_matches_prefix_sums(size):
    counts = np.random.default_rng(size).integers(0, 3, (size, 2))
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    tree = FenwickTree(counts)
    assert np.array_equal(tree.totals(np.arange(size + 1)), prefix_sums)
    limits = np.arange(prefix_sums[-1, 1] + 2)
    indices, sums = tree.descend(1, limits)
    assert np.array_equal(
        indices, np.searchsorted(prefix_sums[:, 1], limits, side="right") - 1
    )
    assert np.array_equal(sums, prefix_sums[indices])


def test_split_lengths_are_correct_at_every_split_point():
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a" * 64,
        "b" * 64,
        "é" * 32,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(40)),
        "",
    ]
    cases = [
        (text, split, units)
        for text in texts
        for units in [split_units(text)]
        for split in range(len(units) + 1)
    ]
    actual = compute_split_lengths(
        to_string_array([text for text, *_ in cases]),
        np.array([(len(units), split) for _, split, units in cases]),
    )
    assert actual.tolist() == [
        [len(units), len("".join(units[:split])), len("".join(units[split:]))]
        for _, split, units in cases
    ]


def test_edge_case_rows_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))))
        for doc_id in range(-100, 200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "has <M> in it"),
        (203, "twice"),
        (203, "twice"),
    ]
    rows += [(204, prose(rng, 400_000)), (205, "x" * 2_000_000), (None, "no id at all")]
    examples_df = apply_fill_in_middle(
        with_clashing_columns(make_documents_df(spark, rows)).withColumn("form", lit(1))
    )
    assert "Exchange" not in get_executed_plan(examples_df)
    assert sorted_rows(examples_df) == [reference_infill(*row) for row in rows]
    restored_df = examples_df.select(
        "doc_id", InfillingConfig().restore(col("text"), col("form"))
    )
    assert sorted_rows(restored_df) == [(doc_id, text or "") for doc_id, text in rows]


def test_custom_sentinels_and_rates(spark):
    config = InfillingConfig(
        100, 100, seed=5, prefix="<|pré|>", suffix="<|suf|>", middle="<|mid|>"
    )
    texts = [f"def f(x): return <P> x + {i}" for i in range(30)]
    examples_df = apply_fill_in_middle(make_documents_df(spark, texts), config)
    assert all(
        form == "spm" and text.startswith("<|suf|>")
        for form, text in sorted_rows(examples_df, "form", "text")
    )
    assert sorted_rows(
        examples_df.select("doc_id", config.restore(col("text"), col("form")))
    ) == list(enumerate(texts))


@pytest.mark.parametrize(
    "changes",
    [
        {"percent": 101},
        {"prefix": ""},
        {"prefix": "<S>"},
        {"middle": ">x"},
        {"middle": "||"},
    ],
)
def test_rejects_invalid_or_irreversible_config(changes):
    with pytest.raises(InvalidOptionsError):
        InfillingConfig(**changes)


def test_infilling_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.infilling_examples(spark, data_dir),
        run_duckdb_query(data_dir, INFILLING_EXAMPLES_SQL),
    )


def test_empty_input_and_null_text(spark):
    assert apply_fill_in_middle(make_documents_df(spark, [])).collect() == []
    assert sorted_rows(apply_fill_in_middle(make_documents_df(spark, [None]))) == [
        (0, 0, "plain", None, None, "")
    ]


def test_preserves_passthrough_columns(spark):
    rows = [(doc_id, f"made up text number {doc_id}") for doc_id in range(30)] + [
        (30, None)
    ]
    df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "cut", -col("doc_id")
    )
    examples_df = apply_fill_in_middle(df, keep=["cut", "a.b"])
    assert examples_df.columns == [*apply_fill_in_middle(df).columns, "cut", "a.b"]
    assert sorted_rows(examples_df.drop("a.b")) == [
        (*reference_infill(*row), -row[0]) for row in rows
    ]
    with pytest.raises(InvalidOptionsError, match="Text"):
        apply_fill_in_middle(df, keep=["Text"])
