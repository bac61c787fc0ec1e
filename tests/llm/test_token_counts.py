import pytest

from ballpark.concurrency import run_concurrently
from ballpark.errors import InvalidOptionsError
from ballpark.llm.token_counts import (
    TokenCountStore,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from ballpark.llm.tokens import Vocabulary
from ballpark.sources import files
from tests.llm.support import (
    reference_token_ids,
    vocabulary_path,
    with_clashing_columns,
)
from tests.support import make_df, sorted_rows


def counts(spark, rows):
    return make_df(
        spark,
        rows,
        source="string",
        lang="string",
        tokenizer_version="string",
        n_tokens="bigint",
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenCountStore(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [None, "", "Hello, World!", "Hello, World!", "ünï " * 50_000]
    rows = [(doc_id, None, "en", text) for doc_id, text in enumerate(texts)]
    df = with_clashing_columns(
        make_df(
            spark, rows, doc_id="bigint", source="string", lang="string", text="string"
        )
    )
    vocabulary = Vocabulary.load(spark, str(vocabulary_path(name)))
    assert vocabulary.version.startswith(name.replace(".json", "@"))
    assert sorted_rows(count_tokens(df, vocabulary)) == [
        (doc_id, None, "en", vocabulary.version, len(ids))
        for doc_id, ids in enumerate(reference_token_ids(texts, name))
    ]


def test_totals_and_rollups_reflect_inserts_updates_and_deletes(spark, ledger):
    initial_rows = [
        ("web", "en", "v1", 10),
        ("web", "en", "v1", 10),
        ("web", "de", "v1", 5),
        (None, None, "v1", None),
    ]
    ledger.commit(
        0, build_insert_deltas(counts(spark, [*initial_rows, ("books", "fr", "v1", 9)]))
    )
    updated_rows = [("web", "en", "v1", 7), ("web", "en", "v2", 4)]
    ledger.commit(
        1,
        build_update_deltas(
            counts(spark, initial_rows[1:3]), counts(spark, updated_rows)
        ),
    )
    ledger.commit(2, build_delete_deltas(counts(spark, [("books", "fr", "v1", 9)])))
    assert sorted_rows(ledger.totals()) == [
        ("web", "en", "v1", 2, 17),
        ("web", "en", "v2", 1, 4),
        (None, None, "v1", 1, 0),
    ]
    assert sorted_rows(
        ledger.rollups().filter("tokenizer_version = 'v1'"),
        "level",
        "source",
        "lang",
        "n_docs",
    ) == [
        ("all", None, None, 3),
        ("language", None, "en", 2),
        ("language", None, None, 1),
        ("source", "web", None, 2),
        ("source", None, None, 1),
        ("source and language", "web", "en", 2),
        ("source and language", None, None, 1),
    ]


def test_commit_is_idempotent_under_retries_and_concurrency(spark, ledger):
    deltas_df = build_insert_deltas(counts(spark, [("web", "en", "v1", 10)]))
    run_concurrently(
        spark,
        {job: lambda job=job: ledger.commit(job % 2, deltas_df) for job in range(4)},
    )
    assert not ledger.commit(
        0, deltas_df.filter("raise_error('must not be read')::boolean")
    )
    assert (ledger.batches(), sorted_rows(ledger.totals())) == (
        ["0", "1"],
        [("web", "en", "v1", 2, 20)],
    )


@pytest.mark.parametrize(
    ("stopped_at", "seen_meanwhile"), [("second.json", 1), ("rollup.json", 2)]
)
def test_interrupted_commit_is_atomic(
    spark, ledger, monkeypatch, stopped_at, seen_meanwhile
):
    deltas_df = build_insert_deltas(counts(spark, [("web", "en", "v1", 10)]))
    original_write_text = files.write_text

    def failing_write_text(spark, path, text):
        if path.endswith(stopped_at):
            raise OSError("stopped")
        original_write_text(spark, path, text)

    ledger.commit("first", deltas_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_text", failing_write_text)
        ledger.commit("second", deltas_df)
    assert ledger.totals().first().n_docs == seen_meanwhile
    ledger.commit("second", deltas_df)
    ledger.commit("third", deltas_df)
    assert sorted_rows(ledger.totals()) == [("web", "en", "v1", 3, 30)]


def test_empty_store_empty_batch_and_unsafe_batch_id(spark, ledger):
    assert ledger.totals().collect() == []
    assert ledger.commit("nothing", build_insert_deltas(counts(spark, [])))
    assert ledger.rollups().collect() == []
    with pytest.raises(InvalidOptionsError):
        ledger.commit("../outside", build_insert_deltas(counts(spark, [])))
