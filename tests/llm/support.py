"""Builders of small corpus tables. All their text is made up for the tests."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from ballpark.llm.tokens import DEFAULT_VOCABULARY
from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key keys row count weight leader component kept length start offset piece lane number first score place goes "
    "listed digest vector license origin folder notice part state n_tokens _word"
).split()


def make_documents_df(spark, texts):
    """Build a documents DataFrame from ``(id, text)`` pairs, or from plain texts with ids assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, doc_id="bigint", text="string")


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES), "map(1, 2) AS `a.b`"
    )


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = prose(rng, 1)
    return " ".join(words)


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = DEFAULT_VOCABULARY) -> list[list[int]]:
    """Return the token ids produced by running the tokenizer directly on each full text."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbors = {node: set() for node in nodes}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_by_node = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbors[node])
    return component_by_node


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))
