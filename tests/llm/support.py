"""Test helpers for generating synthetic text and edge-case document DataFrames."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from taxonrisk.llm.core import linking
from tests.support import make_df

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "data",
    "node",
    "leader",
    "shard",
    "found",
    "document",
    "_column_3",
    "a.b`c",
]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzç" for vowel in "aeioué"
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words)) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents(
    rng: random.Random, first_id: int = 9000
) -> list[Document]:
    """Build documents with nulls, blanks, very long text, duplicate rows and IDs, and unusual characters."""
    duplicate_text = random_text(rng, 60)
    null_id_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        random_text(rng, 40_000),
        "\0 \xa0x  😀 İß\n\n" * 40,
    ]
    unique_id_docs = list(enumerate(texts, start=first_id))
    duplicate_id_docs = [
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (first_id + 50, random_text(rng, 30)),
    ]
    null_id_docs = [(None, null_id_text), (None, None)]
    return [
        *unique_id_docs,
        *duplicate_id_docs,
        *null_id_docs,
        (first_id + 51, null_id_text),
        (-7, "x"),
    ]


def make_documents_df(documents: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with the row index in all ``CONFLICTING_COLUMNS``."""
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` int" for name in CONFLICTING_COLUMNS
    )
    rows = [
        (*document, *[index] * len(CONFLICTING_COLUMNS))
        for index, document in enumerate(documents)
    ]
    return make_df(f"doc_id long, text string, {extra_schema}", rows)


def collect_in_input_order(
    result_df: DataFrame, documents: Sequence[Document]
) -> list[Row]:
    """Collect a result derived from :func:`make_documents_df` in input order.

    Assert that each input row appears exactly once, with its ID and extra columns unchanged.
    """
    rows = sorted(result_df.collect(), key=lambda row: row[CONFLICTING_COLUMNS[0]])
    passthrough_values = [
        (row.doc_id, {row[name] for name in CONFLICTING_COLUMNS}) for row in rows
    ]
    assert passthrough_values == [
        (doc_id, {index}) for index, (doc_id, _) in enumerate(documents)
    ]
    return rows


def argsort_by_doc_id(documents: Sequence[Document]) -> list[int]:
    ids = [doc_id for doc_id, _ in documents]
    return sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))


def least_reachable(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def track_compared_pairs(monkeypatch) -> list[int]:
    """Return a list that records the number of candidate pairs in each exact verification call."""
    original_confirmed = linking._confirmed
    pair_counts = []

    def confirmed_spy(pairs_df: DataFrame, *args) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(linking, "_confirmed", confirmed_spy)
    return pair_counts
