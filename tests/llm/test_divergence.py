"""Test the source divergence audit against a per-term sum using arbitrary-precision integers."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from taxonrisk.llm import queries, queries_sql
from taxonrisk.llm.divergence import audit, levels
from taxonrisk.llm.divergence.audit import audit_sources
from tests.llm import support
from tests.support import assert_matches_sql, assert_same_rows, make_df

# The trailing columns deliberately collide with output and internal column names.
DOCUMENTS_SCHEMA = (
    "text string, lang string, source string, rank int, data int, term int, `a.b` int"
)


def reference_terms(text: str | None) -> list[str]:
    lowercase_text = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercase_text)


def reference_audit(
    documents, min_documents=10, smoothing=2, top_terms=10
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for text, lang, source in documents:
        term_counts[lang or ""][source or ""].update(reference_terms(text))
        doc_frequencies[lang or ""].update(set(reference_terms(text)))

    def compute_distribution(counts: Counter, lang: str) -> dict[str, int]:
        smoothed_counts = {
            t: counts[t] + smoothing
            for t, n in doc_frequencies[lang].items()
            if n >= min_documents
        }
        total = sum(smoothed_counts.values())
        return {
            term: 1 + 10**9 * count // total for term, count in smoothed_counts.items()
        }

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def rank_by_value(values: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (item, values[item], rank)
            for rank, item in enumerate(sorted_items, start=1)
        ]

    rows = []
    for lang, source_counts in term_counts.items():
        lang_dist = compute_distribution(sum(source_counts.values(), Counter()), lang)
        source_dists = {
            source: compute_distribution(counts, lang)
            for source, counts in source_counts.items()
        }
        for source, p in source_dists.items():
            pair_scores = {
                s: sum(term_divergence(p[t], q[t]) for t in p)
                for s, q in source_dists.items()
                if s != source
            }
            term_scores = {
                t: term_divergence(p[t], lang_dist[t])
                for t in p
                if source_counts[source][t] and p[t] > lang_dist[t]
            }
            rows += [(lang, source, "pair", *row) for row in rank_by_value(pair_scores)]
            rows += [
                (lang, source, "term", *row)
                for row in rank_by_value(term_scores)[:top_terms]
            ]
    return rows


def make_mixed_documents(rng: random.Random) -> list[tuple]:
    vocabulary = [*support.random_words(rng, 300), "É", "é", "😀", "￿", "a\xa0b", "İ"]
    weights = [1 / rank for rank in range(1, 301)] + [0.05] * 6
    sources = ["hot"] * 6 + ["a", "B", "\U0001f600", "￿", "", None, *"pqrs"]

    def random_text() -> str:
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice(" \n_7@[`{") for word in words
        )

    langs = ["en", "en", "de", "", None]
    rows = [(random_text(), rng.choice(langs), rng.choice(sources)) for _ in range(900)]
    rows += [(text, "en", "odd") for _, text in support.make_edge_case_documents(rng)]
    rows += [
        (None, "en", "void"),
        ("123", "en", "digits"),
        *[("one source", "fr", "a")] * 12,
    ]
    rows += [("too rare", "es", source) for source in "abc"]
    return rows + [(" ".join("klmnopqrstuvwxyz"), "de", "tied")] * 10


def test_audit_matches_reference():
    documents = make_mixed_documents(random.Random(34))
    actual_df = audit_sources(make_df(DOCUMENTS_SCHEMA, documents))
    assert actual_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(actual_df, reference_audit(documents))


def test_audit_matches_reference_with_small_blocks_and_salted_joins(
    monkeypatch, always_salted
):
    for name, size in {"BLOCK_TERMS": 50, "TILE_GROUPS": 4, "MAX_COLUMNS": 20}.items():
        monkeypatch.setattr(levels, name, size)
    documents = make_mixed_documents(random.Random(35))
    options = {"min_documents": 4, "smoothing": 1, "top_terms": 3}
    actual_df = audit_sources(make_df(DOCUMENTS_SCHEMA, documents), **options)
    assert_same_rows(actual_df, reference_audit(documents, **options))


def test_contingency_tables_count_terms_per_frequency_pair(monkeypatch):
    monkeypatch.setattr(levels, "TILE_GROUPS", 2)
    rng, groups = random.Random(36), range(3, 8)
    term_counts = [
        {group: rng.choice([0, 0, 1, 2, 10**12]) for group in groups}
        for _ in range(200)
    ]
    rows = [
        (i, g, n, 3, 8)
        for i, counts in enumerate(term_counts)
        for g, n in counts.items()
        if n
    ]
    schema = (
        "term_number long, group long, count long, first_group long, end_group long"
    )
    cells = Counter(
        (g, n[g], h, n[h])
        for n in term_counts
        for g in groups
        for h in groups
        if g < h and n[g] + n[h]
    )
    expected = [(*cell, n_terms) for cell, n_terms in cells.items()]
    assert_same_rows(levels.build_contingency_tables(make_df(schema, rows)), expected)


def test_shares_are_exact_for_very_large_counts():
    rows = [(10**13 - 3, 10**14), (10**13 - 2, 10**14), (2**62, 2**62 + 3)]
    share_col = audit._DivergenceParams(2).share(col("count"), "mass")
    expected = [(1 + 10**9 * (count + 2) // total,) for count, total in rows]
    assert_same_rows(make_df("count long, mass long", rows).select(share_col), expected)


def test_handles_empty_input():
    assert audit_sources(make_df(DOCUMENTS_SCHEMA, [])).select("item", "rank").isEmpty()


def test_query_matches_reference_sql(spark, sample_folder):
    actual_df = queries.source_divergence(spark, sample_folder)
    assert_matches_sql(actual_df, queries_sql.SOURCE_DIVERGENCE, sample_folder)
