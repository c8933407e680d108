"""Exact-duplicate groups match a dictionary-based reference for any merge tree shape."""

import random

import pytest
from pyspark.sql.functions import col, lower, when

from taxonrisk.llm import queries, queries_sql
from taxonrisk.llm.core.expressions import normalize_whitespace
from taxonrisk.llm.dedup import exact
from taxonrisk.llm.dedup.exact import mark_exact_duplicates
from tests.llm import support
from tests.support import assert_matches_sql


def reference_groups(documents, sign: int) -> list[tuple]:
    members_by_text: dict[str, list] = {}
    for index, (doc_id, text) in enumerate(documents):
        members_by_text.setdefault(text or "", []).append(
            (doc_id is None, sign * (doc_id or 0), index)
        )
    groups = [members_by_text[text or ""] for _, text in documents]
    keep_indices = [min(group)[-1] for group in groups]
    return [
        (documents[keep_idx][0], len(groups[i]), keep_idx == i)
        for i, keep_idx in enumerate(keep_indices)
    ]


def actual_groups(documents, **options) -> list[tuple]:
    marked_df = mark_exact_duplicates(support.make_documents_df(documents), **options)
    return [
        (r.keep_id, r.group_size, r.kept)
        for r in support.collect_in_input_order(marked_df, documents)
    ]


@pytest.fixture(scope="module")
def documents() -> list[support.Document]:
    rng = random.Random(31)
    long_text = support.random_text(rng, 30_000)
    pool = [support.random_text(rng, rng.randrange(1, 9)) for _ in range(150)]
    texts = [
        *rng.choices(pool, k=400),
        *["hot"] * 200,
        long_text,
        long_text,
        f"{long_text[:-1]}!",
    ]
    texts += ["é", "e\N{COMBINING ACUTE ACCENT}", "Hot", "hot ", "hot\0"]
    rows = [
        *zip(rng.sample(range(-3000, 3000), len(texts)), texts),
        *support.make_edge_case_documents(rng),
    ]
    rows += [
        (-(2**63), "ends"),
        (2**63 - 1, "ends"),
        (None, "unnamed"),
        (None, "unnamed"),
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("keep", "sign"), [("smallest", 1), ("largest", -1)])
def test_groups_match_reference(documents, keep, sign):
    assert actual_groups(documents, keep=keep) == reference_groups(documents, sign)


def test_handles_hash_collisions_in_deep_tree_with_many_runs(documents, monkeypatch):
    monkeypatch.setattr(exact, "RUN_BYTES", 10_000)
    assert actual_groups(
        documents, bits_per_round=1, digest_bits=5
    ) == reference_groups(documents, 1)


def test_hot_key_has_one_entry_per_run_at_every_level(spark, monkeypatch):
    original_verify = exact._verified
    compared_counts = []

    def verify_spy(tied_df, texts_df):
        compared_counts.append(tied_df.count())
        return original_verify(tied_df, texts_df)

    monkeypatch.setattr(exact, "_verified", verify_spy)
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs_df = (
        spark.range(30_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    marked_df = mark_exact_duplicates(docs_df, bits_per_round=1)
    assert sorted(marked_df.groupBy("group_size", "kept").count().collect()) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]
    assert max(compared_counts) <= 8 and compared_counts == sorted(
        compared_counts, reverse=True
    )


def test_normalises_text_before_deduplicating():
    documents = [(1, "A  b"), (2, "a\nB "), (3, "ab"), (4, None), (5, " ")]
    groups = actual_groups(
        documents, normalise=lambda text: lower(normalize_whitespace(text))
    )
    assert [keep_id for keep_id, *_ in groups] == [1, 1, 3, 4, 4]


def test_handles_empty_input_and_rejects_invalid_keep_option():
    assert actual_groups([]) == []
    with pytest.raises(ValueError, match="newest"):
        actual_groups([], keep="newest")


def test_query_matches_sql(spark, sample_folder):
    result_df = queries.exact_duplicates(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES, sample_folder)
