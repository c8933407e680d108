"""Near-duplicate groups match a brute-force Jaccard comparison of the full shingle sets."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from taxonrisk.llm import queries, queries_sql
from taxonrisk.llm.dedup.documents import MinHash, mark_near_duplicates
from tests.llm import support
from tests.support import assert_matches_sql, make_df


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_groups_match_brute_force():
    rng = random.Random(4)
    base, sliding, borderline = (
        support.random_words(rng, count) for count in (120, 400, 104)
    )
    texts = [" ".join(sliding[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        " ".join(w if rng.random() > 0.02 else f"{w}x{i}" for w in base)
        for i in range(90)
    ]
    texts += [
        " ".join(borderline),
        " ".join(borderline[:79]),
        " ".join(borderline[26:]),
        "\n".join(borderline).title(),
    ]
    texts += ["Two words", "two\tWORDS ", "É b", "é b", *[" ".join(base)] * 60]
    documents = [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *support.make_edge_case_documents(rng),
    ]
    assert_groups_match_brute_force(documents)


def test_outliers_of_large_group_are_not_compared_with_every_member(monkeypatch):
    rng = random.Random(24)
    base = support.random_words(rng, 150)
    fillers = support.random_words(rng, 20)
    variants = [
        [w if rng.random() > 0.03 else rng.choice(fillers) for w in base]
        for _ in range(700)
    ]
    texts = [
        " ".join(words[: 150 if i % 20 else 115 + i % 7])
        for i, words in enumerate(variants)
    ]
    pair_counts = support.track_compared_pairs(monkeypatch)
    assert_groups_match_brute_force(list(enumerate([*texts, " ".join(base)])))
    assert sum(pair_counts) < 40 * len(texts), pair_counts


def assert_groups_match_brute_force(documents) -> None:
    order = support.argsort_by_doc_id(documents)
    shingle_sets = [shingles(documents[i][1]) for i in order]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n_shared := len(a & b)) and 4 * n_shared >= 3 * (len(a) + len(b) - n_shared)
    ]
    rows = support.collect_in_input_order(
        mark_near_duplicates(support.make_documents_df(documents)), documents
    )
    for i, root in enumerate(support.least_reachable(len(order), edges)):
        row = rows[order[i]]
        expected = (len(shingle_sets[i]), documents[order[root]][0], i == root)
        assert (row.n_shingles, row.component_id, row.kept) == expected


def test_odd_sketches_estimate_high_similarities_accurately():
    minhash, rng = MinHash(), np.random.default_rng(5)
    pairs = []
    for n_shared in np.repeat([750, 900, 980], 100):
        elements = rng.integers(1 << 64, size=1000, dtype=np.uint64)
        offset = (1000 - n_shared) // 2
        sketches = minhash.odd_sketches(
            minhash.sample([elements[offset:], elements[:-offset]])
        )
        pairs.append((n_shared / 1000, *sketches.tolist()))
    error = minhash.estimate(col("a"), col("b")) - col("truth")
    pairs_df = make_df("truth double, a array<long>, b array<long>", pairs)
    for jaccard, bias, stddev in (
        pairs_df.groupBy("truth").agg(avg(error), F.stddev(error)).collect()
    ):
        assert abs(bias) < 0.01 and stddev < 1.3 * minhash.deviation(jaccard)


def test_handles_empty_input():
    assert (
        mark_near_duplicates(support.make_documents_df([]))
        .select("component_id", "kept")
        .isEmpty()
    )


def test_query_matches_sql(spark, sample_folder):
    result_df = queries.near_duplicates(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATES, sample_folder)
