"""Mixing targets match a reference redistribution; dependent rounding is sum-preserving and unbiased."""

import random

import numpy as np
import pytest

from taxonrisk.llm import queries
from taxonrisk.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    round_dependently,
    with_word_size,
)
from tests.llm import support
from tests.support import assert_same_rows, make_df

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, rank string"


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_meets_targets(plan_rows) -> None:
    rows_by_source: dict = {}
    for row in plan_rows:
        rows_by_source.setdefault(row.source, []).append(row)
    sizes = {
        name: sum(row.size or 0 for row in rows)
        for name, rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        rows = [row for row in rows_by_source[name] if row.size]
        assert all(
            r.source_size == sizes[name] and r.target == pytest.approx(target)
            for r in rows
        )
        assert all(
            abs(row.copies - target / sizes[name]) < 1 and row.copies <= 3
            for row in rows
        )
        error = abs(sum(row.size * row.copies for row in rows) - target)
        assert error <= max((row.size for row in rows), default=0) / 2 + 0.01
    assert not any(row.copies for row in plan_rows if not row.size)


def test_dependent_rounding_preserves_sum_and_expected_values():
    masses = [10, 450, 30, 99, 200]
    capacities = [100, 500, 300, 100, 1000]
    rng = np.random.default_rng(14)
    outcomes = np.array(
        [round_dependently(masses, capacities, rng) for _ in range(8000)]
    )
    assert (outcomes.sum(axis=1) == sum(masses)).all()
    assert (((0 < outcomes) & (outcomes < capacities)).sum(axis=1) <= 1).all()
    assert np.abs((outcomes.mean(axis=0) - masses) / capacities).max() < 0.02


@pytest.mark.parametrize(("fanout", "seed"), [(1024, 1), (20, 2)])
def test_mean_copies_per_document_match_sampling_rate(fanout, seed):
    # Each source is an independent trial. The longest document alone exceeds the target.
    sizes = [9000, 2800, 2100, 1400, *range(400, 10, -13)]
    rows = [
        (i, str(source), size) for source in range(3000) for i, size in enumerate(sizes)
    ]
    docs_df = make_df(SIZED_DOCUMENTS_SCHEMA, rows)
    plan_df = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (1,)),
        volume=0.3,
        seed=seed,
        fanout=fanout,
    )
    plan_df = plan_df.selectExpr("*", "size * copies AS taken").toPandas()
    assert plan_df.groupby("doc_id").copies.mean().tolist() == pytest.approx(
        [0.3] * 34, abs=0.03
    )
    assert (
        plan_df.groupby("source").taken.sum() - 0.3 * sum(sizes)
    ).abs().max() < sizes[0]


def test_source_rounding_error_is_usually_small():
    sizes = np.array([2800, 2100, 1400, *range(600, 10, -13)])
    rng = np.random.default_rng(17)
    masses_and_capacities = [(sizes * n).tolist() for n in (3000, 10_000)]
    copies = (
        np.array(
            [
                round_dependently(*masses_and_capacities, rng, is_root=True)
                for _ in range(1500)
            ]
        )
        > 0
    )
    relative_errors = np.abs(copies @ sizes / (0.3 * sizes.sum()) - 1)
    assert np.median(relative_errors) < 0.02 and relative_errors.max() < sizes[0] / (
        0.3 * sizes.sum()
    )


def test_deep_tree_meets_targets_regardless_of_partitioning():
    rng = random.Random(15)
    names = ["hot"] * 40 + ["a", "Z", "\U0001f600", "￿", None] * 6 + ["", "rare"]
    rows = [(i, rng.choice(names), rng.randrange(1, 200), "kept") for i in range(1500)]
    rows += [(7, "hot", 50, "kept")] * 200 + [
        (None, None, 9, "kept"),
        (8, "void", None, "kept"),
    ]
    docs_df = make_df(SIZED_DOCUMENTS_SCHEMA, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df, fanout=12)
    assert_same_rows(plan_df.select(docs_df.columns), rows)
    assert_meets_targets(plan_df.collect())
    assert_same_rows(plan_mix(docs_df.repartition(5), weights_df, fanout=12), plan_df)
    copies = [
        (row.doc_id, copy) for row in plan_df.collect() for copy in range(row.copies)
    ]
    assert_same_rows(apply_mix(plan_df).select("doc_id", "copy"), copies)


def test_unweighted_sources_get_zero_copies_and_upsampling_is_capped():
    docs_df = make_df(SIZED_DOCUMENTS_SCHEMA, [(1, "a", 10, None), (2, "b", 990, None)])
    plan_df = plan_mix(
        docs_df, make_df("source string, weight int", [("a", 1), ("c", 9)])
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "copies"), [(1, 30.0, 3), (2, 0.0, 0)]
    )


def test_size_equals_word_count_for_edge_cases():
    documents = support.make_edge_case_documents(random.Random(16))
    rows = support.collect_in_input_order(
        with_word_size(support.make_documents_df(documents)), documents
    )
    assert [row.size for row in rows] == [
        len(support.split_words(text)) for _, text in documents
    ]


def test_handles_empty_input():
    docs_df = make_df(SIZED_DOCUMENTS_SCHEMA, [])
    assert apply_mix(plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))).isEmpty()


def test_query_meets_targets_on_sample_data(spark, sample_folder, sample_texts):
    plan_rows = queries.source_mix(spark, sample_folder).collect()
    sizes = [(doc_id, len(support.split_words(text))) for doc_id, text in sample_texts]
    assert_same_rows([(row.doc_id, row.size) for row in plan_rows], sizes)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_meets_targets(plan_rows)
