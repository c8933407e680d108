"""Test quality counts against a Python reference, and the line CRF against brute force and labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taxonrisk.llm import queries
from taxonrisk.llm.quality.crf import LineCrf, TaggedLines, log_likelihood
from taxonrisk.llm.quality.rules import (
    COUNTS,
    DEFAULT_LINE_MODEL,
    assess_quality,
    train_line_model,
)
from taxonrisk.sources.tables import read_table
from tests.llm import support
from tests.support import assert_same_rows, get_executed_plan, make_df


def reference_counts(text: str | None) -> tuple:
    words = support.split_words(text)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    ngrams = list(zip(*(words[i:] for i in range(8))))
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def path_score(tags, emissions, switch_cost: float) -> float:
    return np.dot(tags, emissions) - switch_cost * sum(
        a != b for a, b in pairwise(tags)
    )


@given(st.lists(st.integers(-5, 5), max_size=7), st.integers(0, 4))
def test_viterbi_finds_highest_scoring_path(emissions, switch_cost):
    tags = LineCrf({}, switch_cost).decode(emissions)
    paths = product((0, 1), repeat=len(emissions))
    best_score = max(path_score(path, emissions, switch_cost) for path in paths)
    assert path_score(tags, emissions, switch_cost) == best_score


def test_log_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(15, 2))
    tags = rng.integers(2, size=15)
    positions = np.array([*range(5), 0, *range(7), 0, 1])
    doc_starts = [5, 6, 13]
    theta = rng.normal(size=3)

    def brute_force(parameters: np.ndarray) -> float:
        total = 0.0
        for doc_tags, doc_features in zip(
            np.split(tags, doc_starts), np.split(features, doc_starts)
        ):
            emissions = doc_features @ parameters[:2]
            paths = product((0, 1), repeat=len(doc_tags))
            scores = [path_score(path, emissions, parameters[2]) for path in paths]
            total += path_score(
                doc_tags, emissions, parameters[2]
            ) - np.logaddexp.reduce(scores)
        return total

    value, gradient = log_likelihood(theta, TaggedLines(features, tags, positions))
    finite_diffs = [
        (brute_force(theta + step) - brute_force(theta - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert value == pytest.approx(brute_force(theta)) and gradient == pytest.approx(
        finite_diffs, abs=1e-5
    )


def test_counts_match_reference():
    rng = random.Random(9)
    fragments = ["a ", "a ", "b ", "\n", "\n", "\r\n", "#<é", "\x1c", "\x85", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(80)]
    phrase = support.random_text(rng, 9)
    texts += [
        f"{phrase} {support.random_text(rng, count)} {phrase}"
        for count in (1, 2, 41, 42)
    ]
    documents = [*enumerate(texts), *support.make_edge_case_documents(rng)]
    rows = support.collect_in_input_order(
        assess_quality(support.make_documents_df(documents)), documents
    )
    for row, (_, text) in zip(rows, documents):
        assert tuple(
            row[name] for name in (*COUNTS, "base_failed")
        ) == reference_counts(text)
        assert not (row.kept and row.base_failed)


def test_tags_lines_in_context_and_filters_on_boilerplate_ratio():
    rng = random.Random(10)
    # Synthetic boilerplate. The ambiguous line gets the same tag as its neighbours.
    menu = "Home | News | Shop"
    ambiguous = "Our story"
    footer = "© 2031 Nobody. All rights reserved"
    article = [
        menu,
        support.random_text(rng, 40),
        "",
        ambiguous,
        support.random_text(rng, 40),
        footer,
    ]
    nav_page = [
        menu,
        ambiguous,
        footer,
        "Log in | Sign up | Help | Jobs",
        support.random_text(rng, 6),
    ]
    documents = [(1, "\n".join(article)), (2, "\n".join(nav_page))]
    assessed_df = assess_quality(support.make_documents_df(documents))
    rows = support.collect_in_input_order(assessed_df, documents)
    actual = [(row.boilerplate_lines, row.base_failed, row.kept) for row in rows]
    assert actual == [([0, 5], False, True), ([0, 1, 2, 3], False, False)]
    plan = get_executed_plan(assessed_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_training_uses_whole_documents_within_line_limit(monkeypatch):
    monkeypatch.setattr(LineCrf, "refit", lambda _, lines: lines)
    rng = random.Random(11)
    lengths = [1, 2, 7, 40, 300]
    texts = [
        "\n\n".join(support.random_text(rng, 25) for _ in range(length))
        for length in lengths
    ]
    docs_df = support.make_documents_df(
        [*enumerate(texts), (2, texts[2]), (5, None), (6, "too short")]
    )
    rows = [(i, int(i != 1), [0, 12] if i == 2 else None) for i in range(7)]
    labels_df = make_df("doc_id long, quality int, boilerplate_lines array<int>", rows)
    lines = train_line_model(docs_df, labels_df)
    assert sorted(lines.places) == sorted(
        position for n in lengths for position in range(n)
    )
    assert sorted(lines.places[lines.tags]) == [0, 0, 1, 6]
    assert len(train_line_model(docs_df, labels_df, max_lines=100).places) == 50


@pytest.mark.parametrize("switching", [0.05, 0.3])
def test_learns_switch_cost_from_adjacent_lines(switching):
    rng = np.random.default_rng(12)
    switch_masks = [rng.random(rng.integers(1, 30)) < switching for _ in range(600)]
    tags = np.concatenate(
        [(i + np.cumsum(mask)) % 2 for i, mask in enumerate(switch_masks)]
    )
    positions = np.concatenate([np.arange(len(mask)) for mask in switch_masks])
    model = LineCrf({"bias": 0}, 1).refit(
        TaggedLines(np.ones((len(tags), 1)), tags, positions)
    )
    assert model.switch_cost == pytest.approx(np.log(1 / switching - 1), abs=0.15)


def test_handles_empty_input():
    empty_df = support.make_documents_df([])
    assert (
        train_line_model(empty_df, make_df("doc_id long, quality int", [(1, None)]))
        == DEFAULT_LINE_MODEL
    )
    assert assess_quality(empty_df).select("kept").isEmpty()


def test_predictions_agree_with_held_out_labels(spark, sample_folder):
    docs_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    model = train_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out = (
        assess_quality(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert (
        model != DEFAULT_LINE_MODEL
        and (held_out.kept == held_out.quality).mean() > 0.95
    )


def test_query_matches_reference_on_sample_data(spark, sample_folder, sample_texts):
    result_df = queries.quality_verdicts(spark, sample_folder).select(
        "doc_id", *COUNTS, "base_failed"
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_counts(text)) for doc_id, text in sample_texts]
    )
