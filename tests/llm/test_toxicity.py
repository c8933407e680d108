"""Test the label model on simulated voters and the classifier on held-out documents.

The insults in this module are synthetic test data.
"""

import math
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest

from taxonrisk.llm import queries
from taxonrisk.llm.toxicity import terms
from taxonrisk.llm.toxicity.classifier import score_toxicity, train_toxicity_model
from taxonrisk.llm.toxicity.label_model import LabelModel, fit_label_model
from taxonrisk.llm.toxicity.voters import (
    VoterPanel,
    group_lexicons_by_term,
    compute_votes,
)
from taxonrisk.runtime import Scratch
from tests.llm import support
from tests.support import make_df, pairwise_auc, to_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def weights(model) -> dict[str, float]:
    return dict(
        to_tuples(model.terms.where("weight IS NOT NULL").select("term", "weight"))
    )


def reference_score(text: str, model, vocab: dict) -> float:
    words = re.findall(r"[^\W_]+", text.lower())
    word_matches = [
        {word, *(f"{word[: n + 1]}*" for n in range(len(word)))} & {*vocab}
        for word in words
    ]
    votes = [
        sum(
            any(name in vocab[term].lexicons for term in matches)
            for matches in word_matches
        )
        >= min_count
        for name in (*model.panel.lexicons, *model.panel.mined)
        for min_count in (1, 2)
    ]
    votes += [
        bool(re.search(pattern, text.lower()))
        for pattern in model.panel.patterns.values()
    ]
    term_score = sum(vocab[term].weight or 0 for term in set().union(*word_matches))
    return 1 / (
        1 + math.exp(-model.intercept - term_score - np.dot(votes, model.voter_weights))
    )


@pytest.mark.parametrize("bitmap_words", [terms.MAX_BITMAP_WORDS, 1])
def test_voters_match_whole_words_stems_and_patterns(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(terms, "MAX_BITMAP_WORDS", bitmap_words)
    unused_words = support.random_words(random.Random(10), 200)
    panel = VoterPanel(
        {"rude": ["oaf", "grob*", "grobian", *unused_words]}, {"order": r"\bbegone\b"}
    )
    texts = ["An «OAF»!", "loaf oafs", "Grobian", "grobly,oaf", "BEGONE", ""]
    duplicated_df = make_df("key int, text string", [*enumerate(texts)] * 2)
    with Scratch(spark) as scratch:
        lexicons_df = scratch.store(group_lexicons_by_term(panel.entries(spark)))
        vote_rows = compute_votes(duplicated_df, panel, lexicons_df, scratch).collect()
    expected = [[1, 0, 0], [0, 0, 0], [1, 0, 0], [1, 1, 0], [0, 0, 1], [0, 0, 0]]
    assert [row.votes for row in sorted(vote_rows)] == expected


def test_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(11)
    toxic = rng.random(60_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.02, 0.03, 0.01, 0.05, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] ^ (rng.random(len(toxic)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.parents[5, 0] == 4 or model.parents[4, 0] == 5
    assert model.toxic_share == pytest.approx(0.2, abs=0.03)
    true_accuracies = votes[toxic].sum(axis=0) / votes.sum(axis=0)
    assert model.accuracies(patterns, counts) == pytest.approx(
        true_accuracies, abs=0.06
    )
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool)) < 0.2


def test_posterior_matches_enumerated_joint_distribution():
    rng = np.random.default_rng(13)
    toxic = rng.random(20_000) < 0.3
    votes = rng.random((len(toxic), 4)) < np.where(toxic[:, None], 0.6, 0.1)
    votes = np.column_stack([votes, votes[:, 0] | votes[:, 1]])
    labels = np.append(toxic[:3000], [np.nan] * 3000)
    model = fit_label_model(votes[:6000], np.ones(6000), labels, iterations=9)
    assert (model.parents[:, 1] >= 0).any()

    def joint_probability(pattern: tuple, label: int) -> float:
        probability = model.toxic_share if label else 1 - model.toxic_share
        for voter, parents in enumerate(model.parents):
            parent_state = sum(
                pattern[parent] << i for i, parent in enumerate(parents) if parent >= 0
            )
            rate = model.rates[voter, label, parent_state]
            probability *= rate if pattern[voter] else 1 - rate
        return probability

    patterns = list(product((0, 1), repeat=5))
    joint = np.array(
        [
            [joint_probability(pattern, label) for label in (0, 1)]
            for pattern in patterns
        ]
    )
    assert joint.sum() == pytest.approx(1)
    assert model.posterior(np.array(patterns, bool)) == pytest.approx(
        joint[:, 1] / joint.sum(1)
    )
    pattern_mask = (votes == [1, 0, 0, 0, 1]).all(axis=1)
    assert model.posterior(votes[pattern_mask]) == pytest.approx(
        toxic[pattern_mask].mean(), abs=0.06
    )


def test_labels_affect_classifier_only_through_posterior(monkeypatch):
    monkeypatch.setattr(
        LabelModel, "posterior", lambda _, votes: np.full(len(votes), 0.3)
    )
    rng = random.Random(15)
    texts = [
        f"{support.random_text(rng, 10)} {'stupid zorbag' * (i % 4 == 0)}"
        for i in range(200)
    ]
    docs_df = support.make_documents_df(enumerate(texts))
    model = train_toxicity_model(
        docs_df, make_df(LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(200)])
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([0.3] * 200)


def test_classifier_learns_term_not_covered_by_voters():
    rng = random.Random(12)
    insults = ["idiot zorbag moron", "stupid zorbag, scum", "pathetic loser zorbag"]
    insults.append("worthless idiot")
    texts = [
        f"{support.random_text(rng, 30)} {insults[i % 4] if i % 5 == 0 else ''}"
        for i in range(600)
    ]
    documents = [*enumerate(texts), *support.make_edge_case_documents(rng)]
    model = train_toxicity_model(
        support.make_documents_df(documents),
        make_df(LABELS_SCHEMA, [(None, 1), (3, None)]),
    )
    assert weights(model)["zorbag"] > 0

    documents.append((7000, f"{support.random_text(rng, 50_000)} {insults[0]}"))
    rows = support.collect_in_input_order(
        score_toxicity(support.make_documents_df(documents), model), documents
    )
    vocab = {row.term: row for row in model.terms.collect()}
    for row, (_, text) in zip(rows, documents):
        assert row.score == pytest.approx(reference_score(text or "", model, vocab))
        assert row.predicted == any(insult in (text or "") for insult in insults)


def test_duplicate_texts_do_not_make_terms_predictive():
    rng = random.Random(14)
    texts = [
        f"{support.random_text(rng, 10)} {'stupid zorbag' * (i % 4 == 0)}"
        for i in range(80)
    ]
    texts[0] += " quuxling"
    labels_df = make_df(LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(80)])
    model = train_toxicity_model(
        support.make_documents_df(enumerate(texts + texts[:1] * 30)), labels_df
    )
    assert "zorbag" in weights(model) and "quuxling" not in weights(model)


def test_keeps_all_predictive_terms_regardless_of_length(always_salted):
    predictive_terms = {
        "".join(letters) for letters in product("bcdfghjklmnp", repeat=4)
    } | {"z" * 300}
    texts = [
        f"{' '.join(sorted(predictive_terms)) * (i < 8)} {'a' * i}" for i in range(16)
    ]
    labels_df = make_df(LABELS_SCHEMA, [(i, int(i < 8)) for i in range(16)])
    model = train_toxicity_model(support.make_documents_df(enumerate(texts)), labels_df)
    mined_df = model.terms.where("array_contains(lexicons, 'words_0.5')").select("term")
    assert len(predictive_terms - {term for (term,) in to_tuples(mined_df)}) == 0
    assert len(predictive_terms - set(weights(model))) == 0


def test_handles_empty_input():
    model = train_toxicity_model(
        support.make_documents_df([]), make_df(LABELS_SCHEMA, [])
    )
    assert (
        score_toxicity(support.make_documents_df([]), model).select("score").isEmpty()
    )
    assert (
        score_toxicity(support.make_documents_df([(1, None)]), model).first().predicted
        == 0
    )


def test_query_is_accurate_on_held_out_documents(
    spark, sample_folder, sample_texts, sample_labels
):
    scores = queries.toxicity_scores(spark, sample_folder).toPandas()
    assert sorted(scores.doc_id) == sorted(dict(sample_texts))
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(sample_labels)
    assert pairwise_auc(list(zip(held_out.toxic, held_out.score))) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.94
