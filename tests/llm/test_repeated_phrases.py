"""Repeated phrase removal matches a reference that indexes every n-gram."""

import random

import pytest

from taxonrisk.llm import queries, queries_sql
from taxonrisk.llm.dedup.phrases import remove_repeated_phrases
from tests.llm import support
from tests.support import assert_matches_sql


def reference_kept_words(documents, window: int):
    def enumerate_ngrams(text):
        words = support.split_words(text)
        return enumerate(zip(*(words[i:] for i in range(window))))

    first_ids = {}
    for doc_id, text in map(
        documents.__getitem__, support.argsort_by_doc_id(documents)
    ):
        for _, ngram in enumerate_ngrams(text):
            first_ids.setdefault(ngram, doc_id)
    for doc_id, text in documents:
        repeat_starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in repeat_starts for offset in range(window)}
        yield [
            word for i, word in enumerate(support.split_words(text)) if i not in removed
        ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(13, 1 << 20), (4, 20_000)])
def test_removal_matches_reference(window, shard_bytes):
    rng = random.Random(7)
    passage = support.random_words(rng, 300)
    texts = [
        " ".join(passage),
        "\n\t".join(passage[:window]),
        " ".join(passage[: window - 1]),
    ]
    texts += ["x" + " ".join(passage[:window]), " ".join(passage[:window]).upper()]
    texts += ["ha " * count for count in (window, 500, window - 1, 70)]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(8)]
    for _ in range(100):
        excerpt = passage[rng.randrange(200) :][: rng.randrange(150)]
        texts.append(
            " ".join(
                [support.random_text(rng, 20), *excerpt, support.random_text(rng, 5)]
            )
        )
    documents = [
        *enumerate(texts),
        *support.make_edge_case_documents(rng),
        (None, " ".join(passage)),
    ]
    rng.shuffle(documents)
    deduped_df = remove_repeated_phrases(
        support.make_documents_df(documents), window, shard_bytes
    )
    rows = support.collect_in_input_order(deduped_df, documents)
    for row, (_, text), kept_words in zip(
        rows, documents, reference_kept_words(documents, window)
    ):
        assert support.split_words(row.text) == kept_words
        assert (
            row.n_words
            == len(support.split_words(text))
            == len(kept_words) + row.n_removed
        )
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_removed or row.text == text


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_removes_every_occurrence_of_repeated_ngram_under_same_doc_id(shard_bytes):
    rng = random.Random(8)
    documents = []
    for i in range(40):
        passage, prefix, suffix = (
            support.random_words(rng, count) for count in (40, 15, 15)
        )
        repeated_row = (100 + i, " ".join(prefix + passage + suffix))
        prefix = support.random_words(rng, 15)
        suffix = support.random_words(rng, 15)
        full_and_split = (
            prefix
            + passage
            + suffix
            + prefix
            + passage[:20]
            + ["x"]
            + passage[20:]
            + suffix
        )
        documents += [(i, " ".join(passage)), *[repeated_row] * 3]
        documents.append((200 + i, " ".join(full_and_split)))
    deduped_df = remove_repeated_phrases(
        support.make_documents_df(documents), 13, shard_bytes
    )
    actual = [
        support.split_words(row.text)
        for row in support.collect_in_input_order(deduped_df, documents)
    ]
    assert actual == list(reference_kept_words(documents, 13))


def test_preserves_layout_around_removed_span():
    documents = [(1, "b c d"), (2, " a\n\nb  c d\ne\tf\n")]
    rows = support.collect_in_input_order(
        remove_repeated_phrases(support.make_documents_df(documents), 3), documents
    )
    assert [row.text for row in rows] == ["b c d", " a\n\ne\tf\n"]


def test_handles_empty_input():
    assert (
        remove_repeated_phrases(support.make_documents_df([]))
        .select("n_removed")
        .isEmpty()
    )


def test_query_matches_sql(spark, sample_folder):
    result_df = queries.repeated_phrases(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.REPEATED_PHRASES, sample_folder)
