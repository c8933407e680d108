"""Test suffix sorting, and check repeated byte string removal against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taxonrisk.llm import queries
from taxonrisk.llm.dedup import suffix_array
from taxonrisk.llm.dedup.byte_strings import remove_repeated_bytes
from tests.llm import support
from tests.support import assert_same_rows


def reference_deduplicate_bytes(documents, length: int):
    """Yield the retained bytes and removed spans for each document."""
    texts = [(text or "").encode() for _, text in documents]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, window_hashes):
        starts = np.flatnonzero([counts[window_hash] > 1 for window_hash in doc_hashes])
        start_counts = np.bincount(starts, minlength=len(text) + 1)
        removed = (
            np.cumsum(
                start_counts - np.bincount(starts + length, minlength=len(text) + 1)
            )
            > 0
        )
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2)
        yield np.frombuffer(text, np.uint8)[~removed[:-1]].tobytes(), spans.tolist()


@given(
    st.lists(st.sampled_from([b"\0", b"a" * 7, b"ab" * 9, b"\xff"]), max_size=40),
    st.integers(1, 70),
)
def test_sorts_suffixes_to_requested_depth(fragments, depth):
    data = b"".join(fragments)
    with mock.patch.object(suffix_array, "_LOT", 4):
        order = suffix_array.sort_suffixes(data, depth)
    prefixes = [
        data[start : start + depth] for start in order if start + depth <= len(data)
    ]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize(("length", "sort_bytes"), [(200, 1 << 19), (21, 2000)])
def test_removal_matches_reference(length, sort_bytes):
    rng = random.Random(6)
    passage = support.random_text(rng, 90)
    footer = support.random_text(rng, 20)
    exact, short, to_split = (
        "".join(rng.choices("abcdef", k=length - delta)) for delta in (0, 1, 0)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        to_split[:9],
        to_split[9:],
        to_split,
    ]
    texts += [
        "q" * length,
        "w" * (length + 1),
        "ha " * 3000,
        f"{passage} and {passage}",
    ]
    texts += [
        f"{support.random_text(rng, 30)}{footer}{support.random_text(rng, 9)}"
        for _ in range(120)
    ]
    texts += [
        passage[rng.randrange(300) :][: rng.randrange(400)] + "é" * i for i in range(40)
    ]
    texts += ["".join(rng.choices("01", k=900)) for _ in range(5)]
    documents = [*enumerate(texts), *support.make_edge_case_documents(rng)]
    deduped_df = remove_repeated_bytes(
        support.make_documents_df(documents), length, sort_bytes
    )
    rows = support.collect_in_input_order(deduped_df, documents)
    for row, expected in zip(rows, reference_deduplicate_bytes(documents, length)):
        assert (row.kept_bytes, [list(span) for span in row.removed_spans]) == expected


def test_handles_empty_input():
    assert (
        remove_repeated_bytes(support.make_documents_df([]))
        .select("kept_bytes")
        .isEmpty()
    )


def test_query_matches_reference_on_sample_data(spark, sample_folder, sample_texts):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            sample_texts, reference_deduplicate_bytes(sample_texts, 200)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_folder), expected)
